"""Minimal XLSX reader used by file-decoding tasks. Reads cell values and ignores styles and formulas."""

from __future__ import annotations

import io
import math
import posixpath
import re
from collections.abc import Callable, Iterator, Mapping
from decimal import Decimal
from typing import TypeVar
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

from siteledger.sources.damage import reading, unreadable

Value = TypeVar("Value")

# The OOXML escape sequence (_xHHHH_) for characters that are not valid in XML.
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9A-Fa-f]{4})_")


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based index (A is 1)."""
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


class Workbook:
    """An open XLSX workbook. ``sheets`` maps sheet names, in workbook order, to their package part paths."""

    def __init__(self, content: bytes):
        with reading():
            self._package = ZipFile(io.BytesIO(content))
        workbook_part = _required(dict(self._related("").values()), "officeDocument")
        relationships = self._related(workbook_part)
        root = self._parsed(workbook_part)
        # OOXML has two namespaces (Transitional and Strict); every part uses the same one as the workbook part.
        self._namespace = root.tag.removesuffix("workbook")
        self._value, self._inline, self._run, self._text = (
            self._namespace + tag for tag in ("v", "is", "r", "t")
        )
        self.sheets = {
            _required(sheet.attrib, "name"): _required(relationships, value)[1]
            for sheet in root.iter(f"{self._namespace}sheet")
            for name, value in sheet.items()
            if name.endswith("}id")
        }
        if not self.sheets:
            raise unreadable("the package holds no workbook with sheets")
        string_parts = [
            part for kind, part in relationships.values() if kind == "sharedStrings"
        ]
        self._shared = [
            self._string(item)
            for part in string_parts
            for item in self._elements(part, "si")
        ]

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each stored row's number and the text of its non-empty cells, keyed by column index."""
        row_no = 0
        for row in self._elements(self.sheets[sheet], "row"):
            row_no = _parse_numeric(int, row.get("r", row_no + 1))
            cells, column = {}, 0
            for cell in row:
                column = (
                    column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
                )
                if text := self._cell_text(cell):
                    cells[column] = text
            yield row_no, cells

    def _cell_text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._inline)
            return None if item is None else self._string(item)
        value = cell.findtext(self._value)
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            if not 0 <= (index := _parse_numeric(int, value)) < len(self._shared):
                raise unreadable(f"there is no shared string {index}")
            return self._shared[index]
        if cell_type == "b":
            return "true" if value == "1" else "false"
        return _format_number(value) if cell_type == "n" else value

    def _string(self, item: Element) -> str:
        """Extract the plain or rich text of a string item, excluding phonetic hints."""
        text = item.findtext(self._text, "")
        for run in item.findall(self._run):
            text += run.findtext(self._text, "")
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each of a part's relationships, keyed by relationship ID."""
        folder, name = posixpath.split(part)
        relationships = self._parsed(posixpath.join(folder, "_rels", f"{name}.rels"))
        return {
            _required(rel.attrib, "Id"): (
                posixpath.basename(_required(rel.attrib, "Type")),
                posixpath.normpath(
                    posixpath.join(folder, _required(rel.attrib, "Target"))
                ).lstrip("/"),
            )
            for rel in relationships
        }

    def _parsed(self, part: str) -> Element:
        with reading():
            return ElementTree.fromstring(self._package.read(part))

    def _elements(self, part: str, name: str) -> Iterator[Element]:
        """Stream a part's elements with the given tag name, clearing each after use to limit memory on large sheets."""
        tag = self._namespace + name
        with reading(), self._package.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()


def _required(entries: Mapping[str, Value], key: str) -> Value:
    if key not in entries:
        raise unreadable(f"the package lacks {key!r}")
    return entries[key]


def _parse_numeric(kind: Callable[[str], Value], raw_value: str) -> Value:
    try:
        return kind(raw_value)
    except ValueError as error:
        raise unreadable(f"{raw_value[:40]!r} is not a number") from error


def _format_number(raw_value: str) -> str:
    """Format integers in full with no decimal point, and other numbers in their shortest fixed-point form."""
    if raw_value.removeprefix("-").isdigit():
        return str(_parse_numeric(int, raw_value))
    if not math.isfinite(number := _parse_numeric(float, raw_value)):
        raise unreadable(f"{raw_value!r} is not a finite number")
    decimal_value = Decimal(repr(number))
    return (
        str(int(decimal_value))
        if decimal_value == decimal_value.to_integral_value()
        else format(decimal_value, "f")
    )
