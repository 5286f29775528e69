"""Read multiple workbooks into a single DataFrame, with every cell as an untrimmed string."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, dropwhile

from pyspark.sql import DataFrame

from siteledger.sources.damage import InvalidFileError
from siteledger.sources.files import (
    DecodeResult,
    Decoder,
    FileRow,
    decode_files,
    cells_to_columns,
)
from siteledger.sources.xlsx import Workbook, column_number


@dataclass(frozen=True)
class SheetLayout:
    """The location and column mapping of a table within a workbook.

    ``columns`` maps each output column to a column letter or, if ``by_header`` is set, to an exact header (the
    leftmost match is used). ``alternatives`` lists other accepted header mappings; a sheet must contain every header
    of one mapping and none that appear only in others. ``sheet`` is the sheet name, or ``None`` for the first sheet.
    ``header_row`` is 1-based, and ``expected`` maps column letters to their required headers.
    """

    columns: Mapping[str, str]
    by_header: bool = False
    alternatives: Sequence[Mapping[str, str]] = ()
    sheet: str | None = None
    header_row: int = 1
    expected: Mapping[str, str] = field(default_factory=dict)

    def locate(self, header: Mapping[int, str]) -> list[int]:
        """Validate the header row and return the 1-based index of each configured column."""
        for letter, title in self.expected.items():
            if header.get(column_number(letter)) != title:
                raise InvalidFileError(
                    "bad_header", f"cell {letter}{self.header_row} is not {title!r}"
                )
        if not self.by_header:
            return [column_number(letter) for letter in self.columns.values()]
        mappings = [self.columns, *self.alternatives]
        known_titles = {title for mapping in mappings for title in mapping.values()}
        index_by_title = {
            title: column
            for column, title in sorted(header.items(), reverse=True)
            if title in known_titles
        }
        for mapping in mappings:
            if set(mapping.values()) == set(index_by_title):
                return [index_by_title[mapping[name]] for name in self.columns]
        raise InvalidFileError(
            "bad_header",
            f"row {self.header_row} lacks {sorted(known_titles - set(index_by_title))}",
        )


def read_workbooks(files_df: DataFrame, layout: SheetLayout) -> DecodeResult:
    """Read rows below the header that have a value in any selected column, adding ``file_path`` and ``row_no``."""
    decoded = decode_files(files_df, make_sheet_decoder(layout))
    return decoded.with_rows(
        decoded.rows.select("file_path", "row_no", *cells_to_columns(layout.columns))
    )


def make_sheet_decoder(*layouts: SheetLayout) -> Decoder:
    """Build a decoder that reads multiple sheets in one pass. An error in any sheet rejects the whole file."""
    return partial(_decode_workbook_rows, layouts=layouts)


def _decode_workbook_rows(
    path: str, content: bytes, layouts: Sequence[SheetLayout]
) -> Iterator[FileRow]:
    """Yield each sheet's rows, deferring errors so they rank as: corrupt file, missing sheet, then bad header."""
    workbook = Workbook(content)
    errors = []
    for layout in layouts:
        sheet = layout.sheet or next(iter(workbook.sheets), None)
        if sheet not in workbook.sheets:
            errors.insert(
                0, InvalidFileError("missing_sheet", f"there is no sheet {sheet!r}")
            )
            continue
        header, rows = _split_at_header(workbook.rows(sheet), layout.header_row)
        try:
            columns = layout.locate(header)
        except InvalidFileError as error:
            errors.append(error)
            columns = []
        for row_no, cells in rows:
            if any(values := [cells.get(column) for column in columns]):
                yield layout.sheet, row_no, values
    if errors:
        raise errors[0]


def _split_at_header(
    rows: Iterator[tuple[int, dict]], header_row: int
) -> tuple[dict, Iterator[tuple[int, dict]]]:
    rows = dropwhile(lambda row: row[0] < header_row, rows)
    row_no, cells = next(rows, (header_row, {}))
    return (
        (cells, rows) if row_no == header_row else ({}, chain([(row_no, cells)], rows))
    )
