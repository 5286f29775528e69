"""Pure-Python reference reader for the shared drive. Parses each file without using any library code."""

import csv
import io
import re
import zipfile
from collections import defaultdict
from datetime import date
from xml.dom import minidom

import pyarrow.parquet as pq

RETURN_HEADERS = [
    "ОС",
    "Название основного средства",
    "БС",
    "Куда ",
    "Код ПО",
    "Кол-во",
    "Комментарий логиста",
    "№ заявки",
]


def _text(node, tag):
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def _parse_workbook(content):
    """Return cell values keyed by sheet name, row number and column letter, or ``None`` for non-ZIP content."""
    try:
        package = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return None

    def find_elements(part, tag):
        return (
            minidom.parseString(package.read(part)).getElementsByTagName(tag)
            if part in package.namelist()
            else []
        )

    shared_strings = [
        _text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    grids = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        grid = grids[sheet.getAttribute("name")] = defaultdict(dict)
        for cell in find_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            letter, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            value = _text(cell, "v") or _text(cell, "t")
            grid[int(row_no)][letter] = (
                shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
            ) or None
    return grids


def _extract_rows(grid, column_letters, header_row=1):
    projected_rows = [
        (row_no, [cells.get(letter) for letter in column_letters])
        for row_no, cells in sorted(grid.items())
    ]
    return [
        (row_no, *cells)
        for row_no, cells in projected_rows
        if row_no > header_row and any(cells)
    ]


class ReferenceDrive:
    def __init__(self, data_dir):
        files = pq.read_table(f"{data_dir}/share_files.parquet").to_pylist()
        self.contents = {file["file_path"]: file["content"] for file in files}

    def first_sheets(self, paths):
        workbooks = {path: _parse_workbook(self.contents[path]) for path in paths}
        return {
            path: next(iter(grids.values()))
            for path, grids in workbooks.items()
            if grids
        }

    def folder(self, name):
        return [path for path in self.contents if path.startswith(f"{name}/")]

    def snapshots(self, kind, latest_only=False):
        snapshot_files = []
        for path in self.contents:
            if match := re.fullmatch(
                rf"balances/(\d+)_{kind}_[A-Za-z]+_(\d\d)\.(\d\d)\.(\d{{4}})\.xlsx",
                path,
            ):
                try:
                    snapshot_files.append(
                        (
                            date(int(match[4]), int(match[3]), int(match[2])),
                            path,
                            match[1],
                        )
                    )
                except ValueError:
                    continue
        if latest_only:
            snapshot_files = {
                branch: (snapshot_date, path, branch)
                for snapshot_date, path, branch in sorted(snapshot_files)
            }.values()
        date_by_path = {
            path: snapshot_date for snapshot_date, path, _ in snapshot_files
        }
        column_letters = "DEGNO" if kind == "ОС" else "DEIJK"
        sheets = self.first_sheets(date_by_path)
        return [
            (path, row_no, date_by_path[path], *cells)
            for path, grid in sheets.items()
            for row_no, *cells in _extract_rows(grid, column_letters)
        ]

    def transport(self):
        sheets = self.first_sheets(self.folder("transport"))
        return [
            (path, *row, row[3] or row[2])
            for path, grid in sheets.items()
            for row in _extract_rows(grid, "HIJ")
        ]

    def returns(self):
        rows = []
        for path, grid in self.first_sheets(self.folder("returns")).items():
            column_by_header = {
                header: letter
                for letter, header in sorted(grid[1].items(), reverse=True)
            }
            if set(RETURN_HEADERS) <= set(column_by_header):
                for row_no, *cells in _extract_rows(
                    grid, [column_by_header[header] for header in RETURN_HEADERS]
                ):
                    cells[5] = (
                        int(cells[5])
                        if re.fullmatch(r"-?[0-9]{1,18}", cells[5] or "")
                        else None
                    )
                    rows.append((path, row_no, *cells))
        return rows

    def rule_lists(self):
        rules_by_path = {}
        for path, grid in self.first_sheets(self.folder("lists")).items():
            column_by_header = {
                header: letter
                for letter, header in grid[1].items()
                if header in ("name list", "hw list", "os list")
            }
            headers = (
                ["hw list"] * 3
                if set(column_by_header) == {"hw list"}
                else ["name list", "hw list", "os list"]
            )
            if set(headers) == set(column_by_header):
                rules_by_path[path] = [
                    row[1:]
                    for row in _extract_rows(
                        grid, [column_by_header[header] for header in headers]
                    )
                ]
        return rules_by_path

    def archives(self, latest_only=False):
        matches = [
            re.fullmatch(r"weekly/((\d+)_hw_W(\d\d)(\d\d)\.csv)\.zip", path)
            for path in sorted(self.contents)
        ]
        matches = [match for match in matches if match and 1 <= int(match[4]) <= 53]
        rows = []
        for match in (
            {match[2]: match for match in matches}.values() if latest_only else matches
        ):
            try:
                text = (
                    zipfile.ZipFile(io.BytesIO(self.contents[match[0]] or b""))
                    .read(match[1])
                    .decode("utf-8-sig")
                )
                records = csv.DictReader(io.StringIO(text, newline=""))
                units = [
                    [
                        record[header] or None
                        for header in ("Region", "SiteName", "inventoryUnitType")
                    ]
                    for record in records
                ]
            except (zipfile.BadZipFile, KeyError):
                continue
            rows += [
                (match[0], row_no, 2000 + int(match[3]), int(match[4]), *unit)
                for row_no, unit in enumerate(units, 1)
            ]
        return rows

    def reports(self, placed_only=True):
        """Return ``(status, install rows, removal rows)`` per path. ``placed_only`` drops rows without a location."""
        reports = {}
        for path in self.folder("reports"):
            grids = _parse_workbook(self.contents[path])
            if grids is None:
                reports[path] = ("unreadable", [], [])
            elif not {"монтаж", "демонтаж"} <= set(grids):
                reports[path] = ("missing_sheet", [], [])
            elif (grids["монтаж"][7].get("C"), grids["демонтаж"][5].get("C")) != (
                "БС",
                "NS___",
            ):
                reports[path] = ("bad_header", [], [])
            else:
                sheets = _extract_rows(grids["монтаж"], "ABCDE", 7), _extract_rows(
                    grids["демонтаж"], "ABCD", 5
                )
                excluded_locations = (None, "null") if placed_only else ()
                reports[path] = (
                    "ok",
                    *[
                        [row for row in rows if row[3] not in excluded_locations]
                        for rows in sheets
                    ],
                )
        return reports
