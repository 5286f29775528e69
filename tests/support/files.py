"""Helpers for building the XLSX workbooks and ZIP archives used as shared drive test data."""

import io
import zipfile
from datetime import datetime, timezone
from xml.sax.saxutils import escape

SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
MODIFIED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)


def build_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def _relationships_xml(relationships):
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{OFFICE_RELS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, rel_type, path in relationships
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{elements}</Relationships>'


def _cell_xml(cell_ref, value):
    if isinstance(value, str):
        return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'


def sheet(rows, column_letters="ABCDEFGHIJKLMNO"):
    """Build worksheet row XML from a mapping of row number to cell values in ``column_letters`` order."""

    def cells_xml(row_no):
        return "".join(
            _cell_xml(f"{letter}{row_no}", value)
            for letter, value in zip(column_letters, rows[row_no])
        )

    return "".join(
        f'<row r="{row_no}">{cells_xml(row_no)}</row>' for row_no in sorted(rows)
    )


def workbook(sheets, shared_strings=""):
    """Build a workbook from a mapping of sheet name to row XML. Parts are numbered in reverse sheet order."""
    parts = {
        name: f"worksheets/sheet{len(sheets) - position}.xml"
        for position, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{part}"/>' for name, part in parts.items()
    )
    relationships = [(part, "worksheet", part) for part in parts.values()] + [
        ("s", "sharedStrings", "/xl/strings.xml")
    ]
    return build_zip(
        {
            "_rels/.rels": _relationships_xml(
                [("w", "officeDocument", "xl/workbook.xml")]
            ),
            "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEETML_NS}" xmlns:r="{OFFICE_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": _relationships_xml(relationships),
            "xl/strings.xml": f'<sst xmlns="{SPREADSHEETML_NS}">{shared_strings}</sst>',
            **{
                f"xl/{parts[name]}": f'<worksheet xmlns="{SPREADSHEETML_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
                for name, rows_xml in sheets.items()
            },
        }
    )


def build_table_workbook(column_letters, rows, header=None):
    """Build a single-sheet workbook with a header in row 1 followed by the data rows."""
    return workbook(
        {
            "data": sheet(
                dict(enumerate([header or list(column_letters), *rows], start=1)),
                column_letters,
            )
        }
    )


def build_report_workbook(installs=(), removals=(), install_header="БС"):
    return workbook(
        {
            "демонтаж": sheet(
                {5: [None, None, "NS___"], **dict(enumerate(removals, start=6))}
            ),
            "монтаж": sheet(
                {
                    1: ["title"],
                    7: [None, None, install_header],
                    **dict(enumerate(installs, start=9)),
                }
            ),
        }
    )


def build_weekly_archive(stem, records):
    lines = "".join(
        f"{region},{site},{unit_type}\n" for region, site, unit_type in records
    )
    return build_zip({f"{stem}.csv": f"Region,SiteName,inventoryUnitType\n{lines}"})


def build_share_file_rows(files):
    """Build ``share_files`` rows from a mapping of path to file content."""
    return [(path, MODIFIED_AT, content) for path, content in files.items()]
