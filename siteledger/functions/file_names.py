"""Parse metadata from the names of files on the shared drive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract

from siteledger.vocabulary import REGISTER_KIND, STOCK_KIND

# balances/BRANCH_KIND_TAG_DD.MM.YYYY.xlsx
SNAPSHOT_NAME_PATTERN = (
    rf"^balances/([0-9]+)_({REGISTER_KIND}|{STOCK_KIND})_[A-Za-z]+"
    r"_([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4})\.xlsx\z"
)
# weekly/BRANCH_hw_Wyyww.csv.zip
ARCHIVE_NAME_PATTERN = (
    r"^weekly/(([0-9]+)_hw_W([0-9]{2})(0[1-9]|[1-4][0-9]|5[0-3]))\.csv\.zip\z"
)
# done/STEM.xlsx, the output file that marks an archive as processed.
DONE_MARKER_PATTERN = r"^done/(.+)\.xlsx\z"


def _part(pattern: str, group: int) -> Column:
    return nullif(regexp_extract("file_path", pattern, group), lit(""))


def parse_snapshot_name() -> dict[str, Column]:
    """Parse a snapshot workbook's ``file_path`` into columns. The date is null unless the entire name is valid."""
    day, month, year = (_part(SNAPSHOT_NAME_PATTERN, group) for group in (3, 4, 5))
    return {
        "branch": _part(SNAPSHOT_NAME_PATTERN, 1),
        "kind": _part(SNAPSHOT_NAME_PATTERN, 2),
        "snapshot_date": concat(year, lit("-"), month, lit("-"), day).try_cast("date"),
    }


def parse_archive_name() -> dict[str, Column]:
    """Parse a weekly archive's ``file_path`` into columns, all of which are null unless the entire name is valid."""
    return {
        "stem": _part(ARCHIVE_NAME_PATTERN, 1),
        "branch": _part(ARCHIVE_NAME_PATTERN, 2),
        "export_year": _part(ARCHIVE_NAME_PATTERN, 3).cast("int") + 2000,
        "export_week": _part(ARCHIVE_NAME_PATTERN, 4).cast("int"),
    }


def parse_done_marker_stem() -> Column:
    """Extract the archive stem from a done marker's ``file_path``, or return null for any other file."""
    return _part(DONE_MARKER_PATTERN, 1)
