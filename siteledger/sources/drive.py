"""Readers that load each kind of file on the shared drive into the schema of its target table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_substr,
    struct,
    when,
)

from siteledger.functions.constants import is_in
from siteledger.functions.file_names import (
    parse_archive_name,
    parse_done_marker_stem,
    parse_snapshot_name,
)
from siteledger.functions.records import link_unit_type
from siteledger.functions.times import iso_week_start
from siteledger.operators.lists import values_to_df
from siteledger.operators.rows import union_by_name
from siteledger.sources import layouts
from siteledger.sources.archives import read_archives
from siteledger.sources.files import (
    DecodeResult,
    filter_by_paths,
    decode_file_stream,
    decode_files,
    filter_by_folder,
    cells_to_columns,
)
from siteledger.sources.workbooks import SheetLayout, read_workbooks, make_sheet_decoder
from siteledger.vocabulary import REGISTER_KIND, STOCK_KIND

_SNAPSHOT_LAYOUTS = {REGISTER_KIND: layouts.REGISTER, STOCK_KIND: layouts.STOCK}
_REPORT_DECODER = make_sheet_decoder(layouts.INSTALLS, layouts.REMOVALS)


def add_file_metadata(files: DataFrame) -> DataFrame:
    """Add each file's ``kind`` and, for snapshots with a valid file name, the ``branch`` and ``taken_on`` date."""
    workbook_fields = parse_snapshot_name()
    archive_fields = parse_archive_name()
    is_workbook = workbook_fields["snapshot_date"].isNotNull()
    kind = coalesce(
        when(
            is_workbook,
            when(workbook_fields["kind"] == REGISTER_KIND, "register").otherwise(
                "stock"
            ),
        ),
        when(archive_fields["stem"].isNotNull(), "weekly"),
        regexp_substr("file_path", lit("^(transport|returns|reports)(?=/)")),
        lit("other"),
    )
    branch = when(is_workbook, workbook_fields["branch"]).otherwise(
        archive_fields["branch"]
    )
    taken_on = coalesce(
        workbook_fields["snapshot_date"],
        iso_week_start(archive_fields["export_year"], archive_fields["export_week"]),
    )
    return files.withColumns({"kind": kind, "branch": branch, "taken_on": taken_on})


def find_snapshot_files(files: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the validly named register and stock workbooks, with ``branch``, ``kind`` and ``snapshot_date``."""
    snapshot_files = (
        filter_by_folder(files, "balances")
        .withColumns(parse_snapshot_name())
        .dropna(subset="snapshot_date")
    )
    return (
        snapshot_files if kind is None else snapshot_files.filter(col("kind") == kind)
    )


def find_weekly_archives(files: DataFrame) -> DataFrame:
    """Return the validly named weekly archives, with ``stem``, ``branch``, ``export_year`` and ``export_week``."""
    return (
        filter_by_folder(files, "weekly")
        .withColumns(parse_archive_name())
        .dropna(subset="stem")
    )


def get_processed_stems(files: DataFrame) -> DataFrame:
    """Return the ``stem`` of each archive that has a done marker on the drive."""
    return (
        filter_by_folder(files, "done")
        .select(parse_done_marker_stem().alias("stem"))
        .dropna()
    )


def get_latest_snapshots(files: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the latest workbook per branch and kind by file name date, breaking ties by the greatest path."""
    latest = F.max(struct("snapshot_date", "file_path")).alias("latest")
    return (
        find_snapshot_files(files, kind)
        .groupBy("branch", "kind")
        .agg(latest, count("*").alias("candidates"))
        .select(
            "branch", "kind", "latest.file_path", "latest.snapshot_date", "candidates"
        )
    )


def get_latest_archives(files: DataFrame) -> DataFrame:
    """Return the latest archive per branch, with its ``processed`` flag and the count of ``pending`` archives."""
    archives_df = find_weekly_archives(files).join(
        get_processed_stems(files).withColumn("processed", lit(True)), "stem", "left"
    )
    latest = F.max(
        struct("export_year", "export_week", "file_path", "processed")
    ).alias("latest")
    return (
        archives_df.fillna(False, "processed")
        .groupBy("branch")
        .agg(latest, count_if(~col("processed")).alias("pending"))
        .select(
            "branch",
            "latest.file_path",
            "latest.export_year",
            "latest.export_week",
            "latest.processed",
            "pending",
        )
    )


def read_snapshots(files: DataFrame, kind: str) -> DecodeResult:
    """Read all validly named workbooks of one kind, adding the file's ``snapshot_date`` to each row."""
    layout = _SNAPSHOT_LAYOUTS[kind]
    decoded = read_workbooks(find_snapshot_files(files, kind), layout)
    snapshot_date = parse_snapshot_name()["snapshot_date"].alias("snapshot_date")
    return decoded.with_rows(
        decoded.rows.select("file_path", "row_no", snapshot_date, *layout.columns)
    )


def read_latest_snapshots(files: DataFrame, kind: str) -> DecodeResult:
    """Read each branch's latest workbook of one kind, with no fallback to an older one if it is unreadable."""
    return read_snapshots(
        filter_by_paths(files, get_latest_snapshots(files, kind)), kind
    )


def read_radio_exports(files: DataFrame) -> DecodeResult:
    """Read all validly named weekly archives, adding the archive's year and week to each record."""
    decoded = read_archives(find_weekly_archives(files), layouts.RADIO_EXPORT_HEADERS)
    records_df = decoded.rows.withColumns(parse_archive_name())
    return decoded.with_rows(
        records_df.select(
            "file_path",
            "record_no",
            "export_year",
            "export_week",
            *layouts.RADIO_EXPORT_HEADERS,
        )
    )


def read_latest_radio_exports(files: DataFrame) -> DecodeResult:
    """Read each branch's latest archive, processed or not, with no fallback to an older one if it is unreadable."""
    return read_radio_exports(filter_by_paths(files, get_latest_archives(files)))


def read_transport(files: DataFrame) -> DecodeResult:
    """Read all microwave-link workbooks, adding ``unit_type`` to each row."""
    decoded = read_workbooks(filter_by_folder(files, "transport"), layouts.TRANSPORT)
    return decoded.with_rows(decoded.rows.withColumn("unit_type", link_unit_type()))


def read_returns(files: DataFrame) -> DecodeResult:
    """Read all returns workbooks. Non-integer quantities become null."""
    decoded = read_workbooks(filter_by_folder(files, "returns"), layouts.RETURNS)
    qty = when(col("qty").rlike(r"^-?[0-9]{1,18}\z"), col("qty").cast("bigint"))
    return decoded.with_rows(decoded.rows.withColumn("qty", qty))


def read_rule_lists(files: DataFrame) -> DecodeResult:
    """Read all rule lists and term lists."""
    return read_workbooks(filter_by_folder(files, "lists"), layouts.RULE_LIST)


def read_transport_rule_lists(files: DataFrame) -> DecodeResult:
    """Read only the lists that have all three rule headers."""
    return read_workbooks(
        filter_by_folder(files, "lists"), replace(layouts.RULE_LIST, alternatives=())
    )


def read_rules(files: DataFrame, name: str) -> DataFrame:
    """Read one list by file name, in sheet order, with the ``match_rules`` schema. Raise if the file is invalid."""
    decoded = read_workbooks(
        _lookup_files_by_name(files, "lists", name), layouts.RULE_LIST
    )
    decoded.require_sound()
    return decoded.rows.select(
        col("row_no").alias("rule_ord"), *layouts.RULE_LIST.columns
    )


def read_terms(files: DataFrame, name: str) -> DataFrame:
    """Read one list by file name, in sheet order, with the ``equipment_catalog`` schema. Raise if the file is invalid."""
    return (
        read_rules(files, name)
        .select("rule_ord", "field_pattern")
        .toDF("term_ord", "term")
    )


def read_reports(
    files: DataFrame, names: str | Sequence[str] | None = None
) -> DecodeResult:
    """Read both sheets of the named crew reports (all by default). Missing files are reported as unreadable."""
    report_files = (
        filter_by_folder(files, "reports")
        if names is None
        else _lookup_files_by_name(files, "reports", names)
    )
    return decode_files(report_files, _REPORT_DECODER)


def decode_report_stream(files: DataFrame) -> DataFrame:
    """Decode a stream of files into one record per crew report."""
    return decode_file_stream(filter_by_folder(files, "reports"), _REPORT_DECODER)


def split_report_sheets(reports: DecodeResult) -> tuple[DataFrame, DataFrame]:
    """Split decoded reports by sheet into DataFrames with the ``install_rows`` and ``removal_rows`` schemas."""

    def select_sheet(layout: SheetLayout) -> DataFrame:
        sheet_df = reports.rows.filter(col("sheet") == layout.sheet)
        return sheet_df.select(
            col("file_path").alias("source_file"),
            "row_no",
            *cells_to_columns(layout.columns),
        )

    return select_sheet(layouts.INSTALLS), select_sheet(layouts.REMOVALS)


def _lookup_files_by_name(
    files: DataFrame, folder: str, names: str | Sequence[str]
) -> DataFrame:
    """Return a row for each file name in a folder. Missing files get a row with only ``file_path`` set."""
    paths = sorted(
        {f"{folder}/{name}" for name in ([names] if isinstance(names, str) else names)}
    )
    matched_files = files.filter(is_in("file_path", paths))
    return union_by_name(
        matched_files,
        values_to_df(files.sparkSession, "file_path", paths).join(
            matched_files, "file_path", "anti"
        ),
    )
