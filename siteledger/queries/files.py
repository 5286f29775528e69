"""Jobs that process raw workbooks and archives from the shared drive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from siteledger.jobs import file_census, from_files, ingest, reconcile
from siteledger.jobs.reconcile import read_results
from siteledger.operators.labelling import Catalog
from siteledger.plans.reports import union_sheet_cells
from siteledger.plans.rule_audit import check_rule_lists
from siteledger.session import resolve_output_dir
from siteledger.sources import drive
from siteledger.sources.tables import Tables
from siteledger.vocabulary import DEFAULT_CONTRACTOR, DEFAULT_REGION

LATEST_SNAPSHOT_FILES_SQL = r"""
SELECT name.branch AS branch, name.kind AS kind, arg_max(file_path, (dated, file_path)) AS file_path,
       max(dated) AS snapshot_date, count(*) AS candidates
FROM (
    SELECT file_path,
           regexp_extract(file_path, '^balances/([0-9]+)_(ОС|ТМЦ)_[A-Za-z]+_(\d\d\.\d\d\.\d{4})\.xlsx$',
                          ['branch', 'kind', 'day']) AS name,
           try_strptime(name['day'], '%d.%m.%Y')::DATE AS dated
    FROM share_files
) WHERE dated >= DATE '0001-01-01' GROUP BY ALL
"""


def latest_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest register and stock workbooks for each branch, based only on file names."""
    files = Tables(spark, data_dir).files()
    if drive.find_snapshot_files(files).isEmpty():
        raise LookupError(
            "no file is named like balances/BRANCH_KIND_TAG_DD.MM.YYYY.xlsx with a real date"
        )
    return drive.get_latest_snapshots(files)


LATEST_WEEKLY_ARCHIVES_SQL = r"""
SELECT name.branch AS branch, file_path, 2000 + name.yy::INT AS export_year, name.ww::INT AS export_week, processed,
       count(*) FILTER (NOT processed) OVER (PARTITION BY name.branch) AS pending
FROM (
    SELECT *, 'done/' || name.stem || '.xlsx' IN (SELECT file_path FROM share_files) AS processed
    FROM (SELECT file_path, regexp_extract(file_path, '^weekly/((\d+)_hw_W(\d\d)(\d\d))\.csv\.zip$',
                                           ['stem', 'branch', 'yy', 'ww']) AS name FROM share_files)
    WHERE name.ww BETWEEN '01' AND '53'
) QUALIFY row_number() OVER (PARTITION BY name.branch ORDER BY name.yy DESC, name.ww DESC) = 1
"""


def latest_weekly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weekly archive for each branch, based on file name, with its processing status."""
    return drive.get_latest_archives(Tables(spark, data_dir).files())


def ingest_register_workbooks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest all dated register workbooks into one table."""
    return ingest.land(
        Tables(spark, data_dir).files(), "register", resolve_output_dir(spark, output)
    )[0]


def ingest_stock_workbooks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest all dated stock workbooks into one table, reading every cell as a string."""
    return ingest.land(
        Tables(spark, data_dir).files(), "stock", resolve_output_dir(spark, output)
    )[0]


def ingest_returns_workbooks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest all returns workbooks into one table, resolving columns by header name."""
    return ingest.land(
        Tables(spark, data_dir).files(), "returns", resolve_output_dir(spark, output)
    )[0]


def ingest_transport_workbooks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest all microwave-link workbooks into one table, dropping blank rows and adding each unit's type."""
    return ingest.land(
        Tables(spark, data_dir).files(), "transport", resolve_output_dir(spark, output)
    )[0]


def ingest_weekly_archives(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Extract all weekly hardware archives into one table of installed units."""
    installed_units = ingest.land(
        Tables(spark, data_dir).files(), "weekly", resolve_output_dir(spark, output)
    )[0]
    return installed_units.drop("snapshot_week")


def ingest_report_workbooks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest both sheets of all valid report workbooks into two tables, and return their union as cell columns."""
    sheets = ingest.land(
        Tables(spark, data_dir).files(), "reports", resolve_output_dir(spark, output)
    )
    return union_sheet_cells(*sheets, ["source_file", "row_no"])


def sync_drive_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Sync all ingested tables with the drive, reading only new or changed files, and return each file's status."""
    file_statuses = ingest.sync(
        Tables(spark, data_dir).files(), resolve_output_dir(spark, output)
    )
    return file_statuses.select("file_path", "kind", "status", "row_count")


def load_rule_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the draft rule lists and term lists, preserving their order, and validate each entry."""
    return check_rule_lists(drive.read_rule_lists(Tables(spark, data_dir).files()).rows)


def reconcile_transport_files(
    spark: SparkSession,
    data_dir: str,
    *,
    rule_list: str | None = None,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Run the microwave-link reconciliation on the raw workbooks and persist the results per rule.

    Rules are read from the workbook ``lists/<rule_list>`` if given, otherwise from ``match_rules``.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    files = tables.files()
    rules = (
        drive.read_rules(files, rule_list) if rule_list else tables.read("match_rules")
    )
    from_files.reconcile_transport(files, rules, output, region)
    return read_results(spark, output).drop("snapshot_week")


def reconcile_radio_files(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] | None = None,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Run the base-station reconciliation on the raw files, for every catalog term or for the given patterns."""
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    rules = tables.read("equipment_catalog") if patterns is None else patterns
    from_files.reconcile_radio(tables.files(), rules, output, region)
    return read_results(spark, output).drop("snapshot_week")


def reconcile_rule_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    sites_of: str | None = None,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Evaluate all rule workbooks against the ingested tables, and persist each rule's status and totals.

    If ``sites_of`` is given, results for the workbook ``lists/<sites_of>`` are also persisted per rule and site.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    files = tables.files()
    register = tables.newest("asset_register")
    transport_hw = tables.read("transport_hw")
    if sites_of:
        reconcile.reconcile_transport(
            register, transport_hw, drive.read_rules(files, sites_of), output, region
        )
    return from_files.store_rule_totals(files, register, transport_hw, output, region)


def compare_census_files(
    spark: SparkSession,
    data_dir: str,
    *,
    term_list: str | None = None,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Persist and compare the censuses of each branch's latest register workbook and weekly archive.

    Terms are read from the workbook ``lists/<term_list>`` if given, otherwise from ``equipment_catalog``. A completed
    census is reused until its source file, the terms or the region change.
    """
    tables = Tables(spark, data_dir)
    files = tables.files()
    catalog = (
        Catalog(drive.read_terms(files, term_list)) if term_list else tables.catalog()
    )
    return file_census.compare_latest_files(
        files, catalog, resolve_output_dir(spark, output), region
    )


def pending_archive_census(
    spark: SparkSession,
    data_dir: str,
    *,
    passes: int = 2,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Persist a field census for every unprocessed weekly archive, and return all persisted censuses.

    Each pass lists the drive again, so later passes process only files that failed or arrived during the previous one.
    """
    tables = Tables(spark, data_dir)
    output = resolve_output_dir(spark, output)
    catalog = tables.catalog()
    for _ in range(passes):
        file_census.count_pending_archives(tables.files(), catalog, output, region)
    return file_census.read_archive_censuses(spark, output)


def site_balance_files(
    spark: SparkSession,
    data_dir: str,
    *,
    site: str | None = None,
    region: str = DEFAULT_REGION,
    contractor: str = DEFAULT_CONTRACTOR,
    page_size: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read the registered assets and returns for a site or region from the raw workbooks, and publish them as JSON."""
    files = Tables(spark, data_dir).files()
    output = resolve_output_dir(spark, output)
    return from_files.publish_site_balances(
        files, output, site, region, contractor, page_size
    )


def warehouse_lookup_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    pattern: str = "батарея|модуль",
    output: str | None = None,
) -> DataFrame:
    """Search the raw stock workbooks for materials matching a regex, and publish their units as JSON."""
    files = Tables(spark, data_dir).files()
    output = resolve_output_dir(spark, output)
    return from_files.publish_warehouse_lookup(files, output, pattern, warehouse)


def stock_movements_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    region: str = DEFAULT_REGION,
    output: str | None = None,
) -> DataFrame:
    """Persist warehouse units and their reported movements from the raw stock, register and report workbooks."""
    files = Tables(spark, data_dir).files()
    output = resolve_output_dir(spark, output)
    return from_files.store_stock_movements(files, output, warehouse, region)


def combine_report_files(
    spark: SparkSession,
    data_dir: str,
    *,
    region: str = DEFAULT_REGION,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Union the new installs and the removals destined for a site across all report workbooks."""
    files = Tables(spark, data_dir).files()
    output = resolve_output_dir(spark, output)
    return from_files.combine_reports(files, output, region, strict=strict)


def report_contents(
    spark: SparkSession,
    data_dir: str,
    *,
    names: str | Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Publish both sheets of the named report workbooks (all by default) as one JSON record per file."""
    return from_files.publish_report_contents(
        Tables(spark, data_dir).files(), resolve_output_dir(spark, output), names
    )


def report_file_status(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Validate every workbook in the report folder and persist its validation status."""
    return from_files.store_report_status(
        Tables(spark, data_dir).files(), resolve_output_dir(spark, output)
    ).drop("error")
