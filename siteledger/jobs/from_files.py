"""End-to-end jobs that read raw files from the shared drive and write results without staging tables.

Each job skips the files it cannot use and records them in ``failed_files``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from siteledger.functions.records import in_region
from siteledger.jobs import reconcile
from siteledger.operators.rows import union_by_name
from siteledger.plans import reports, sites, warehouse
from siteledger.plans.reconcile import (
    RULE_ID,
    get_book_lines,
    build_rules_from_lists,
    rule_totals,
    get_transport_lines,
)
from siteledger.session import run_concurrently
from siteledger.sinks.records import publish_json
from siteledger.sinks.tables import store
from siteledger.sources import drive
from siteledger.sources.files import DecodeResult
from siteledger.vocabulary import (
    DEFAULT_CONTRACTOR,
    DEFAULT_REGION,
    REGISTER_KIND,
    STOCK_KIND,
)

_read_latest_registers = partial(drive.read_latest_snapshots, kind=REGISTER_KIND)
_read_latest_stock = partial(drive.read_latest_snapshots, kind=STOCK_KIND)


def reconcile_transport(
    files_df: DataFrame,
    match_rules_df: DataFrame,
    output: str,
    region: str = DEFAULT_REGION,
) -> None:
    """Reconcile all link workbooks against each branch's latest register and write the results."""
    register, hardware = _decode_files(
        files_df, output, _read_latest_registers, drive.read_transport
    )
    reconcile.reconcile_transport(
        register.rows, hardware.rows, match_rules_df, output, region
    )


def reconcile_radio(
    files_df: DataFrame,
    patterns: DataFrame | Sequence[str],
    output: str,
    region: str = DEFAULT_REGION,
) -> None:
    """Reconcile each branch's latest archive against each branch's latest register and write the results."""
    register, exports = _decode_files(
        files_df, output, _read_latest_registers, drive.read_latest_radio_exports
    )
    reconcile.reconcile_radio(
        register.rows, exports.rows, None, patterns, output, region
    )


def store_rule_totals(
    files_df: DataFrame,
    register_df: DataFrame,
    transport_hw_df: DataFrame,
    output: str,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Write the match totals for every rule in every rule workbook, scanning the input tables only once."""
    (rule_lists,) = _decode_files(files_df, output, drive.read_transport_rule_lists)
    totals_df = rule_totals(
        union_by_name(
            get_book_lines(register_df, region), get_transport_lines(transport_hw_df)
        ),
        build_rules_from_lists(rule_lists.rows),
    )
    return store(
        totals_df.drop(*RULE_ID, "field_pattern", "book_pattern"), output, "rule_totals"
    )


def publish_warehouse_lookup(
    files_df: DataFrame, output: str, pattern: str, place: str | None = None
) -> DataFrame:
    """Publish the units of matching materials in one or all warehouses, and quarantine rows with invalid quantities."""
    register, stock = _decode_files(
        files_df, output, _read_latest_registers, _read_latest_stock
    )
    units_df = warehouse.explode_warehouse_units(
        stock.rows, register.rows, place, pattern
    )
    store(
        warehouse.find_quantity_rejects(stock.rows, place, pattern),
        output,
        "rejected_stock",
    )
    return publish_json(units_df, output, "warehouse_lookup")


def publish_site_balances(
    files_df: DataFrame,
    output: str,
    site: str | None = None,
    region: str = DEFAULT_REGION,
    contractor: str = DEFAULT_CONTRACTOR,
    page_size: int | None = None,
) -> DataFrame:
    """Publish the balance for ``site`` or, by default, for every place in the region that has assets or returns.

    If ``page_size`` is set, each place's balance is paginated into numbered records instead of a single record.
    """
    register, returns = _decode_files(
        files_df, output, _read_latest_registers, drive.read_returns
    )
    input_dfs = [
        sites.site_assets(register.rows, site),
        sites.filter_site_returns(returns.rows, site, contractor),
    ]
    if site is None:
        input_dfs = [df.filter(in_region("site", region)) for df in input_dfs]
    balances_df = (
        sites.site_balance_pages(*input_dfs, page_size)
        if page_size
        else sites.site_balance(*input_dfs)
    )
    return publish_json(balances_df, output, "site_balance")


def store_stock_movements(
    files_df: DataFrame,
    output: str,
    place: str | None = None,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Write the units in one or all warehouses with their reported movements, and quarantine invalid quantities."""
    register, stock, crew_reports = _decode_files(
        files_df, output, _read_latest_registers, _read_latest_stock, drive.read_reports
    )
    store(warehouse.find_quantity_rejects(stock.rows, place), output, "rejected_stock")
    _, all_removals_df = drive.split_report_sheets(crew_reports)
    site_removals_df = reports.filter_site_bound_removals(all_removals_df, region)
    return store(
        warehouse.stock_movements(stock.rows, register.rows, site_removals_df, place),
        output,
        "stock_movements",
    )


def combine_reports(
    files_df: DataFrame,
    output: str,
    region: str = DEFAULT_REGION,
    *,
    strict: bool = False,
) -> DataFrame:
    """Combine the new installs and site-bound removals of all reports. If ``strict``, an invalid file fails the job."""
    (decoded,) = _decode_files(files_df, output, drive.read_reports)
    if strict:
        decoded.require_sound()
    return reports.combine_reports(*drive.split_report_sheets(decoded), region)


def publish_report_contents(
    files_df: DataFrame, output: str, names: str | Sequence[str] | None = None
) -> DataFrame:
    """Publish one record per report workbook, optionally restricted to ``names``."""
    (decoded,) = _decode_files(
        files_df, output, partial(drive.read_reports, names=names)
    )
    contents_df = reports.report_contents(
        decoded.files, *drive.split_report_sheets(decoded)
    )
    return publish_json(contents_df, output, "report_contents")


def store_report_status(files_df: DataFrame, output: str) -> DataFrame:
    """Write the validation status of each report workbook."""
    decoded = drive.read_reports(files_df)
    return store(
        reports.report_status(decoded.files, *drive.split_report_sheets(decoded)),
        output,
        "report_status",
    )


def _decode_files(
    files_df: DataFrame, output: str, *readers: Callable[[DataFrame], DecodeResult]
) -> list[DecodeResult]:
    """Run the readers concurrently and write their combined failures to ``failed_files``."""
    results = run_concurrently(
        files_df.sparkSession, *[partial(reader, files_df) for reader in readers]
    )
    store(
        union_by_name(*[decoded.failures for decoded in results]),
        output,
        "failed_files",
    )
    return results
