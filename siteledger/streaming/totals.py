"""Running counts computed from the report workbook and hardware export streams.

The counts live only in the output table: each micro-batch is aggregated independently and added to the stored
counts for the sites it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from siteledger.operators.joins import lookup_join
from siteledger.operators.labelling import Catalog
from siteledger.operators.rows import union_by_name
from siteledger.plans.reports import site_totals
from siteledger.session import materialize
from siteledger.sinks.layers import LayeredTable
from siteledger.sources import drive
from siteledger.sources.files import DecodeResult
from siteledger.streaming.runner import BatchLog, StreamJob
from siteledger.vocabulary import DEFAULT_REGION

_SITE_TOTALS_SCHEMA = (
    "site string, new_installs bigint, arrivals bigint, reports bigint"
)
_CENSUS_SCHEMA = (
    "site string, unit_type string, snapshot_week date, qty bigint, equipment string"
)


def build_report_totals_job(
    files_df: DataFrame, output: str, region: str = DEFAULT_REGION
) -> StreamJob:
    """Maintain per-site counts of new installs, arrivals and reports as workbooks arrive.

    ``report_files`` records every file and its status. Each path is counted at most once,
    but a file that was invalid is retried when it is redelivered.
    """
    file_log = BatchLog(
        files_df.sparkSession,
        f"{output}/report_files",
        "file_path string, status string, error string",
    )
    table = LayeredTable(
        files_df.sparkSession, f"{output}/site_totals", _SITE_TOTALS_SCHEMA, ["site"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded = DecodeResult.of_records(materialize(batch_df))
        file_log.add(decoded.files, batch_id)
        increments_df = site_totals(*drive.split_report_sheets(decoded), region)
        table.add(
            _add_previous_totals(table, increments_df, ["site"], batch_id), batch_id
        )

    records_df = drive.decode_report_stream(files_df).dropDuplicates(
        ["file_path", "status"]
    )
    return StreamJob(
        records_df, output, write_batch, lambda: table.read().drop("batch_id")
    )


def current_census(
    radio_hw_df: DataFrame, catalog: Catalog, output: str, region: str = DEFAULT_REGION
) -> StreamJob:
    """Maintain each site's hardware unit counts for its latest export week.

    A newer week replaces all of a site's rows, late rows for that week are added, and older weeks are ignored.
    """
    grain = ["site", "unit_type", "snapshot_week"]
    table = LayeredTable(
        radio_hw_df.sparkSession, f"{output}/current_census", _CENSUS_SCHEMA, ["site"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = _add_previous_totals(
            table, batch_df.groupBy(grain).agg(count("*").alias("qty")), grain, batch_id
        )
        latest_weeks_df = counts_df.groupBy("site").agg(
            F.max("snapshot_week").alias("snapshot_week")
        )
        current_df = lookup_join(
            counts_df, latest_weeks_df, ["site", "snapshot_week"], "semi"
        )
        table.add(catalog.label(current_df, "unit_type", canonical=False), batch_id)

    units_df = radio_hw_df.filter(col("region_code") == region).select(grain).dropna()
    return StreamJob(
        units_df, output, write_batch, lambda: table.read().drop("batch_id")
    )


def _add_previous_totals(
    table: LayeredTable, increments_df: DataFrame, grain: list[str], batch_id: int
) -> DataFrame:
    """Add the increments to their sites' totals from before this micro-batch, so a replay does not double count."""
    increments_df = materialize(increments_df)
    if batch_id == 0:
        return increments_df
    sum_exprs = [
        F.sum(name).alias(name) for name in increments_df.columns if name not in grain
    ]
    return (
        union_by_name(table.read(batch_id, among=increments_df), increments_df)
        .groupBy(grain)
        .agg(*sum_exprs)
    )
