"""Report lines and running aggregates computed from the movement request stream.

Aggregates are maintained in Spark's state store. Each micro-batch emits new totals for the keys it changed,
and only those are upserted. Writing totals rather than increments keeps the writes idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from siteledger.functions.aggregates import total
from siteledger.functions.quantities import AMOUNT_TYPE, parse_amount
from siteledger.functions.records import has_asset_number
from siteledger.functions.times import utc_date
from siteledger.jobs.movements import CELL_SCHEMA, REJECTED_SCHEMA, SHEET_TABLES
from siteledger.operators.joins import semi_join
from siteledger.operators.rows import union_by_name
from siteledger.operators.snapshots import dates
from siteledger.plans.movements import (
    ITEM_KEY,
    build_install_entries,
    is_install,
    is_removal,
    build_removal_entries,
    work_site,
)
from siteledger.plans.reports import union_sheet_cells
from siteledger.session import materialize, run_concurrently
from siteledger.sinks.layers import LayeredTable
from siteledger.sources.requests import check_requests, explode_items, rejected_requests
from siteledger.streaming.runner import BatchLog, StreamJob
from siteledger.vocabulary import NO_ASSET_PLACEHOLDER

_LINE_SCHEMA = f"request_id bigint, sheet string, item_no int, {CELL_SCHEMA}"
_LOCATION_SCHEMA = "asset_id string, location string, moved_at timestamp, request_id bigint, moves bigint"
_ACTIVITY_SCHEMA = (
    "work_day date, site string, installs bigint, new_installs bigint, removals bigint"
)
_BALANCE_SCHEMA = f"warehouse string, batch string, opening {AMOUNT_TYPE}, drawn {AMOUNT_TYPE}, remaining {AMOUNT_TYPE}"


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, keeping the first delivery, and validate them."""
    return check_requests(requests_df.dropDuplicates(["request_id"]))


def build_report_lines_job(requests_df: DataFrame, output: str) -> StreamJob:
    """Append lines from valid requests to ``install_lines`` and ``removal_lines``, and quarantine invalid requests."""
    spark = requests_df.sparkSession
    quarantine = BatchLog(spark, f"{output}/rejected_requests", REJECTED_SCHEMA)
    sheet_logs = {
        sheet: BatchLog(spark, f"{output}/{name}", _LINE_SCHEMA)
        for sheet, name in SHEET_TABLES.items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        items_df = explode_items(batch_df)
        lines_df = union_sheet_cells(
            build_install_entries(items_df), build_removal_entries(items_df), ITEM_KEY
        )
        write_tasks = [
            partial(log.add, lines_df.filter(col("sheet") == sheet), batch_id)
            for sheet, log in sheet_logs.items()
        ]
        run_concurrently(
            spark,
            partial(quarantine.add, rejected_requests(batch_df), batch_id),
            *write_tasks,
        )

    def read_output() -> DataFrame:
        return union_by_name(*[log.read() for log in sheet_logs.values()]).drop(
            "batch_id"
        )

    return StreamJob(
        deduplicate_requests(requests_df), output, write_batch, read_output
    )


def build_asset_locations_job(requests_df: DataFrame, output: str) -> StreamJob:
    """Maintain each asset's latest ``location`` and ``moves`` count. An out-of-order move only increments the count."""
    move = struct(
        col("posted_at").alias("moved_at"),
        *ITEM_KEY,
        col("destination").alias("location"),
    )
    locations_df = (
        explode_items(deduplicate_requests(requests_df))
        .filter(has_asset_number() & col("destination").isNotNull())
        .groupBy("asset_id")
        .agg(F.max(move).alias("last"), count("*").alias("moves"))
        .select("asset_id", "last.*", "moves")
    )
    table = LayeredTable(
        requests_df.sparkSession,
        f"{output}/asset_location",
        _LOCATION_SCHEMA,
        ["asset_id"],
    )
    return _build_upsert_job(locations_df, table, output)


def daily_activity(requests_df: DataFrame, output: str) -> StreamJob:
    """Count installs, new installs and removals per site and day. Late requests update the day they were posted."""
    activity_df = (
        explode_items(deduplicate_requests(requests_df))
        .filter(work_site().isNotNull())
        .groupBy(utc_date("posted_at").alias("work_day"), work_site().alias("site"))
        .agg(
            count_if(is_install()).alias("installs"),
            count_if(is_install() & (col("asset_id") == NO_ASSET_PLACEHOLDER)).alias(
                "new_installs"
            ),
            count_if(is_removal()).alias("removals"),
        )
    )
    table = LayeredTable(
        requests_df.sparkSession,
        f"{output}/daily_activity",
        _ACTIVITY_SCHEMA,
        ["work_day", "site"],
    )
    return _build_upsert_job(activity_df, table, output)


def stock_drawdown(
    requests_df: DataFrame, stock_df: DataFrame, output: str
) -> StreamJob:
    """Maintain the ``remaining`` balance of each stock batch used by installs since the latest stock snapshot.

    Balances and the checkpoint are stored in a directory named after the snapshot date, so a job started
    after a newer snapshot arrives recomputes balances from that snapshot.
    """
    spark = requests_df.sparkSession
    key_columns = ["warehouse", "batch"]
    snapshot_date = max(dates(stock_df, "snapshot_date"), default=None)
    output = f"{output}/since_{snapshot_date or 'never'}"
    table = LayeredTable(spark, f"{output}/stock_balance", _BALANCE_SCHEMA, key_columns)
    total_qty = total(parse_amount("qty"), AMOUNT_TYPE)
    snapshot_df = stock_df.filter(col("snapshot_date") == lit(snapshot_date))
    drawdown_df = (
        explode_items(
            deduplicate_requests(
                requests_df.filter(utc_date("posted_at") >= lit(snapshot_date))
            )
        )
        .filter(is_install())
        .dropna(subset=key_columns)
        .groupBy(key_columns)
        .agg(total_qty.alias("drawn"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        opening_df = (
            semi_join(snapshot_df, batch_df, "batch")
            .groupBy(key_columns)
            .agg(total_qty.alias("opening"))
        )
        balances_df = opening_df.join(batch_df, key_columns, "right").fillna(
            0, "opening"
        )
        remaining = (col("opening") - col("drawn")).cast(AMOUNT_TYPE)
        table.add(balances_df.withColumn("remaining", remaining), batch_id)

    return StreamJob(
        drawdown_df,
        output,
        write_batch,
        lambda: table.read().drop("batch_id"),
        "update",
    )


def _build_upsert_job(
    totals_df: DataFrame, table: LayeredTable, output: str
) -> StreamJob:
    return StreamJob(
        totals_df, output, table.add, lambda: table.read().drop("batch_id"), "update"
    )
