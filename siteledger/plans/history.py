"""Change detection and history tracking across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from siteledger.functions.aggregates import total
from siteledger.functions.quantities import AMOUNT_TYPE, parse_amount
from siteledger.functions.records import is_main_record
from siteledger.operators.labelling import Catalog
from siteledger.operators.rows import union_by_name
from siteledger.operators.snapshots import build_snapshot_calendar, dates, with_run_ids

REGISTER_COLUMNS = ["asset_id", "sub_no", "asset_name", "batch", "site"]
RECORD_KEY = ["asset_id", "sub_no"]


def register_changes(registers: DataFrame) -> DataFrame:
    """Return the register rows that were ``added``, ``removed`` or ``recounted`` between the two latest snapshots."""
    latest_dates = dates(registers, "snapshot_date")[-2:]
    is_latest = col("snapshot_date").isin(latest_dates[-1:])
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    return (
        registers.filter(col("snapshot_date").isin(latest_dates))
        .groupBy(*REGISTER_COLUMNS)
        .agg(
            count_if(~is_latest).alias("old_rows"),
            count_if(is_latest).alias("new_rows"),
        )
        .filter(old_rows != new_rows)
        .withColumn(
            "change",
            when(old_rows == 0, "added")
            .when(new_rows == 0, "removed")
            .otherwise("recounted"),
        )
    )


def build_location_history(registers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of asset locations. ``valid_to`` is the first snapshot after the period, or null.

    If a snapshot books an asset at several sites, the minimum site value is used.
    """
    bookings = registers.filter(is_main_record()).dropna(subset=["asset_id", "site"])
    asset_sites = bookings.groupBy("asset_id", "snapshot_date").agg(
        F.min("site").alias("site")
    )
    runs = with_run_ids(
        asset_sites,
        build_snapshot_calendar(registers, "snapshot_date"),
        "snapshot_date",
        ["asset_id"],
        "site",
    )
    return (
        runs.groupBy("asset_id", "site", "run")
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            max_by("next", "position").alias("valid_to"),
            count("*").alias("snapshots"),
        )
        .drop("run")
    )


def build_master_records(snapshots: DataFrame) -> DataFrame:
    """Return one row per record key, with its latest values and the dates it was first and last seen.

    Rows with a null in any key column are dropped.
    """
    snapshot_date = col("snapshot_date")
    valid_rows = snapshots.dropna(subset=RECORD_KEY)
    return merge_master_rows(
        valid_rows.select(
            *REGISTER_COLUMNS,
            snapshot_date.alias("first_seen"),
            snapshot_date.alias("last_seen"),
        )
    )


def merge_master_rows(*masters: DataFrame) -> DataFrame:
    """Merge master tables, keeping the latest values per key. The merge is order-independent and idempotent.

    Ties on ``last_seen`` are broken by the greatest site, then name, then batch.
    """
    latest_values = F.max(struct("last_seen", "site", "asset_name", "batch")).alias(
        "newest"
    )
    return (
        union_by_name(*masters)
        .groupBy(*RECORD_KEY)
        .agg(latest_values, F.min("first_seen").alias("first_seen"))
        .select(
            *RECORD_KEY,
            "newest.asset_name",
            "newest.batch",
            "newest.site",
            "first_seen",
            "newest.last_seen",
        )
    )


def compute_radio_weekly_changes(radio_hw: DataFrame, catalog: Catalog) -> DataFrame:
    """Return per-site model counts that differ from the previous export, ignoring sites missing from either export."""
    units = catalog.label(radio_hw.dropna(subset="site"), "unit_type")
    # After aggregation a site has at most one row per week and model, and all later steps reuse the partitioning by site.
    counts = (
        units.groupBy("snapshot_week", "site", "equipment").count().repartition("site")
    )
    week, qty = col("snapshot_week"), col("count")
    # Emit each count twice: as new_qty for its own week and as old_qty for the next.
    zero = lit(0).cast("bigint")
    stacked_counts = stack(
        lit(2), week, col("previous"), zero, qty, col("next"), week, qty, zero
    )
    comparison = (
        counts.join(
            broadcast(build_snapshot_calendar(radio_hw, "snapshot_week")),
            "snapshot_week",
        )
        .select(
            "site",
            "equipment",
            stacked_counts.alias(
                "snapshot_week", "previous_week", "old_qty", "new_qty"
            ),
        )
        .dropna(subset=["snapshot_week", "previous_week"])
        .groupBy("snapshot_week", "previous_week", "site", "equipment")
        .agg(total("old_qty").alias("old_qty"), total("new_qty").alias("new_qty"))
    )
    # Unlabelled units still show that a site was exported. Each window partition has one row per model plus one for them.
    site_week_window = Window.partitionBy("snapshot_week", "site")
    in_both_exports = (
        least(
            F.max("old_qty").over(site_week_window),
            F.max("new_qty").over(site_week_window),
        )
        > 0
    )
    has_changed = (
        col("in_both")
        & col("equipment").isNotNull()
        & (col("old_qty") != col("new_qty"))
    )
    return (
        comparison.withColumn("in_both", in_both_exports)
        .filter(has_changed)
        .drop("in_both")
    )


def idle_stock(stock: DataFrame, min_days: int = 30) -> DataFrame:
    """Return the batches on hand whose total quantity has been unchanged in every snapshot for at least ``min_days``."""
    keys = ["warehouse", "batch"]
    totals = (
        stock.dropna(subset=keys)
        .groupBy(*keys, "snapshot_date")
        .agg(total(parse_amount("qty"), AMOUNT_TYPE).alias("on_hand"))
    )
    in_stock = totals.filter(col("on_hand") > 0)
    runs = with_run_ids(
        in_stock,
        build_snapshot_calendar(stock, "snapshot_date"),
        "snapshot_date",
        keys,
        "on_hand",
    )
    current_run_end = F.max(when(col("next").isNull(), col("snapshot_date")))
    run_start = F.min("snapshot_date")
    return (
        runs.groupBy(*keys, "on_hand", "run")
        .agg(
            run_start.alias("unchanged_since"),
            datediff(current_run_end, run_start).alias("idle_days"),
        )
        .filter(col("idle_days") >= min_days)
        .drop("run")
    )
