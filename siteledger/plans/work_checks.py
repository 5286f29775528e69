"""Validate crew-reported work against hardware exports and stock snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    create_map,
    explode,
    lit,
    map_from_entries,
    struct,
    when,
)

from siteledger.functions.aggregates import total
from siteledger.functions.quantities import AMOUNT_TYPE, parse_amount
from siteledger.functions.times import utc_date
from siteledger.operators.joins import semi_join, lookup_join
from siteledger.operators.labelling import Catalog
from siteledger.operators.rows import union_by_name
from siteledger.operators.snapshots import build_snapshot_calendar, resolve_as_of_dates
from siteledger.plans.movements import is_install, is_removal, work_site
from siteledger.plans.warehouse import BATCH_KEY
from siteledger.session import materialize
from siteledger.sources.requests import get_request_items


def check_reported_work(
    requests: DataFrame, radio_hw: DataFrame, catalog: Catalog
) -> DataFrame:
    """Compare reported work with the change in installed units between consecutive exports, per site and model.

    The work is ``confirmed`` if the change equals installs minus removals. Work before a site's first export or
    since its last cannot be checked and is excluded. Both sides are aggregated before the join.
    """
    items = get_request_items(
        requests, "posted_at", "item_type", "name", "base_station", "destination"
    )
    items = catalog.candidates(items, "name")
    daily_work = (
        catalog.labelled(
            items.withColumn("site", work_site()).dropna(subset="site"), "name"
        )
        .groupBy("site", "equipment", utc_date("posted_at").alias("day"))
        .agg(
            count_if(is_install()).alias("installs"),
            count_if(is_removal()).alias("removals"),
        )
    )
    site_hw = radio_hw.dropna(subset="site")
    # ``weeks`` and ``by_week`` stay small: each has at most one entry per calendar week.
    export_weeks = site_hw.groupBy("site").agg(
        collect_set("snapshot_week").alias("weeks")
    )

    week_before = array_max(F.filter("weeks", lambda week: week <= col("day"))).alias(
        "week_before"
    )
    week_after = array_min(F.filter("weeks", lambda week: week > col("day"))).alias(
        "week_after"
    )
    period_work = materialize(
        lookup_join(daily_work, export_weeks, ["site"], "inner")
        .groupBy("site", week_before, week_after, "equipment")
        .agg(F.sum("installs").alias("installs"), F.sum("removals").alias("removals"))
        .dropna()
    )
    period_bounds = period_work.select(
        "site",
        "equipment",
        explode(array("week_before", "week_after")).alias("snapshot_week"),
    )
    by_week = map_from_entries(collect_list(struct("snapshot_week", "count"))).alias(
        "by_week"
    )
    installed = (
        _count_installed_units(site_hw, catalog, period_bounds)
        .groupBy("site", "equipment")
        .agg(by_week)
    )

    change = _unit_count_for_week("week_after") - _unit_count_for_week("week_before")
    is_confirmed = change == col("installs") - col("removals")
    joined = lookup_join(period_work, installed, ["site", "equipment"])
    return joined.select(
        *period_work.columns,
        change.alias("field_change"),
        is_confirmed.alias("confirmed"),
    )


def stock_roll_forward(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Compute ``closing`` - ``opening`` + ``drawn`` (used by installs) per batch and period between stock snapshots."""
    calendar = broadcast(materialize(build_snapshot_calendar(stock, "snapshot_date")))
    snapshots = stock.dropna(subset=BATCH_KEY).join(calendar, "snapshot_date")
    # Each snapshot is the opening balance of one period and the closing balance of the previous one.
    period_start_by_role = create_map(
        lit("opening"), "snapshot_date", lit("closing"), "previous"
    )
    balances = snapshots.select(
        *BATCH_KEY, "qty", explode(period_start_by_role).alias("role", "snapshot_date")
    )

    day = utc_date("posted_at").alias("day")
    installs = (
        get_request_items(requests, "posted_at", "item_type", *BATCH_KEY, "qty")
        .filter(is_install())
        .dropna(subset=BATCH_KEY)
    )
    # One row per day, so this is small enough to broadcast.
    as_of_dates = broadcast(
        resolve_as_of_dates(requests.select(day), calendar, "snapshot_date")
    )
    withdrawals = installs.select(
        *BATCH_KEY, "qty", lit("drawn").alias("role"), day
    ).join(as_of_dates, "day")

    roles = ["opening", "drawn", "closing"]
    sums = [
        total(when(col("role") == role, parse_amount("qty")), AMOUNT_TYPE).alias(role)
        for role in roles
    ]
    periods = (
        union_by_name(balances, withdrawals)
        .join(calendar, "snapshot_date")
        .dropna(subset="next")
    )
    grouped = periods.groupBy(
        col("snapshot_date").alias("period_start"),
        col("next").alias("period_end"),
        *BATCH_KEY,
    )
    unexplained = col("closing") - col("opening") + col("drawn")
    return grouped.agg(*sums).withColumn("unexplained", unexplained.cast(AMOUNT_TYPE))


def _count_installed_units(
    radio_hw: DataFrame, catalog: Catalog, target_keys: DataFrame
) -> DataFrame:
    """Count installed units for each ``site``, ``equipment`` and ``snapshot_week`` in ``target_keys``.

    The same aggregation counts the units and flags the target keys, so other groups are never sorted or shuffled again.
    """
    exports = semi_join(
        radio_hw, target_keys.select("snapshot_week").distinct(), "snapshot_week"
    )
    units = catalog.labelled(exports, "unit_type").withColumn("wanted", lit(False))
    return (
        union_by_name(units, target_keys.withColumn("wanted", lit(True)))
        .groupBy(target_keys.columns)
        .agg(count_if(~col("wanted")).alias("count"), bool_or("wanted").alias("wanted"))
        .filter("wanted")
        .drop("wanted")
    )


def _unit_count_for_week(week: str) -> Column:
    return coalesce(col("by_week")[col(week)], lit(0))
