"""Discrepancies between field and book counts per site and catalog model, and ways to resolve them.

A discrepancy is installed units minus booked units: a *surplus* if positive, a *shortage* if negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    grouping,
    inline,
    lit,
    posexplode,
    struct,
    upper,
    when,
)

from siteledger.functions.aggregates import collect_in_order, total
from siteledger.functions.quantities import (
    is_unit_count,
    shortage,
    surplus,
    parse_unit_count,
)
from siteledger.functions.records import in_region, is_populated, is_main_record
from siteledger.operators.joins import lookup_join
from siteledger.operators.labelling import Catalog
from siteledger.operators.ordering import pair_units_by_rank
from siteledger.operators.rows import union_by_name
from siteledger.operators.snapshots import (
    build_snapshot_calendar,
    with_run_ids,
    resolve_as_of_dates,
)
from siteledger.plans.census import filter_regional_register
from siteledger.session import materialize
from siteledger.vocabulary import DEFAULT_REGION


def compute_census_discrepancies(
    register: DataFrame,
    radio_hw: DataFrame,
    catalog: Catalog,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Return field and book counts, ``discrepancy`` and ``status`` per site and model, given one snapshot of each."""
    counts = _count_field_and_book(
        _filter_regional_field(radio_hw, region),
        filter_regional_register(register, region),
        catalog,
    )
    discrepancy = col("discrepancy")
    status = (
        when(discrepancy > 0, "surplus")
        .when(discrepancy < 0, "shortage")
        .otherwise("match")
    )
    return counts.withColumn("status", status)


def discrepancy_rollup(
    register: DataFrame, radio_hw: DataFrame, catalog: Catalog
) -> DataFrame:
    """Roll up surplus and shortage for all exported sites by region and model, by region, by model, and overall."""
    field = radio_hw.dropna(subset="site")
    region_codes = field.select("site", "region_code").distinct()
    site_regions = region_codes.groupBy("site").agg(
        F.min(upper("region_code")).alias("region_code")
    )
    counts = lookup_join(
        _count_field_and_book(field, register.filter(is_main_record()), catalog),
        site_regions,
        ["site"],
        "inner",
    )
    base_totals = materialize(
        counts.groupBy("region_code", "equipment").agg(*_discrepancy_aggregates())
    )

    sum_exprs = [
        total(name).alias(name)
        for name in ("field_qty", "book_qty", "surplus", "shortage")
    ]
    level = (
        when(grouping("equipment") == 1, "region")
        .when(grouping("region_code") == 1, "equipment")
        .otherwise("region_equipment")
    )
    grouping_sets = [["region_code", "equipment"], ["region_code"], ["equipment"]]
    subtotals = base_totals.groupingSets(grouping_sets, "region_code", "equipment").agg(
        level.alias("level"), *sum_exprs
    )
    # Aggregate the grand total separately, because grouping sets return no rows for empty input.
    return union_by_name(
        subtotals, base_totals.agg(lit("total").alias("level"), *sum_exprs)
    ).select("level", *base_totals.columns)


def worst_sites(discrepancies: DataFrame, count: int = 50) -> DataFrame:
    """Return the top ``count`` sites by total absolute discrepancy, each with the model that contributes most."""
    abs_discrepancy = F.abs("discrepancy")
    worst_model = F.min(struct(-abs_discrepancy, "equipment", "discrepancy")).alias(
        "worst"
    )
    site_totals = (
        discrepancies.filter(abs_discrepancy > 0)
        .groupBy("site")
        .agg(F.sum(abs_discrepancy).alias("mismatch"), worst_model)
    )
    top_sites = site_totals.orderBy(desc("mismatch"), "site").limit(count)
    ranking = top_sites.withColumn("ranked", struct("*")).agg(
        collect_in_order("ranked", -col("mismatch"))
    )
    return ranking.select(posexplode("ranked").alias("position", "ranked")).select(
        (col("position") + 1).alias("place"),
        "ranked.site",
        "ranked.mismatch",
        col("ranked.worst.equipment").alias("worst_equipment"),
        col("ranked.worst.discrepancy").alias("worst_discrepancy"),
    )


def explained_discrepancy(
    register: DataFrame,
    radio_hw: DataFrame,
    removal_rows: DataFrame,
    catalog: Catalog,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Return each discrepancy and its ``residual`` after applying reported but unposted moves to the book.

    An asset is rebooked if it is still booked at the origin of its latest reported move.
    """
    latest_moves = (
        removal_rows.filter(is_populated("destination"))
        .groupBy("asset_id")
        .agg(
            F.max(struct("source_file", "row_no", "origin", "destination")).alias(
                "move"
            )
        )
        .select("asset_id", col("move.origin").alias("site"), "move.destination")
    )
    book = catalog.labelled(register.filter(is_main_record()), "asset_name").select(
        "asset_id", "site", "equipment"
    )

    def build_site_delta(site: Column, before: int, after: int) -> Column:
        return struct(
            site.alias("site"), lit(before).alias("before"), lit(after).alias("after")
        )

    site_deltas = array(
        build_site_delta(col("site"), -1, 0),
        build_site_delta(coalesce("destination", "site"), 0, -1),
    )
    booked = lookup_join(book, latest_moves, ["asset_id", "site"]).select(
        "equipment", inline(site_deltas)
    )
    installed = catalog.labelled(_filter_regional_field(radio_hw, region), "unit_type")
    return (
        union_by_name(
            booked.filter(in_region("site", region, ignore_case=False)),
            installed.select(
                "equipment", "site", lit(1).alias("before"), lit(1).alias("after")
            ),
        )
        .groupBy("site", "equipment")
        .agg(F.sum("before").alias("discrepancy"), F.sum("after").alias("residual"))
        .filter((col("discrepancy") != 0) | (col("residual") != 0))
    )


def propose_transfers(discrepancies: DataFrame) -> DataFrame:
    """Propose book transfers by pairing each model's shortage units with its surplus units, both ordered by site."""
    mismatches = materialize(
        discrepancies.filter(col("discrepancy") != 0).select(
            "equipment", "site", "discrepancy"
        )
    )

    def select_site_units(site_alias: str, units: Column) -> DataFrame:
        return mismatches.select(
            "equipment", col("site").alias(site_alias), units.alias("units")
        ).filter(col("units") > 0)

    transfers = pair_units_by_rank(
        select_site_units("from_site", shortage()),
        select_site_units("to_site", surplus()),
        ["equipment"],
    )
    return transfers.withColumnRenamed("units", "qty")


def shortage_stock_cover(
    discrepancies: DataFrame, stock: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the total shortage, warehouse stock and ``uncovered`` remainder for each model with a shortage."""
    shortages = (
        discrepancies.filter(col("discrepancy") < 0)
        .groupBy("equipment")
        .agg(F.sum(shortage()).alias("shortage"), F.count("*").alias("short_sites"))
    )
    stock_totals = (
        catalog.labelled(
            stock.filter(col("warehouse").isNotNull() & is_unit_count("qty")),
            "material_name",
        )
        .groupBy("equipment")
        .agg(
            F.sum(parse_unit_count("qty", line=["warehouse", "batch"])).alias(
                "stock_units"
            ),
            count_distinct("warehouse").alias("warehouses"),
        )
    )
    coverage = shortages.join(stock_totals, "equipment", "left").fillna(
        0, ["stock_units", "warehouses"]
    )
    return coverage.withColumn(
        "uncovered", greatest(col("shortage") - col("stock_units"), lit(0))
    )


def compute_weekly_discrepancies(
    registers: DataFrame,
    radio_hw: DataFrame,
    catalog: Catalog,
    region: str = DEFAULT_REGION,
) -> DataFrame:
    """Compute discrepancies between each weekly export and the register snapshot valid as of that week."""
    # One row per week, so this is small enough to broadcast.
    as_of_dates = resolve_as_of_dates(
        radio_hw.select("snapshot_week"), registers, "snapshot_date"
    ).dropna()
    as_of_dates = broadcast(materialize(as_of_dates))
    field = catalog.labelled(
        _filter_regional_field(radio_hw, region), "unit_type"
    ).join(as_of_dates, "snapshot_week")
    book = catalog.labelled(
        filter_regional_register(registers, region), "asset_name"
    ).join(as_of_dates, "snapshot_date")
    return _count_labelled(
        field, book, ["snapshot_week", "snapshot_date", "site", "equipment"]
    )


def discrepancy_trend(weekly_discrepancies: DataFrame) -> DataFrame:
    """Aggregate discrepancies per week and model, including the number of sites with a mismatch."""
    mismatched_site_count = count_if(col("discrepancy") != 0).alias("sites_off")
    return weekly_discrepancies.groupBy(
        "snapshot_week", "snapshot_date", "equipment"
    ).agg(*_discrepancy_aggregates(), mismatched_site_count)


def find_persistent_discrepancies(
    weekly_discrepancies: DataFrame, radio_hw: DataFrame, min_weeks: int = 3
) -> DataFrame:
    """Return the latest week's discrepancies that have had the same sign for at least ``min_weeks`` consecutive exports."""
    keys = ["site", "equipment"]
    mismatches = weekly_discrepancies.filter(col("discrepancy") != 0).withColumn(
        "is_surplus", col("discrepancy") > 0
    )
    runs = with_run_ids(
        mismatches,
        build_snapshot_calendar(radio_hw, "snapshot_week"),
        "snapshot_week",
        keys,
        "is_surplus",
    )
    return (
        runs.groupBy(*keys, "is_surplus", "run")
        .agg(
            F.max(when(col("next").isNull(), col("discrepancy"))).alias("discrepancy"),
            F.count("*").alias("weeks_open"),
            F.min("snapshot_week").alias("open_since"),
        )
        .filter(col("discrepancy").isNotNull() & (col("weeks_open") >= min_weeks))
        .drop("is_surplus", "run")
    )


def _filter_regional_field(radio_hw: DataFrame, region: str) -> DataFrame:
    return radio_hw.filter((col("region_code") == region) & col("site").isNotNull())


def _count_field_and_book(
    field: DataFrame, book: DataFrame, catalog: Catalog
) -> DataFrame:
    field = catalog.labelled(field, "unit_type")
    book = catalog.labelled(book, "asset_name")
    return _count_labelled(field, book, ["site", "equipment"])


def _count_labelled(
    field: DataFrame, book: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count field and book rows in one aggregation, which needs a single shuffle and no join."""
    combined = union_by_name(
        field.withColumn("installed", lit(True)),
        book.withColumn("installed", lit(False)),
    )
    return (
        combined.groupBy(*keys)
        .agg(
            count_if("installed").alias("field_qty"),
            count_if(~col("installed")).alias("book_qty"),
        )
        .withColumn("discrepancy", col("field_qty") - col("book_qty"))
    )


def _discrepancy_aggregates() -> list[Column]:
    return [
        F.sum("field_qty").alias("field_qty"),
        F.sum("book_qty").alias("book_qty"),
        F.sum(surplus()).alias("surplus"),
        F.sum(shortage()).alias("shortage"),
    ]
