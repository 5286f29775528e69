"""Data quality profiles of the inputs, to review before relying on reconciliation results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from siteledger.functions.aggregates import total
from siteledger.functions.records import is_main_record, normalize_place_or_null
from siteledger.operators.rows import union_by_name

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A space and a no-break space.
_PADDING_CHARS = " \u00a0"


def profile_columns(snapshots: DataFrame, date_column: str) -> DataFrame:
    """Profile each string column per ``snapshot``: null, empty and padded row counts, distinct count and max length."""
    string_columns = [
        name for name, data_type in snapshots.dtypes if data_type == "string"
    ]
    unpivoted = snapshots.unpivot(
        col(date_column).alias("snapshot"), string_columns, "column_name", "value"
    )
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    return (
        unpivoted.groupBy("snapshot", "column_name", "value")
        .count()
        .groupBy("snapshot", "column_name")
        .agg(
            total("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            count_rows_where(btrim(value, lit(_PADDING_CHARS)) != value).alias(
                "padded_rows"
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def find_key_violations(register: DataFrame) -> DataFrame:
    """Return asset numbers with a key violation: ``no_main``, ``several_sites``, ``repeated_main`` or ``no_site``."""
    counts = (
        register.dropna(subset="asset_id")
        .groupBy("asset_id")
        .agg(
            count_if(is_main_record()).alias("main_rows"),
            (count("*") - count_if(is_main_record())).alias("other_rows"),
            count_distinct(when(is_main_record(), col("site"))).alias("main_sites"),
        )
    )
    main_rows = col("main_rows")
    main_sites = col("main_sites")
    violation_type = (
        when(main_rows == 0, "no_main")
        .when(main_sites > 1, "several_sites")
        .when(main_rows > 1, "repeated_main")
        .when(main_sites == 0, "no_site")
    )
    violations = counts.withColumn("fault", violation_type).dropna(subset="fault")
    return violations.select(
        "asset_id", "fault", "main_rows", "other_rows", "main_sites"
    )


def site_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return, per normalized site, a row count column for each source and the number of distinct ``spellings``."""
    combined = union_by_name(
        *[df.select("site", lit(1).alias(name)) for name, df in sources.items()]
    )
    sum_exprs = [total(name).alias(name) for name in sources]
    raw_site_counts = combined.groupBy("site").agg(*sum_exprs)
    site_counts = raw_site_counts.groupBy(
        normalize_place_or_null("site").alias("place")
    ).agg(*sum_exprs, count("*").alias("spellings"))
    return site_counts.dropna(subset="place")


def approx_register_counts(registers: DataFrame) -> DataFrame:
    """Estimate distinct asset, batch and name counts per site, plus a grand total row with a null site."""
    metric_columns = {"assets": "asset_id", "batches": "batch", "names": "asset_name"}

    def build_sketch(column: str) -> Column:
        # Hash the values first, because HLL sketches ignore empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), _SKETCH_BITS
        )

    sketch_exprs = [
        build_sketch(column).alias(name) for name, column in metric_columns.items()
    ]
    site_sketches = (
        registers.dropna(subset="site")
        .groupBy("site")
        .agg(count("*").alias("row_count"), *sketch_exprs)
    )
    union_exprs = [
        hll_union_agg(name, allowDifferentLgConfigK=True).alias(name)
        for name in metric_columns
    ]
    grand_total = site_sketches.agg(total("row_count").alias("row_count"), *union_exprs)
    return union_by_name(site_sketches, grand_total).withColumns(
        {name: hll_sketch_estimate(name) for name in metric_columns}
    )


def approx_site_quantiles(radio_hw: DataFrame) -> DataFrame:
    """Return the site count and the maximum and approximate quantiles of units per site, by export and region."""
    group_keys = ["snapshot_week", "region_code"]
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "count", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        radio_hw.dropna(subset="site")
        .groupBy(*group_keys, "site")
        .count()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("sites"),
            F.max("count").alias("largest"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )
