"""Unit-level warehouse stock, joined to asset numbers and crew-reported moves.

Identical units stay aggregated as one row with a ``units`` count through every join and are exploded last,
so shuffle size scales with the number of stock lines rather than their quantities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from siteledger.functions.aggregates import total
from siteledger.functions.patterns import matches, require_valid_pattern
from siteledger.functions.quantities import (
    is_unit_count,
    parse_unit_count,
    unit_count_error,
)
from siteledger.functions.records import has_asset_number, matches_place_filter
from siteledger.operators.joins import fan_out_join, join_and_expand_units, semi_join
from siteledger.operators.ordering import pair_units_by_rank
from siteledger.operators.rows import replicate_rows, union_by_name
from siteledger.plans.sites import site_assets
from siteledger.session import materialize
from siteledger.vocabulary import NO_ASSET_PLACEHOLDER

BATCH_KEY = ["warehouse", "batch"]
UNIT_COLUMNS = [
    "warehouse",
    "material_name",
    "batch",
    "qty",
    "wbs",
    "asset_id",
    "asset_name",
    "site",
]
MOVE_COLUMNS = ["source_file", "row_no", "removal_name", "origin", "destination"]


def find_quantity_rejects(
    stock: DataFrame, warehouse: str | None = None, pattern: str = ""
) -> DataFrame:
    """Return stock lines that cannot be exploded into units, with the ``reason``, optionally for one warehouse."""
    lines = stock if warehouse is None else stock.filter(col("warehouse") == warehouse)
    lines = lines.filter(matches("material_name", pattern)) if pattern else lines
    return lines.withColumn("reason", unit_count_error("qty")).dropna(subset="reason")


def explode_warehouse_units(
    stock: DataFrame,
    register: DataFrame,
    warehouse: str | None = None,
    pattern: str = "",
) -> DataFrame:
    """Explode stock into one row per unit, left-joined to the assets booked on the same warehouse and batch.

    A batch of q units and m assets yields q * m rows, or q if it has no assets. ``pattern`` filters the
    materials, not the assets. Null strings are filled with the "no asset number" placeholder.
    """
    lines = _aggregate_stock_lines(stock, warehouse, pattern)
    return _to_unit_rows(
        join_and_expand_units(
            lines, _aggregate_batch_assets(register, lines), BATCH_KEY, "left"
        )
    ).select(UNIT_COLUMNS)


def stock_movements(
    stock: DataFrame,
    register: DataFrame,
    removals: DataFrame,
    warehouse: str | None = None,
    *,
    match_materials: bool = False,
) -> DataFrame:
    """Left-join the rows of ``explode_warehouse_units`` to the removals of their asset.

    With ``match_materials``, the "no asset number" placeholder is treated as a regular join key, which
    cross-joins all such units with all such removals.
    """
    moves = removals.withColumnRenamed("asset_name", "removal_name").select(
        "asset_id", *MOVE_COLUMNS
    )
    moves = moves.filter(
        col("asset_id").isNotNull() if match_materials else has_asset_number()
    )
    lines = _aggregate_stock_lines(stock, warehouse)
    groups = fan_out_join(
        lines,
        _aggregate_batch_assets(register, lines).withColumnRenamed("units", "copies"),
        BATCH_KEY,
        "left",
    )
    units = (col("units") * coalesce("copies", lit(1))).alias("units")
    groups = materialize(_to_unit_rows(groups).select(*UNIT_COLUMNS, units))
    joined = join_and_expand_units(
        groups, moves.withColumn("units", lit(1)), ["asset_id"], "left"
    )
    return joined.select(*UNIT_COLUMNS, *MOVE_COLUMNS)


def pair_units_with_assets(
    stock: DataFrame, register: DataFrame, warehouse: str | None = None
) -> DataFrame:
    """Return one row per stock unit, ``paired`` one-to-one with its batch's assets. Surplus assets are dropped."""
    lines = _aggregate_stock_lines(stock, warehouse)
    # Pad each batch with one blank per unit so that every unit has a match. Blanks sort after the real assets.
    padding = (
        lines.groupBy(*BATCH_KEY)
        .agg(F.sum("units").alias("units"))
        .withColumn("is_blank", lit(True))
    )
    padded_assets = union_by_name(
        _aggregate_batch_assets(register, lines).withColumn("is_blank", lit(False)),
        padding,
    )
    # A struct makes the join key null-safe, so a null batch still matches its padding rows.
    join_key = struct(*BATCH_KEY).alias("lot")
    pairs = pair_units_by_rank(
        lines.select(join_key, "material_name", "wbs", "units"),
        padded_assets.select(join_key, "is_blank", "asset_id", "asset_name", "units"),
        ["lot"],
    )
    is_paired = (~col("is_blank")).alias("paired")
    columns = [
        "lot.warehouse",
        "material_name",
        "lot.batch",
        "wbs",
        is_paired,
        "asset_id",
        "asset_name",
        "units",
    ]
    return replicate_rows(pairs.select(columns), "units")


def batch_balance(stock: DataFrame, register: DataFrame) -> DataFrame:
    """Compare stock units with booked assets for each batch, in warehouses that have stock."""
    lines = _aggregate_stock_lines(stock)
    batch_counts = (
        union_by_name(lines, _get_batch_assets(register, lines))
        .dropna(subset="batch")
        .groupBy(*BATCH_KEY)
        .agg(
            total("units").alias("stock_units"), count("asset_name").alias("asset_rows")
        )
    )
    unit_count = col("stock_units")
    asset_count = col("asset_rows")
    status = (
        when(asset_count == 0, "material")
        .when(unit_count == 0, "not_in_stock")
        .when(unit_count == asset_count, "balanced")
        .when(unit_count > asset_count, "more_stock")
        .otherwise("more_assets")
    )
    return batch_counts.withColumn("status", status)


def _aggregate_stock_lines(
    stock: DataFrame, warehouse: str | None = None, pattern: str = ""
) -> DataFrame:
    """Filter to stock lines with a valid unit count and sum ``units`` by warehouse, batch, material and WBS."""
    require_valid_pattern(stock.sparkSession, pattern)
    name_filter = (
        matches("material_name", pattern)
        if pattern
        else col("material_name").isNotNull()
    )
    lines = stock.filter(
        matches_place_filter("warehouse", warehouse)
        & name_filter
        & is_unit_count("qty")
    )
    units = F.sum(parse_unit_count("qty", line=BATCH_KEY)).alias("units")
    return materialize(lines.groupBy(*BATCH_KEY, "material_name", "wbs").agg(units))


def _get_batch_assets(register: DataFrame, lines: DataFrame) -> DataFrame:
    """Return assets booked on a batch in the lines' warehouses. Assets at sites, the majority, are never shuffled."""
    assets = (
        site_assets(register)
        .dropna(subset="batch")
        .withColumnRenamed("site", "warehouse")
    )
    return semi_join(assets, lines.select("warehouse").distinct(), "warehouse")


def _aggregate_batch_assets(register: DataFrame, lines: DataFrame) -> DataFrame:
    """Group identical rows of ``_get_batch_assets`` and count them as ``units``."""
    assets = _get_batch_assets(register, lines)
    groups = materialize(assets.groupBy(*assets.columns).agg(count("*").alias("units")))
    return groups.withColumn("site", col("warehouse"))


def _to_unit_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("qty", lit(1).cast("bigint")).fillna(NO_ASSET_PLACEHOLDER)
