"""Running totals, row numbers and rank-based pairing within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from siteledger.functions.quantities import floor_div
from siteledger.session import materialize, get_rows_per_task, get_task_count

# Units per block in the range join that pairs them. A row is compared with at most this many others per block.
_BLOCK_SIZE = 128


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    A single window is used when every group fits in one task. Otherwise the rows are range-partitioned, each
    partition is summed separately, and a group that spans partitions is offset by its total in the earlier ones.
    """

    def cumulative_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return F.sum(weight).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    spark = df.sparkSession
    if (
        df.groupBy(*keys)
        .count()
        .filter(col("count") > get_rows_per_task(spark))
        .isEmpty()
    ):
        return df.withColumn(output_col, cumulative_sum(*keys))

    # Range boundaries are sampled, so materialize the partitioning before anything depends on it.
    partitioned_df = df.repartitionByRange(get_task_count(spark), *keys, *order_by)
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Safe to broadcast: at most one group crosses each boundary, so this has fewer rows than there are partitions.
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            struct(*keys, "_range").alias("_part"),
            F.sum("_weight").over(preceding_window).alias("_carried"),
        )
        .dropna(subset="_carried")
    )
    return (
        partitioned_df.join(
            broadcast(offsets_df), struct(*keys, "_range") == col("_part"), "left"
        )
        .withColumn(
            output_col, cumulative_sum(*keys, "_range") + coalesce("_carried", lit(0))
        )
        .drop("_range", "_part", "_carried")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_total(df, keys, order_by, lit(1), output_col)


def pair_units_by_rank(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair the k-th unit on the left with the k-th unit on the right, within each key.

    Each row represents ``units`` units, at least one. Each side is ordered by its remaining columns, whose
    names must differ from the other side's. The result has both sides' columns and the number of ``units``
    paired between the two rows, so it has fewer rows than both inputs combined. Unpaired units are dropped.
    """

    def to_intervals(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        order_by = [column for column in df.columns if column not in (*keys, "units")]
        blocks = sequence(
            floor_div(col(start_col), _BLOCK_SIZE),
            floor_div(col(end_col) - 1, _BLOCK_SIZE),
        )
        return (
            with_running_total(df, keys, order_by, col("units"), end_col)
            .withColumn(start_col, col(end_col) - col("units"))
            .withColumn("_block", explode(blocks))
            .drop("units")
        )

    joined_df = to_intervals(left, "_left_start", "_left_end").join(
        to_intervals(right, "_right_start", "_right_end"), [*keys, "_block"]
    )
    overlap_start = greatest("_left_start", "_right_start")
    overlap_end = least("_left_end", "_right_end")
    return (
        joined_df.filter(
            (overlap_start < overlap_end)
            & (floor_div(overlap_start, _BLOCK_SIZE) == col("_block"))
        )
        .withColumn("units", overlap_end - overlap_start)
        .drop("_block", "_left_start", "_left_end", "_right_start", "_right_end")
    )
