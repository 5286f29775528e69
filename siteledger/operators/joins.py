"""Skew-tolerant equi-joins that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from siteledger.functions.constants import is_in
from siteledger.operators.lists import collect_if_small
from siteledger.operators.rows import (
    split_into_chunks,
    replicate_within_partition,
    union_by_name,
)
from siteledger.session import get_rows_per_task, get_task_count

# Only the heaviest keys are salted. Any key past this cap accounts for at most 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that has one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle,
    which is not true of a table that was just grouped by the join key. Joining on a struct of the keys forces
    a separate shuffle of the lookup table. Null keys never match, as in a regular join.
    """
    value_columns = [column for column in lookup_df.columns if column not in keys]
    keyed_lookup_df = lookup_df.dropna(subset=list(keys)).select(
        struct(*keys).alias("_key"), *value_columns
    )
    return df.join(keyed_lookup_df, struct(*keys) == col("_key"), how).drop("_key")


def semi_join(df: DataFrame, lookup_df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose ``column`` value occurs in ``lookup_df``. A small lookup is inlined as a scan filter."""
    values_df = lookup_df.select(column).dropna()
    collected_rows = collect_if_small(values_df)
    if collected_rows is None:
        return lookup_join(df, values_df.distinct(), [column], "semi")
    return df.filter(is_in(column, sorted({row[column] for row in collected_rows})))


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-many inner or left join, salting hot keys.

    AQE sees only the size of a join's input and never splits the right side of a left join, so the output
    size of each key is computed first. Keys that exceed the per-task row limit are salted on both sides: each
    row is hashed to one salt of its own side and replicated across all salts of the other side, so each pair
    is produced exactly once. Duplicate rows get the same salt; aggregate them into counts beforehand.
    """
    return _salted_join(left, right, list(keys), how, lit(1), lit(1))


def join_and_expand_units(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a ``fan_out_join`` on rows that each represent ``units`` duplicates, and expand the result.

    Counts are split into chunks so that any pair of chunks expands to at most the per-task row limit. Only
    the chunks are shuffled; each joined pair is expanded within its partition.
    """
    chunk_size = math.isqrt(get_rows_per_task(left.sparkSession))
    left = split_into_chunks(
        left, "units", chunk_size, "_left_offset"
    ).withColumnRenamed("units", "_left_units")
    right = split_into_chunks(
        right, "units", chunk_size, "_right_offset"
    ).withColumnRenamed("units", "_right_units")
    joined_df = _salted_join(
        left, right, list(keys), how, col("_left_units"), col("_right_units")
    )
    expanded_df = replicate_within_partition(
        joined_df, col("_left_units") * coalesce("_right_units", lit(1))
    )
    return expanded_df.drop(
        "_left_units", "_left_offset", "_right_units", "_right_offset"
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    left_weight: Column,
    right_weight: Column,
) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    right = right.dropna(subset=keys)
    join_key = struct(*keys).alias("_key")
    salt_counts_df = _plan_hot_key_salts(
        union_by_name(
            left.select(join_key, left_weight.alias("left")),
            right.select(join_key, right_weight.alias("right")),
        )
    )
    # An explicit partition count stops AQE from coalescing partitions that are small only before the join.
    num_partitions = get_task_count(left.sparkSession)
    if salt_counts_df is None:
        return left.repartition(num_partitions, *keys).join(right, keys, how)

    salted_keys = [*keys, "_left_lane", "_right_lane"]
    salted_left_df = _add_salt_columns(
        left, salt_counts_df, keys, own="left", other="right"
    ).repartition(num_partitions, *salted_keys)
    salted_right_df = (
        _add_salt_columns(right, salt_counts_df, keys, own="right", other="left")
        .select(*right.columns, "_left_lane", "_right_lane", lit(True).alias("_met"))
        .repartition(num_partitions, *salted_keys)
    )
    # A key with several right salts always has matches, so drop the unmatched rows caused by an empty salt bucket.
    joined_df = salted_left_df.join(salted_right_df, salted_keys, how).filter(
        col("_met") | (col("_right_lanes") == 1)
    )
    return joined_df.drop(
        "_left_lane", "_right_lane", "_left_lanes", "_right_lanes", "_met"
    )


def _plan_hot_key_salts(weights_df: DataFrame) -> DataFrame | None:
    """Return the salt counts for up to ``MAX_HOT_KEYS`` hot keys, or ``None`` if no key is hot."""
    spark = weights_df.sparkSession
    key_sizes_df = weights_df.groupBy("_key").agg(
        *[greatest(F.sum(side), lit(1)).alias(side) for side in ("left", "right")]
    )
    output_rows = col("left").cast("double") * col("right")
    rows_per_task = get_rows_per_task(spark)
    num_tasks = get_task_count(spark)
    hot_keys = (
        key_sizes_df.filter(output_rows > rows_per_task)
        .orderBy(output_rows.desc())
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    salt_counts = [
        (key, *_choose_salt_counts(left_rows, right_rows, rows_per_task, num_tasks))
        for key, left_rows, right_rows in hot_keys
    ]
    schema = (
        StructType([key_sizes_df.schema["_key"]])
        .add("_left_lanes", "integer")
        .add("_right_lanes", "integer")
    )
    return spark.createDataFrame(salt_counts, schema)


def _choose_salt_counts(
    left_rows: int, right_rows: int, rows_per_task: int, num_tasks: int
) -> tuple[int, int]:
    """Return the left and right salt counts that split a key into enough buckets with the least replication."""
    num_buckets = min(math.ceil(left_rows * right_rows / rows_per_task), 4 * num_tasks)
    num_left_salts = min(
        math.ceil(math.sqrt(num_buckets * left_rows / right_rows)),
        num_buckets,
        left_rows,
    )
    return num_left_salts, min(math.ceil(num_buckets / num_left_salts), right_rows)


def _add_salt_columns(
    df: DataFrame, salt_counts_df: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    joined_df = df.join(
        broadcast(salt_counts_df), struct(*keys) == col("_key"), "left"
    ).drop("_key")
    return (
        joined_df.fillna(1, ["_left_lanes", "_right_lanes"])
        .withColumn(
            f"_{own}_lane", pmod(xxhash64(*df.columns), f"_{own}_lanes").cast("int")
        )
        .withColumn(
            f"_{other}_lane", explode(sequence(lit(0), col(f"_{other}_lanes") - 1))
        )
    )
