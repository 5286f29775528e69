"""Helpers for DataFrame unions and row replication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from siteledger.session import get_rows_per_task, get_task_count

_MAX_CHUNK_SIZE = 10_000


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks that are repartitioned across all tasks before being expanded, so the
    expanded rows are never shuffled and no single task has to expand a huge count.
    """
    spark = df.sparkSession
    chunks_df = split_into_chunks(
        df, count_col, min(get_rows_per_task(spark), _MAX_CHUNK_SIZE), "_offset"
    ).drop("_offset")
    return replicate_within_partition(
        chunks_df.repartition(get_task_count(spark)), col(count_col)
    ).drop(count_col)


def split_into_chunks(
    df: DataFrame, count_col: str, chunk_size: int, offset_col: str
) -> DataFrame:
    """Split each row into chunks with a count of at most ``chunk_size``, distinguished by a new ``offset_col``."""
    step = lit(chunk_size).cast("bigint")
    return (
        df.filter(col(count_col) > 0)
        .withColumn(offset_col, explode(sequence(lit(0), col(count_col) - 1, step)))
        .withColumn(count_col, least(col(count_col) - col(offset_col), step))
    )


def replicate_within_partition(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times without a shuffle. The caller must keep the count bounded."""
    return df.withColumn(
        "_copy", explode(array_repeat(lit(True), num_copies.cast("int")))
    ).drop("_copy")
