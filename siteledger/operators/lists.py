"""Helpers for lists that are small enough to inline into a query plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import explode

from siteledger.functions.constants import nested_literal
from siteledger.session import get_inline_list_limit


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows if they fit the inline limit, or return ``None`` if the caller must use a join instead."""
    limit = get_inline_list_limit(df.sparkSession)
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def values_to_df(
    spark: SparkSession,
    column: str,
    values: str | Sequence[str],
    data_type: str = "string",
) -> DataFrame:
    """Create a single-column DataFrame of the given type from one or more strings."""
    values_array = nested_literal(
        [values] if isinstance(values, str) else list(values), f"array<{data_type}>"
    )
    return spark.range(1, numPartitions=1).select(explode(values_array).alias(column))
