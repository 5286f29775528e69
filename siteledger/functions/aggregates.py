"""Aggregate helpers composed from Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)


def total(column: Column | str, data_type: str = "bigint") -> Column:
    """Sum the column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0)).cast(data_type)


def collect_in_order(column: str, *order_by: Column | str) -> Column:
    """Collect a column's non-null values into an array of the same name, sorted by ``order_by``.

    Use only on groups of bounded size.
    """
    entries = collect_list(when(col(column).isNotNull(), struct(*order_by, column)))
    return sort_array(entries)[column].alias(column)
