"""Column expressions and row filters shared by several operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # For pure ASCII, ``lower`` is equivalent to ``translate`` and many times faster.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def pack_into_struct(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with ``extra_columns``."""
    return df.select(struct("*").alias("row"), *extra_columns)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` is not in ``rejected`` (a null-safe anti join)."""
    join_condition = col("row.doc_id").eqNullSafe(col("doc_id"))
    return (
        pack_into_struct(docs)
        .join(rejected.select("doc_id"), join_condition, "anti")
        .select("row.*")
    )
