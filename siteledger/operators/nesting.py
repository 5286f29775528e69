"""Aggregate rows into nested records with array columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    sequence,
    sort_array,
    struct,
)

from siteledger.functions.quantities import floor_div
from siteledger.operators.joins import lookup_join
from siteledger.operators.ordering import with_running_total
from siteledger.operators.rows import replicate_within_partition, union_by_name
from siteledger.session import materialize


def nest_by_key(
    dfs_by_name: Mapping[str, DataFrame], key: str, keys: DataFrame | None = None
) -> DataFrame:
    """Return one record per key, with each DataFrame's rows collected into a sorted array column of that name.

    If distinct ``keys`` are given, exactly those keys get a record, with empty arrays if they have no rows.
    Each record must fit in a single task's memory; use ``nest_paginated`` if a key may have too many rows.
    """
    elements_df = union_by_name(
        *[
            df.select(key, struct(*df.columns).alias(name))
            for name, df in dfs_by_name.items()
        ]
    )
    if keys is not None:
        elements_df = union_by_name(lookup_join(elements_df, keys, [key], "semi"), keys)
    return _collect_sorted_arrays(elements_df, [key], list(dfs_by_name))


def nest_paginated(
    dfs_by_name: Mapping[str, DataFrame], key: str, page_size: int
) -> DataFrame:
    """Nest rows like ``nest_by_key``, with one record per 1-based ``page`` and up to ``page_size`` elements per array.

    Concatenating a key's arrays in page order gives the arrays that ``nest_by_key`` returns.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    start = col("_end") - col("_copies")
    end = col("_end")
    page_end = col("page") * page_size
    page_numbers = sequence(
        floor_div(start, page_size) + 1, floor_div(end - 1, page_size) + 1
    )
    copies_on_page = least(end, page_end) - greatest(start, page_end - page_size)

    def assign_pages(name: str, df: DataFrame) -> DataFrame:
        # Duplicate rows have no deterministic order, so treat them as a single run that may span several pages.
        runs_df = materialize(df.groupBy(*df.columns).agg(count("*").alias("_copies")))
        paged_df = with_running_total(
            runs_df, [key], df.columns, col("_copies"), "_end"
        ).withColumn("page", explode(page_numbers))
        return paged_df.select(
            key,
            "page",
            copies_on_page.cast("int").alias("_copies"),
            struct(*df.columns).alias(name),
        )

    elements_df = union_by_name(
        *[assign_pages(name, df) for name, df in dfs_by_name.items()]
    ).repartition(key, "page")
    return _collect_sorted_arrays(
        replicate_within_partition(elements_df, col("_copies")),
        [key, "page"],
        list(dfs_by_name),
    )


def _collect_sorted_arrays(
    elements_df: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    return elements_df.groupBy(*keys).agg(
        *[sort_array(collect_list(name)).alias(name) for name in names]
    )
