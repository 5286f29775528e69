"""Helpers for tables of dated full snapshots.

A table's *calendar* is the list of its snapshot dates. It grows by at most one entry per day regardless of
table size, so it is safe to broadcast and to run a window over.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_set,
    get,
    posexplode,
    sort_array,
)


def latest_snapshot_date(snapshots_df: DataFrame, date_col: str) -> Column:
    """Return the latest snapshot date as a scalar subquery."""
    return snapshots_df.agg(F.max(date_col)).scalar()


def dates(snapshots_df: DataFrame, date_col: str) -> list[date]:
    """Collect the distinct snapshot dates in ascending order."""
    return snapshots_df.agg(_sorted_dates(date_col)).first()[0]


def build_snapshot_calendar(snapshots_df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per snapshot date, with its 0-based ``position`` and the ``previous`` and ``next`` dates."""
    date_array_df = snapshots_df.agg(_sorted_dates(date_col).alias("dates"))
    return date_array_df.select(
        "dates", posexplode("dates").alias("position", date_col)
    ).select(
        date_col,
        "position",
        get("dates", col("position") - 1).alias("previous"),
        get("dates", col("position") + 1).alias("next"),
    )


def resolve_as_of_dates(
    as_of_df: DataFrame, snapshots_df: DataFrame, date_col: str
) -> DataFrame:
    """Map each distinct date in the single-column ``as_of_df`` to the latest snapshot date on or before it, or null."""
    (as_of_col,) = as_of_df.columns
    date_array_df = as_of_df.distinct().withColumn(
        "dates", snapshots_df.agg(_sorted_dates(date_col)).scalar()
    )
    return date_array_df.select(
        as_of_col,
        array_max(
            F.filter("dates", lambda snapshot_date: snapshot_date <= col(as_of_col))
        ).alias(date_col),
    )


def with_run_ids(
    states_df: DataFrame,
    calendar_df: DataFrame,
    date_col: str,
    keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add the calendar columns and a gaps-and-islands ``run`` ID to each row.

    ``states_df`` must have at most one row per key and date in ``calendar_df``. Rows share the same keys, value
    and ``run`` if and only if the key had that value on every calendar date between them.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys, value_col).orderBy("position")
    )
    return states_df.join(broadcast(calendar_df), date_col).withColumn(
        "run", col("position") - row_number
    )


def _sorted_dates(date_col: str) -> Column:
    return sort_array(collect_set(date_col))
