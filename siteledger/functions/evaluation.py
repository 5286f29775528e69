"""Helpers for controlling where an expression is evaluated in the query plan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so that downstream filters and projections reuse its result instead of recomputing it.

    Spark inlines an expression into every filter that references it, which doubles the cost of a parse or a search.
    A generator acts as an optimization barrier, and this one emits exactly one row per input row.
    """
    return explode(array(expression))
