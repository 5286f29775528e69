"""Literal helpers for expressions that embed a collection.

Every Column operation is a JVM call, so collections are passed in a single call rather than element by element.
"""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, lit
from pyspark.sql.types import DataType


def sql_text(text: str) -> str:
    """Return SQL for a string literal, hex-encoded so that it never needs escaping."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build an array or map literal."""
    return from_json(lit(json.dumps(value)), data_type)


def is_in(column: str, values: Collection) -> Column:
    """Build an IN predicate that can be pushed down to scans for data skipping."""
    if values and all(isinstance(value, str) for value in values):
        return expr(f"`{column}` IN ({', '.join(map(sql_text, values))})")
    return col(column).isin(list(values))
