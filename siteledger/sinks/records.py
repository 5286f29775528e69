"""JSON output for the applications that display balances and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_json(df: DataFrame, output: str, name: str) -> DataFrame:
    """Overwrite the directory ``name`` with ``df`` as JSON Lines, and return the data read back from it.

    Null fields are included and non-ASCII text is left unescaped.
    """
    path = f"{output}/{name}"
    df.write.json(path, mode="overwrite", ignoreNullFields=False, encoding="UTF-8")
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")
