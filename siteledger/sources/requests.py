"""Request-level validation of movement requests and flattening into one row per item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, try_validate_utf8, when

from siteledger.functions.evaluation import evaluate_once
from siteledger.functions.payloads import (
    extract_body_items,
    body_status,
    get_data_value,
    parse_body,
)
from siteledger.sources.files import with_content

# Column-to-JSON-key mappings. An item's data may override ITEM_KEYS; DATA_KEYS are read only from its data.
ITEM_KEYS = {"item_id": "id", "item_type": "type", "destination": "destination"}
DATA_KEYS = {
    "name": "name",
    "qty": "count",
    "base_station": "baseStation",
    "warehouse": "warehouse",
    "wbs": "sppElement",
    "batch": "party",
    "asset_id": "sap",
}


def read_posted_requests(files: DataFrame) -> DataFrame:
    """Read each file as one JSON request, using its path as the request ID. Invalid UTF-8 yields a null body."""
    return with_content(files).select(
        col("file_path").alias("request_id"),
        col("modified_at").alias("posted_at"),
        try_validate_utf8(col("content").cast("string")).alias("body"),
    )


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Validate each request, adding its ``status`` and, if ``ok``, its ``items``. Supports streaming DataFrames."""
    return (
        requests_df.withColumn("parsed", evaluate_once(parse_body("body")))
        .withColumn("status", evaluate_once(body_status("body", "parsed")))
        .withColumn(
            "items", when(col("status") == "ok", extract_body_items("body", "parsed"))
        )
        .drop("parsed")
    )


def rejected_requests(checked_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their body and status."""
    return checked_df.filter(col("status") != "ok").drop("items")


def explode_items(checked_df: DataFrame) -> DataFrame:
    """Explode valid requests into one row per item, with a 1-based ``item_no``. Supports streaming DataFrames.

    A key present in an item's data takes precedence even if its value is null: it overrides the item's own ``id``,
    ``type`` or ``destination``, and a null ``baseStation`` prevents ``origin`` from falling back to the warehouse.
    """
    items_df = checked_df.select(
        "request_id", "posted_at", posexplode("items").alias("position", "item")
    )
    return items_df.select(
        "request_id",
        (col("position") + 1).alias("item_no"),
        "posted_at",
        *[
            get_data_value("item", key, else_own=True).alias(name)
            for name, key in ITEM_KEYS.items()
        ],
        *[get_data_value("item", key).alias(name) for name, key in DATA_KEYS.items()],
        get_data_value(
            "item", DATA_KEYS["base_station"], else_key=DATA_KEYS["warehouse"]
        ).alias("origin"),
    )


def get_request_items(requests_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``request_id``, ``item_no`` and the given columns for each item, deduplicated across deliveries.

    Redeliveries are exact duplicates. They are dropped after parsing, so request bodies are never shuffled.
    """
    return (
        explode_items(check_requests(requests_df))
        .select("request_id", "item_no", *columns)
        .distinct()
    )
