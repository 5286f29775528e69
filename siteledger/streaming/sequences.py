"""Temporal pattern detection on the movement request stream: reinstalled assets and resent requests.

A late request can match requests of any age or merge their sessions, and Spark's stream-stream joins and session
windows would put a key's entire history in one task. The state store is therefore used only for deduplication.
These jobs maintain a narrow log sorted by key, and match each micro-batch against the logged rows for its
keys using batch operators that can split skewed keys.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    sha2,
    timestamp_micros,
    unix_micros,
)

from siteledger.functions.records import has_asset_number
from siteledger.functions.times import to_micros, period_index
from siteledger.operators.joins import fan_out_join
from siteledger.plans.movements import ITEM_KEY, is_install, is_removal, work_site
from siteledger.session import materialize
from siteledger.sinks.layers import LayeredLog, LayeredTable
from siteledger.sources.requests import check_requests, explode_items
from siteledger.streaming.runner import BatchLog, StreamJob

_MOVE_SCHEMA = "request_id bigint, item_no int, posted_at timestamp, item_type string, asset_id string, site string"
_PAIR_SCHEMA = (
    "asset_id string, removal_request bigint, removal_item int, install_request bigint, install_item int, "
    "from_site string, to_site string, removed_at timestamp, installed_at timestamp"
)
_SUBMISSION_SCHEMA = "request_id bigint, posted_at timestamp, digest string"
_BURST_SCHEMA = "digest string, request_id bigint, first_at timestamp, last_at timestamp, requests bigint"


def reinstalled_assets(
    requests_df: DataFrame, output: str, within: timedelta = timedelta(hours=720)
) -> StreamJob:
    """Append each pair of a removal and a later install of the same asset, at most ``within`` apart."""
    moves_log = LayeredLog(
        requests_df.sparkSession, f"{output}/asset_moves", _MOVE_SCHEMA, ["asset_id"]
    )
    pairs_log = BatchLog(
        requests_df.sparkSession, f"{output}/reinstalled_assets", _PAIR_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        moves_log.add(batch_df, batch_id)
        # Only moves close in time to this micro-batch can match, so a range filter lets the scan skip older layers.
        posted_micros = unix_micros("posted_at")
        within_micros = to_micros(within)
        earliest, latest = batch_df.agg(
            F.min(posted_micros) - within_micros, F.max(posted_micros) + within_micros
        ).first()
        if earliest is not None:
            in_range = col("posted_at").between(
                timestamp_micros(lit(earliest)), timestamp_micros(lit(latest))
            )
            pairs_log.add(
                _find_new_pairs(
                    moves_log.read(among=batch_df).filter(in_range), batch_id, within
                ),
                batch_id,
            )

    items_df = explode_items(check_requests(requests_df)).filter(
        has_asset_number() & (is_install() | is_removal())
    )
    moves_df = items_df.select(
        *ITEM_KEY, "posted_at", "item_type", "asset_id", work_site().alias("site")
    )
    return StreamJob(
        moves_df.dropDuplicates(ITEM_KEY),
        output,
        write_batch,
        lambda: pairs_log.read().drop("batch_id"),
    )


def resent_requests(
    requests_df: DataFrame, output: str, gap: timedelta = timedelta(seconds=600)
) -> StreamJob:
    """Maintain a table of bursts: repeated submissions of the same body, each at most ``gap`` after the previous."""
    submissions_log = LayeredLog(
        requests_df.sparkSession, f"{output}/sendings", _SUBMISSION_SCHEMA, ["digest"]
    )
    table = LayeredTable(
        requests_df.sparkSession, f"{output}/resent_requests", _BURST_SCHEMA, ["digest"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        submissions_log.add(batch_df, batch_id)
        table.add(detect_bursts(submissions_log.read(among=batch_df), gap), batch_id)

    submissions_df = requests_df.dropna(subset="body").select(
        "request_id", "posted_at", sha2("body", 256).alias("digest")
    )
    deduplicated_df = submissions_df.dropDuplicates(["request_id"])
    return StreamJob(
        deduplicated_df,
        output,
        write_batch,
        lambda: table.read().drop("digest", "batch_id"),
    )


def detect_bursts(submissions_df: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize requests per ``digest`` with an inactivity timeout of ``gap``, keeping sessions of two or more.

    Requests in the same time bucket of length ``gap`` always belong to one burst, so they are pre-aggregated.
    The window then processes one row per bucket, regardless of how often a body was submitted.
    """
    periods_df = submissions_df.groupBy(
        "digest", period_index("posted_at", gap).alias("period")
    ).agg(
        F.min("request_id").alias("request_id"),
        F.min("posted_at").alias("first_at"),
        F.max("posted_at").alias("last_at"),
        count("*").alias("requests"),
    )
    digest_window = Window.partitionBy("digest").orderBy("period")
    idle_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(digest_window)
    )
    return (
        periods_df.withColumn(
            "burst", count_if(idle_micros > to_micros(gap)).over(digest_window)
        )
        .groupBy("digest", "burst")
        .agg(
            F.min("request_id").alias("request_id"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("requests").alias("requests"),
        )
        .filter(col("requests") > 1)
        .drop("burst")
    )


def _find_new_pairs(moves_df: DataFrame, batch_id: int, within: timedelta) -> DataFrame:
    """Return the removal/install pairs in which at least one move arrived in this micro-batch.

    Removals join installs in the same or next time bucket of length ``within``. Removals from earlier
    micro-batches join only new installs.
    """
    is_new = col("batch_id") == batch_id
    period = period_index("posted_at", within)
    move_columns = ["asset_id", *ITEM_KEY, "site", "posted_at"]
    removals_df = (
        moves_df.filter(is_removal())
        .withColumn("period", explode(array(period, period + 1)))
        .withColumn("new_install", explode(lit([True, False])))
        .filter(is_new | col("new_install"))
        .select(*move_columns, "period", "new_install")
        .toDF(
            "asset_id",
            "removal_request",
            "removal_item",
            "from_site",
            "removed_at",
            "period",
            "new_install",
        )
    )
    installs_df = (
        moves_df.filter(is_install())
        .select(*move_columns, period, is_new)
        .toDF(
            "asset_id",
            "install_request",
            "install_item",
            "to_site",
            "installed_at",
            "period",
            "new_install",
        )
    )
    elapsed_micros = unix_micros("installed_at") - unix_micros("removed_at")
    candidates_df = fan_out_join(
        removals_df, installs_df, ["asset_id", "period", "new_install"]
    )
    return candidates_df.filter(elapsed_micros.between(1, to_micros(within)))
