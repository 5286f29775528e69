"""Exact deduplication that avoids skew by keeping frequent texts out of the shuffle.

A Misra-Gries summary identifies candidate heavy-hitter digests. Their exact counts and the IDs to keep are
broadcast, so their duplicates are resolved map-side. All other digests are rare enough for a regular shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    pmod,
    row_number,
    sha2,
    to_json,
    when,
    xxhash64,
)

from siteledger.llm.columns import lower_ascii, null_to_empty, pack_into_struct
from siteledger.operators.rows import union_by_name
from siteledger.session import materialize_as_table, get_task_count

# Maximum number of summaries combined at each node of the merge tree.
_FAN_IN = 16


def mark_exact_duplicates(docs: DataFrame, *, counters: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are duplicates if they are identical after ASCII lowercasing, and the largest ``doc_id`` in each group
    is kept. At most ``counters`` digests are broadcast, and no other digest accounts for more than
    ``1 / counters`` of the rows, so set it higher than the number of tasks.

    A null text is treated as empty, and long texts are hashed in full. A null ID ranks below every other ID.
    Duplicate rows each count toward ``group_size`` and get the same output values. Other columns are ignored,
    and empty input returns no rows.
    """
    digests = _materialize_digests(docs)
    joined = digests.join(
        broadcast(_resolve_heavy_hitters(digests, counters)), "text_sha256", "left"
    )
    is_heavy_hitter = col("group_size").isNotNull()
    digest_window = Window.partitionBy("text_sha256")
    shuffled = joined.filter(~is_heavy_hitter).withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return union_by_name(joined.filter(is_heavy_hitter), shuffled).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, *, counters: int = 4096) -> DataFrame:
    """Return exactly one row per text, with all its columns, from those ``mark_exact_duplicates`` marks as kept.

    If several rows share the kept ID, a hash of their content breaks the tie deterministically.
    """
    heavy_hitters = _resolve_heavy_hitters(_materialize_digests(docs), counters)
    joined = pack_into_struct(docs, _text_digest()).join(
        broadcast(heavy_hitters), "text_sha256", "left"
    )
    candidates = joined.filter(
        col("group_size").isNull() | col("row.doc_id").eqNullSafe(col("keep_id"))
    )
    dedup_window = Window.partitionBy("text_sha256").orderBy(
        desc("row.doc_id"), xxhash64(to_json("row"))
    )
    return (
        candidates.withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .select("row.*")
    )


def misra_gries(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Return at most ``counters`` values of the column, each with a ``weight`` that is a lower bound on its count.

    Weights undercount by at most ``1 / (counters + 1)`` of the rows, so every value more frequent than that is
    included. Rows are hashed into evenly sized streams, whose summaries are merged in a tree as in Agarwal et al.,
    "Mergeable Summaries" (2012): sum the weights, then subtract the ``counters + 1``-th largest from each.
    """
    num_streams = get_task_count(df.sparkSession)
    stream_id = pmod(xxhash64(*df.columns), lit(num_streams)).cast("int")
    summaries = _prune_summaries(
        df.groupBy(stream_id.alias("stream"), column).agg(count("*").alias("weight")),
        counters,
    )
    while num_streams > 1:
        num_streams = math.ceil(num_streams / _FAN_IN)
        grouped = summaries.groupBy(
            (col("stream") % num_streams).alias("stream"), column
        )
        summaries = _prune_summaries(
            grouped.agg(F.sum("weight").alias("weight")), counters
        )
    return summaries.drop("stream")


def _prune_summaries(summaries: DataFrame, counters: int) -> DataFrame:
    rank_window = Window.partitionBy("stream").orderBy(desc("weight"))
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = F.max(when(col("place") > counters, col("weight")).otherwise(0)).over(
        unbounded_window
    )
    return (
        summaries.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= counters + 1)
        .withColumn("weight", col("weight") - decrement)
        .filter(col("weight") > 0)
        .drop("place")
    )


def _text_digest() -> Column:
    return sha2(lower_ascii(null_to_empty("text")), 256).alias("text_sha256")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize_as_table(docs.select("doc_id", _text_digest()))


def _resolve_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact ``group_size`` and ``keep_id`` of each duplicated candidate digest (at most ``counters``)."""
    candidates = broadcast(misra_gries(digests, "text_sha256", counters))
    return materialize_as_table(
        digests.join(candidates, "text_sha256", "semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
