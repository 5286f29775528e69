"""Detect benchmark contamination in a corpus using a prefix-filtered containment join.

Each benchmark window is a set of word shingles, ordered by ascending corpus frequency. A document that contains
the window contains all of its shingles, so the prefix only needs the rarest one. Document positions are joined
to those prefixes, length and position filters prune out-of-bounds candidates, and the remaining candidates are
verified word by word against the window. Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from siteledger.llm.columns import lower_ascii, null_to_empty, exclude_documents
from siteledger.operators.joins import lookup_join
from siteledger.operators.rows import union_by_name
from siteledger.session import materialize_as_table

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"

_SHINGLE_WORDS = 3
# Upper bound on the per-string storage overhead in a row.
_STRING_BYTES = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    share: float = 0.05,
    block_bytes: int = 2**27,
) -> DataFrame:
    """Find the words in each document that are covered by a window of a benchmark item (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Windows are broadcast
    in blocks of about ``block_bytes``, and each block requires two scans of the documents.

    Returns ``doc_id``, ``n_words``, the number of covered words ``n_hit``, their ``spans`` (zero-based,
    end-exclusive word positions), the ``item_ids`` as sorted strings, and ``contaminated``, which is true if
    at least one word is covered and the covered fraction is at least ``share``.

    A null or empty text has no words in either input, and long texts are never truncated. An item with a null
    ID counts toward coverage but is omitted from ``item_ids``. The output has one row per distinct ID and text,
    including null IDs. Other columns are ignored. An empty corpus returns no rows, and an empty benchmark flags
    no documents.
    """
    windows = materialize_as_table(_build_benchmark_windows(benchmark, window))
    strings = concat("words", "item_ids")
    row_bytes = octet_length(array_join(strings, "")) + _STRING_BYTES * size(strings)
    total_bytes, widths = windows.agg(F.sum(row_bytes), collect_set("width")).first()
    widths, num_blocks = sorted(widths) or [1], math.ceil(
        (total_bytes or 1) / block_bytes
    )
    doc_shingles = _explode_shingles(
        docs.select("doc_id", xxhash64("text").alias("version"), _extract_words()),
        widths,
    )
    block_id = pmod(xxhash64("words"), lit(num_blocks))
    hits = union_by_name(
        *[
            _occurrences(doc_shingles, windows.filter(block_id == i), widths)
            for i in range(num_blocks)
        ]
    )
    return _aggregate_hits_by_document(hits, Fraction(share).limit_denominator(10**6))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 13, share: float = 0.05
) -> DataFrame:
    """Drop all rows whose ``doc_id`` has any text flagged by ``find_contamination``, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window=window, share=share)
    return exclude_documents(docs, contamination.filter("contaminated"))


def _extract_words() -> Column:
    return regexp_extract_all(
        lower_ascii(null_to_empty("text")), lit(WORD_PATTERN), 0
    ).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per distinct window, with its ``words``, ``item_ids`` and shingle ``width``."""
    items = benchmark.select(col("item_id").cast("string"), _extract_words()).filter(
        size("words") > 0
    )
    starts = explode(sequence(lit(1), greatest(size("words") - window + 1, lit(1))))
    return (
        items.withColumn("start", starts)
        .groupBy(F.slice("words", "start", window).alias("words"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("width", least(size("words"), lit(_SHINGLE_WORDS)))
    )


def _explode_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one hashed shingle per word ``position`` and shingle width. Texts with no words are retained."""

    def build_shingle(width: int) -> Column:
        next_words = [
            get("words", col("position") + offset) for offset in range(1, width)
        ]
        return struct(
            lit(width).alias("token_width"),
            xxhash64("word", *next_words).alias("token"),
        )

    exploded = texts.select("*", posexplode_outer("words").alias("position", "word"))
    shingles = (
        build_shingle(widths[0])
        if len(widths) == 1
        else explode(array(*map(build_shingle, widths)))
    )
    return exploded.withColumn("shingle", shingles).select(
        *texts.columns, "position", "shingle.*"
    )


def _select_rarest_shingles(
    doc_shingles: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each window's shingle with the lowest corpus frequency, along with its ``offset`` in the window."""
    fits_window = (col("token_width") == col("width")) & (
        col("position") + col("width") <= size("words")
    )
    window_shingles = _explode_shingles(windows, widths).filter(fits_window)
    counts = (
        doc_shingles.join(
            broadcast(window_shingles.select("token").distinct()), "token", "semi"
        )
        .groupBy("token")
        .count()
    )
    sort_key = struct(
        coalesce("count", lit(0)),
        col("token").alias("prefix"),
        col("position").alias("offset"),
    )
    rarest = (
        lookup_join(window_shingles, counts, ["token"])
        .groupBy("words", "item_ids")
        .agg(F.min(sort_key).alias("rarest"))
    )
    return rarest.select(
        "rarest.prefix", "rarest.offset", col("words").alias("window"), "item_ids"
    )


def _occurrences(
    doc_shingles: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return every window match, keeping at least one row per document, whose ``hit`` may be null."""
    start = col("position") - col("offset")
    length = size("window")
    in_bounds = (length <= size("words")) & start.between(0, size("words") - length)
    matches_window = when(
        in_bounds, F.slice("words", start + 1, length) == col("window")
    )
    prefixes = broadcast(
        materialize_as_table(_select_rarest_shingles(doc_shingles, windows, widths))
    )
    joined = doc_shingles.join(
        prefixes, (col("token") == col("prefix")) & matches_window, "left"
    )
    return joined.filter(
        col("prefix").isNotNull() | (coalesce("position", lit(0)) == 0)
    ).select(
        "doc_id",
        "version",
        size("words").cast("long").alias("n_words"),
        when(
            col("prefix").isNotNull(),
            struct(start.alias("start"), (start + length).alias("end")),
        ).alias("hit"),
        "item_ids",
    )


def _aggregate_hits_by_document(hits: DataFrame, share: Fraction) -> DataFrame:
    def sorted_union(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(arrays)))

    def find_span_boundaries(direction: int) -> Column:
        return F.filter(
            "covered",
            lambda position, i: ~get("covered", i + direction).eqNullSafe(
                position + direction
            ),
        )

    covered = sorted_union(
        transform(
            collect_set("hit"), lambda hit: sequence(hit["start"], hit["end"] - 1)
        )
    )
    spans = zip_with(
        find_span_boundaries(-1),
        find_span_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    n_hit = size("covered").cast("long")
    is_contaminated = (n_hit > 0) & (
        n_hit * share.denominator >= col("n_words") * share.numerator
    )
    return (
        hits.groupBy("doc_id", "version", "n_words")
        .agg(
            covered.alias("covered"),
            sorted_union(collect_set("item_ids")).alias("item_ids"),
        )
        .withColumns({"n_hit": n_hit, "spans": spans, "contaminated": is_contaminated})
        .select("doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated")
    )
