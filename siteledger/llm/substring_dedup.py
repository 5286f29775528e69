"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard's index with every document would be quadratic, so the data is sharded by content:

1. Each window of words gets an *anchor* (a minimizer): the minimum hash of its shorter n-grams. Identical windows
   have the same anchor, and adjacent windows often do too. Adjacent windows sharing an anchor form a *passage*.
2. Passages are partitioned by anchor. Those whose anchor occurs in only one document are skipped.
3. Each shard indexes its distinct passages and queries the index with all of its passages. Matching statistics of
   at least the window length become intervals, which are sent back to their documents and removed.

Hashes are only used for routing. The index compares the words themselves, so the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siteledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from siteledger.llm.blocks import DocumentBlocks, FingerprintSets, dealt_by
from siteledger.llm.fm_index import FmIndex
from siteledger.llm.words import Words, ngram_hashes

_PASSAGES = "shard int, doc_id long, passage string, start_list array<long>"
_INTERVALS = "doc_id long, start long, end long"
_RESULT = "doc_id long, n_words long, n_removed long, text string, spans array<struct<start: long, end: long>>"

# Passages overlap, so a fully duplicated block expands to a few times its input size.
_SHARDS_PER_BLOCK = 2


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 13, crowd: int = 1000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the
    original input, and repeats within a single document are kept. An anchor found in more than ``crowd``
    documents is treated as a hot key and spread across all shards; this does not affect the result.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the remaining words joined by single
    spaces as ``text``, and the removed ``spans`` as zero-based, end-exclusive word positions.

    Null and empty texts have no words, and long texts are never truncated. Rows with a null id are dropped, and
    rows with the same id are deduplicated by keeping the maximum text. Other columns are ignored, and empty
    input produces empty output.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    blocks = DocumentBlocks.of(docs)
    shards = _SHARDS_PER_BLOCK * blocks.count
    passages = blocks.with_frequencies(
        lambda texts: _Passages.of(Words.of(texts), window).anchor_sets(),
        lambda block, frequencies: _route_passages(
            block, frequencies, window, crowd, shards
        ),
        _PASSAGES,
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_duplicate_intervals(shard, window)

    return blocks.with_rows(
        dealt_by(passages, "shard").applyInArrow(search_shard, _INTERVALS),
        _remove_intervals,
        _RESULT,
    )


@dataclass(frozen=True)
class _Passages:
    """Anchor, start position and word count of each passage. Text ``t`` owns ``offsets[t]:offsets[t + 1]``."""

    anchors: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, window: int) -> _Passages:
        ngram_size = (window + 1) // 2
        ngrams_per_window = window - ngram_size + 1
        min_hashes = ngram_hashes(words.hashes(), ngram_size)
        for _ in range(ngrams_per_window - 1):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        window_counts = np.maximum(words.counts - window + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        anchors = min_hashes[window_starts]
        run_starts = np.flatnonzero(
            run_start_mask(anchors)
            | run_start_mask(parent_indices(lengths_to_offsets(window_counts)))
        )
        # Only repetitive text keeps an anchor beyond ngrams_per_window windows. Split such runs to keep passages short.
        first_windows = np.flatnonzero(
            concat_ranges(0, np.diff(run_starts, append=len(window_starts)))
            % ngrams_per_window
            == 0
        )
        starts = window_starts[first_windows]
        lengths = np.diff(first_windows, append=len(window_starts)) + window - 1
        return cls(
            anchors[first_windows],
            starts,
            lengths,
            np.searchsorted(starts, words.offsets),
        )

    def anchor_sets(self) -> FingerprintSets:
        return FingerprintSets.of(self.anchors, self.offsets)


def _route_passages(
    block: pa.Table, frequencies: np.ndarray, window: int, crowd: int, shards: int
) -> pa.Table:
    """Route each candidate duplicate passage in the block to a shard that also receives an earlier copy, if any."""
    words = Words.of(block["text"])
    passages = _Passages.of(words, window)
    doc_freq = frequencies[np.unique(passages.anchors, return_inverse=True)[1]]

    def assign_shards(
        keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Table:
        doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
        return pa.table(
            {
                "shard": (keys % shards).astype(np.int32),
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts - words.offsets[doc_indices],
                "passage": words.joined(concat_ranges(starts, lengths), lengths),
            }
        )

    is_regular = (doc_freq > 1) & (doc_freq <= crowd)
    hot_indices = np.flatnonzero(doc_freq > max(crowd, 1))
    regular_rows = assign_shards(
        passages.anchors[is_regular],
        passages.starts[is_regular],
        passages.lengths[is_regular],
    )
    # Passages with a hot anchor are compared in a shard chosen by block id. Only the earliest document's copies are
    # compared across blocks, window by window, so neither a frequent passage nor a frequent anchor can skew a shard.
    local_keys = np.full(len(hot_indices), block["block"][0].as_py())
    local_rows = assign_shards(
        local_keys, passages.starts[hot_indices], passages.lengths[hot_indices]
    )
    _, passage_ids, earliest_doc_ids = _deduplicate_passages(local_rows)
    earliest_copies = hot_indices[
        local_rows["doc_id"].to_numpy() == earliest_doc_ids[passage_ids]
    ]
    window_starts = concat_ranges(
        passages.starts[earliest_copies], passages.lengths[earliest_copies] - window + 1
    )
    window_rows = assign_shards(
        ngram_hashes(words.hashes(), window)[window_starts],
        window_starts,
        np.full(len(window_starts), window),
    )
    # A passage repeated within a document is shuffled once, with a list of its start positions.
    routed = pa.concat_tables([regular_rows, local_rows, window_rows])
    return routed.group_by(["shard", "doc_id", "passage"], use_threads=False).aggregate(
        [("start", "list")]
    )


def _deduplicate_passages(
    sorted_passages: pa.Table,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct passages, each row's index into them, and the earliest ``doc_id`` of each passage.

    The input must be sorted by ``doc_id``.
    """
    encoded = sorted_passages["passage"].combine_chunks().dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    return (
        encoded.dictionary,
        passage_ids,
        sorted_passages["doc_id"].to_numpy()[
            np.unique(passage_ids, return_index=True)[1]
        ],
    )


def _find_duplicate_intervals(shard: pa.Table, window: int) -> pa.Table:
    """Return the intervals of at least ``window`` words that also occur in an earlier document's passage."""
    shard = shard.sort_by("doc_id")
    distinct_passages, passage_ids, earliest_doc_ids = _deduplicate_passages(shard)
    doc_ids = shard["doc_id"].to_numpy()
    words = Words.of(distinct_passages)
    symbols = words.symbols()
    index = FmIndex(symbols, np.repeat(earliest_doc_ids, words.counts + 1))

    symbol_starts = words.offsets[passage_ids] + passage_ids
    passage_lengths = words.counts[passage_ids]
    suffix_match_lengths = index.matching_statistics(
        symbols, symbol_starts + passage_lengths, doc_ids
    )
    # If the whole passage matches, there is no need to search from the ends of its other windows.
    inner_window_counts = np.where(
        suffix_match_lengths < passage_lengths, passage_lengths - window, 0
    )
    inner_rows = parent_indices(lengths_to_offsets(inner_window_counts))
    inner_ends = concat_ranges(window, inner_window_counts)
    inner_match_lengths = index.matching_statistics(
        symbols, symbol_starts[inner_rows] + inner_ends, doc_ids[inner_rows]
    )

    match_lengths = np.concatenate([suffix_match_lengths, inner_match_lengths])
    is_duplicate = match_lengths >= window
    matched_rows = np.concatenate([np.arange(len(shard)), inner_rows])[is_duplicate]
    start_lists = shard["start_list"].combine_chunks().take(matched_rows)
    match_indices = parent_indices(start_lists.offsets.to_numpy())
    ends = (
        start_lists.flatten().to_numpy()
        + np.concatenate([passage_lengths, inner_ends])[is_duplicate][match_indices]
    )
    return pa.table(
        {
            "doc_id": doc_ids[matched_rows][match_indices],
            "start": ends - match_lengths[is_duplicate][match_indices],
            "end": ends,
        }
    )


def _remove_intervals(block: pa.Table, intervals: pa.Table) -> pa.Table:
    words = Words.of(block["text"])
    doc_starts = words.offsets[
        np.searchsorted(block["doc_id"].to_numpy(), intervals["doc_id"].to_numpy())
    ]
    start_counts, end_counts = (
        np.bincount(
            doc_starts + intervals[bound].to_numpy(), minlength=words.offsets[-1] + 1
        )
        for bound in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = segment_sums(is_removed, words.offsets)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "text": words.joined(np.flatnonzero(~is_removed), words.counts - n_removed),
            "spans": _mask_to_spans(is_removed, words.offsets),
        }
    )


def _mask_to_spans(is_removed: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    doc_indices = parent_indices(offsets)
    run_bounds = np.append(
        np.flatnonzero(run_start_mask(is_removed) | run_start_mask(doc_indices)),
        len(doc_indices),
    )
    is_span = is_removed[run_bounds[:-1]]
    starts = run_bounds[:-1][is_span]
    ends = run_bounds[1:][is_span]
    doc_starts = offsets[doc_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))
