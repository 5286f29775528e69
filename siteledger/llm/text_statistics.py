"""Language-agnostic, document-level text statistics used as quality signals."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from siteledger.llm.arrays import (
    parent_indices,
    run_start_mask,
    slice_by_bytes,
    segment_sums,
    string_buffers,
)
from siteledger.llm.words import Words

STATISTICS = (
    "words",
    "mean_word_bytes",
    "words_per_line",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "stutter_share",
    "distinct_word_share",
    "distinct_trigram_share",
)

_BATCH_BYTES = 2**20
# ASCII character classes. Bytes not listed here belong to no class.
_CHAR_CLASSES = {
    "small": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "punctuation": ".,;:?'\"()-",
    "symbol": "!#$%&*+/<=>@[\\]^_`{|}~",
    "line_break": "\n",
}


def text_statistics(text: Column) -> Column:
    """Return a struct column with the ``STATISTICS`` fields, all of which are 0 for null or empty text."""
    return arrow_udf(
        _compute_statistics_in_slices,
        f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>",
    )(text)


def _compute_statistics_in_slices(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_statistics(texts[row_slice])
            for row_slice in slice_by_bytes(texts, _BATCH_BYTES)
        ]
    )


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    char_counts = _count_char_classes(texts)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    non_space_bytes = segment_sums(lengths, words.offsets)
    repeats_previous_word = ~(
        run_start_mask(hashes) | run_start_mask(parent_indices(words.offsets))
    )
    stats = {
        "words": words.counts.astype(float),
        "mean_word_bytes": _safe_ratio(non_space_bytes, words.counts),
        "words_per_line": _safe_ratio(words.counts, char_counts["line_break"] + 1),
        "capital_share": _safe_ratio(
            char_counts["capital"], char_counts["capital"] + char_counts["small"]
        ),
        "digit_share": _safe_ratio(char_counts["digit"], non_space_bytes),
        "punctuation_share": _safe_ratio(char_counts["punctuation"], non_space_bytes),
        "symbol_share": _safe_ratio(char_counts["symbol"], non_space_bytes),
        "short_word_share": _safe_ratio(
            segment_sums(lengths <= 3, words.offsets), words.counts
        ),
        "stutter_share": _safe_ratio(
            segment_sums(repeats_previous_word, words.offsets), words.counts
        ),
        "distinct_word_share": _distinct_ratio(hashes, words.offsets),
        "distinct_trigram_share": _distinct_ratio(*words.shingles(3)),
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _count_char_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = string_buffers(texts)
    byte_counts = np.bincount(
        parent_indices(offsets) << 8 | data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    return {
        name: byte_counts[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHAR_CLASSES.items()
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _distinct_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(parent_indices(offsets).view(np.uint64) << 40 | hashes >> 24)
    return _safe_ratio(
        segment_sums(run_start_mask(sorted_keys), offsets), np.diff(offsets)
    )
