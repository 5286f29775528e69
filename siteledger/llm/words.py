"""Vectorized word splitting and n-gram hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siteledger.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    to_string_array,
    string_buffers,
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split texts on ASCII whitespace (space, and tab through carriage return). A null text has no words."""
        data, text_offsets = string_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as strings."""
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_string_array(self.data, word_and_gap_offsets).take(2 * indices)

    def joined(self, indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces, using ``counts[i]`` words for output string ``i``."""
        return pc.binary_join(
            to_list_array(self.take(indices), lengths_to_offsets(counts)), " "
        )

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as ids starting from 1, with a 0 sentinel after each text."""
        word_ids = (
            self.take(np.arange(len(self.starts)))
            .dictionary_encode()
            .indices.to_numpy()
        )
        return np.insert(word_ids + 1, self.offsets[1:], 0)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            mix(chunks + chunk_offsets.view(np.uint64) * HASH_MULTIPLIER),
            lengths_to_offsets(extra_chunk_counts),
            np.uint64,
        )
        return mix(hashes)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and per-text offsets. A shorter, non-empty text yields one shingle."""
        # Zero-pad each text so that shingles never cross into the next one and short texts reach the full width.
        padded = np.insert(self.hashes(), np.repeat(self.offsets[1:], width - 1), 0)
        starts = self.offsets[:-1] + (width - 1) * np.arange(len(self.counts))
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return ngram_hashes(padded, width)[
            concat_ranges(starts, counts)
        ], lengths_to_offsets(counts)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` consecutive hashes into a single hash."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + len(combined)]
    return mix(combined)
