"""An FM-index over short texts of integer symbols, with vectorized search across many patterns."""

from __future__ import annotations

import numpy as np

from siteledger.llm.arrays import lengths_to_offsets
from siteledger.llm.suffix_array import sort_suffixes


class WaveletTree:
    """Stores a sequence as one packed bit vector per symbol bit, in the pointerless "wavelet matrix" layout.

    See Claude et al., "The wavelet matrix: An efficient wavelet tree for large alphabets" (2015).
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self._levels = []
        # Partitioning from the least to the most significant bit leaves the sequence stably sorted after the last level.
        for bit in range(int(sequence.max()).bit_length()):
            is_one = (sequence >> bit & 1).astype(bool)
            bits = np.packbits(
                np.pad(is_one, (0, 32 - len(is_one) % 32)), bitorder="little"
            ).view("<u4")
            ones_before = lengths_to_offsets(np.bitwise_count(bits)).astype(np.uint32)
            self._levels.append((bits, ones_before, len(sequence) - ones_before[-1]))
            sequence = np.concatenate(
                [sequence.compress(~is_one), sequence.compress(is_one)]
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position."""
        for bit, (bits, ones_before, num_zeros) in enumerate(self._levels):
            word_index = positions >> 5
            num_ones = ones_before.take(word_index) + np.bitwise_count(
                bits.take(word_index) & ((1 << (positions & 31)) - 1)
            )
            positions = np.where(
                symbols >> bit & 1, num_zeros + num_ones, positions - num_ones
            )
        return positions


class RangeMinimum:
    """A segment tree for vectorized range minimum queries."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``values[low:high]``, or the maximum int64 value for an empty range."""
        minimums = np.full(len(low), np.iinfo(np.int64).max)
        active = np.arange(len(low))
        for values in self._levels:
            non_empty = low < high
            if not non_empty.any():
                break
            active = active[non_empty]
            low = low[non_empty]
            high = high[non_empty]
            minimums[active] = np.minimum(
                minimums[active], np.minimum(values[low], values[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return minimums


class FmIndex:
    """Stores the Burrows-Wheeler transform in a wavelet tree, without retaining the texts or their suffix array."""

    def __init__(self, symbols: np.ndarray, documents: np.ndarray) -> None:
        """Index zero-terminated texts. ``documents`` maps each symbol to its source document."""
        suffix_array = sort_suffixes(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._earliest = RangeMinimum(documents[suffix_array])

    def matching_statistics(
        self, symbols: np.ndarray, ends: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        """For each end, return the length of the longest match ``symbols[end - length:end]`` in an earlier document.

        Backward search narrows a suffix array range one symbol at a time. It stops at the start of a text, or
        when no suffix in the range belongs to a document with a lower ID than the query document.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        bounds = np.repeat(np.array([[0], [self._size]], np.uint32), len(ends), axis=1)
        while len(active):
            symbol = symbols[ends[active] - lengths[active] - 1]
            bounds = self._transform.sorted_rank(symbol, bounds)
            can_extend = (symbol != 0) & (
                self._earliest.of(*bounds) < documents[active]
            )
            active = active[can_extend]
            bounds = bounds.compress(can_extend, axis=1)
            lengths[active] += 1
        return lengths
