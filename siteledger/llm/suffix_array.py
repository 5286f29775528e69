"""Suffix arrays over concatenated texts of integer symbols, each terminated by a 0 sentinel."""

from __future__ import annotations

import math

import numpy as np

from siteledger.llm.arrays import run_start_mask


def sort_suffixes(symbols: np.ndarray, depth: float = math.inf) -> np.ndarray:
    """Return the suffix array: suffix start positions, sorted by at least the first ``depth`` symbols.

    Uses Manber-Myers prefix doubling. Each sentinel is ranked as a unique symbol, lower than all regular
    symbols, so comparisons never cross a text boundary.
    """
    is_sentinel = symbols == 0
    ranks = np.where(is_sentinel, np.cumsum(is_sentinel), symbols + is_sentinel.sum())
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        suffix_array = np.argsort(keys)
        is_new_rank = run_start_mask(keys[suffix_array])
        prefix_length *= 2
        if prefix_length >= depth or is_new_rank.all():
            return suffix_array
        ranks[suffix_array] = np.cumsum(is_new_rank)


def common_prefixes(
    symbols: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP array: each sorted suffix's common prefix length with the previous one, capped at ``depth``."""
    lcp = np.zeros(len(suffix_array), np.int32)
    active = np.arange(1, len(suffix_array))
    for offset in range(depth):
        current = symbols[suffix_array[active] + offset]
        active = active[
            (current != 0) & (current == symbols[suffix_array[active - 1] + offset])
        ]
        lcp[active] += 1
    return lcp
