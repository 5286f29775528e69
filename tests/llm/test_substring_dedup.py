"""Tests for substring deduplication and its FM-index against brute-force implementations."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from siteledger.llm import substring_dedup
from siteledger.llm.fm_index import FmIndex, RangeMinimum, WaveletTree
from siteledger.llm.substring_dedup import remove_repeated_passages
from siteledger.llm.words import Words
from tests.llm.support import (
    LONG_TEXT,
    TEXT_SCHEMA,
    apply_random_edits,
    generate_text,
    split,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows_equal

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)
SEQUENCES = strategies.lists(strategies.integers(0, 9), min_size=1, max_size=80)


def brute_force_dedup(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows):
        words = split(text)
        ngrams = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed = {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for pos in range(start, start + window_size)
        }
        seen.update(ngrams)
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        retained_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), retained_text, [
            (span[0], span[-1] + 1) for span in spans
        ]


@pytest.mark.parametrize(
    "window, vocabulary, crowd",
    [(13, 5000, 1000), (13, 2, 1000), (13, 3, 4), (4, 9, 1), (1, 900, 3)],
)
def test_matches_brute_force_on_near_duplicates(table, window, vocabulary, crowd):
    rng = random.Random(window)
    texts = [generate_text(seed, rng.randrange(80), vocabulary) for seed in range(60)]
    texts += [
        apply_random_edits(rng.choice(texts), rng, rng.randrange(6), vocabulary)
        for _ in range(140)
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert_rows_equal(
        remove_repeated_passages(table(TEXT_SCHEMA, rows), window=window, crowd=crowd),
        brute_force_dedup(rows, window),
    )


def test_edge_case_rows(table):
    passage = generate_text(0, 13)
    rows = [
        (1, f"{passage} {passage}"),
        (2, passage.replace(" ", "\r\n\t")),
        (3, passage.upper()),
        (4, passage[:-1]),
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, LONG_TEXT),
        (8, f"é\u00a0é {LONG_TEXT} end"),
        (9, "a " * 999),
        (10, "a " * 13),
    ]
    ignored_rows = [(None, passage), (4, None), (3, passage.upper())]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(table(TEXT_SCHEMA, rows + ignored_rows))
    )
    assert_rows_equal(deduplicated_df, brute_force_dedup(rows, 13))


def test_removes_every_occurrence_of_frequent_passage_from_later_documents(table):
    rows = [
        (i, f"{generate_text('shared', 30)} own{i} {generate_text('shared', 30)}")
        for i in range(40)
    ]
    assert_rows_equal(
        remove_repeated_passages(table(TEXT_SCHEMA, rows), crowd=5),
        brute_force_dedup(rows, 13),
    )


def test_empty_input(table):
    assert_rows_equal(remove_repeated_passages(table(TEXT_SCHEMA, [])), [])


def test_line_shared_by_all_documents_does_not_cause_shard_skew(table, monkeypatch):
    rows_per_shard = Counter()
    original_dealt_by = substring_dedup.dealt_by

    def spy_dealt_by(df, column):
        rows_per_shard.update(row.shard for row in df.collect())
        return original_dealt_by(df, column)

    monkeypatch.setattr(substring_dedup, "dealt_by", spy_dealt_by)
    rows = [
        (
            i,
            f"{generate_text(i, 10)} {generate_text('line', 7)} {generate_text(-i, 10, 999)}",
        )
        for i in range(1000)
    ]
    remove_repeated_passages(table(TEXT_SCHEMA, rows), crowd=50)
    assert max(rows_per_shard.values()) < rows_per_shard.total() / 4


@given(
    strategies.lists(
        strategies.none() | strategies.text("ab\0é \n", max_size=40), max_size=8
    )
)
@HYPOTHESIS_SETTINGS
def test_words_are_tokenized_and_hashed_by_full_content(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split(text)]
    assert words.joined(np.arange(len(expected)), words.counts).to_pylist() == [
        " ".join(split(t)) for t in texts
    ]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(SEQUENCES)
@HYPOTHESIS_SETTINGS
def test_wavelet_tree_rank_queries(values):
    queries = [
        (symbol, end) for symbol in set(values) for end in range(len(values) + 1)
    ]
    expected = [
        sum(value < symbol for value in values) + values[:end].count(symbol)
        for symbol, end in queries
    ]
    assert (
        WaveletTree(np.array(values))
        .sorted_rank(*np.array(queries, np.uint32).T)
        .tolist()
        == expected
    )


@given(SEQUENCES)
@HYPOTHESIS_SETTINGS
def test_range_minimum_queries(values):
    queries = [(low, high) for high in range(len(values) + 1) for low in range(high)]
    assert RangeMinimum(np.array(values)).of(*np.array(queries).T).tolist() == [
        min(values[low:high]) for low, high in queries
    ]


@given(strategies.lists(strategies.text("123", max_size=12), min_size=1, max_size=8))
@HYPOTHESIS_SETTINGS
def test_matching_statistics(texts):
    symbols = np.array([int(symbol) for text in texts for symbol in f"{text}0"])
    doc_ids = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
    positions = np.flatnonzero(symbols)
    expected = [
        max(
            length
            for length in range(end + 1)
            if text[end - length : end] in " ".join(texts[:doc_id])
        )
        for doc_id, text in enumerate(texts)
        for end in range(1, len(text) + 1)
    ]
    assert (
        FmIndex(symbols, doc_ids)
        .matching_statistics(symbols, positions + 1, doc_ids[positions])
        .tolist()
        == expected
    )
