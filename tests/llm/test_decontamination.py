"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re
from itertools import groupby

import pytest

from siteledger.llm.decontamination import find_contamination
from tests.llm.support import (
    LONG_TEXT,
    TEXT_SCHEMA,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows_equal

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return tuple(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", lower_ascii(text)))


def brute_force_search(rows, items, window_size):
    ngrams = {
        (item_id, words[start : start + window_size])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items)
        for start in range(max(len(words) - window_size + 1, bool(words)))
    }
    for doc_id, text in set(rows):
        words = tokenize(text)
        matches = [
            (item_id, start, len(ngram))
            for item_id, ngram in ngrams
            for start in range(len(words))
            if words[start : start + len(ngram)] == ngram
        ]
        covered = sorted(
            {
                pos
                for _, start, length in matches
                for pos in range(start, start + length)
            }
        )
        spans = [
            [pos for _, pos in span]
            for _, span in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
        ]
        item_ids = sorted(
            {str(item_id) for item_id, _, _ in matches if item_id is not None}
        )
        flagged = bool(covered) and 20 * len(covered) >= len(words)
        yield doc_id, len(words), len(covered), [
            (span[0], span[-1] + 1) for span in spans
        ], item_ids, flagged


@pytest.mark.parametrize("block_bytes", [2**27, 2000])
def test_matches_brute_force_on_small_vocabulary(table, block_bytes):
    rng = random.Random(7)
    items = [
        (i, generate_text(i, length, 4))
        for i, length in enumerate([3, 4, 5, 6, 9, 12, 20, 20, 7, 5, 8])
    ]
    items += [(20, "w4"), (21, "w5 w0")]
    rows = [
        (i, generate_text(100 + i, rng.randrange(60), rng.randrange(2, 7)))
        for i in range(200)
    ]
    result_df = find_contamination(
        table(TEXT_SCHEMA, rows),
        table(ITEM_SCHEMA, items),
        window=5,
        block_bytes=block_bytes,
    )
    assert_rows_equal(result_df, brute_force_search(rows, items, 5))


def test_edge_cases_and_contamination_ratio_at_threshold(table):
    passage = "Été " + generate_text(0, 12)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, "no id here"),
        (1, None),
        (2, " ... "),
    ]
    rows = [
        (1, f"{generate_text(1, 247)} {passage}"),
        (2, f"{passage.replace(' ', '_,').replace('w', 'W')} {generate_text(1, 248)}"),
        *[
            (3, passage.lower()),
            (4, None),
            (5, ""),
            (None, passage),
            (6, "No id, here!"),
            (6, "No id, here!"),
        ],
        *[(7, f"{LONG_TEXT} {passage}"), (8, passage), (8, "another text")],
    ]
    result_df = find_contamination(
        *[
            with_conflicting_columns(table(*args))
            for args in [(TEXT_SCHEMA, rows), (ITEM_SCHEMA, items)]
        ]
    )
    expected = list(brute_force_search(rows, items, 13))
    assert {row[0] for row in expected if row[-1]} == {1, None, 6, 8}
    assert_rows_equal(result_df, expected)


def test_empty_documents_or_benchmark_items(table):
    assert_rows_equal(
        find_contamination(table(TEXT_SCHEMA, []), table(ITEM_SCHEMA, [(1, "a")])), []
    )
    assert_rows_equal(
        find_contamination(table(TEXT_SCHEMA, [(1, "a b")]), table(ITEM_SCHEMA, [])),
        [(1, 2, 0, [], [], False)],
    )
