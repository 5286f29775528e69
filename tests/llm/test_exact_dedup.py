"""Tests for exact deduplication and the Misra-Gries heavy-hitters summary."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from siteledger.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    TEXT_SCHEMA,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows_equal

ROWS = [
    *[
        (doc_id, "A hot text" if doc_id % 2 else "a HOT text")
        for doc_id in range(100, 160)
    ],
    *[(doc_id, f"rare {doc_id // 2}") for doc_id in range(200, 290)],
    *[
        (159, "A hot text"),
        (None, "a hot text"),
        (None, "only without an id"),
        (None, "only without an id"),
    ],
    *[(1, None), (2, ""), (3, " "), (4, "Été"), (5, "été"), (6, "ÉTé"), (6, "ÉTé")],
    *[(7, LONG_TEXT), (8, LONG_TEXT.upper()), (9, f"{LONG_TEXT}.")],
]


def marks(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[sha256(lower_ascii(text).encode()).hexdigest()].append(doc_id)
    keep_ids = {
        digest: max(set(ids) - {None}, default=None)
        for digest, ids in ids_by_digest.items()
    }
    return [
        (doc_id, keep_ids[digest], len(ids), doc_id == keep_ids[digest], digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("counters", [0, 4, 4096])
def test_duplicate_flags_are_independent_of_broadcast_digest_count(table, counters):
    assert_rows_equal(
        mark_exact_duplicates(
            with_conflicting_columns(table(TEXT_SCHEMA, ROWS)), counters=counters
        ),
        marks(ROWS),
    )


def test_keeps_one_row_per_text_and_preserves_all_columns(table):
    expected_rows = {
        row
        for row in ROWS
        if (row[0], sha256(lower_ascii(row[1]).encode()).hexdigest())
        in expected_retained_docs(ROWS)
    }
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(table(TEXT_SCHEMA, ROWS)), counters=4
    )
    assert_rows_equal(
        deduplicated_df, [(*row, *CONFLICTING_COLUMN_NAMES) for row in expected_rows]
    )


def expected_retained_docs(rows):
    return {(keep_id, digest) for _, keep_id, _, _, digest in marks(rows)}


def test_empty_input(table):
    assert_rows_equal(mark_exact_duplicates(table(TEXT_SCHEMA, [])), [])


def test_misra_gries_respects_size_and_error_bounds(table):
    rng, counters = random.Random(3), 9
    values = [int(rng.paretovariate(0.6)) % 10**6 for _ in range(3000)]
    estimated_counts = dict(
        misra_gries(
            table("id int, value int", list(enumerate(values))), "value", counters
        ).collect()
    )
    assert 0 < len(estimated_counts) <= counters
    for value, count in Counter(values).items():
        assert (
            count - len(values) / (counters + 1)
            <= estimated_counts.get(value, 0)
            <= count
        )
