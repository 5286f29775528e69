"""Tests that shards are balanced by byte size, numbered contiguously and partitioned by metadata."""

import random
import zlib
from collections import defaultdict
from itertools import combinations

import pytest

from siteledger.llm.sharding import KdSharding
from tests.llm.support import LONG_TEXT, with_conflicting_columns
from tests.support.frames import assert_rows_equal, settings

SCHEMA = "doc_id bigint, text string, source string, x double, y bigint"


def collect_by_shard(sharding):
    shards = defaultdict(list)
    for row in sharding.assignment().collect():
        shards[row.shard].append(row)
    assert set(shards) <= set(range(sharding.shards))
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def assert_balanced(shards, num_shards):
    sizes = [sum(row.size for row in shards[shard]) for shard in range(num_shards)]
    assert max(sizes) <= 1.06 * min(sizes)


def test_shards_meet_target_size_and_have_disjoint_bounding_boxes(table):
    rng = random.Random(5)
    rows = [
        (i, "é" * rng.randrange(30), None, rng.random(), rng.randrange(10**5))
        for i in range(3000)
    ]
    total_bytes = sum(2 * len(row[1]) + 8 for row in rows)
    shards = collect_by_shard(
        sharding := KdSharding(
            table(SCHEMA, rows), ["x", "y"], target_bytes=total_bytes // 7 + 1
        )
    )
    assert sharding.shards == 7
    assert_balanced(shards, 7)
    shard_coords = [
        [sorted(rows[row.doc_id][axis] for row in shard) for axis in (3, 4)]
        for shard in shards.values()
    ]
    for left, right in combinations(shard_coords, 2):
        assert any(a[-1] <= b[0] or b[-1] <= a[0] for a, b in zip(left, right))
    assert all(
        xs[-1] - xs[0] < 0.7 and ys[-1] - ys[0] < 70_000 for xs, ys in shard_coords
    )


def test_skewed_source_and_text_are_sharded_deterministically(spark, table):
    rows = [
        (i, "copy", "hot", 0.0, 0) if i % 2 else (i, f"t{i}", f"s{i % 9}", 0.0, i % 5)
        for i in range(3000)
    ]
    sharding = KdSharding(table(SCHEMA, rows), ["source", "y"], shards=6)
    assert_balanced(shards := collect_by_shard(sharding), 6)
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        reordered_sharding = KdSharding(
            table(SCHEMA, rows[::-1]), ["source", "y"], shards=6
        )
        assert_rows_equal(reordered_sharding.assignment(), sum(shards.values(), []))


def test_edge_case_rows_are_all_assigned_and_written(spark, table, output):
    rows = [
        (1, None, None, None, None),
        (None, "", "a", float("nan"), 1),
        (2, LONG_TEXT, "b", float("inf"), -(2**62)),
    ]
    rows += [(3, "twice", "a", 1.5, 2**62)] * 2
    sharding = KdSharding(
        with_conflicting_columns(table(SCHEMA, rows)), ["source", "x", "y"], shards=8
    )
    assigned_rows = sum(collect_by_shard(sharding).values(), [])
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_rows_equal(
        [row[:3] for row in assigned_rows],
        [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded_docs],
    )
    sharding.write(output)
    written_df = spark.read.parquet(output).select("doc_id", "size", "shard")
    assert_rows_equal(
        written_df, [(row.doc_id, "size", row.shard) for row in assigned_rows]
    )


def test_empty_input(table):
    assert_rows_equal(KdSharding(table(SCHEMA, []), ["x"], shards=3).assignment(), [])


def test_rejects_empty_dimension_list(table):
    with pytest.raises(ValueError, match="dimension"):
        KdSharding(table(SCHEMA, []), [])
