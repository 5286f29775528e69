"""Test operators against reference implementations, using keys that fit in one task and hot keys that must be split."""

import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from siteledger.operators import snapshots
from siteledger.operators.graphs import connected_groups, find_reachable_nodes
from siteledger.operators.joins import (
    fan_out_join,
    join_and_expand_units,
    semi_join,
    lookup_join,
)
from siteledger.operators.labelling import Catalog
from siteledger.operators.matching import match_patterns
from siteledger.operators.nesting import nest_by_key, nest_paginated
from siteledger.operators.ordering import pair_units_by_rank, with_running_total
from siteledger.operators.rows import replicate_rows
from siteledger.operators.similarity import find_similar_names
from siteledger.session import ROWS_PER_TASK_KEY
from tests.support.frames import assert_rows_equal, get_executed_plan, settings


def get_max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_native_join(table, how):
    df = table(
        "a string, b int, n int",
        [("x", 1, 1), ("x", 1, 2), ("x", None, 3), (None, None, 4), ("y", 1, 5)],
    )
    lookup_df = table(
        "a string, b int, v string",
        [("x", 1, "hit"), ("x", None, "never"), (None, None, "never")],
    )
    assert_rows_equal(
        lookup_join(df, lookup_df, ["a", "b"], how), df.join(lookup_df, ["a", "b"], how)
    )


def test_lookup_join_enables_aqe_skew_join_against_aggregated_table(spark):
    df = spark.range(0, 90_000, numPartitions=16).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" not in get_executed_plan(df.join(counts_df, "key", "left"))
        assert "skew=true" in get_executed_plan(lookup_join(df, counts_df, ["key"]))


def test_semi_join_matches_special_characters_literally(table, either_list_size):
    key_rows = [("it's \\ ${x}",), ("отчёт",), ("",)]
    df = table("name string", [*key_rows, ("other",), (None,)])
    assert_rows_equal(
        semi_join(df, table("name string", [*key_rows, *key_rows, (None,)]), "name"),
        key_rows,
    )
    assert_rows_equal(semi_join(df, table("name string", []), "name"), [])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_native_join(table, either_key_size, how):
    row_counts = {
        "both": (9, 7),
        "wide": (1, 12),
        "tall": (12, 1),
        "alone": (9, 0),
        "unused": (0, 9),
        "small": (1, 1),
        None: (6, 6),
    }
    left_df = table(
        "key string, l int",
        [(key, n // 2) for key, (count, _) in row_counts.items() for n in range(count)],
    )
    right_df = table(
        "key string, r int",
        [
            (key, n // 2 or None)
            for key, (_, count) in row_counts.items()
            for n in range(count)
        ],
    )
    assert_rows_equal(
        fan_out_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )


@pytest.mark.parametrize(
    "left_rows, right_rows", [(400, 400), (1, 100_000), (100_000, 1)]
)
def test_fan_out_join_distributes_hot_key_across_partitions(
    spark, left_rows, right_rows
):
    left_df = spark.range(0, left_rows, numPartitions=1).select(
        (col("id") < 0).alias("key"), col("id").alias("l")
    )
    right_df = spark.range(0, right_rows, numPartitions=1).select(
        (col("id") < 0).alias("key"), col("id").alias("r")
    )
    with settings(spark, {ROWS_PER_TASK_KEY: "1000"}):
        assert (
            get_max_partition_fraction(fan_out_join(left_df, right_df, ["key"], "left"))
            < 0.3
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_and_expand_units_matches_join_of_replicated_rows(
    table, either_key_size, how
):
    left_df = table(
        "key string, l int, units bigint",
        [("a", 1, 7), ("a", 1, 2), ("b", 2, 5), ("c", 3, 0), (None, 4, 3)],
    )
    right_df = table(
        "key string, r int, units bigint",
        [("a", 1, 4), ("a", None, 1), ("b", 2, 0), ("c", 3, 1), (None, 4, 2)],
    )
    expected_df = replicate_rows(left_df, "units").join(
        replicate_rows(right_df, "units"), "key", how
    )
    assert_rows_equal(
        join_and_expand_units(left_df, right_df, ["key"], how), expected_df
    )


def test_join_and_expand_units_distributes_large_pair_without_shuffling_output(
    spark, table
):
    left_df, right_df = (
        table(f"key string, {side} int, units bigint", [("a", 1, 2000)])
        for side in "lr"
    )
    with settings(spark, {ROWS_PER_TASK_KEY: "2500"}):
        joined_df = join_and_expand_units(left_df, right_df, ["key"], "left")
    assert get_max_partition_fraction(joined_df) < 0.3
    assert (
        "Exchange"
        not in joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Join")[0]
    )


def test_replicate_rows(table, either_key_size):
    df = table(
        "name string, n bigint",
        [("a", 5), ("a", 1), (None, 2), ("none", 0), ("minus", -1), ("null", None)],
    )
    assert_rows_equal(replicate_rows(df, "n"), [("a",)] * 6 + [(None,)] * 2)


def test_replicate_rows_distributes_large_count_across_partitions(table):
    assert (
        get_max_partition_fraction(
            replicate_rows(table("name string, n bigint", [("a", 3_000_000)]), "n")
        )
        < 0.2
    )


def test_running_total(table, either_key_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", None, "a", "b"]), position, rng.randrange(5))
        for position in range(200)
    ]
    totals, expected = Counter(), []
    for key, position, weight in rows:
        totals[key] += weight
        expected.append((key, position, weight, totals[key]))
    shuffled_df = table(
        "key string, position int, weight bigint", rng.sample(rows, len(rows))
    )
    assert_rows_equal(
        with_running_total(shuffled_df, ["key"], ["position"], col("weight"), "total"),
        expected,
    )


def test_pair_units_by_rank(table, either_key_size):
    rng = random.Random(2)
    sides = [
        [
            (key, f"{prefix}{n:02}", rng.choice([1, 1, 2, 128, 700]))
            for key in keys
            for n in range(rng.randrange(3, 20))
        ]
        for prefix, keys in (("l", "abc"), ("r", "bcd"))
    ]
    expected = Counter()
    for key in "abcd":
        expanded_units = [
            [name for k, name, units in side if k == key for _ in range(units)]
            for side in sides
        ]
        expected.update((key, *pair) for pair in zip(*expanded_units))
    left_df = table("key string, l string, units bigint", sides[0])
    right_df = table("key string, r string, units bigint", sides[1])
    assert_rows_equal(
        pair_units_by_rank(left_df, right_df, ["key"]),
        [(*pair, units) for pair, units in expected.items()],
    )


def test_snapshot_calendar_and_as_of_dates(table):
    first = date(2025, 1, 9)
    second = date(2025, 1, 20)
    snapshots_df = table("taken date", [(second,), (first,), (second,)])
    assert snapshots.dates(snapshots_df, "taken") == [first, second]
    assert_rows_equal(
        snapshots.build_snapshot_calendar(snapshots_df, "taken"),
        [(first, 0, None, second), (second, 1, first, None)],
    )
    as_of_dates = {
        date(2025, 1, 8): None,
        first: first,
        date(2025, 1, 19): first,
        date(2030, 1, 1): second,
    }
    assert_rows_equal(
        snapshots.resolve_as_of_dates(
            table("day date", [(day,) for day in as_of_dates] * 2),
            snapshots_df,
            "taken",
        ),
        as_of_dates.items(),
    )


def test_match_patterns_returns_all_matches_within_source(table, either_list_size):
    texts_df = table(
        "source string, text string",
        [("a", "Модем DVK2"), ("a", "fan"), ("b", "DVK2"), ("a", None)],
    )
    patterns_df = table(
        "source string, pattern string, id bigint",
        [("a", "МОДЕМ", 1), ("a", r"dvk\d$", 2), ("b", "", 3)],
    )
    matched_df = match_patterns(texts_df, patterns_df).select("source", "text", "id")
    assert_rows_equal(
        matched_df, [("a", "Модем DVK2", 1), ("a", "Модем DVK2", 2), ("b", "DVK2", 3)]
    )


def test_match_patterns_agrees_with_python_re_on_random_patterns(
    table, either_list_size
):
    rng = random.Random(5)
    regex_tokens = [
        "a",
        "b",
        "Ж",
        " ",
        "a?",
        "b*",
        "ж+",
        "a{0,2}",
        ".",
        "[aж]",
        "(a|b)",
        "|",
        r"\s",
        r"\b",
        "^",
        "$",
    ]
    patterns = ["".join(rng.choices(regex_tokens, k=4)) for _ in range(300)]
    texts = [
        "".join(rng.choices("aAbжЖ \u00a0\n", k=rng.randrange(1, 6)))
        for _ in range(100)
    ]
    patterns_df = table(
        "source string, pattern string, id int",
        [("s", pattern, n) for n, pattern in enumerate(patterns)],
    )
    matched_df = match_patterns(
        table("source string, text string", [("s", text) for text in texts]),
        patterns_df,
    )
    expected = [
        (text, n)
        for text in texts
        for n, pattern in enumerate(patterns)
        if re.search(pattern, text, re.I)
    ]
    assert_rows_equal(matched_df.select("text", "id"), expected)


SEARCH_TERMS = [
    (5, "JBBA X"),
    (1, "JBBA"),
    (2, "ЩРК-4"),
    (3, "jbba"),
    (4, "Y+"),
    (6, None),
    (7, ""),
    (8, "İzσ"),
    (9, "Q"),
]


def test_catalog_labels_with_canonical_and_original_spelling(table, either_list_size):
    expected = [
        ("плата jbba x", "JBBA", "jbba"),
        ("щрк-4 JBBA", "ЩРК-4", "щрк-4"),
        ("ß😀 YY y+", "Y+", "y+"),
        ("izς", "İzσ", "izς"),
        ("x" * 5000 + "q", "Q", "q"),
        ("JBB", None, None),
        ("", None, None),
        (None, None, None),
    ] * 2
    catalog = Catalog(table("equipment_catalog", SEARCH_TERMS))
    labelled_df = catalog.label(
        table("name string", [row[:1] for row in expected]), "name"
    )
    assert_rows_equal(
        catalog.label(labelled_df, "name", canonical=False, into="spelled"), expected
    )


def test_catalog_removes_terms_from_text(table, either_list_size):
    expected = [("a jbba x b JBBA y+", "a   b    "), ("plain", "plain"), (None, None)]
    assert_rows_equal(
        Catalog(table("equipment_catalog", SEARCH_TERMS)).cut_out(
            table("name string", [row[:1] for row in expected]), "name", "rest"
        ),
        expected,
    )


def test_connected_components(table):
    rng = random.Random(3)
    nodes = [f"n{number:04}" for number in rng.sample(range(1000), 1000)]
    chain = nodes[:400]
    star = nodes[400:700]
    cycle = nodes[700:720]
    paired_nodes = nodes[720:]
    components = [
        chain,
        star,
        cycle,
        *[paired_nodes[start : start + 2] for start in range(0, len(paired_nodes), 2)],
    ]
    edges = [
        *zip(chain, chain[1:]),
        *[(node, star[0]) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [tuple(pair) for pair in components[3:]] * 2 + [
        ("self", "self"),
        (None, chain[0]),
    ]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    components_df = connected_groups(table("a string, b string", edges))
    assert_rows_equal(components_df, expected)
    # A plan size estimate that compounds across iterations would stall query planning for longer chains.
    assert (
        components_df._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .simpleString()
        .endswith("KiB")
    )


def test_find_reachable_nodes(table, either_key_size):
    edges = [
        ("x", "a", "b"),
        ("x", "b", "c"),
        ("x", "c", "a"),
        ("x", "c", "d"),
        ("x", "s", "d"),
        ("x", "z", "a"),
        ("y", "a", "q"),
    ]
    start_nodes_df = table(
        "key string, node string", [("x", "a"), ("x", "s"), ("y", "a")]
    )
    reachable_df = find_reachable_nodes(
        table("key string, node string, peer string", edges), start_nodes_df, "key"
    )
    assert_rows_equal(
        reachable_df,
        [
            ("x", "a", 0),
            ("x", "s", 0),
            ("x", "b", 1),
            ("x", "d", 1),
            ("x", "c", 2),
            ("y", "a", 0),
            ("y", "q", 1),
        ],
    )


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_find_similar_names_matches_brute_force_jaccard(
    table, either_key_size, threshold
):
    rng = random.Random(4)
    left, right = (
        {"".join(rng.choices("ab😀", k=rng.randrange(1, 14))) for _ in range(150)}
        for _ in range(2)
    )
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in left | right
    }
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in product(left, right)
        if trigrams[a]
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= threshold]
    assert any(pair[2] == threshold for pair in expected)
    assert_rows_equal(
        find_similar_names(
            table("l string", list(zip(left))),
            table("r string", list(zip(right))),
            threshold,
        ),
        expected,
    )


def test_nest_by_key_sorts_preserves_duplicates_and_fills_missing_keys(table):
    child_dfs = {
        "xs": table(
            "key string, x string",
            [("a", "2"), ("a", None), ("a", "2"), ("a", "10"), ("other", "1")],
        ),
        "ys": table("key string, y int", [("a", 1)]),
    }
    nested_df = nest_by_key(child_dfs, "key", table("key string", [("a",), ("bare",)]))
    assert_rows_equal(
        nested_df,
        [
            ("a", [("a", None), ("a", "10"), ("a", "2"), ("a", "2")], [("a", 1)]),
            ("bare", [], []),
        ],
    )


def test_concatenated_pages_match_unpaginated_result(table, either_key_size):
    child_dfs = {
        "xs": table(
            "key string, x int",
            [("a", min(number, 6)) for number in range(20)] + [("b", None)],
        ),
        "ys": table("key string, y int", [("a", 2), ("a", 1), ("c", 1)]),
    }
    arrays_by_key = defaultdict(lambda: ([], []))
    for page in nest_paginated(child_dfs, "key", 4).orderBy("page").collect():
        assert 0 < max(len(page.xs), len(page.ys)) <= 4
        arrays_by_key[page.key][0].extend(page.xs)
        arrays_by_key[page.key][1].extend(page.ys)
    assert_rows_equal(
        nest_by_key(child_dfs, "key"),
        [(key, *arrays) for key, arrays in arrays_by_key.items()],
    )
