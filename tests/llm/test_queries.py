"""Tests that corpus queries match their reference SQL and that native Spark queries use no Python operators."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.classic.dataframe import DataFrame

from siteledger.llm import queries
from tests.llm.support import run_sql
from tests.support.frames import assert_rows_equal


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame that is written or collected."""
    captured_plans = []

    def with_plan_capture(action):
        return lambda df: captured_plans.append(
            df._jdf.queryExecution().executedPlan().toString()
        ) or action(df)

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            DataFrame, name, with_plan_capture(getattr(DataFrame, name))
        )
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )
    return captured_plans


def assert_operators_absent(operator_pattern, plans):
    assert plans and not re.findall(
        f"CartesianProduct|NestedLoopJoin|{operator_pattern}", "\n".join(plans)
    )


@pytest.mark.parametrize("name", ["near_duplicate_classes", "repeated_passages"])
def test_numpy_queries_match_reference_sql(spark, data_dir, plans, name):
    expected = run_sql(data_dir, getattr(queries, f"{name.upper()}_SQL"))
    actual = getattr(queries, name)(spark, data_dir)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)
    assert_operators_absent("BatchEvalPython", plans)


@pytest.mark.parametrize("name", ["exact_copies", "benchmark_contamination"])
def test_native_spark_queries_match_reference_sql(spark, data_dir, plans, name):
    expected = run_sql(data_dir, getattr(queries, f"{name.upper()}_SQL"))
    actual = getattr(queries, name)(spark, data_dir)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)
    assert_operators_absent("Python|Arrow|Pandas|ExistingRDD", plans)


def test_sample_corpus_splits_into_24_balanced_shards(spark, data_root, plans):
    assignment_df = queries.document_shards(spark, str(data_root / "sf0.1"))
    assert assignment_df.columns == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    shard_sizes = dict(
        assignment_df.groupBy("shard")
        .agg(F.sum(when(col("slot") >= 0, col("size"))))
        .collect()
    )
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.05 * min(shard_sizes.values())
    assert_operators_absent("Python|Arrow|Pandas|ExistingRDD", plans)


def test_every_sample_page_has_verdict_and_reputation_score(spark, data_dir, plans):
    verdict_rows = queries.url_verdicts(spark, data_dir).collect()
    assert len(verdict_rows) == 250 and {row.verdict for row in verdict_rows} == {
        "allow",
        "block",
    }
    assert all(0 < row.bad_share_bound < row.bad_share < 0.5 for row in verdict_rows)
    assert_operators_absent("Python|Arrow|Pandas|ExistingRDD", plans)
