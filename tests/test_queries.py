"""Test queries against their reference SQL, where defined, on sample, dirty, random and empty datasets."""

import random
import re
import sys
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from siteledger.queries import discover_queries
from siteledger.session import INLINE_LIST_LIMIT_KEY, ROWS_PER_TASK_KEY
from siteledger.sources.tables import SCHEMAS
from tests.support.frames import assert_rows_equal, run_sql, settings
from tests.support.random_tables import write_random_tables

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
RESULTS_DOC_PATH = Path(__file__).parent.parent / "docs" / "results.md"
LOOKUP_TABLES = {"share_files", "match_rules", "equipment_catalog"}
ROW_ID_COLUMNS = {
    "source_file",
    "row_no",
    "request_id",
    "posted_at",
    "snapshot_date",
    "snapshot_week",
}
# Matches joins without an equi-join key, row-at-a-time Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"


def add_skew_nulls_and_duplicates(rows, rng):
    """Skew about a third of the rows toward one row's values, then inject nulls and duplicate rows."""
    hot_row = dict(
        next(
            row
            for row in rows
            if None not in row.values() and "ТМЦ" not in row.values()
        )
    )
    for row in rows:
        is_hot = rng.random() < 1 / 3
        for column in sorted(row.keys() - ROW_ID_COLUMNS):
            random_value = rng.random()
            if random_value < 0.03:
                row[column] = None
            elif is_hot and random_value < 0.85:
                row[column] = hot_row[column]
    duplicates = [] if "row_no" in hot_row else rng.sample(rows, len(rows) // 10)
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


@pytest.fixture(scope="module")
def rough_dir(data_root, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("rough")
    for name in SCHEMAS:
        arrow_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        if name not in LOOKUP_TABLES:
            arrow_table = pa.Table.from_pylist(
                add_skew_nulls_and_duplicates(
                    arrow_table.to_pylist(), random.Random(name)
                ),
                arrow_table.schema,
            )
        pq.write_table(arrow_table, dataset_dir / f"{name}.parquet")
    return str(dataset_dir)


@pytest.fixture(scope="module")
def random_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("random")
    write_random_tables(dataset_dir, seed=0)
    return str(dataset_dir)


@pytest.fixture(scope="module")
def empty_dir(data_root, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(data_root / "sf0.001" / f"{name}.parquet").empty_table(),
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)


@pytest.fixture(scope="module")
def scalable_plans():
    """Fail if any checkpointed, collected or written DataFrame has an unscalable operator in its physical plan."""

    def with_plan_check(action):
        def wrapper(df):
            assert not re.findall(
                UNSCALABLE_PLAN_PATTERN,
                df._jdf.queryExecution().executedPlan().toString(),
            )
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(DataFrame, name, with_plan_check(getattr(DataFrame, name)))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield


@pytest.fixture
def run_query(spark, scalable_plans, alongside):
    """Return a function that runs the current test case's query in an isolated Spark session."""

    def run(dataset_dir, conf_overrides, name):
        session = spark.newSession()
        with settings(session, conf_overrides):
            return QUERIES[name](session, dataset_dir).toArrow()

    return lambda dataset_dir, conf_overrides=None: alongside(
        partial(run, dataset_dir, conf_overrides or {})
    )


def assert_matches_sql(actual, dataset_dir, name):
    expected = run_sql(dataset_dir, SQL_STATEMENTS[name])
    assert actual.column_names == expected.column_names
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_sample_data(run_query, data_dir, name):
    actual = run_query(data_dir)
    assert actual.num_rows > 0
    assert_matches_sql(actual, data_dir, name)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_with_skew_nulls_and_duplicates_in_non_default_time_zone(
    run_query, rough_dir, name
):
    actual = run_query(
        rough_dir, {ROWS_PER_TASK_KEY: "20", "spark.sql.session.timeZone": "Asia/Tokyo"}
    )
    assert_matches_sql(actual, rough_dir, name)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_values_with_lists_over_inline_limit(
    run_query, random_dir, name
):
    assert_matches_sql(
        run_query(random_dir, {INLINE_LIST_LIMIT_KEY: "2"}), random_dir, name
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != "latest_snapshot_files"]
)
def test_empty_input_returns_documented_columns(run_query, empty_dir, name):
    expected_row_count = (
        1 if name in ("discrepancy_rollup", "approx_register_counts") else 0
    )
    result = run_query(empty_dir)
    assert result.num_rows == expected_row_count
    assert (
        f"| `{name}` | {', '.join(result.column_names)} |"
        in RESULTS_DOC_PATH.read_text("utf-8")
    )


def test_latest_snapshot_files_raises_without_dated_workbooks(spark, empty_dir):
    with pytest.raises(LookupError, match="no file is named like"):
        QUERIES["latest_snapshot_files"](spark, empty_dir)


def test_plan_check_rejects_cross_join_and_unpartitioned_window(spark, scalable_plans):
    df = spark.range(100)
    for unscalable_df in (
        df.join(df.toDF("other")),
        df.selectExpr("rank() OVER (ORDER BY -id)"),
    ):
        with pytest.raises(AssertionError):
            unscalable_df.collect()
