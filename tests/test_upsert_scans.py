"""Test file scan counts and row retention for `ParquetTable.upsert`."""

import pytest

from siteledger.sinks.tables import ParquetTable
from tests.support.frames import assert_rows_equal

SCHEMA = "name string, value int, part int"


@pytest.fixture
def stored(spark, table, output):
    target_table = ParquetTable(
        spark, f"{output}/rows", SCHEMA, partition_by=("part",), key=("name",)
    )
    target_table.upsert(
        table(
            SCHEMA,
            [
                ("a", None, 1),
                ("a", None, 1),
                ("b", 1, 1),
                ("c", 1, 2),
                ("d", 1, 3),
                ("e", 1, 4),
            ],
        )
    )
    return target_table


def test_upsert_publishes_staged_rows_with_single_scan(stored, table, monkeypatch):
    scan_counts = []
    original_replace_partitions = ParquetTable.replace_partitions

    def spy_replace_partitions(self, df):
        scan_counts.append(
            df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        )
        original_replace_partitions(self, df)

    monkeypatch.setattr(ParquetTable, "replace_partitions", spy_replace_partitions)
    stored.upsert(table(SCHEMA, [("c", 2, 1)]))
    assert scan_counts == [1]


def test_upsert_retains_only_listed_keys_and_writes_placeholder_only_to_emptied_partitions(
    spark, stored, table
):
    retained_keys_df = table(
        "name string", [("a",), ("a",), ("d",), ("e",), ("unknown",), (None,)]
    )
    stored.upsert(
        table(SCHEMA, [("d", 2, 3), ("d", 2, 3), (None, 5, 3)]), keep=retained_keys_df
    )
    expected = [("a", None, 1), ("a", None, 1), ("d", 2, 3), ("d", 2, 3), ("e", 1, 4)]
    assert_rows_equal(spark.read.parquet(stored.path), [*expected, (None, None, 2)])

    stored.upsert(table(SCHEMA, []), keep=retained_keys_df.limit(0))
    assert_rows_equal(stored.read(), [])
