"""Tests for table sinks, JSON output and the shared checkpoint directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from siteledger.session import materialize, resolve_output_dir, get_checkpoint_dir
from siteledger.sinks.layers import LayeredLog, LayeredTable
from siteledger.sinks.records import publish_json
from siteledger.sinks.tables import CommitLog, ParquetTable, store
from tests.support.frames import assert_rows_equal

SCHEMA = "name string, n int, part int"


@pytest.fixture
def stored(spark, table, output):
    parquet_table = ParquetTable(
        spark, f"{output}/t", SCHEMA, partition_by=("part",), key=("name",)
    )
    assert parquet_table.read().isEmpty()
    parquet_table.upsert(
        table(SCHEMA, [("a", 1, 0), ("a", 2, 0), ("b", 3, 0), ("c", 4, 1), ("d", 5, 2)])
    )
    return parquet_table


def test_upsert_replaces_all_rows_for_key_without_rewriting_other_partitions(
    table, stored, either_list_size
):
    original_files = set(Path(stored.path, "part=2").iterdir())
    for _ in range(2):
        stored.upsert(table(SCHEMA, [("a", 9, 0), ("e", 6, 1)]))
        assert_rows_equal(
            stored.read(),
            [("a", 9, 0), ("b", 3, 0), ("c", 4, 1), ("e", 6, 1), ("d", 5, 2)],
        )
    assert set(Path(stored.path, "part=2").iterdir()) == original_files
    assert_rows_equal(stored.spark.read.parquet(stored.path), stored.read())


def test_upsert_can_move_a_key_and_empty_a_partition(table, stored):
    stored.upsert(table(SCHEMA, [("c", 4, 7)]), keys=table("name string", [("d",)]))
    assert_rows_equal(
        stored.read(), [("a", 1, 0), ("a", 2, 0), ("b", 3, 0), ("c", 4, 7)]
    )


def test_interrupted_partition_overwrite_loses_no_data(table, stored, monkeypatch):
    replace_partitions = ParquetTable.replace_partitions

    def corrupt_and_interrupt(self, df):
        replace_partitions(self, table(SCHEMA, [("half-written", 0, 0)]))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "replace_partitions", corrupt_and_interrupt)
        stored.upsert(table(SCHEMA, [("a", 9, 0)]))
    stored.upsert(table(SCHEMA, [("d", 6, 2)]))
    assert_rows_equal(
        stored.read(), [("a", 9, 0), ("b", 3, 0), ("c", 4, 1), ("d", 6, 2)]
    )


def test_layered_table_keeps_latest_rows_per_key_across_compactions_and_replays(
    spark, table, output
):
    layered_table = LayeredTable(spark, output, SCHEMA, ["name"])
    latest_by_key = {}
    for batch_id in range(18):
        rows = [(f"key {batch_id % 7}", batch_id, part) for part in range(batch_id % 3)]
        for _ in range(2 if batch_id in (3, 4, 15) else 1):
            layered_table.add(table(SCHEMA, rows), batch_id)
        latest_by_key.update({row[0]: rows for row in rows})
        if batch_id in (2, 4, 14, 15, 17):
            assert_rows_equal(
                layered_table.read().drop("batch_id"), sum(latest_by_key.values(), [])
            )
    assert len(list(Path(output).glob("layer_*"))) == 7
    assert_rows_equal(
        layered_table.read(among=table("name string", [("key 3",)])).drop("batch_id"),
        latest_by_key["key 3"],
    )


def test_layered_log_keeps_all_rows(spark, table, output):
    log = LayeredLog(spark, output, SCHEMA, ["name"])
    for batch_id in range(5):
        assert log.read().count() == batch_id
        log.add(table(SCHEMA, [("a", batch_id, 0)]), batch_id)
    assert_rows_equal(log.read(4).select("n"), zip(range(4)))


def test_commit_log_records_each_completed_key_once(spark, table, output):
    commit_log = CommitLog(spark, f"{output}/done", "name string")
    for _ in range(2):
        commit_log.mark_done(table(SCHEMA, [("a", 1, 0), ("a", 2, 0)]))
    assert_rows_equal(commit_log.read(), [("a",)])
    assert_rows_equal(
        commit_log.pending(table(SCHEMA, [("a", 1, 0), ("b", 2, 0)])), [("b", 2, 0)]
    )


def test_store_overwrites_table_and_preserves_other_files(table, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    store(table(SCHEMA, [("a", 1, 0)]), str(tmp_path), "t")
    assert_rows_equal(
        store(table(SCHEMA, [("b", 2, 0)]), str(tmp_path), "t"), [("b", 2, 0)]
    )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_json_preserves_nulls_and_non_ascii_text(table, output):
    rows = [('Модуль\u00a0"1"\n', [(None, 2**62)]), (None, []), ("", [("", None)])]
    assert_rows_equal(
        publish_json(
            table("name string, parts array<struct<a:string,b:bigint>>", rows),
            output,
            "records",
        ),
        rows,
    )
    lines = [
        line
        for path in Path(output, "records").glob("*.json")
        for line in path.read_text("utf-8").splitlines()
    ]
    assert any("Модуль" in line for line in lines)
    assert {"name": None, "parts": []} in map(json.loads, lines)
    assert {"name": "", "parts": [{"a": "", "b": None}]} in map(json.loads, lines)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert checkpoint_dir in resolve_output_dir(spark, None)
    assert (
        checkpoint_dir
        in materialize(spark.range(3))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )


def make_stub_session(master, conf):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))
