"""Test that streaming jobs produce the same tables regardless of input batching or restarts."""

import os
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from siteledger.operators.labelling import Catalog
from siteledger.queries import streams
from siteledger.sources.tables import SCHEMAS, Tables
from siteledger.streaming import movements, sequences, totals
from tests.support import sample
from tests.support.files import build_share_file_rows, build_report_workbook
from tests.support.frames import create_arrow_table, assert_rows_equal, run_sql
from tests.support.requests import (
    install,
    timestamp_at,
    make_removal_item,
    make_request_row,
)

JOBS = {
    "movement_reports": (
        "movement_requests",
        lambda stream_df, tables, output: movements.build_report_lines_job(
            stream_df, output
        ),
    ),
    "asset_location": (
        "movement_requests",
        lambda stream_df, tables, output: movements.build_asset_locations_job(
            stream_df, output
        ),
    ),
    "daily_activity": (
        "movement_requests",
        lambda stream_df, tables, output: movements.daily_activity(stream_df, output),
    ),
    "stock_drawdown": (
        "movement_requests",
        lambda stream_df, tables, output: movements.stock_drawdown(
            stream_df, tables.read("warehouse_stock"), output
        ),
    ),
    "reinstalled_assets": (
        "movement_requests",
        lambda stream_df, tables, output: sequences.reinstalled_assets(
            stream_df, output
        ),
    ),
    "resent_requests": (
        "movement_requests",
        lambda stream_df, tables, output: sequences.resent_requests(stream_df, output),
    ),
    "current_census": (
        "radio_hw",
        lambda stream_df, tables, output: totals.current_census(
            stream_df, tables.catalog(), output
        ),
    ),
}


class FileStreamSource:
    """A streaming source table that appends one Parquet file per `deliver` call."""

    def __init__(self, spark, base_dir, name):
        self.name = name
        self.path = base_dir / f"{name}.parquet"
        self.numbers = count()
        self.path.mkdir()
        self.stream = Tables(spark, str(base_dir)).stream(name)

    def deliver(self, rows):
        rows = (
            create_arrow_table(SCHEMAS[self.name], rows)
            if isinstance(rows, list)
            else rows
        )
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(rows, self.path / ".arriving")
        (self.path / ".arriving").rename(self.path / f"{next(self.numbers)}.parquet")


def fail_before_commit(job):
    """Run the job until it writes a micro-batch, then fail before Spark commits it to the checkpoint."""

    def write_batch_and_fail(batch_df, batch_id):
        job.store_batch(batch_df, batch_id)
        raise InterruptedError("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(job, store_batch=write_batch_and_fail).catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_input_with_restarts_matches_reference_sql(
    spark, data_dir, tmp_path_factory, alongside, name
):
    def run_in_two_batches(name):
        session = spark.newSession()
        base_dir = tmp_path_factory.mktemp(name, numbered=False)
        table_name, build_job = JOBS[name]
        rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        source = FileStreamSource(session, base_dir, table_name)
        shuffled_indices = random.Random(name).sample(
            range(rows.num_rows), rows.num_rows
        )
        job = build_job(
            source.stream, Tables(session, data_dir), str(base_dir / "output")
        )
        for batch_index in range(2):
            source.deliver(rows.take(shuffled_indices[batch_index::2]))
            fail_before_commit(job)
            job.catch_up()
        return job.catch_up()

    assert_rows_equal(
        alongside(run_in_two_batches),
        run_sql(data_dir, getattr(streams, f"STREAM_{name.upper()}_SQL")),
    )


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_after_large_batch_writes_incrementally(
    spark, data_dir, tmp_path_factory, alongside, name
):
    def count_rows_written_per_batch(name):
        session = spark.newSession()
        base_dir = tmp_path_factory.mktemp(f"small_{name}", numbered=False)
        table_name, build_job = JOBS[name]
        rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
        source = FileStreamSource(session, base_dir, table_name)
        job = build_job(
            source.stream, Tables(session, data_dir), str(base_dir / "output")
        )
        row_counts = []
        for batch in (rows[:-2], rows[-2:]):
            files_before = set(base_dir.glob("output/**/*.parquet"))
            source.deliver(batch)
            job.catch_up()
            files_after = set(base_dir.glob("output/**/*.parquet"))
            assert files_before <= files_after
            row_counts.append(
                sum(
                    pq.read_metadata(path).num_rows
                    for path in files_after - files_before
                )
            )
        return row_counts

    large_batch_count, small_batch_count = alongside(count_rows_written_per_batch)
    assert small_batch_count <= large_batch_count / 10


def test_late_request_merges_two_session_windows(spark, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, "movement_requests")
    job = sequences.resent_requests(source.stream, output)
    source.deliver(
        [
            make_request_row(5),
            make_request_row(6, seconds=600),
            make_request_row(7, seconds=1800),
            make_request_row(8, seconds=1801),
        ]
    )
    source.deliver([make_request_row(9, seconds=2401, microseconds=1)] * 2)
    assert_rows_equal(job.catch_up().select("request_id", "requests"), [(5, 2), (7, 2)])
    source.deliver([make_request_row(1, seconds=1200), make_request_row(5)])
    assert_rows_equal(
        job.catch_up(), [(1, timestamp_at(), timestamp_at(seconds=1801), 5)]
    )


def test_reinstall_window_excludes_removal_time_and_includes_thirty_day_bound(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, "movement_requests")
    job = sequences.reinstalled_assets(source.stream, output)
    time_offsets = [
        {},
        {"microseconds": 1},
        {"hours": 720},
        {"hours": 720, "microseconds": 1},
        {"hours": -1},
    ]
    source.deliver(
        [
            make_request_row(
                request_id, install("A", "NS02"), install("ТМЦ", "NS02"), **offset
            )
            for request_id, offset in enumerate(time_offsets)
        ]
    )
    assert job.catch_up().isEmpty()
    for _ in range(2):
        source.deliver(
            [
                make_request_row(
                    9, make_removal_item("A", "NS01"), make_removal_item("ТМЦ", "NS01")
                )
            ]
        )
        assert_rows_equal(
            job.catch_up().select("asset_id", "removal_request", "install_request"),
            [("A", 9, 1), ("A", 9, 2)],
        )


def test_census_keeps_latest_snapshot_per_site(spark, table, tmp_path, output):
    old_date = date(2025, 2, 3)
    new_date = date(2025, 2, 10)
    source = FileStreamSource(spark, tmp_path, "radio_hw")
    job = totals.current_census(
        source.stream, Catalog(table("equipment_catalog", sample.CATALOG)), output
    )
    for units in (
        [("a", "FAN", old_date), ("b", "FAN", old_date)],
        [("a", "vqra", new_date)],
        [("a", "vqra", new_date), ("a", "FAN", old_date)],
    ):
        source.deliver([("NS", *unit) for unit in units])
        job.catch_up()
    assert_rows_equal(
        job.read(),
        [("a", "vqra", new_date, 2, "vqra"), ("b", "FAN", old_date, 1, None)],
    )


def test_report_totals_count_each_report_once(spark, tmp_path, output):
    valid_workbook = build_report_workbook(
        [["cable", "монтаж", "NS01", 1, "новое"]] * 2, [["A", "name", "KZ01", "NS01"]]
    )
    source = FileStreamSource(spark, tmp_path, "share_files")
    job = totals.build_report_totals_job(source.stream, output)
    source.deliver(
        build_share_file_rows(
            {
                "reports/a": valid_workbook,
                "reports/b": None,
                "returns/c": valid_workbook,
            }
        )
    )
    assert_rows_equal(job.catch_up(), [("NS01", 2, 1, 1)])
    source.deliver(
        build_share_file_rows(
            {"reports/a": valid_workbook, "reports/b": valid_workbook}
        )
        * 2
    )
    fail_before_commit(job)
    assert_rows_equal(job.catch_up(), [("NS01", 4, 2, 2)])
    file_status_df = spark.read.parquet(f"{output}/report_files").select(
        "file_path", "status"
    )
    assert_rows_equal(
        file_status_df,
        [("reports/a", "ok"), ("reports/b", "unreadable"), ("reports/b", "ok")],
    )


def test_new_stock_snapshot_resets_drawdown(spark, table, tmp_path, output):
    source = FileStreamSource(spark, tmp_path, "movement_requests")
    install_item = install("ТМЦ", "NS01", warehouse="KZ01", party="B", count=2.5)
    source.deliver(
        [
            make_request_row(1, install_item, microseconds=-1),
            make_request_row(2, install_item),
            make_request_row(3, install_item, days=7),
        ]
    )
    stock_rows = [
        ("KZ01", "cable", "B", "4", None, date(2025, 1, 6)),
        ("KZ01", "cable", "B", "10", None, date(2025, 1, 13)),
    ]
    balance_dfs = [
        movements.stock_drawdown(
            source.stream, table("warehouse_stock", stock_rows[:n]), output
        ).catch_up()
        for n in (1, 2)
    ]
    assert_rows_equal(balance_dfs[0], [("KZ01", "B", 4, 5, -1)])
    assert_rows_equal(
        balance_dfs[1], [("KZ01", "B", 10, Decimal("2.5"), Decimal("7.5"))]
    )


def test_drawdown_preserves_precision_of_large_fractional_count(
    spark, table, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, "movement_requests")
    source.deliver(
        [
            make_request_row(
                1, install("ТМЦ", "NS01", warehouse="KZ01", party="B", count=12345678.5)
            )
        ]
    )
    stock_df = table(
        "warehouse_stock", [("KZ01", "cable", "B", "12345679", None, date(2025, 1, 6))]
    )
    balance_df = movements.stock_drawdown(source.stream, stock_df, output).catch_up()
    assert_rows_equal(
        balance_df, [("KZ01", "B", 12345679, Decimal("12345678.5"), Decimal("0.5"))]
    )


def test_directory_stream_ingests_old_hidden_and_empty_files(spark, tmp_path, output):
    reports_dir = tmp_path / "drive" / "reports"
    reports_dir.mkdir(parents=True)
    (reports_dir / "empty.xlsx").touch()
    for file_number, mtime in enumerate([1_700_000_000, 1_000_000_000], start=1):
        (reports_dir / f"_act {file_number}.xlsx").write_bytes(
            build_report_workbook([["cable", "монтаж", "NS01", 1, "новое"]])
        )
        os.utime(reports_dir / f"_act {file_number}.xlsx", (mtime, mtime))
        assert_rows_equal(
            streams.stream_report_folder(spark, str(tmp_path), output=output),
            [("NS01", file_number, 0, file_number)],
        )
    invalid_files_df = spark.read.parquet(f"{output}/report_files").filter(
        "status != 'ok'"
    )
    assert_rows_equal(invalid_files_df.select("file_path"), [("reports/empty.xlsx",)])


def test_directory_stream_resumes_after_failures(spark, tmp_path, output):
    (tmp_path / "drive" / "reports").mkdir(parents=True)
    job = totals.build_report_totals_job(
        Tables(spark, str(tmp_path)).arriving_files("reports"), output
    )
    for file_number in (1, 2):
        (tmp_path / "drive" / "reports" / str(file_number)).write_bytes(
            build_report_workbook([["cable", "монтаж", "NS01", 1, "новое"]])
        )
        fail_before_commit(job)
        assert_rows_equal(job.catch_up(), [("NS01", file_number, 0, file_number)])


def test_running_query_processes_new_files_and_preserves_session_conf(
    spark, tmp_path, output
):
    source = FileStreamSource(spark, tmp_path, "movement_requests")
    job = movements.build_asset_locations_job(source.stream, output)
    original_conf = spark.conf.getAll
    query = job.start(processingTime="100 milliseconds")
    try:
        for request_row in (
            make_request_row(1, install("A", "NS02"), days=2),
            make_request_row(2, install("A", "NS01"), days=1),
        ):
            source.deliver([request_row])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read(), [("A", "NS02", timestamp_at(days=2), 1, 2)])
    assert spark.conf.getAll == original_conf
