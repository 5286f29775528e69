"""Test reruns and failure recovery for jobs that persist tables. Corrupt input files are synthetic."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from siteledger.jobs import from_files, ingest
from siteledger.jobs.census import CensusStore
from siteledger.jobs.file_census import (
    read_archive_censuses,
    compare_latest_files,
    count_pending_archives,
)
from siteledger.jobs.master import MasterRegister
from siteledger.jobs.movements import save_reports
from siteledger.jobs.reconcile import reconcile_transport, read_results
from siteledger.operators.labelling import Catalog
from siteledger.queries import reconciliation
from siteledger.queries.files import reconcile_rule_lists
from siteledger.queries.movements import movement_report_files
from siteledger.queries.sites import site_assets
from siteledger.sinks.tables import CommitLog, ParquetTable
from siteledger.sources.damage import InvalidFileError
from siteledger.sources.tables import SCHEMAS, Tables
from tests.support import sample
from tests.support.files import (
    build_share_file_rows,
    build_report_workbook,
    build_table_workbook,
    build_weekly_archive,
)
from tests.support.frames import create_arrow_table, assert_rows_equal
from tests.support.requests import (
    START_TIME,
    body,
    install,
    make_removal_item,
    make_request_row,
)
from tests.support.sample import SNAPSHOT_DATE, with_snapshot_date

EARLIER_DATE = date(2025, 1, 30)


@pytest.fixture
def catalog(table):
    return Catalog(table("equipment_catalog", sample.CATALOG))


@pytest.fixture
def share(table):
    return lambda contents: table("share_files", build_share_file_rows(contents))


@contextmanager
def stopped_before_marking_done():
    def raise_interrupted(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "mark_done", raise_interrupted)
        yield


def list_parquet_files(*path_parts):
    return sorted(Path(*path_parts).rglob("*.parquet"))


def test_rerun_overwrites_only_rules_that_produce_rows(spark, table, output):
    def run_job(hardware_rows, rules):
        register_df = table("asset_register", sample.REGISTER)
        reconcile_transport(
            register_df,
            table("transport_hw", hardware_rows),
            table("match_rules", rules),
            output,
        )

    path_unsafe_name = "Ввод DC=48V/" * 40
    rules = [
        (0, "radio", "VQRA", "VQRA"),
        (1, "RADIO", "VQRA", "VQRA"),
        (2, path_unsafe_name, "DVK2", "DVK2"),
    ]
    run_job(sample.TRANSPORT_HW, rules)
    first_run_rows = read_results(spark, output, "RADIO").collect()
    run_job([("NS01", None, "VQRA")] * 5, [rules[0], rules[2]])

    assert_rows_equal(read_results(spark, output, "RADIO"), first_run_rows)
    assert_rows_equal(
        read_results(spark, output, path_unsafe_name),
        [(path_unsafe_name, "NS02", 2, 1, 1, None)],
    )
    assert_rows_equal(
        read_results(spark, output, "radio").select("site", "field_count"),
        [("NS01", 5), ("NS04", 0), ("ns03", 0)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/rule_status").select("rule_ord", "status"),
        [(0, "ok"), (2, "missing_field")],
    )
    for partition_dir in Path(output, "results").glob("rule_key=*"):
        sites = [
            site
            for path in list_parquet_files(partition_dir)
            for site in pq.read_table(path)["site"].to_pylist()
        ]
        assert sites == sorted(sites)


def test_census_rerun_overwrites_date_partition_even_when_result_is_empty(
    spark, table, catalog, output
):
    store = CensusStore(spark, output)
    store.store_book(
        table(
            "asset_register",
            sample.REGISTER + with_snapshot_date(sample.REGISTER[3:4], EARLIER_DATE),
        ),
        catalog,
        [EARLIER_DATE, SNAPSHOT_DATE],
    )
    store.store_book(
        table("asset_register", sample.REGISTER[-1:]), catalog, [SNAPSHOT_DATE]
    )
    store.store_field(table("radio_hw", sample.RADIO_HW[:1]), catalog, [SNAPSHOT_DATE])
    assert_rows_equal(store.book.read(), [("NS02", "DVK2", 1, EARLIER_DATE)])
    assert_rows_equal(
        store.compare(EARLIER_DATE, SNAPSHOT_DATE),
        [("NS02", "DVK2", None, None, 1), ("NS01", "VQRA", "VQRA a", 1, None)],
    )
    with pytest.raises(LookupError, match="no complete census of 2025-01-30"):
        store.compare(SNAPSHOT_DATE, EARLIER_DATE)


def test_backfill_reprocesses_partial_writes_and_skips_committed_dates(
    spark, table, catalog, output, monkeypatch
):
    store = CensusStore(spark, output)
    registers_df = table(
        "asset_register",
        with_snapshot_date(sample.REGISTER, EARLIER_DATE) + sample.REGISTER,
    )
    assert store.backfill_book(registers_df, catalog, before=SNAPSHOT_DATE) == [
        EARLIER_DATE
    ]
    committed_files = list_parquet_files(output, "book_census")
    assert store.backfill_book(registers_df, catalog) == [SNAPSHOT_DATE]
    original_replace_partitions = ParquetTable.replace_partitions

    def write_partial_then_fail(self, df, also):
        original_replace_partitions(self, df.limit(1))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "replace_partitions", write_partial_then_fail)
        store.store_book(registers_df, catalog, [SNAPSHOT_DATE])

    assert store.backfill_book(registers_df, catalog) == [SNAPSHOT_DATE]
    assert store.backfill_book(registers_df, catalog) == []
    assert_rows_equal(
        store.book.read().groupBy("snapshot_date").count(),
        [(EARLIER_DATE, 4), (SNAPSHOT_DATE, 4)],
    )
    assert set(committed_files) < set(list_parquet_files(output, "book_census"))


def test_archives_are_counted_once_and_failures_stay_pending(
    spark, share, catalog, output
):
    def build_archive(week):
        return {
            f"weekly/1_hw_W250{week}.csv.zip": build_weekly_archive(
                f"1_hw_W250{week}", [("NS", "NS01", "VQRA")] * week
            )
        }

    contents = {
        **build_archive(1),
        **build_archive(2),
        "weekly/1_hw_W2503.csv.zip": b"cut off",
        "done/1_hw_W2501.xlsx": None,
    }
    with stopped_before_marking_done():
        count_pending_archives(share(contents), catalog, output)
    count_pending_archives(share(contents), catalog, output)
    assert_rows_equal(
        read_archive_censuses(spark, output),
        [("weekly/1_hw_W2502.csv.zip", "NS01", "VQRA", 2, "VQRA")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/failed_archives").drop("error"),
        [("weekly/1_hw_W2503.csv.zip", "unreadable")],
    )

    committed_files = list_parquet_files(output, "archive_census", "stem=1_hw_W2502")
    count_pending_archives(share({**contents, **build_archive(3)}), catalog, output)
    assert_rows_equal(read_archive_censuses(spark, output).select("qty"), [(2,), (3,)])
    assert committed_files and set(committed_files) < set(
        list_parquet_files(output, "archive_census")
    )


def test_file_censuses_are_reused_and_only_latest_are_compared(share, catalog, output):
    def build_register(day, row_count):
        return {
            f"balances/1_ОС_auto_{day}.02.2025.xlsx": build_table_workbook(
                "DEGNO", [["A", 0, "VQRA", "b", "NS01"]] * row_count
            )
        }

    contents = {
        **build_register("03", 1),
        "weekly/1_hw_W2506.csv.zip": build_weekly_archive(
            "1_hw_W2506", [("NS", "NS01", "VQRA")]
        ),
    }
    assert_rows_equal(
        compare_latest_files(share(contents), catalog, output),
        [("NS01", "VQRA", "VQRA", 1, 1)],
    )
    committed_files = list_parquet_files(output, "export_census")
    contents.update(build_register("10", 3))
    assert_rows_equal(
        compare_latest_files(share(contents), catalog, output),
        [("NS01", "VQRA", "VQRA", 1, 3)],
    )
    assert (
        committed_files
        and list_parquet_files(output, "export_census") == committed_files
    )


def build_register_file(branch, day, *asset_ids):
    rows = [[asset_id, 0, "VQRA", "b", "NS01"] for asset_id in asset_ids]
    return {
        f"balances/{branch}_ОС_auto_{day}.02.2025.xlsx": (
            build_table_workbook("DEGNO", rows) if asset_ids else b""
        )
    }


def to_changed_file_rows(contents):
    return [(path, START_TIME, content) for path, content in contents.items()]


def test_file_census_is_recomputed_only_when_file_catalog_or_region_changes(
    table, share, catalog, output
):
    original_file = build_register_file(1, "03", "A")
    other_catalog = Catalog(table("equipment_catalog", [(0, "QR")]))
    assert_rows_equal(
        compare_latest_files(share(original_file), catalog, output),
        [("NS01", "VQRA", None, None, 1)],
    )
    assert_rows_equal(
        compare_latest_files(share(original_file), other_catalog, output),
        [("NS01", "QR", None, None, 1)],
    )
    assert_rows_equal(
        compare_latest_files(share(original_file), catalog, output, region="ZZ"), []
    )
    modified_df = table(
        "share_files", to_changed_file_rows(build_register_file(1, "03", "A", "B"))
    )
    assert_rows_equal(
        compare_latest_files(modified_df, catalog, output),
        [("NS01", "VQRA", None, None, 2)],
    )
    metadata_only_df = table(
        "share_files", to_changed_file_rows(dict.fromkeys(original_file))
    )
    assert_rows_equal(
        compare_latest_files(metadata_only_df, catalog, output),
        [("NS01", "VQRA", None, None, 2)],
    )


def test_incremental_censuses_reject_changed_catalog_or_region(
    spark, table, share, catalog, output
):
    registers_df = table("asset_register", sample.REGISTER)
    other_catalog = Catalog(table("equipment_catalog", [(0, "QR")]))
    count_pending_archives(share({}), catalog, output)
    CensusStore(spark, output).backfill_book(registers_df, catalog)
    for rerun_catalog, region in [(other_catalog, "NS"), (catalog, "ZZ")]:
        with pytest.raises(ValueError, match="was counted with region 'NS'"):
            count_pending_archives(share({}), rerun_catalog, output, region)
        with pytest.raises(ValueError, match="was counted with region 'NS'"):
            CensusStore(spark, output, region).backfill_book(
                registers_df, rerun_catalog
            )


def test_landed_tables_return_latest_file_per_branch_and_prune_older_partitions(
    spark, share, output
):
    ingest.land(
        share(build_register_file(1, "10", "A") | build_register_file(3, "10")),
        "register",
        output,
    )
    older_files = (
        build_register_file(1, "03", "old")
        | build_register_file(2, "03", "B")
        | build_register_file(3, "01", "stale")
    )
    ingest.land(share(older_files), "register", output)
    for stale_path in list_parquet_files(
        output, "asset_register.parquet", "snapshot_date=2025-02-01"
    ):
        stale_path.write_bytes(b"not Parquet")
    latest_df = Tables(spark, output).newest("asset_register")
    assert_rows_equal(
        latest_df.select("asset_id", "snapshot_date"),
        [("A", SNAPSHOT_DATE), ("B", SNAPSHOT_DATE)],
    )


def test_sync_reads_only_changed_files_and_deletes_stale_rows(
    spark, table, share, output
):
    superseded, unchanged, modified, removed = (
        build_register_file(branch, "03", str(branch)) for branch in range(4)
    )
    ingest.sync(share(superseded | unchanged | modified | removed), output)
    incoming = (
        build_register_file(0, "10")
        | build_register_file(2, "03", "new", "new")
        | {"notes.txt": b""}
    )
    status_df = ingest.sync(
        table(
            "share_files",
            build_share_file_rows(dict.fromkeys(superseded | unchanged))
            + to_changed_file_rows(incoming),
        ),
        output,
    )
    outcomes = [
        ("superseded", 0),
        ("landed", 1),
        ("failed", 0),
        ("landed", 2),
        ("ignored", 0),
    ]
    expected = [
        (path, *outcome)
        for path, outcome in zip(superseded | unchanged | incoming, outcomes)
    ]
    assert_rows_equal(status_df.select("file_path", "status", "row_count"), expected)
    assert_rows_equal(status_df.dropna(subset="error").select("status"), [("failed",)])
    for df in (
        Tables(spark, output).read("asset_register"),
        Tables(spark, output).newest("asset_register"),
    ):
        assert_rows_equal(df.select("asset_id").dropna(), [("1",), ("new",), ("new",)])


def test_reingesting_file_overwrites_only_its_rows(spark, share, output):
    def build_register(branch, *asset_ids):
        rows = [[asset_id, 0, "name", "b", "NS01"] for asset_id in asset_ids]
        return {
            f"balances/{branch}_ОС_auto_10.02.2025.xlsx": build_table_workbook(
                "DEGNO", rows
            )
        }

    ingest.land(
        share(
            {
                **build_register(1, "A", "B"),
                **build_register(2, "C"),
                **build_register(3, "D"),
            }
        ),
        "register",
        output,
    )
    (landed_df,) = ingest.land(
        share({**build_register(1, "E"), **dict.fromkeys(build_register(3))}),
        "register",
        output,
    )
    assert_rows_equal(landed_df.select("asset_id"), [("E",), ("C",)])
    assert_rows_equal(
        spark.read.parquet(f"{output}/asset_register_failures").select("file_path"),
        zip(build_register(3)),
    )
    assert_rows_equal(
        site_assets(spark, output, site="NS01").select("asset_id"), [("E",), ("C",)]
    )


def test_landed_archives_and_reports_are_readable_as_tables(spark, share, output):
    contents = {
        "weekly/1_hw_W2501.csv.zip": build_weekly_archive(
            "1_hw_W2501", [("NS", "NS01", "VQRA")]
        ),
        "reports/a.xlsx": build_report_workbook(
            removals=[["A", "name", "KZ01", "NS01"]]
        ),
    }
    ingest.land(share(contents), "weekly", output)
    ingest.land(share(contents), "reports", output)
    assert_rows_equal(
        Tables(spark, output).newest("radio_hw"),
        [("NS", "NS01", "VQRA", date(2024, 12, 30))],
    )
    assert_rows_equal(
        Tables(spark, output).read("removal_rows"),
        [("reports/a.xlsx", 6, "A", "name", "KZ01", "NS01")],
    )
    assert_rows_equal(Tables(spark, output).read("install_rows"), [])


def test_site_balances_from_raw_files_support_pagination(share, output):
    pages_df = from_files.publish_site_balances(
        share(build_register_file(1, "03", *"ABC")), output, page_size=2
    )
    assert_rows_equal(
        pages_df.select("site", "page", "balance_site.asset_id"),
        [("NS01", 1, ["A", "B"]), ("NS01", 2, ["C"])],
    )


def test_custom_rule_workbook_is_applied_to_landed_tables(spark, tmp_path, output):
    rules = [["modem", "DVK2", "DVK2"], [None] * 3, ["modem", "[", "DVK2"]]
    workbooks = {
        "lists/own.xlsx": build_table_workbook(
            "ABC", rules, ["name list", "hw list", "os list"]
        ),
        "lists/terms.xlsx": build_table_workbook("A", [["DVK2"]], ["hw list"]),
    }
    tables = {
        "asset_register": sample.REGISTER,
        "transport_hw": sample.TRANSPORT_HW,
        "share_files": build_share_file_rows(workbooks),
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )

    totals_df = reconcile_rule_lists(
        spark, str(tmp_path), sites_of="own.xlsx", output=output
    )
    assert_rows_equal(
        totals_df.drop("file_path"),
        [(2, "modem", "ok", 2, 1, 1, 0, 1), (4, "modem", "invalid", *[None] * 5)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/failed_files").drop("error"),
        [("lists/terms.xlsx", "bad_header")],
    )
    per_site_df = reconciliation.reconcile_transport(
        spark, str(tmp_path), rule_list="own.xlsx"
    )
    for result_df in (per_site_df, read_results(spark, output).drop("snapshot_week")):
        assert_rows_equal(result_df, [("modem", "NS02", 2, 1, 1)])


def test_strict_mode_raises_with_invalid_report_path(share, output):
    files_df = share(
        {
            "reports/good.xlsx": build_report_workbook(
                [["cable", "монтаж", "NS01", 1, "новое"]]
            ),
            "reports/bad.xlsx": b"",
        }
    )
    assert from_files.combine_reports(files_df, output).count() == 1
    with pytest.raises(InvalidFileError, match="reports/bad.xlsx"):
        from_files.combine_reports(files_df, output, strict=True)


def test_master_merge_handles_batching_interruption_and_late_arriving_snapshot(
    spark, table, output
):
    oldest_date = date(2025, 1, 9)
    late_rows = [("A", "0", "oldest", "b", "NS05", oldest_date)]
    snapshot_rows = [
        ("A", "0", "old", "b", "NS01", EARLIER_DATE),
        ("gone", "0", "name", "b", "NS01", EARLIER_DATE),
        ("A", "0", None, None, "NS02", SNAPSHOT_DATE),
        ("A", "0", "lesser", "b", None, SNAPSHOT_DATE),
        (None, "0", "keyless", "b", "NS01", SNAPSHOT_DATE),
    ]
    master = MasterRegister(spark, output)
    with stopped_before_marking_done():
        master.merge_new(table("asset_register", snapshot_rows), snapshots_per_step=1)
    assert master.merge_new(
        table("asset_register", snapshot_rows), snapshots_per_step=1
    ) == [EARLIER_DATE, SNAPSHOT_DATE]
    assert master.merge_new(table("asset_register", snapshot_rows + late_rows)) == [
        oldest_date
    ]
    assert master.merge_new(table("asset_register", snapshot_rows + late_rows)) == []
    expected = [
        ("A", "0", None, None, "NS02", oldest_date, SNAPSHOT_DATE, True),
        ("gone", "0", "name", "b", "NS01", EARLIER_DATE, EARLIER_DATE, False),
    ]
    assert_rows_equal(master.read(), expected)
    assert_rows_equal(master.keyless.read(), snapshot_rows[-1:])


def test_rerun_overwrites_only_reports_of_resubmitted_requests(spark, table, output):
    def run_job(*requests):
        base_df = table(
            "install_rows",
            [
                ("base", 30, "second", *[None] * 4),
                ("base", 20, *[None] * 5),
                ("base", 9, "first", *[None] * 4),
            ],
        )
        saved_df = save_reports(
            table("movement_requests", requests),
            base_df,
            table("removal_rows", []),
            output,
        )
        return saved_df.select("request_id", "sheet", "line_no", "is_new", "cell_a")

    def read_rejected_requests():
        return (
            spark.read.parquet(f"{output}/rejected_requests")
            .filter(col("request_id").isNotNull())
            .select("body", "status")
        )

    append_request = make_request_row(
        1,
        make_removal_item("A", "NS01"),
        install("B", "NS01", name="third"),
        base_file="base",
    )
    unchanged_rows = [
        (1, "монтаж", 1, False, "first"),
        (1, "монтаж", 2, False, "second"),
        (1, "монтаж", 3, True, "third"),
        (1, "демонтаж", 1, True, "A"),
        (1, "демонтаж", 2, True, "B"),
    ]
    report_df = run_job(
        append_request,
        append_request,
        make_request_row(2, install("C", "NS02", name="x"), base_file="unknown"),
        (3, START_TIME, None, "[]"),
    )
    assert_rows_equal(
        report_df,
        [*unchanged_rows, (2, "монтаж", 1, True, "x"), (2, "демонтаж", 1, True, "C")],
    )
    assert_rows_equal(read_rejected_requests(), [("[]", "empty")])

    assert_rows_equal(
        run_job(
            make_request_row(2, make_removal_item("D", "NS02")), make_request_row(3)
        ),
        [*unchanged_rows, (2, "демонтаж", 1, True, "D")],
    )
    assert_rows_equal(read_rejected_requests(), [])


def test_sparse_request_ids_do_not_increase_file_count(table, tmp_path):
    for step in (1, 7**19):
        requests_df = table(
            "movement_requests",
            [make_request_row(step * i, install("A", "NS01")) for i in range(50)],
        )
        save_reports(
            requests_df,
            table("install_rows", []),
            table("removal_rows", []),
            str(tmp_path / str(step)),
        )
        assert len(list_parquet_files(tmp_path / str(step))) == 2


def test_posted_file_overwrites_only_its_own_report(spark, tmp_path, output):
    def post_files(dir_name, bodies):
        (tmp_path / dir_name / "posted").mkdir(parents=True)
        for name, text in bodies.items():
            (tmp_path / dir_name / "posted" / name).write_text(text)
        saved_df = movement_report_files(spark, str(tmp_path / dir_name), output=output)
        return saved_df.select("file_name", "sheet", "row_no", "cell_a")

    removal_body = body(make_removal_item("C", "NS01"))
    post_files(
        "first",
        {
            "a.json": body(make_removal_item("A", "NS01"), install("B", "NS01")),
            "b.json": removal_body,
            "_c.json": "",
        },
    )
    unchanged_rows = [
        ("a.json", "монтаж", 9, None),
        ("a.json", "демонтаж", 6, "A"),
        ("a.json", "демонтаж", 7, "B"),
    ]
    assert_rows_equal(
        post_files("second", {"b.json": "[]", "_c.json": removal_body}),
        [*unchanged_rows, ("_c.json", "демонтаж", 6, "C")],
    )
    rejected_df = spark.read.parquet(f"{output}/rejected_files")
    assert_rows_equal(
        rejected_df.select("file_name", "status").dropna(), [("b.json", "empty")]
    )
