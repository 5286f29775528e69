"""Tests for the raw-file queries, checked against pure-Python reference implementations on the same sample files."""

import re
import shutil
from collections import Counter, defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest

from siteledger.queries import discover_queries, files
from siteledger.session import run_concurrently
from siteledger.sources.tables import SCHEMAS
from tests.support.frames import assert_rows_equal
from tests.support.plain_drive import ReferenceDrive

FILE_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ == files.__name__ or name == "stream_report_folder"
}


@pytest.fixture(scope="module")
def big_dir(data_root):
    """Return the path of the largest sample dataset, the only one with every kind of invalid file."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def result(spark, big_dir, start_once):
    """Start all file queries concurrently and return a function that fetches a result by query name."""

    def run_query(query):
        return query(spark.newSession(), big_dir).toArrow()

    futures = {
        name: start_once(name, run_query, query) for name, query in FILE_QUERIES.items()
    }
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def drive(big_dir):
    return ReferenceDrive(big_dir)


@pytest.fixture(scope="module")
def label(big_dir):
    catalog = pq.read_table(f"{big_dir}/equipment_catalog.parquet").to_pylist()
    terms = [
        (entry["term_ord"], entry["term"].lower()) for entry in catalog if entry["term"]
    ]

    def extract_first_term(text):
        matches = sorted(
            (text.lower().find(term), order, len(term))
            for order, term in terms
            if term in text.lower()
        )
        return text[matches[0][0] :][: matches[0][2]] if matches else None

    return extract_first_term


def compiles(pattern):
    try:
        return bool(re.compile(pattern))
    except re.error:
        return False


def has(pattern, text):
    return text is not None and bool(re.search(pattern, text, re.IGNORECASE))


def nulls_first(row):
    return [(value is not None, value) for value in row]


def test_ingest_register_workbooks(result, drive):
    assert_rows_equal(result("ingest_register_workbooks"), drive.snapshots("ОС"))


def test_ingest_stock_workbooks(result, drive):
    assert_rows_equal(result("ingest_stock_workbooks"), drive.snapshots("ТМЦ"))


def test_ingest_returns_workbooks(result, drive):
    assert_rows_equal(result("ingest_returns_workbooks"), drive.returns())


def test_ingest_transport_workbooks(result, drive):
    assert_rows_equal(result("ingest_transport_workbooks"), drive.transport())


def test_ingest_weekly_archives(result, drive):
    assert_rows_equal(result("ingest_weekly_archives"), drive.archives())


def test_load_rule_lists(result, drive):
    expected = []
    for path, entries in drive.rule_lists().items():
        for position, (name, *patterns) in enumerate(entries):
            if None in (name, *patterns):
                status = "incomplete"
            elif not all(map(compiles, patterns)):
                status = "bad_pattern"
            else:
                status = (
                    "repeated_name"
                    if name in [previous[0] for previous in entries[:position]]
                    else "ok"
                )
            expected.append((path, position, name, *patterns, status))
    assert_rows_equal(result("load_rule_lists"), expected)


def test_report_file_status(result, drive):
    expected = [
        (path, status, *[len(rows) if status == "ok" else None for rows in sheets])
        for path, (status, *sheets) in drive.reports().items()
    ]
    assert {row[1] for row in expected} == {
        "ok",
        "unreadable",
        "missing_sheet",
        "bad_header",
    }
    assert_rows_equal(result("report_file_status"), expected)


def test_report_contents(result, drive):
    expected = [
        (path, *[[[cell or "" for cell in row[1:]] for row in rows] for rows in sheets])
        for path, (_, *sheets) in drive.reports().items()
    ]
    assert_rows_equal(result("report_contents"), expected)


def test_ingest_report_workbooks(result, drive):
    expected = []
    for path, (_, installs, removals) in drive.reports(placed_only=False).items():
        expected += [(path, row_no, "монтаж", *cells) for row_no, *cells in installs]
        expected += [
            (path, row_no, "демонтаж", *cells, None) for row_no, *cells in removals
        ]
    assert_rows_equal(result("ingest_report_workbooks"), expected)


def combine_report_lines(drive):
    lines = []
    for path, (_, installs, removals) in drive.reports().items():
        lines += [(path, "монтаж", *row) for row in installs if row[5] == "новое"]
        lines += [
            (path, "демонтаж", *row, None) for row in removals if has("NS", row[4])
        ]
    return lines


def test_combine_report_files(result, drive):
    assert_rows_equal(result("combine_report_files"), combine_report_lines(drive))


def test_report_folder_totals(result, drive):
    installs = defaultdict(list)
    arrivals = defaultdict(list)
    for path, sheet, _, _, _, cell_c, cell_d, _ in combine_report_lines(drive):
        (installs[cell_c] if sheet == "монтаж" else arrivals[cell_d]).append(path)
    expected = [
        (
            site,
            len(installs[site]),
            len(arrivals[site]),
            len({*installs[site], *arrivals[site]}),
        )
        for site in {*installs, *arrivals}
    ]
    assert_rows_equal(result("stream_report_folder"), expected)


def reconcile_rule(book_rows, field_rows, field_pattern, book_pattern):
    """Return a rule's status and per-site counts, given register rows and (site, unit type) pairs."""
    if not (
        field_pattern
        and book_pattern
        and compiles(field_pattern)
        and compiles(book_pattern)
    ):
        return "invalid", []
    field_counts = Counter(
        site for site, text in field_rows if has(field_pattern, text)
    )
    book_counts = Counter()
    for asset_id, _, asset_name, _, site in book_rows:
        if has(book_pattern, asset_name):
            book_counts[site] += asset_id is not None
    if not (field_counts and book_counts):
        return "missing_field" if book_counts else "missing_book", []
    return "ok", [
        (
            site,
            field_counts[site],
            book_counts[site],
            field_counts[site] - book_counts[site],
        )
        for site in {*field_counts, *book_counts} - {None}
    ]


def filter_regional_lines(lines):
    return [line for line in lines if line[1] == "0" and has("NS", line[4])]


def get_expected_stored_results(drive, field_rows, rules):
    book_rows = filter_regional_lines(
        row[3:] for row in drive.snapshots("ОС", latest_only=True)
    )
    results = {}
    for name, *patterns in rules:
        status, rows = reconcile_rule(book_rows, field_rows, *patterns)
        if name is not None and status == "ok":
            results[name] = [(name, *row) for row in rows]
    return sum(results.values(), [])


def read_table_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def test_transport_reconciliation(result, big_dir, drive):
    rules = [rule[1:] for rule in sorted(read_table_rows(big_dir, "match_rules"))]
    field_rows = [(row[2], row[5]) for row in drive.transport()]
    assert_rows_equal(
        result("reconcile_transport_files"),
        get_expected_stored_results(drive, field_rows, rules),
    )


def test_radio_reconciliation(result, big_dir, drive):
    rules = [(term,) * 3 for _, term in read_table_rows(big_dir, "equipment_catalog")]
    field_rows = [row[5:] for row in drive.archives(latest_only=True) if row[4] == "NS"]
    assert_rows_equal(
        result("reconcile_radio_files"),
        get_expected_stored_results(drive, field_rows, rules),
    )


def test_rule_list_reconciliation_totals(spark, data_dir):
    register_rows = read_table_rows(data_dir, "asset_register")
    reference_drive = ReferenceDrive(data_dir)
    latest_date = max(line[5] for line in register_rows)
    book_rows = filter_regional_lines(
        line[:5] for line in register_rows if line[5] == latest_date
    )
    hardware_rows = read_table_rows(data_dir, "transport_hw")
    field_rows = [
        (site, chassis if board is None else board)
        for site, chassis, board in hardware_rows
    ]
    expected = []
    for path, entries in reference_drive.rule_lists().items():
        for name, *patterns in (
            entries if any(len(set(entry)) > 1 for entry in entries) else []
        ):
            status, rows = (
                reconcile_rule(book_rows, field_rows, *patterns)
                if name
                else ("invalid", [])
            )
            site_metrics = [
                (field_count, book_count, max(diff, 0), max(-diff, 0), diff != 0)
                for _, field_count, book_count, diff in rows
            ]
            expected.append(
                (
                    path,
                    name,
                    status,
                    *(
                        map(sum, zip([0] * 5, *site_metrics))
                        if status == "ok"
                        else [None] * 5
                    ),
                )
            )
    assert "ok" in {row[2] for row in expected}
    assert_rows_equal(
        files.reconcile_rule_lists(spark, data_dir).drop("row_no"), expected
    )


def test_sync_reports_row_count_and_status_per_file(result, drive):
    ingested_rows = [
        *drive.snapshots("ОС", latest_only=True),
        *drive.snapshots("ТМЦ", latest_only=True),
    ]
    ingested_rows += [
        *drive.archives(latest_only=True),
        *drive.transport(),
        *drive.returns(),
    ]
    counts = Counter(row[0] for row in ingested_rows)
    counts.update(
        {
            path: len(installs) + len(removals)
            for path, (_, installs, removals) in drive.reports(
                placed_only=False
            ).items()
        }
    )
    sync_report = result("sync_drive_tables")
    assert_rows_equal(
        sync_report.select(["file_path", "row_count"]),
        [(path, counts[path]) for path in drive.contents],
    )
    assert set(sync_report["status"].to_pylist()) == {
        "ignored",
        "superseded",
        "failed",
        "landed",
    }


@pytest.fixture(scope="module")
def landed_dir(spark, big_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("landed")
    ingest_queries = [
        query for name, query in FILE_QUERIES.items() if name.startswith("ingest_")
    ]
    run_concurrently(
        spark,
        *[
            partial(query, spark, big_dir, output=str(output_dir))
            for query in ingest_queries
        ],
    )
    for name in ("match_rules", "equipment_catalog"):
        shutil.copy(f"{big_dir}/{name}.parquet", output_dir)
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    ["reconcile_transport", "reconcile_radio", "stock_movements", "compare_census"],
)
def test_query_on_ingested_tables_matches_query_on_raw_files(
    spark, result, landed_dir, alongside, name
):
    ingested_result = alongside(
        lambda name: discover_queries()[name](spark.newSession(), landed_dir).toArrow()
    )
    assert_rows_equal(ingested_result, result(f"{name}_files"))


@pytest.fixture(scope="module")
def unpacked_dir(data_dir, tmp_path_factory):
    """Copy the sample tables, extracting the ``share_files`` table to a directory on disk."""
    output_dir = tmp_path_factory.mktemp("unpacked")
    for name in SCHEMAS.keys() - {"share_files"}:
        shutil.copy(f"{data_dir}/{name}.parquet", output_dir)
    for path, _, content in read_table_rows(data_dir, "share_files"):
        (output_dir / "drive" / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / "drive" / path).write_bytes(content or b"")
    return str(output_dir)


@pytest.mark.parametrize("name", FILE_QUERIES)
def test_directory_source_matches_share_files_table(
    spark, data_dir, unpacked_dir, alongside, name
):
    def run_on_both_sources(name):
        return [
            FILE_QUERIES[name](spark.newSession(), source_dir).toArrow()
            for source_dir in (unpacked_dir, data_dir)
        ]

    assert_rows_equal(*alongside(run_on_both_sources))


def test_census_comparison(result, drive, label):
    field_counts = Counter(
        row[5:] for row in drive.archives(latest_only=True) if row[4] == "NS" and row[6]
    )
    book_rows = [
        row
        for row in drive.snapshots("ОС", latest_only=True)
        if row[4] == "0" and "NS" in (row[7] or "")
    ]
    book_counts = Counter(
        (row[7], label(row[5])) for row in book_rows if row[5] and label(row[5])
    )
    expected = [
        (
            site,
            label(unit_type),
            unit_type,
            qty,
            book_counts.get((site, label(unit_type))),
        )
        for (site, unit_type), qty in field_counts.items()
    ]
    matched_keys = {row[:2] for row in expected}
    expected += [
        (*key, None, None, qty)
        for key, qty in book_counts.items()
        if key not in matched_keys
    ]
    assert_rows_equal(result("compare_census_files"), expected)


def test_pending_archive_census(result, drive, label):
    pending_rows = [
        row
        for row in drive.archives()
        if f"done/{row[0][7:-8]}.xlsx" not in drive.contents
    ]
    counts = Counter(
        (row[0], *row[5:]) for row in pending_rows if row[4] == "NS" and row[6]
    )
    assert_rows_equal(
        result("pending_archive_census"),
        [(*key, qty, label(key[2])) for key, qty in counts.items()],
    )


def get_named_main_assets(drive):
    return [
        (row[3], *row[5:])
        for row in drive.snapshots("ОС", latest_only=True)
        if row[4] == "0" and row[5]
    ]


def test_site_balances(result, drive):
    records_by_site = defaultdict(lambda: ([], []))
    for asset in get_named_main_assets(drive):
        records_by_site[asset[3]][0].append(asset)
    for row in drive.returns():
        if has("KZ01|K026", row[6]):
            records_by_site[row[4]][1].append(row[2:])
    expected = [
        (site, *[sorted(rows, key=nulls_first) for rows in row_lists])
        for site, row_lists in records_by_site.items()
        if has("NS", site)
    ]
    assert_rows_equal(result("site_balance_files"), expected)


def stock_units(drive):
    assets_by_site_and_batch = defaultdict(list)
    for asset_id, name, batch, site in get_named_main_assets(drive):
        if batch:
            assets_by_site_and_batch[site, batch].append((asset_id, name, site))
    for *_, warehouse, material, batch, qty, wbs in drive.snapshots(
        "ТМЦ", latest_only=True
    ):
        if warehouse and material and re.fullmatch(r"[0-9]+(\.0+)?", qty or ""):
            for asset in (
                assets_by_site_and_batch[warehouse, batch] or [(None,) * 3]
            ) * int(float(qty)):
                yield [
                    value or "ТМЦ"
                    for value in (warehouse, material, batch, 1, wbs, *asset)
                ]


def test_warehouse_lookup(result, drive):
    expected = [unit for unit in stock_units(drive) if has("батарея|модуль", unit[1])]
    assert_rows_equal(result("warehouse_lookup_files"), expected)


def test_stock_movements(result, drive):
    movements_by_asset = defaultdict(list)
    for path, sheet, row_no, asset_id, *cells, _ in combine_report_lines(drive):
        if sheet == "демонтаж" and asset_id != "ТМЦ":
            movements_by_asset[asset_id].append((path, row_no, *cells))
    expected = [
        (*unit, *movement)
        for unit in stock_units(drive)
        for movement in movements_by_asset[unit[5]] or [(None,) * 5]
    ]
    assert_rows_equal(result("stock_movements_files"), expected)
