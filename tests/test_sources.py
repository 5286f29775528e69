"""Tests for the workbook, archive, raw drive and database sources. The corrupt files are synthetic."""

import random
import uuid
from datetime import date

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import spark_partition_id

from siteledger.plans.rule_audit import check_rule_lists
from siteledger.sources import drive, files, xlsx
from siteledger.sources.damage import InvalidFileError
from siteledger.sources.folders import list_folder, watch_folder
from siteledger.sources.xlsx import Workbook
from tests.support.files import (
    build_share_file_rows,
    build_report_workbook,
    sheet,
    build_table_workbook,
    workbook,
    build_zip,
)
from tests.support.frames import assert_rows_equal, get_executed_plan
from tests.support.plain_drive import RETURN_HEADERS


@pytest.fixture
def share(table):
    return lambda contents: table("share_files", build_share_file_rows(contents))


def get_file_statuses(decoded):
    return decoded.files.select("file_path", "status")


@pytest.mark.parametrize(
    "cell, text",
    [
        ("<c><v>0</v></c>", "0"),
        ("<c><v>2.0</v></c>", "2"),
        ("<c><v>-0.0</v></c>", "0"),
        ("<c><v>5.20000001464E+11</v></c>", "520000001464"),
        ("<c><v>12345678901234567890</v></c>", "12345678901234567890"),
        ("<c><v>-123456789012345678</v></c>", "-123456789012345678"),
        ("<c><v>2.2999999999999998</v></c>", "2.3"),
        ("<c><v>1E-5</v></c>", "0.00001"),
        ('<c t="s"><v>0</v></c>', " rich text"),
        ('<c t="s"><v>1</v></c>', None),
        ('<c t="inlineStr"><is><t>007_x000D_</t></is></c>', "007\r"),
        ('<c t="str"><f>A2</f><v>cached</v></c>', "cached"),
        ('<c t="b"><v>1</v></c>', "true"),
        ('<c t="e"><v>#N/A</v></c>', None),
        ('<c s="3"/>', None),
    ],
)
def test_parses_cell_values(cell, text):
    rich_text = '<r><rPr><b/></rPr><t xml:space="preserve"> rich</t></r><r><t> text</t></r><rPh><t>x</t></rPh>'
    shared_strings = f"<si>{rich_text}</si><si><t/></si>"
    ((_, cells),) = Workbook(
        workbook({"s": f"<row>{cell}</row>"}, shared_strings)
    ).rows("s")
    assert cells.get(1) == text


def test_handles_omitted_rows_cells_and_cell_references():
    rows_xml = '<row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c><c r="AA3"><v>3</v></c></row><row><c><v>4</v></c></row>'
    assert list(Workbook(workbook({"s": rows_xml})).rows("s")) == [
        (3, {2: "1", 3: "2", 27: "3"}),
        (4, {1: "4"}),
    ]


def test_corrupt_files_do_not_fail_tasks(share):
    rng = random.Random(6)
    valid_workbook = build_report_workbook([["cable", "монтаж", "NS01", 1, "новое"]])
    corrupt_files = {}
    for i in range(2000):
        content = bytearray(valid_workbook)
        for _ in range(rng.randrange(1, 4)):
            content[rng.randrange(len(content))] = rng.randrange(256)
        corrupt_files[f"reports/{i}"] = bytes(content)
    decoded = drive.read_reports(share(corrupt_files))
    assert_rows_equal(decoded.files.select("file_path"), zip(corrupt_files))
    assert_rows_equal(
        decoded.rows.select("file_path"), decoded.sound_files.select("file_path")
    )
    assert_rows_equal(
        decoded.files.select("status").distinct(), [("ok",), ("unreadable",)]
    )


def test_register_round_trips_through_workbook(share):
    sheet_rows = {
        1: list("header"),
        2: [520000001464, 0, " Модуль\u00a0<1>\n", "007", "NS01"],
        3: [None] * 5,
        9: [None, "0000"],
    }
    path = "balances/1_ОС_auto_10.02.2025.xlsx"
    decoded = drive.read_snapshots(
        share(
            {
                path: workbook(
                    {"first": sheet(sheet_rows, "DEGNO"), "extra": sheet({2: "decoy"})}
                )
            }
        ),
        "ОС",
    )
    snapshot_date = date(2025, 2, 10)
    expected = [
        (
            path,
            2,
            snapshot_date,
            "520000001464",
            "0",
            " Модуль\u00a0<1>\n",
            "007",
            "NS01",
        ),
        (path, 9, snapshot_date, None, "0000", None, None, None),
    ]
    assert_rows_equal(decoded.rows, expected)


def test_read_returns_resolves_columns_by_header(share):
    row = ["A1", "name", "NS01", "KZ01", "kz01", 2, "note", "R1"]
    contents = {
        "returns/a.xlsx": build_table_workbook(
            "ABCDEFGHI",
            [[*reversed(row), "later"], [None, None, "2 шт"]],
            [*reversed(RETURN_HEADERS), "ОС"],
        ),
        "returns/b.xlsx": build_table_workbook(
            "ABCDEFGH", [row], [header.strip() for header in RETURN_HEADERS]
        ),
    }
    decoded = drive.read_returns(share(contents))
    assert_rows_equal(
        decoded.rows, [("returns/a.xlsx", 2, *row), ("returns/a.xlsx", 3, *[None] * 8)]
    )
    assert_rows_equal(
        get_file_statuses(decoded),
        [("returns/a.xlsx", "ok"), ("returns/b.xlsx", "bad_header")],
    )


def test_error_in_either_sheet_rejects_entire_report(share):
    install_row = ["cable", "монтаж", "NS01", 1, "новое"]
    install_sheet = sheet({7: [None, None, "БС"], 9: install_row})
    cases = {
        "sound": (build_report_workbook([install_row]), "ok"),
        "one sheet": (workbook({"монтаж": install_sheet}), "missing_sheet"),
        "one shifted sheet": (
            workbook({"монтаж": sheet({8: [None, None, "БС"]})}),
            "missing_sheet",
        ),
        "shifted": (
            build_report_workbook(
                [install_row], [["A", "n", "x", "y"]], install_header="бс"
            ),
            "bad_header",
        ),
        "broken xml": (
            workbook(
                {
                    "монтаж": install_sheet,
                    "демонтаж": sheet({5: [None, None, "NS___"]}) + "<row>",
                }
            ),
            "unreadable",
        ),
        "cut off": (build_report_workbook([install_row])[:-30], "unreadable"),
        "other zip": (build_zip({"a.txt": "a"}), "unreadable"),
        "text": (b"plain text", "unreadable"),
        "null": (None, "unreadable"),
    }
    decoded = drive.read_reports(
        share({f"reports/{name}": content for name, (content, _) in cases.items()})
    )
    assert_rows_equal(
        get_file_statuses(decoded),
        [(f"reports/{name}", status) for name, (_, status) in cases.items()],
    )
    install_df, removal_df = drive.split_report_sheets(decoded)
    assert_rows_equal(
        install_df, [("reports/sound", 9, "cable", "монтаж", "NS01", "1", "новое")]
    )
    assert removal_df.isEmpty()
    with pytest.raises(InvalidFileError, match="reports/broken xml"):
        decoded.require_sound()


def test_reports_can_be_selected_by_name(share):
    files_df = share(
        {
            "reports/a.xlsx": build_report_workbook(),
            "reports/b.xlsx": build_report_workbook(),
        }
    )
    assert_rows_equal(
        get_file_statuses(drive.read_reports(files_df, "a.xlsx")),
        [("reports/a.xlsx", "ok")],
    )
    assert_rows_equal(
        get_file_statuses(drive.read_reports(files_df, ["b.xlsx", "gone.xlsx"])),
        [("reports/b.xlsx", "ok"), ("reports/gone.xlsx", "unreadable")],
    )


def test_reads_zipped_csv_exports_and_flags_invalid_archives(share):
    csv_text = '\ufeffSiteName,inventoryUnitType,Slot,Region\r\n NS01,"19"", two\nlines",1,NS\r\n\r\n,"",2,\nNS02\n'
    contents = {
        "weekly/1_hw_W2501.csv.zip": build_zip(
            {"about.csv": "decoy", "1_hw_W2501.csv": csv_text}
        ),
        "weekly/1_hw_W2502.csv.zip": build_zip({"export.csv": csv_text}),
        "weekly/1_hw_W2503.csv.zip": build_zip(
            {"1_hw_W2503.csv": "Region,SiteName\nNS,NS01\n"}
        ),
        "weekly/1_hw_W2504.csv.zip": build_zip(
            {"1_hw_W2504.csv": csv_text.encode() + b"\xff"}
        ),
        "weekly/1_hw_W2561.csv.zip": build_zip({"1_hw_W2561.csv": csv_text}),
    }
    decoded = drive.read_radio_exports(share(contents))
    expected = [
        (1, 2025, 1, "NS", " NS01", '19", two\nlines'),
        (2, 2025, 1, None, None, None),
        (3, 2025, 1, None, "NS02", None),
    ]
    assert_rows_equal(decoded.rows.drop("file_path"), expected)
    assert_rows_equal(
        get_file_statuses(decoded),
        zip(contents, ["ok", "missing_member", "bad_header", "unreadable"]),
    )


def test_file_exceeding_row_buffer_is_decoded_atomically(share, monkeypatch):
    monkeypatch.setattr(files, "_ROWS_HELD", 100)
    csv_text = "Region,SiteName,inventoryUnitType\n" + "NS,NS01,VQRA\n" * 25_000
    contents = {
        "weekly/1_hw_W2501.csv.zip": build_zip({"1_hw_W2501.csv": csv_text}),
        "weekly/1_hw_W2502.csv.zip": build_zip(
            {"1_hw_W2502.csv": csv_text.encode() + b"\xff"}
        ),
    }
    assert_rows_equal(
        drive.read_radio_exports(share(contents)).rows.groupBy("export_week").count(),
        [(1, 25_000)],
    )


def test_reads_and_validates_rule_lists(share):
    rules = [
        ["b1", "one", "f1"],
        [None] * 3,
        ["b2", "one", "f2"],
        ["b[", "two", "f"],
        [None, "three", "f"],
        ["b", "two", "f"],
    ]
    contents = {
        "lists/rules.xlsx": build_table_workbook(
            "ABC", rules, ["os list", "name list", "hw list"]
        ),
        "lists/terms.xlsx": build_table_workbook(
            "AB", [["x", "VQRA"], ["x", 2100]], ["note", "hw list"]
        ),
        "lists/half.xlsx": build_table_workbook(
            "AB", [["a", "b"]], ["name list", "hw list"]
        ),
    }
    checked_df = check_rule_lists(drive.read_rule_lists(share(contents)).rows)
    expected = [
        ("lists/rules.xlsx", *entry)
        for entry in enumerate(
            ["ok", "repeated_name", "bad_pattern", "incomplete", "repeated_name"]
        )
    ]
    assert_rows_equal(
        checked_df.select("file_path", "list_pos", "status"),
        [*expected, ("lists/terms.xlsx", 0, "ok"), ("lists/terms.xlsx", 1, "ok")],
    )
    assert_rows_equal(
        drive.read_terms(share(contents), "terms.xlsx"), [(2, "VQRA"), (3, "2100")]
    )
    assert tuple(
        drive.read_rules(share(contents), "rules.xlsx").orderBy("rule_ord").first()
    ) == (2, "one", "f1", "b1")
    for invalid_file in ("half.xlsx", "absent.xlsx"):
        with pytest.raises(InvalidFileError, match=invalid_file):
            drive.read_rules(share(contents), invalid_file)


def test_latest_snapshot_is_selected_by_date_then_path(share):
    names = [
        "auto_31.12.2024",
        "auto_17.04.2025",
        "manual_02.05.2025",
        "auto_02.05.2025",
        "auto_31.06.2025",
    ]
    latest_df = drive.get_latest_snapshots(
        share({f"balances/1_ОС_{name}.xlsx": None for name in names})
    )
    assert_rows_equal(
        latest_df,
        [("1", "ОС", "balances/1_ОС_manual_02.05.2025.xlsx", date(2025, 5, 2), 4)],
    )


def test_latest_archive_is_selected_by_year_then_week(share):
    paths = [
        "weekly/1_hw_W2452.csv.zip",
        "weekly/1_hw_W2502.csv.zip",
        "done/1_hw_W2502.xlsx",
        "weekly/2_hw_W2502.csv.zip",
    ]
    latest_df = drive.get_latest_archives(share(dict.fromkeys(paths)))
    assert_rows_equal(
        latest_df,
        [("1", paths[1], 2025, 2, True, 1), ("2", paths[3], 2025, 2, False, 1)],
    )


def write_files(root, contents):
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_list_folder_includes_hidden_empty_and_special_character_files(spark, tmp_path):
    contents = {
        "top": b"1",
        "reports/акт 1+2%.xlsx": b"2",
        "reports/_a": b"3",
        "_deep/.er/.b": b"4",
        "done/mark": b"",
    }
    files_df = list_folder(spark, write_files(tmp_path / "a drive+ё", contents))
    assert_rows_equal(
        files.with_content(files_df).drop("modified_at"), contents.items()
    )
    expected = [("reports/_a", "unreadable"), ("reports/absent", "unreadable")]
    assert_rows_equal(
        get_file_statuses(drive.read_reports(files_df, ["_a", "absent"])), expected
    )


def test_subfolders_are_listed_in_parallel(spark, tmp_path):
    paths = [f"reports/2025/{day}/{name}" for day in range(24) for name in "ab"]
    files_df = list_folder(spark, write_files(tmp_path, dict.fromkeys(paths, b"")))
    assert_rows_equal(files_df.select("file_path"), zip(paths))
    assert files_df.select(spark_partition_id()).distinct().count() > 1


def test_watch_folder_emits_each_file_once_including_new_nested_folders(
    spark, tmp_path
):
    initial_paths = ["reports/a", "reports/2025/b"]
    new_paths = ["reports/2025/c", "reports/2025/02/03/x/d"]
    seen_paths = []
    root = write_files(
        tmp_path / "drive", dict.fromkeys([*initial_paths, "other/e"], b"")
    )
    writer = watch_folder(spark, root, "reports").writeStream.option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: seen_paths.extend(
            row.file_path for row in batch_df.collect()
        )
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert sorted(seen_paths) == sorted(initial_paths)
    write_files(tmp_path / "drive", dict.fromkeys(new_paths, b""))
    writer.start().awaitTermination()
    assert sorted(seen_paths) == sorted(initial_paths + new_paths)


REGISTER_FILES = {
    f"balances/{branch}_ОС_auto_{day}.02.2025.xlsx": build_table_workbook(
        "DEGNO", [[day, 0, "name", "b", "NS01"]]
    )
    for branch in range(3)
    for day in ("03", "10")
}


def test_only_selected_files_are_opened(spark, tmp_path, monkeypatch, either_list_size):
    read_file = files.read_file

    def read_latest_only(root, path):
        assert "_10.02." in path
        return read_file(root, path)

    monkeypatch.setattr(files, "read_file", read_latest_only)
    decoded = drive.read_latest_snapshots(
        list_folder(spark, write_files(tmp_path, REGISTER_FILES)), "ОС"
    )
    assert_rows_equal(decoded.rows.select("asset_id"), [("10",)] * 3)


def test_file_table_content_is_not_shuffled(share, monkeypatch, either_list_size):
    captured_dfs, materialize = [], files.materialize
    monkeypatch.setattr(
        files, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    assert_rows_equal(
        drive.read_latest_snapshots(share(REGISTER_FILES), "ОС").rows.select(
            "asset_id"
        ),
        [("10",)] * 3,
    )
    assert (
        "MapInArrow" in (plan := get_executed_plan(captured_dfs[-1]))
        and "ShuffleQueryStage" not in plan
    )


def test_decoder_bug_raises_instead_of_marking_file_invalid(share, monkeypatch):
    monkeypatch.setattr(xlsx, "column_number", lambda letters: {}["a bug"])
    with pytest.raises(PythonException, match="a bug"):
        drive.read_reports(share({"reports/sound": build_report_workbook()}))


UNIT_RECORDS = [("NS", f"NS{site_no:02}", "ЩРК-4 ") for site_no in range(30)] * 2 + [
    ("NS", None, "VQRA"),
    ("NS", "it's", None),
]


@pytest.fixture(scope="module")
def database(spark):
    """Populate an embedded in-memory Derby database, which needs no server, and return its JDBC URL."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    columns = '"Region" VARCHAR(9), "SiteName" VARCHAR(9), "inventoryUnitType" VARCHAR(9), "ExportWeek" DATE'
    connection.createStatement().execute(f'CREATE TABLE mdb ({columns}, "Slot" INT)')
    insert_stmt = connection.prepareStatement("INSERT INTO mdb VALUES (?, ?, ?, ?, 1)")
    other_region_units = [
        (region, "NS01", "VQRA") for region in ("NS ", "ns", "XV", None)
    ]
    for row in [
        *[(*unit, "2025-02-10") for unit in UNIT_RECORDS + other_region_units],
        ("NS", "NS01", "old", "2025-02-03"),
    ]:
        for position, value in enumerate(row, start=1):
            insert_stmt.setString(position, value)
        insert_stmt.execute()
    connection.close()
    return url
