"""Tests for the command-line interface."""

import pytest

from siteledger.cli import main
from siteledger.queries import discover_queries
from tests.support.files import (
    build_report_workbook,
    build_table_workbook,
    build_weekly_archive,
)
from tests.support.frames import assert_rows_equal


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_query(spark, data_dir, tmp_path, output):
    save_path = str(tmp_path / "saved")
    main(
        [
            "site_balance",
            data_dir,
            "--sites",
            "KZ01",
            "nowhere",
            "--output",
            output,
            "--save",
            save_path,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(save_path).selectExpr("site", "size(balance_site) > 0"),
        [("KZ01", True), ("nowhere", False)],
    )
    assert spark.read.json(f"{output}/site_balance").count() == 2


@pytest.fixture
def raw_dir(tmp_path):
    """Create a data directory that contains only raw files and no tables."""
    files = {
        "reports/act 1.xlsx": build_report_workbook(
            [["cable", "монтаж", "NS01", 1, "новое"]]
        ),
        "balances/1_ОС_auto_10.02.2025.xlsx": build_table_workbook(
            "DEGNO", [["A", 0, "Модем DVK2", "b", "NS01"]]
        ),
        "transport/links.xlsx": build_table_workbook(
            "HIJ", [["NS01", "OKR-2", "DVK2"]] * 3
        ),
        "weekly/1_hw_W2506.csv.zip": build_weekly_archive(
            "1_hw_W2506", [("NS", "NS01", "DVK2 r2")] * 2
        ),
        "lists/terms.xlsx": build_table_workbook("A", [["DVK2"]], ["hw list"]),
    }
    for name, content in files.items():
        path = tmp_path / "drive" / name
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
    return str(tmp_path)


def test_prints_result_when_not_saved(spark, raw_dir, capsys):
    main(["combine_report_files", raw_dir, "--strict"])
    assert "reports/act 1.xlsx" in capsys.readouterr().out


def test_reconciles_from_raw_files_only(spark, raw_dir, output):
    main(
        [
            "reconcile_transport_files",
            raw_dir,
            "--rule-list",
            "terms.xlsx",
            "--save",
            f"{output}/links",
        ]
    )
    main(
        [
            "compare_census_files",
            raw_dir,
            "--term-list",
            "terms.xlsx",
            "--save",
            f"{output}/radio",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/links"), [("DVK2", "NS01", 3, 1, 2)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/radio"), [("NS01", "DVK2", "DVK2 r2", 2, 1)]
    )
