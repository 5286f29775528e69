"""Test inventory transformations on synthetic data with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from siteledger.operators.labelling import Catalog
from siteledger.operators.rows import union_by_name
from siteledger.plans import (
    census,
    discrepancies,
    history,
    reconcile,
    reports,
    rule_audit,
    sites,
    warehouse,
)
from tests.support import sample
from tests.support.frames import assert_rows_equal
from tests.support.sample import SNAPSHOT_DATE

WEEKS = [date(2025, 1, 6), date(2025, 1, 13), date(2025, 2, 3), date(2025, 2, 10)]


@pytest.fixture
def register(table):
    return table("asset_register", sample.REGISTER)


@pytest.fixture
def stock(table):
    return table("warehouse_stock", sample.STOCK)


@pytest.fixture
def catalog(table):
    return Catalog(table("equipment_catalog", sample.CATALOG))


@pytest.fixture
def lines(table, register):
    return union_by_name(
        reconcile.get_book_lines(register),
        reconcile.get_transport_lines(table("transport_hw", sample.TRANSPORT_HW)),
    )


def test_transport_reconciliation(table, lines, either_list_size):
    assert_rows_equal(
        reconcile.reconcile(
            lines,
            reconcile.build_transport_rules(table("match_rules", sample.MATCH_RULES)),
        ),
        [
            ("radio", "NS01", 1, 2, -1),
            ("radio", "NS04", 0, 0, 0),
            ("radio", "XX09", 1, 0, 1),
            ("radio", "ns03", 0, 1, -1),
            ("modem", "NS02", 2, 1, 1),
        ],
    )


def test_last_ok_rule_per_name_takes_precedence(table, lines):
    extra_rules = [
        (4, "modem", "DVK2 B", "DVK2"),
        (5, "modem", "ZZZ", "DVK2"),
        (6, "typo", "[", "a"),
        (7, None, "a", "a"),
    ]
    rules_df = reconcile.build_transport_rules(
        table("match_rules", sample.MATCH_RULES + extra_rules)
    )
    status_rows = reconcile.check_rules(lines, rules_df).orderBy("rule_ord").collect()
    expected = [
        "ok",
        "ok",
        "missing_book",
        "missing_field",
        "ok",
        "missing_field",
        "invalid",
        "invalid",
    ]
    assert [row.status for row in status_rows] == expected
    assert [row.rule_ord for row in status_rows if row.in_effect] == [0, 4]


def test_radio_reconciliation_with_custom_patterns(spark, table, register):
    lines_df = union_by_name(
        reconcile.get_book_lines(register),
        reconcile.get_radio_lines(table("radio_hw", sample.RADIO_HW)),
    )
    result_df = reconcile.reconcile(
        lines_df,
        reconcile.build_pattern_rules(spark, ["vq.a", "vq.a", "", "DVK2", "("]),
    )
    assert_rows_equal(
        result_df,
        [
            ("vq.a", "NS01", 3, 2, 1),
            ("vq.a", "NS04", 0, 0, 0),
            ("vq.a", "ns03", 0, 1, -1),
        ],
    )


def test_term_usage_reports_shadowed_terms_and_invalid_patterns(table):
    radio_hw_df = table(
        "radio_hw",
        [
            ("NS", "NS01", unit_type, SNAPSHOT_DATE)
            for unit_type in ("JBBA X", "JBBA X", "Y12", "a[", None)
        ],
    )
    usage_df = rule_audit.compute_term_usage(
        radio_hw_df,
        table(
            "equipment_catalog", list(enumerate(["JBBA", "jbba x", "Y.2", "a[", ""]))
        ),
    )
    assert_rows_equal(
        usage_df,
        [
            (0, "JBBA", 2, 2, 2),
            (1, "jbba x", 2, 0, 2),
            (2, "Y.2", 0, 0, 1),
            (3, "a[", 1, 1, None),
        ],
    )


def test_censuses_preserve_original_spelling(table, register, catalog):
    book_df = census.book_census(register, catalog, per=[])
    field_df = census.field_census(table("radio_hw", sample.RADIO_HW), catalog, per=[])
    assert_rows_equal(
        book_df,
        [
            ("NS01", "VQRA", 1),
            ("NS01", "vqra", 1),
            ("NS02", "DVK2", 1),
            ("NS04", "VQRA", 1),
        ],
    )
    assert_rows_equal(
        field_df,
        [
            ("NS01", "VQRA a", 2, "VQRA"),
            ("NS01", "VQRA b", 1, "VQRA"),
            ("NS01", "FAN", 1, None),
        ],
    )
    assert_rows_equal(
        census.compare_census(field_df, book_df),
        [
            ("NS01", "VQRA", "VQRA a", 2, 1),
            ("NS01", "VQRA", "VQRA b", 1, 1),
            ("NS01", None, "FAN", 1, None),
            ("NS01", "vqra", None, None, 1),
            ("NS02", "DVK2", None, None, 1),
            ("NS04", "VQRA", None, None, 1),
        ],
    )


def test_canonical_census_merges_spelling_variants(register, catalog):
    book_df = census.book_census(register, catalog, per=[], canonical=True)
    assert_rows_equal(
        book_df, [("NS01", "VQRA", 2), ("NS02", "DVK2", 1), ("NS04", "VQRA", 1)]
    )


def test_site_lookups(register):
    assert_rows_equal(
        sites.site_assets(register, "NS01").select("asset_id"), [("A1",), ("A2",)]
    )
    assert_rows_equal(
        sites.site_assets(register, ["NS01", "NS02"], "МОДЕМ").select("asset_id"),
        [("A3",)],
    )
    assert_rows_equal(
        sites.site_assets(register, "KZ01"),
        sites.site_assets(register).filter(col("site") == "KZ01"),
    )
    assert_rows_equal(
        sites.filter_regional_assets(register, "kz").select("asset_id"),
        [("A6",), ("A7",)],
    )
    with pytest.raises(ValueError, match="not a valid regular expression"):
        sites.site_assets(register, pattern="[")


def test_filters_returns_by_contractor(table):
    rows = [
        ("NS01", "kz01"),
        ("NS01", "x-K026/KZ01"),
        ("NS01", "KZ02"),
        ("NS02", "KZ01"),
        ("NS01", None),
        ("NS01", "КZ01"),
    ]
    returns_df = table(
        "returns_log",
        [("A", "name", site, "to", code, 1, None, "R") for site, code in rows],
    )
    assert_rows_equal(
        sites.filter_site_returns(returns_df, "NS01").select("site", "contractor_code"),
        rows[:2],
    )
    assert_rows_equal(
        sites.filter_site_returns(returns_df, contractor="c2").select(
            "site", "contractor_code"
        ),
        rows[2:3],
    )
    with pytest.raises(ValueError, match="unknown contractor 'c9'"):
        sites.filter_site_returns(returns_df, contractor="c9")


def test_each_unit_joins_to_every_asset_in_its_batch(stock, register, either_key_size):
    modules = [
        ("KZ01", "Модуль VQRA", "B7", 1, "P1", asset_id, "Модуль VQRA", "KZ01")
        for asset_id in ("A6", "A7")
    ] * 2
    batteries = [("KZ01", "Батарея", "B9", 1, "ТМЦ", "ТМЦ", "ТМЦ", "ТМЦ")] * 3
    assert_rows_equal(
        warehouse.explode_warehouse_units(stock, register, "KZ01"), modules + batteries
    )
    assert_rows_equal(
        warehouse.explode_warehouse_units(stock, register, "KZ01", "БАТАР"), batteries
    )
    assert_rows_equal(
        warehouse.find_quantity_rejects(stock).select("batch", "reason"),
        [("B8", "fractional"), ("B0", "not_positive")],
    )


def test_materials_match_removals_only_when_enabled(
    table, stock, register, either_key_size
):
    removals_df = table(
        "removal_rows",
        [
            ("f", row_no, asset_id, "n", "KZ01", "NS01")
            for row_no, asset_id in enumerate(["ТМЦ", "ТМЦ", "A6"])
        ],
    )

    def get_movements(**options):
        return warehouse.stock_movements(
            stock, register, removals_df, "KZ01", **options
        ).select("asset_id", "row_no")

    asset_rows = [("A6", 2), ("A7", None)] * 2
    assert_rows_equal(get_movements(), asset_rows + [("ТМЦ", None)] * 3)
    assert_rows_equal(
        get_movements(match_materials=True), asset_rows + [("ТМЦ", 0), ("ТМЦ", 1)] * 3
    )


def test_pairing_uses_each_asset_row_once(table, either_key_size):
    stock_rows = [
        ("few assets", "2"),
        ("few assets", "2"),
        ("many assets", "1"),
        (None, "2"),
    ]
    stock_df = table(
        "warehouse_stock",
        [("W", "m", batch, qty, None, SNAPSHOT_DATE) for batch, qty in stock_rows],
    )
    register_rows = [
        (None, "few assets"),
        ("A", "few assets"),
        ("A", "few assets"),
        ("B", "many assets"),
        ("C", "many assets"),
        ("D", None),
    ]
    register_df = table(
        "asset_register",
        [
            (asset_id, "0", "name", batch, "W", SNAPSHOT_DATE)
            for asset_id, batch in register_rows
        ],
    )
    assert_rows_equal(
        warehouse.pair_units_with_assets(stock_df, register_df).select(
            "batch", "paired", "asset_id"
        ),
        [
            ("few assets", True, None),
            ("few assets", False, None),
            ("many assets", True, "B"),
        ]
        + [("few assets", True, "A"), (None, False, None)] * 2,
    )


def test_duplicate_reports_must_match_on_row_order_and_nulls(table, either_key_size):
    a = ("a", None, "NS01", "1", "новое")
    b = ("b", None, "NS01", "1", "новое")
    blank = (None,) * 5
    rows_by_file = {
        "first": [a, b],
        "spaced copy": [blank, a, blank, b],
        "reordered": [b, a],
        "doubled": [a, a, a, b],
        "empty text": [("a", "", "NS01", "1", "новое"), b],
        "blank": [blank],
        "also blank": [blank],
    }
    installs_df = table(
        "install_rows",
        [
            (name, row_no, *row)
            for name, rows in rows_by_file.items()
            for row_no, row in enumerate(rows)
        ],
    )
    duplicates_df = reports.find_duplicate_reports(
        installs_df, table("removal_rows", [])
    )
    assert_rows_equal(
        duplicates_df, [("first", "first", 2, 2), ("spaced copy", "first", 2, 2)]
    )


def test_location_period_ends_when_asset_is_missing_from_snapshot(table):
    locations = [
        ("A", "NS01", 0),
        ("A", "NS01", 1),
        ("A", "NS09", 1),
        ("A", "NS01", 3),
        (None, "NS01", 2),
    ]
    registers_df = table(
        "asset_register",
        [
            (asset_id, "0", "n", "b", site, WEEKS[week])
            for asset_id, site, week in locations
        ],
    )
    assert_rows_equal(
        history.build_location_history(registers_df),
        [("A", "NS01", WEEKS[0], WEEKS[2], 2), ("A", "NS01", WEEKS[3], None, 1)],
    )


def test_weekly_changes_ignore_sites_missing_from_export(table, catalog):
    units = [
        ("stays", "VQRA", 0),
        ("stays", "FAN", 2),
        ("vanishes", "VQRA", 0),
        ("appears", "VQRA", 2),
    ]
    radio_hw_df = table(
        "radio_hw",
        [("NS", site, unit_type, WEEKS[week]) for site, unit_type, week in units],
    )
    assert_rows_equal(
        history.compute_radio_weekly_changes(radio_hw_df, catalog),
        [(WEEKS[2], WEEKS[0], "stays", "VQRA", 1, 0)],
    )


def test_discrepancy_persists_only_while_sign_is_unchanged(table, catalog):
    installed_counts = {
        "NS lasting": [1, 2, 3, 2],
        "NS flips": [2, 2, 0, 2],
        "NS mended": [2, 2, 2, 1],
    }
    units = [
        ("NS", site, "VQRA", week)
        for site, counts in installed_counts.items()
        for week, n in zip(WEEKS, counts)
        for _ in range(n)
    ]
    radio_hw_df = table("radio_hw", units)
    registers_df = table(
        "asset_register",
        [("A", "0", "VQRA", "b", site, WEEKS[0]) for site in installed_counts],
    )
    weekly_df = discrepancies.compute_weekly_discrepancies(
        registers_df, radio_hw_df, catalog
    )
    assert_rows_equal(
        discrepancies.find_persistent_discrepancies(weekly_df, radio_hw_df),
        [("NS lasting", "VQRA", 1, 3, WEEKS[1])],
    )


def test_transfers_pair_shortages_with_surpluses_in_site_order(table, either_key_size):
    discrepancies_df = table(
        "site string, equipment string, discrepancy bigint",
        [(site, "M", n) for site, n in zip("abcde", [-3, 2, -2, 0, 2])],
    )
    assert_rows_equal(
        discrepancies.propose_transfers(discrepancies_df),
        [("M", "a", "b", 2), ("M", "a", "e", 1), ("M", "c", "e", 1)],
    )
