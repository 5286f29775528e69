"""Test queries against hand-computed results on small synthetic datasets covering ties, nulls and boundary values."""

from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from siteledger.queries import discover_queries
from siteledger.sources.tables import SCHEMAS
from tests.support.frames import create_arrow_table, assert_rows_equal
from tests.support.requests import (
    START_TIME,
    install,
    make_removal_item,
    make_request_row,
)

CATALOG = [(0, "AX"), (1, "BY"), (2, "AX2"), (3, None), (4, "C Z")]
EXAMPLES = {}


def day(offset):
    return START_TIME.date() + timedelta(days=offset)


NOW = day(35)


def booked(name, site, asset_id="A", sub_no="0", batch="b", on=NOW):
    return asset_id, sub_no, name, batch, site, on


def make_unit_row(unit_type, site, region="NS", on=NOW):
    return region, site, unit_type, on


def stocked(qty, batch="b", warehouse="KZ01", name="AX", on=NOW):
    return warehouse, name, batch, qty, None, on


def moves(*lines):
    return [
        ("f", row_number, asset_id, "name", *locations)
        for row_number, (asset_id, *locations) in enumerate(lines)
    ]


def make_return_row(asset_id, site, code="KZ01", qty=1, request_no="R"):
    return asset_id, "name", site, "KZ01", code, qty, None, request_no


def example(name, expected, **input_tables):
    EXAMPLES[name] = {"equipment_catalog": CATALOG, **input_tables}, expected


example(
    "rule_overlap",
    match_rules=[
        (1, "same", "a", "x"),
        (2, "same", "b", "y"),
        (3, None, "a", "x"),
        (4, "invalid", "a", "["),
    ],
    transport_hw=[
        (None, "AB", None),
        ("s", "-", "ab"),
        ("s", "b", "a"),
        ("s", None, None),
    ],
    asset_register=[
        booked("XY", "ns1"),
        booked("y", "NS1"),
        booked("xy", "KZ01"),
        booked("xy", "NS1", sub_no="1"),
    ],
    expected=[("field", 1, 2, 2, 3, 2), ("book", 1, 2, 1, 1, 2)],
)
example(
    "unmatched_equipment",
    match_rules=[(1, "rule", "link", "modem"), (2, None, "fan", "fan")],
    asset_register=[booked(name, "NS1") for name in ("Modem", "ax", "link", None)],
    transport_hw=[
        ("s", "LINK", None),
        ("s", "fan", None),
        (None, "link", "fan"),
        ("s", "AX", None),
    ],
    radio_hw=[
        make_unit_row("by", "s"),
        make_unit_row("modem", None),
        make_unit_row("other", "s", "ns"),
        make_unit_row("old", "s", on=day(0)),
    ],
    expected=[
        ("book", "link", 1, 1),
        ("transport", "fan", 2, 1),
        ("transport", "AX", 1, 1),
        ("radio", "modem", 1, 0),
    ],
)
example(
    "lookalike_labels",
    # The first two names begin with Cyrillic homoglyphs of Latin letters.
    asset_register=[
        booked(name, None, sub_no="1")
        for name in ("ах", "АХ BY", "АХ BY", "c \t z", "AX2", None)
    ],
    expected=[
        ("ах", None, "AX", 1),
        ("АХ BY", "BY", "AX", 2),
        ("c \t z", None, "C Z", 1),
    ],
)
example(
    "discrepancy_rollup",
    radio_hw=[
        make_unit_row("AX", "s", "xv"),
        make_unit_row("AX", "s", "ns"),
        make_unit_row("fan", "t", "NS"),
        make_unit_row("BY", "u", None),
    ],
    asset_register=[booked("AX", "t"), booked("AX", "not exported")],
    expected=[
        *[
            ("region_equipment", "NS", "AX", 2, 1, 2, 1),
            ("region_equipment", None, "BY", 1, 0, 1, 0),
        ],
        *[("region", "NS", None, 2, 1, 2, 1), ("region", None, None, 1, 0, 1, 0)],
        *[("equipment", None, "AX", 2, 1, 2, 1), ("equipment", None, "BY", 1, 0, 1, 0)],
        ("total", None, None, 3, 1, 3, 1),
    ],
)
example(
    "worst_sites",
    radio_hw=[
        make_unit_row("BY", "NS9"),
        make_unit_row("AX", "NS0"),
        *[make_unit_row("AX", f"NS1{i:02}") for i in range(60)],
    ],
    asset_register=[booked("AX", "NS9"), booked("AX", "NS0"), booked("AX", "ns1")],
    expected=[
        (1, "NS9", 2, "AX", -1),
        *[(i + 2, f"NS1{i:02}", 1, "AX", 1) for i in range(49)],
    ],
)
example(
    "explained_discrepancy",
    radio_hw=[make_unit_row("AX", "NS2"), make_unit_row("BY", "NS1")],
    asset_register=[
        booked("AX", "KZ01", "A"),
        booked("BY", "NS1", "B"),
        booked("AX", "NS5", None),
    ],
    removal_rows=moves(
        ("A", "KZ01", "NS7"),
        ("A", "KZ01", "NS2"),
        ("A", "KZ01", "null"),
        ("B", "NS1", "KZ01"),
        (None, "NS5", "KZ01"),
    ),
    expected=[("NS2", "AX", 1, 0), ("NS1", "BY", 0, 1), ("NS5", "AX", -1, -1)],
)
example(
    "shortage_stock_cover",
    asset_register=[
        booked("AX", "NS1"),
        booked("AX", "NS1"),
        booked("AX", "NS2"),
        booked("BY", "NS1"),
    ],
    radio_hw=[make_unit_row("AX", "NS3")] * 5,
    warehouse_stock=[
        stocked("2.00"),
        stocked("3"),
        stocked("1.5", warehouse="K026"),
        stocked("9", "b", None, "BY"),
    ],
    expected=[("AX", 3, 2, 5, 1, 0), ("BY", 1, 1, 0, 0, 1)],
)
example(
    "discrepancy_trend",
    asset_register=[booked("AX", "NS1", on=day(7)), booked("BY", "NS1", on=day(15))],
    radio_hw=[
        make_unit_row("AX", "NS1", on=day(0)),
        make_unit_row("AX", "NS1", on=day(7)),
        make_unit_row("AX", "NS2", on=day(14)),
    ],
    expected=[
        (day(7), day(7), "AX", 1, 1, 0, 0, 0),
        (day(14), day(7), "AX", 1, 1, 1, 1, 2),
    ],
)
example(
    "contractor_returns_status",
    returns_log=[
        make_return_row("A", "s", "kz01, K026, K046"),
        make_return_row("A", "s", qty=2),
        make_return_row(None, None, None, None, None),
    ],
    asset_register=[
        booked("AX", "s", "A"),
        booked("AX", "s", "A"),
        booked("AX", None, None),
    ],
    expected=[
        ("c1", "s", 2, 3, 1, 1),
        ("c2", "s", 1, 1, 1, 1),
        ("unassigned", None, 1, 0, 0, 0),
    ],
)
example(
    "batch_balance",
    warehouse_stock=[
        *map(stocked, ["1", "2.0", "2", "1", "0", "1"], [*"abcde", None]),
        stocked("x", "f", "K026"),
    ],
    asset_register=[
        *[booked("AX", "KZ01", batch=batch) for batch in "bbcdde"],
        booked("AX", "K026", batch="f"),
    ],
    expected=[
        *[
            ("KZ01", "a", 1, 0, "material"),
            ("KZ01", "b", 2, 2, "balanced"),
            ("KZ01", "c", 2, 1, "more_stock"),
        ],
        *[("KZ01", "d", 1, 2, "more_assets"), ("KZ01", "e", 0, 1, "not_in_stock")],
    ],
)
example(
    "removal_posting_status",
    asset_register=[
        booked("", "s ", "A"),
        booked("", "T", "A"),
        booked("", None, "B"),
        booked("", "s", "C", "1"),
    ],
    removal_rows=moves(
        ("A", "t", " S"),
        ("A", "t", None),
        ("B", "s", None),
        ("C", "s", "s"),
        ("A", "null", "s"),
        ("ТМЦ", "s", "t"),
    ),
    expected=[
        *[("f", 0, "A", "t", " S", "posted"), ("f", 1, "A", "t", None, "unposted")],
        *[("f", 2, "B", "s", None, "elsewhere"), ("f", 3, "C", "s", "s", "not_booked")],
    ],
)
example(
    "removals_without_return",
    returns_log=[make_return_row("A", " S", qty=0), make_return_row("B", None)],
    removal_rows=moves(
        ("A", "s", "KZ01"),
        ("A", "s ", "K018"),
        ("B", "s", "kz02 "),
        ("a", "s", "K026"),
        ("C", "s", "W1"),
    ),
    expected=[("f", 2, "B", "s", "kz02 ", True), ("f", 3, "a", "s", "K026", False)],
)
example(
    "material_balance",
    warehouse_stock=[
        stocked("1.5", name=" Red\tCable"),
        stocked("1.2345", name="red cable"),
        stocked("1", name=" "),
    ],
    install_rows=[
        ("f", row_number, "RED  cable", None, *line)
        for row_number, line in enumerate(
            [
                ("s", "4", "новое"),
                ("s", None, "новое"),
                ("null", "7", "новое"),
                ("s", "7", "Новое"),
            ]
        )
    ],
    expected=[("red cable", Decimal("1.5"), 4, Decimal("-2.5"), 2)],
)
example(
    "movement_origin_check",
    asset_register=[
        booked("AX", "s", "A", on=day(0)),
        booked("AX", "t", "B", on=day(1)),
    ],
    movement_requests=[
        make_request_row(1, make_removal_item("A", "s"), microseconds=-1),
        make_request_row(
            2,
            make_removal_item("ТМЦ", "s"),
            make_removal_item("A", "s"),
            make_removal_item("A", "S"),
            make_removal_item("A", None, warehouse="s"),
        ),
        make_request_row(
            3, make_removal_item("B", "t"), install("A", "t", warehouse="s"), hours=23
        ),
    ],
    expected=[
        (1, 1, "A", "s", None, "no_snapshot"),
        (2, 2, "A", "s", day(0), "ok"),
        (2, 3, "A", "S", day(0), "other_site"),
        (2, 4, "A", None, day(0), "no_origin"),
        (3, 1, "B", "t", day(0), "not_booked"),
        (3, 2, "A", "s", day(0), "ok"),
    ],
)
example(
    "posting_delays",
    asset_register=[
        booked("AX", "s ", "A", on=day(1)),
        booked("AX", "U", "A", on=day(9)),
    ],
    movement_requests=[
        make_request_row(offset, install(asset_id, site), days=offset)
        for offset, asset_id, site in zip([0, 1, 2, 3, 9, 10], "AAAABA", "sstusv")
    ],
    expected=[
        (0, 1, "A", "S", day(0), "before_records", None, None),
        (1, 1, "A", "S", day(1), "posted", day(1), 0),
        (2, 1, "A", "T", day(2), "superseded", None, None),
        (3, 1, "A", "U", day(3), "posted", day(9), 6),
        (9, 1, "B", "S", day(9), "unposted", None, None),
        (10, 1, "A", "V", day(10), "too_recent", None, None),
    ],
)
example(
    "custody_gaps",
    movement_requests=[
        make_request_row(9, install("A", "s", warehouse="KZ01")),
        make_request_row(8, install("A", "s", warehouse="KZ01"), seconds=1),
        make_request_row(7, make_removal_item("A", "t"), days=1),
        make_request_row(6, install("A", "Уточняется", warehouse="kz01 "), days=2),
        make_request_row(5, make_removal_item("A", "u"), days=3),
    ],
    expected=[(7, 1, "A", 8, "S", "T")],
)
example(
    "stock_days_of_cover",
    warehouse_stock=[
        stocked("10", name="Cable"),
        stocked("99", name="cable", on=day(0)),
        stocked("1", name="unused"),
    ],
    movement_requests=[
        *[
            make_request_row(
                offset, install("ТМЦ", "s", name="cable ", count=1.5), days=offset
            )
            for offset in (6, 7, 34, 35)
        ],
        make_request_row(
            1,
            install("ТМЦ", "s", name="tape", count=1),
            install("A", "s", name="cable", count=9),
            days=20,
        ),
    ],
    expected=[("cable", 10, 3, 93), ("tape", 0, 1, 0)],
)
example(
    "equipment_swaps",
    movement_requests=[
        make_request_row(
            1,
            install("A", "s", name="by"),
            *[make_removal_item("B", "s", name="AX2")] * 2,
            install("C", "s", name="ax"),
        ),
        make_request_row(
            2,
            make_removal_item("B", "s", name="AX"),
            install("A", "s", name="BY"),
            install("A", "S", name="C Z"),
        ),
        make_request_row(
            3, make_removal_item("B", None, name="BY"), install("A", None, name="BY")
        ),
    ],
    expected=[("AX", "BY", 2, 1), ("AX", "AX", 1, 1)],
)
example(
    "register_changes",
    asset_register=[
        *[
            booked("AX", "s", on=day(7)),
            booked("AX", "t"),
            booked("BY", "s", on=day(7)),
            booked("BY", "s"),
        ],
        *[(*[None] * 5, snapshot_date) for snapshot_date in (day(7), NOW, NOW)],
        booked("older", "s", on=day(0)),
    ],
    expected=[
        ("A", "0", "AX", "b", "s", 1, 0, "removed"),
        ("A", "0", "AX", "b", "t", 0, 1, "added"),
        (*[None] * 5, 1, 2, "recounted"),
    ],
)
example(
    "idle_stock",
    warehouse_stock=[
        *[
            stocked(qty, "idle", on=day(offset))
            for qty, offset in [("3", 0), ("2", 5), ("2.0", 6), ("1", 35), ("1", 35)]
        ],
        *[stocked("1", "one day short", on=day(offset)) for offset in (6, 35)],
        *[stocked("1", "once missing", on=day(offset)) for offset in (0, 5, 35)],
        *[stocked("none", "empty", on=day(offset)) for offset in (0, 5, 6, 35)],
    ],
    expected=[("KZ01", "idle", 2, day(5), 30)],
)
example(
    "snapshot_quality",
    radio_hw=[
        make_unit_row(None, "s\xa0", ""),
        make_unit_row(None, "S", ""),
        make_unit_row(None, " 😀😀", "NS"),
        make_unit_row(None, "s", None),
    ],
    expected=[
        ("radio_hw", NOW, "region_code", 4, 1, 2, 0, 2, 2),
        ("radio_hw", NOW, "site", 4, 0, 0, 2, 4, 3),
        ("radio_hw", NOW, "unit_type", 4, 4, 0, 0, 0, None),
    ],
)
example(
    "register_key_faults",
    asset_register=[
        *[
            booked("", "s", "A", "0000"),
            booked("", "s", "A", None),
            booked("", "s", "B"),
            booked("", "S", "B"),
        ],
        *[booked("", "s", "C"), booked("", None, "C"), booked("", None, "D")],
        *[booked("", "s", "E"), booked("", None, None)],
    ],
    expected=[
        ("A", "no_main", 0, 2, 0),
        ("B", "several_sites", 2, 0, 2),
        ("C", "repeated_main", 2, 0, 1),
        ("D", "no_site", 1, 0, 0),
    ],
)
example(
    "site_coverage",
    asset_register=[
        booked("", "s"),
        booked("", "s", sub_no="1"),
        booked("", "old", on=day(0)),
        booked("", "Null "),
    ],
    radio_hw=[make_unit_row(None, " S", None), make_unit_row("AX", " ")],
    transport_hw=[("t", None, None)],
    returns_log=[make_return_row("A", "s"), make_return_row("A", None)],
    expected=[("S", 2, 1, 0, 1, 0, 2), ("T", 0, 0, 1, 0, 0, 1)],
)
example(
    "missing_companion_units",
    radio_hw=[
        *[
            make_unit_row(model, f"full{i}")
            for i in range(8)
            for model in ("AX", "BY", "C Z")
        ],
        *[
            make_unit_row("C Z", "two"),
            make_unit_row("BY", "two"),
            make_unit_row("C Z", "one", "XV"),
            make_unit_row("BY", "other"),
            make_unit_row("BY", None),
        ],
    ],
    expected=[
        ("two", "AX", "BY", 8, 0.8),
        *[("one", "AX", "C Z", 8, 0.8), ("one", "BY", "C Z", 9, 0.9)],
        *[("other", "AX", "BY", 8, 0.8), ("other", "C Z", "BY", 9, 0.9)],
    ],
)
example(
    "reported_work_check",
    radio_hw=[
        make_unit_row("fan", "s", on=day(0)),
        make_unit_row("ax", "s", None, on=day(14)),
        make_unit_row("AX", "other", on=day(7)),
    ],
    movement_requests=[
        make_request_row(1, install("A", "s", name="AX"), microseconds=-1),
        make_request_row(
            2,
            install("A", "s", name="AX"),
            make_removal_item("B", "s", name="BY"),
            install("C", "S", name="AX"),
        ),
        make_request_row(
            3,
            install("A", "s", name="AX"),
            make_removal_item("A", "s", name="AX"),
            days=13,
        ),
        make_request_row(4, install("A", "s", name="AX"), days=14),
    ],
    expected=[
        ("s", day(0), day(14), "AX", 2, 1, 1, True),
        ("s", day(0), day(14), "BY", 0, 1, 0, False),
    ],
)
example(
    "stock_roll_forward",
    warehouse_stock=[
        stocked("10", on=day(0)),
        stocked("7", on=day(7)),
        stocked("x", "new", on=day(14)),
    ],
    movement_requests=[
        make_request_row(
            offset,
            install("ТМЦ", "s", warehouse="KZ01", party="b", count=2.5),
            days=offset,
        )
        for offset in (-1, 0, 7, 14)
    ],
    expected=[
        (day(0), day(7), "KZ01", "b", 10, Decimal("2.5"), 7, Decimal("-0.5")),
        (day(7), day(14), "KZ01", "b", 7, Decimal("2.5"), 0, Decimal("-4.5")),
        (day(7), day(14), "KZ01", "new", 0, 0, 0, 0),
    ],
)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path_factory, alongside, name):
    def run_query(name):
        input_dir = tmp_path_factory.mktemp(f"worked_{name}", numbered=False)
        for table_name, schema in SCHEMAS.items():
            pq.write_table(
                create_arrow_table(schema, EXAMPLES[name][0].get(table_name, [])),
                input_dir / f"{table_name}.parquet",
            )
        return discover_queries()[name](spark.newSession(), str(input_dir)).toArrow()

    assert_rows_equal(alongside(run_query), EXAMPLES[name][1])
