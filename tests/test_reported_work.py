"""Tests for shuffle behavior and edge cases in the reported work check. All rows are synthetic."""

from datetime import timedelta

from siteledger.operators.labelling import Catalog
from siteledger.plans import work_checks
from siteledger.session import materialize
from siteledger.sources.requests import get_request_items
from tests.support.frames import assert_rows_equal, get_executed_plan
from tests.support.requests import (
    START_TIME,
    install,
    make_removal_item,
    make_request_row,
)

WEEKS = [START_TIME.date() + timedelta(weeks=offset) for offset in range(3)]


def test_counts_for_sites_without_work_are_not_materialized(table, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        work_checks,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    radio_hw_df = table(
        "radio_hw",
        [("NS", f"s{site}", "AX", week) for site in range(50) for week in WEEKS],
    )
    requests_df = table(
        "movement_requests", [make_request_row(1, install("A", "s0", name="AX"))]
    )
    checked_df = work_checks.check_reported_work(
        requests_df, radio_hw_df, Catalog(table("equipment_catalog", [(0, "AX")]))
    )
    assert_rows_equal(checked_df, [("s0", *WEEKS[:2], "AX", 1, 0, 0, False)])
    assert [df.count() for df in materialized_dfs] == [1]


def test_items_without_catalog_term_are_filtered_before_shuffle(table):
    requests_df = table(
        "movement_requests",
        [
            make_request_row(
                1, *[install("A", "s", name=name) for name in ("ax", "fan", None)]
            )
        ],
    )
    items_df = Catalog(table("equipment_catalog", [(0, "AX")])).candidates(
        get_request_items(requests_df, "name"), "name"
    )
    after_shuffle, _, before_shuffle = get_executed_plan(items_df).partition(
        "Exchange hashpartitioning"
    )
    assert "(?:AX)" in before_shuffle and "(?:AX)" not in after_shuffle
    assert_rows_equal(items_df, [(1, 1, "ax")])


def test_reported_work_handles_nulls_and_duplicates(table, either_list_size):
    units = [
        ("s", "AX", 0),
        ("s", None, 1),
        ("s", "ax", 2),
        ("s", "ax", 2),
        (None, "AX", 0),
        (None, "AX", 1),
    ]
    radio_hw_df = table(
        "radio_hw",
        [("NS", site, unit_type, WEEKS[week]) for site, unit_type, week in units],
    )
    duplicate_request = make_request_row(
        1,
        make_removal_item("A", "s", name="AX"),
        install("B", None, name="AX"),
        install("C", "s", name=None),
    )
    same_id_requests = [
        make_request_row(2, install("A", "s", name=name), days=7)
        for name in ("AX one", "AX two")
    ]
    requests_df = table(
        "movement_requests",
        [
            duplicate_request,
            duplicate_request,
            *same_id_requests,
            make_request_row(3),
            (4, START_TIME, None, None),
        ],
    )
    assert_rows_equal(
        work_checks.check_reported_work(
            requests_df,
            radio_hw_df,
            Catalog(table("equipment_catalog", [(0, "AX"), (1, None)])),
        ),
        [
            ("s", *WEEKS[:2], "AX", 0, 1, -1, True),
            ("s", *WEEKS[1:], "AX", 2, 0, 2, True),
        ],
    )
