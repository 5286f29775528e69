"""Tests for report line numbering and its shuffle behavior. All requests are synthetic."""

import pytest

from siteledger.plans.movements import movement_reports
from siteledger.session import materialize
from siteledger.sources.requests import check_requests
from tests.support.frames import assert_rows_equal, settings
from tests.support.requests import (
    START_TIME,
    install,
    make_removal_item,
    make_request_row,
)


@pytest.fixture
def reports(table):
    def build_report_lines(*requests):
        checked_df = materialize(check_requests(table("movement_requests", requests)))
        base_df = table("install_rows", [("base", 9, "old", *[None] * 4)])
        return movement_reports(checked_df, base_df, table("removal_rows", []))[
            "request_id", "sheet", "line_no", "cell_a"
        ]

    return build_report_lines


def count_shuffled_rows(plan):
    node_count = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return node_count + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_lines_without_base_report_are_numbered_without_shuffle(spark, reports):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lines_df = reports(make_request_row(1, *[install("A", "s")] * 50))
        assert len(lines_df.collect()) == 100
        assert count_shuffled_rows(lines_df._jdf.queryExecution().executedPlan()) == 0


def test_edge_case_items_are_numbered_consistently_with_and_without_base_report(
    reports,
):
    items = [
        install("A", "s", type=None),
        make_removal_item("B", "s", type="montage", name="b"),
        install(None, None),
    ]
    requests = [
        make_request_row(request_id, *items, base_file=base_file)
        for request_id, base_file in enumerate([None, "unknown", "base"])
    ]
    expected = [(2, "монтаж", 1, "old")]
    for request_id, offset in enumerate([0, 0, 1]):
        expected += [
            (request_id, "монтаж", offset + position, name)
            for position, name in enumerate(["b", None], 1)
        ]
        expected += [
            (request_id, "демонтаж", position, asset_id)
            for position, asset_id in enumerate(["A", "B", None], 1)
        ]
    assert_rows_equal(
        reports(*requests, make_request_row(3), (4, START_TIME, None, None)), expected
    )


def test_distinct_requests_with_same_id_share_line_number_sequence(reports):
    lines_df = reports(
        make_request_row(1, make_removal_item("A", "s")),
        make_request_row(1, make_removal_item("A", "s"), make_removal_item("B", "s")),
    )
    assert_rows_equal(
        lines_df,
        [(1, "демонтаж", 1, "A"), (1, "демонтаж", 2, "A"), (1, "демонтаж", 3, "B")],
    )
