"""Tests for validating and flattening request bodies. The invalid bodies are synthetic."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from siteledger.plans.movements import build_install_entries, build_removal_entries
from siteledger.sources.folders import list_folder
from siteledger.sources.requests import (
    check_requests,
    explode_items,
    read_posted_requests,
    get_request_items,
)
from tests.support.frames import assert_rows_equal
from tests.support.requests import START_TIME, body, install, make_request_row

ITEM_JSON = '{"id": 1, "type": "montage", "data": {}}'
EXPECTED_STATUS_BY_BODY = {
    None: "malformed",
    "": "malformed",
    " \n": "malformed",
    '{"items": [': "malformed",
    '{"items": []} x': "malformed",
    '{"items": []}{"items": []}': "malformed",
    '{"items": []},{"seal": "1"}]}': "malformed",
    '{"items": []}]': "malformed",
    '{"items": [],}': "malformed",
    "{'items': []}": "malformed",
    '{"items": [], "n": NaN}': "malformed",
    '{"items": [], "n": "\\x"}': "malformed",
    '{"items": [], "n": 01}': "malformed",
    "1, 2": "malformed",
    " null ": "empty",
    "false": "empty",
    "-0.0e3": "empty",
    '""': "empty",
    "[ ]": "empty",
    "{\n}": "empty",
    "true": "not_object",
    "17": "not_object",
    '"{\\"items\\": []}"': "not_object",
    '[{"items": []}]': "not_object",
    '{"Items": []}': "no_items",
    '{"items": null}': "no_items",
    '{"items": ""}': "no_items",
    '{"items": "[]"}': "no_items",
    '{"items": "\\u005b]"}': "no_items",
    f'{{"items": {ITEM_JSON}}}': "no_items",
    '{"items": [], "items": 1}': "no_items",
    '{"items": [], "items": null}': "no_items",
    '{"items": ["n/a"]}': "bad_item",
    '{"items": [null]}': "bad_item",
    f'{{"items": [[{ITEM_JSON}]]}}': "bad_item",
    f'{{"items": [{json.dumps(ITEM_JSON)}]}}': "bad_item",
    f'{{"items": [{ITEM_JSON}, {{"id": 1, "data": {{}}}}]}}': "bad_item",
    '{"items": [{"id": 1, "type": "t", "data": null}]}': "bad_item",
    '{"items": [{"id": 1, "type": "t", "data": "{}"}]}': "bad_item",
    '{"items": [{"id": 1, "type": "t", "data": {}, "data": []}]}': "bad_item",
    '{"items": [{"type": "t", "data": {"id": 1}}]}': "bad_item",
    '{"items": []}': "ok",
    '\n{"\\u0069tems": [], "seal": {}, "unread": 1}\n': "ok",
    f'{{"items": 1, "items": [{ITEM_JSON}]}}': "ok",
    '{"items": [{"id": null, "type": null, "data": {}}]}': "ok",
}


def create_requests_df(table, bodies):
    return table(
        "movement_requests",
        [
            (request_id, START_TIME, None, text)
            for request_id, text in enumerate(bodies)
        ],
    )


def test_assigns_expected_status_to_each_body(table):
    assert_rows_equal(
        check_requests(create_requests_df(table, EXPECTED_STATUS_BY_BODY)).select(
            "body", "status"
        ),
        EXPECTED_STATUS_BY_BODY.items(),
    )


def test_values_are_cast_to_strings_and_duplicate_keys_keep_last_value(table):
    data = '{"count":1, "count":2.0, "name":"\\u0436\\n", "party":{"a": [1, true]}, "sap":"A", "sap":null, "id":7}'
    items_df = explode_items(
        check_requests(
            create_requests_df(
                table, [f'{{"items": [{{"id": "x", "type": false, "data": {data}}}]}}']
            )
        )
    )
    assert_rows_equal(
        items_df.select("item_id", "item_type", "qty", "name", "batch", "asset_id"),
        [("7", "false", "2.0", "ж\n", '{"a":[1,true]}', None)],
    )


def test_present_key_takes_precedence_over_fallback_even_if_null(table):
    request_row = make_request_row(
        1,
        {
            "id": "1",
            "type": "demontage",
            "destination": "KZ01",
            "data": {"name": "modem", "baseStation": "NS02", "sap": "A3"},
        },
        install(
            "ТМЦ", "KZ01", name="battery", count=1, warehouse="K026", destination="NS01"
        ),
        install(
            "A6",
            "NS01",
            name="radio",
            count=1,
            baseStation=None,
            warehouse="KZ01",
            destination=None,
        ),
        {"id": "4", "type": "montage", "data": {}},
    )
    items_df = explode_items(check_requests(table("movement_requests", [request_row])))
    assert_rows_equal(
        build_install_entries(items_df),
        [
            (1, 2, "battery", "монтаж", "NS01", "1", "новое"),
            (1, 3, "radio", "монтаж", None, "1", "б/у"),
            (1, 4, None, "монтаж", None, None, "б/у"),
        ],
    )
    assert_rows_equal(
        build_removal_entries(items_df),
        [
            (1, 1, "A3", "modem", "NS02", "KZ01"),
            (1, 2, "ТМЦ", "battery", "K026", "NS01"),
            (1, 3, "A6", "radio", None, None),
            (1, 4, None, None, None, None),
        ],
    )


def test_deduplicates_redelivered_requests_but_keeps_identical_items(table):
    identical_items = [install("A", "NS01")] * 2
    requests_df = table(
        "movement_requests",
        [
            make_request_row(1, *identical_items),
            make_request_row(1, *identical_items),
            make_request_row(2, *identical_items),
        ],
    )
    assert_rows_equal(
        get_request_items(requests_df, "asset_id"),
        [(1, 1, "A"), (1, 2, "A"), (2, 1, "A"), (2, 2, "A")],
    )


def test_reads_request_bodies_from_files(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        json.dumps({"items": [install("A", "NS01")]}, indent=2)
    )
    (tmp_path / "b.json").write_text(body()[:-1])
    (tmp_path / "_empty.json").touch()
    (tmp_path / "latin.json").write_bytes(b'{"items": [], "note": "\xe9"}')
    checked_df = check_requests(read_posted_requests(list_folder(spark, str(tmp_path))))
    expected = {
        "a.json": "ok",
        **dict.fromkeys(["b.json", "_empty.json", "latin.json"], "malformed"),
    }
    assert_rows_equal(checked_df.select("request_id", "status"), expected.items())


def test_numbers_are_formatted_without_exponent_and_strings_are_unchanged(table):
    expected = {
        "12345678.5": "12345678.5",
        '"1.23456785E7"': "1.23456785E7",
        '"1.5\\u00457"': "1.5E7",
        "999999999999.999": "999999999999.999",
        "-10000000.0": "-10000000.0",
        "1.25e9": "1250000000.0",
        "0.00012": "0.00012",
        "-1E-4": "-0.0001",
        "123456789012345678901234567890": "123456789012345678901234567890",
        "2.5": "2.5",
        "null": None,
    }
    items = [
        f'{{"id": {value}, "type": "t", "data": {{"count": 0, "count": {value}}}}}'
        for value in expected
    ]
    bodies = [
        f'{{"items": [{", ".join(body_items)}]}}' for body_items in [items, *zip(items)]
    ]
    items_df = explode_items(check_requests(create_requests_df(table, bodies)))
    assert_rows_equal(
        items_df.select("item_id", "qty"),
        [(text, text) for text in expected.values()] * 2,
    )


def json_objects(members):
    """Return a strategy that generates JSON objects as strings, so they can contain duplicate keys."""
    return members.map(
        lambda pairs: "{" + ",".join(f'"{key}":{value}' for key, value in pairs) + "}"
    )


def json_objects_with_noise(members, keys):
    noise = st.lists(st.tuples(st.sampled_from(keys), JSON_VALUES), max_size=2)
    return json_objects(
        st.tuples(st.tuples(*members), noise).flatmap(
            lambda parts: st.permutations([*parts[0], *parts[1]])
        )
    )


JSON_VALUES = st.sampled_from(
    [
        "null",
        "0",
        "2.5",
        "true",
        '""',
        '"x"',
        '"{}"',
        '"[]"',
        "[]",
        '["x"]',
        "[{}]",
        "{}",
        '{"sap":[1]}',
    ]
)
JSON_ITEMS = json_objects_with_noise(
    [
        st.tuples(st.just("id"), JSON_VALUES),
        st.tuples(st.just("type"), JSON_VALUES),
        st.tuples(st.just("data"), json_objects_with_noise([], ["sap", "type"])),
    ],
    ["id", "type", "data", "items"],
)
JSON_ITEM_ARRAYS = st.lists(JSON_ITEMS | JSON_ITEMS | JSON_VALUES, max_size=2).map(
    lambda items: f"[{','.join(items)}]"
)
REQUEST_BODIES = json_objects_with_noise(
    [st.tuples(st.just("items"), JSON_ITEM_ARRAYS)], ["items", "data"]
)


def plain_check(text):
    try:
        value = json.loads(text)
    except ValueError:
        return "malformed", []
    if not value or not isinstance(value, dict):
        return "not_object" if value else "empty", []
    items = value.get("items")
    if not isinstance(items, list):
        return "no_items", []
    if not all(
        isinstance(item, dict)
        and {"id", "type"} <= set(item)
        and isinstance(item.get("data"), dict)
        for item in items
    ):
        return "bad_item", []
    return "ok", [{"type": item["type"], **item["data"]} for item in items]


def to_json_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def test_parsing_random_bodies_matches_stdlib_json(table):
    bodies = []

    @settings(
        max_examples=1500,
        derandomize=True,
        database=None,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(REQUEST_BODIES, st.integers(0, 200))
    def gather(text, drop_index):
        bodies.extend([text, text[:drop_index] + text[drop_index + 1 :]])

    gather()
    checked_df = check_requests(create_requests_df(table, bodies))
    expected = list(map(plain_check, bodies))
    assert_rows_equal(
        checked_df.select("body", "status"),
        [(text, status) for text, (status, _) in zip(bodies, expected)],
    )
    assert_rows_equal(
        explode_items(checked_df)
        .join(checked_df, "request_id")
        .select("body", "item_no", "item_type", "asset_id"),
        [
            (text, item_no, to_json_text(item["type"]), to_json_text(item.get("sap")))
            for text, (_, items) in zip(bodies, expected)
            for item_no, item in enumerate(items, start=1)
        ],
    )
