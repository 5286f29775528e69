"""Parse and validate the JSON bodies of movement requests.

A valid body is ``{"items": [{"id": ..., "type": ..., "destination": ..., "data": {...}}]}``, where only
``destination`` is optional. Bodies that pass the fast-path check are parsed once. The rest are then parsed
level by level to identify the validation error, if any.

The expressions are large, so they are built as SQL strings and sent to the JVM in a single call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from siteledger.functions.constants import sql_text

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread')"
_ITEM_SCHEMA = (
    "struct<id:string, type:string, destination:string, data:map<string,string>>"
)
_SENTINEL_REQUEST_SCHEMA = (
    f"parts array<struct<items:array<{_ITEM_SCHEMA}>, seal:string>>, unread string"
)
_EMPTY_VALUE_PATTERN = (
    r'^\s*(null|false|-?0(\.0+)?([eE][-+]?[0-9]+)?|""|\[\s*\]|\{\s*\})\s*\z'
)
_OBJECT_START_PATTERN = r"^\s*\{"
_QUOTE_BEFORE_BRACKET_PATTERN = r'"(?=[{\[]|\\u00[57][bB])'
_EXTREME_FLOAT_PATTERN = r":\s*-?(\d{7,}\.|0\.000|[\d.]+[eE])"
_SCIENTIFIC_NOTATION_PATTERN = r"^-?\d\.\d+E-?\d+\z"
_ESCAPED_E = (r"\u0045", r"\u0065")


def parse_body(body_col: str) -> Column:
    """Parse the JSON in ``body_col`` for use by ``body_status`` and ``extract_body_items``."""
    wrapped_body = f"""concat('{{"parts":[', {body_col}, ',{{"seal":"', {_sentinel_sql(body_col)}, '"}}]}}')"""
    return expr(
        f"from_json({wrapped_body}, '{_SENTINEL_REQUEST_SCHEMA}', {_STRICT_JSON_OPTIONS})"
    )


def extract_body_items(body_col: str, parsed_col: str) -> Column:
    """Extract the items of a valid body. Strings are decoded, numbers are plain decimals, and the rest is compact JSON.

    Spark's JSON reader renders very large or small floats in scientific notation with an ``E``. The rare body that
    may contain one is reparsed with its own ``E`` characters lowercased. A value that still contains an ``E`` after
    that was a number, not a string.
    """
    items = f"get({parsed_col}.parts, 0).items"
    lowercase_e_body = f"replace(regexp_replace({body_col}, 'E(?![a-z])', 'e'), {', '.join(map(sql_text, _ESCAPED_E))})"
    reparsed_items = (
        f"from_json({lowercase_e_body}, 'items array<{_ITEM_SCHEMA}>').items"
    )
    fields = ", ".join(
        f"{_expand_exponent_sql(f'item.{name}', f'twin.{name}')} AS {name}"
        for name in ("id", "type", "destination")
    )
    data = f"transform_values(item.data, (key, value) -> {_expand_exponent_sql('value', _last_value_by_expr_sql('twin.data', 'key'))})"
    normalized_items = f"zip_with({items}, {reparsed_items}, (item, twin) -> struct({fields}, {data} AS data))"
    return expr(
        f"IF({body_col} RLIKE {sql_text(_EXTREME_FLOAT_PATTERN)}, {normalized_items}, {items})"
    )


def body_status(body_col: str, parsed_col: str) -> Column:
    """Return ``ok`` or the first error among ``malformed``, ``empty``, ``not_object``, ``no_items``, ``bad_item``."""
    passes_fast_path = f"""
        {parsed_col}.unread IS NULL AND get({parsed_col}.parts, 1).seal = {_sentinel_sql(body_col)}
        AND forall(get({parsed_col}.parts, 0).items, i -> i.id IS NOT NULL AND i.type IS NOT NULL AND i.data IS NOT NULL)"""
    # Each level is parsed as strings, so a JSON string starting with a bracket would be mistaken for an object
    # or an array. Insert a space before that bracket to disambiguate.
    disambiguated_body = f"""regexp_replace({body_col}, {sql_text(_QUOTE_BEFORE_BRACKET_PATTERN)}, '" ')"""
    body_and_sentinel = _elements(
        f"""concat('[', {disambiguated_body}, ',"', {_sentinel_sql(body_col)}, '"]')"""
    )
    items_json = _last_value_sql(_members(disambiguated_body), "items")
    items = f"transform({_elements(items_json)}, item -> IF(startswith(item, '{{'), {_members('item')}, NULL))"
    has_data = f"startswith({_last_value_sql('item', 'data')}, '{{')"
    has_required_fields = f"map_contains_key(item, 'id') AND map_contains_key(item, 'type') AND {has_data}"
    return expr(f"""
        CASE
            WHEN {passes_fast_path} THEN 'ok'
            WHEN get({body_and_sentinel}, 1) IS DISTINCT FROM {_sentinel_sql(body_col)} THEN 'malformed'
            WHEN {body_col} RLIKE {sql_text(_EMPTY_VALUE_PATTERN)} THEN 'empty'
            WHEN {body_col} NOT RLIKE {sql_text(_OBJECT_START_PATTERN)} THEN 'not_object'
            WHEN startswith({items_json}, '[') IS NOT TRUE THEN 'no_items'
            WHEN forall({items}, item -> {has_required_fields}) IS NOT TRUE THEN 'bad_item'
            ELSE 'ok'
        END""")


def get_data_value(
    item_col: str, key: str, *, else_own: bool = False, else_key: str | None = None
) -> Column:
    """Return the value of a key in an item's ``data`` map, even if it is null. Duplicate keys use the last value.

    Fallbacks apply only when the key is absent: the item's top-level field of the same name if ``else_own`` is
    set, otherwise the value of ``else_key`` if given.
    """
    data = f"{item_col}.data"
    fallback = (
        f"{item_col}.{key}"
        if else_own
        else _last_value_sql(data, else_key) if else_key else "NULL"
    )
    return expr(
        f"IF(map_contains_key({data}, '{key}'), {_last_value_sql(data, key)}, {fallback})"
    )


def filter_items_by_type(items_col: str, item_type: str) -> Column:
    """Filter items by type, preserving order. As in ``get_data_value``, ``data.type`` overrides the top-level type."""
    effective_type = f"IF(map_contains_key(item.data, 'type'), {_last_value_sql('item.data', 'type')}, item.type)"
    return expr(
        f"filter({items_col}, item -> {effective_type} = {sql_text(item_type)})"
    )


def _sentinel_sql(body_col: str) -> str:
    """Return SQL for a sentinel to append after the body, derived from its hash so the body cannot contain it.

    Spark stops parsing at the end of the first JSON value. Finding the sentinel as the very next value
    proves that the body was exactly one JSON value.
    """
    return f"CAST(xxhash64({body_col}) AS STRING)"


def _elements(array_json: str) -> str:
    return f"from_json({array_json}, 'array<string>', {_STRICT_JSON_OPTIONS})"


def _members(object_json: str) -> str:
    return f"from_json({object_json}, 'map<string,string>', {_STRICT_JSON_OPTIONS})"


def _last_value_sql(map_expr: str, key: str) -> str:
    return _last_value_by_expr_sql(map_expr, f"'{key}'")


def _last_value_by_expr_sql(map_expr: str, key_expr: str) -> str:
    position_from_end = (
        f"CAST(array_position(reverse(map_keys({map_expr})), {key_expr}) AS INT)"
    )
    return f"get(map_values({map_expr}), size({map_expr}) - {position_from_end})"


def _expand_exponent_sql(value: str, reparsed_value: str) -> str:
    """Return SQL that expands scientific notation to a plain decimal if the reparsed value confirms it is a number."""
    digits = f"regexp_replace({value}, '0*E.*|[-.]', '')"
    decimal_pos = f"(CAST(substring_index({value}, 'E', -1) AS INT) + 1)"
    padded_digits = f"concat(repeat('0', 1 - {decimal_pos}), {digits}, repeat('0', {decimal_pos} + 1 - length({digits})))"
    plain_decimal = f"overlay({padded_digits} PLACING '.' FROM greatest({decimal_pos}, 1) + 1 FOR 0)"
    is_number = f"{value} = {reparsed_value} AND {value} RLIKE {sql_text(_SCIENTIFIC_NOTATION_PATTERN)}"
    return f"IF({is_number}, concat(IF(startswith({value}, '-'), '-', ''), {plain_decimal}), {value})"
