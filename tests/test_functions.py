"""Tests for column expressions."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, concat, lit

from siteledger.functions import file_names, patterns, quantities, records, text, times
from tests.support.frames import settings


@pytest.fixture
def evaluate(table):
    """Return a helper that checks a column expression against a mapping of inputs to expected values."""

    def assert_evaluates_to(expression, cases, schema="value string"):
        rows = table(schema, [(value,) for value in cases]).select(expression).collect()
        assert dict(zip(cases, (row[0] for row in rows))) == cases

    return assert_evaluates_to


def test_patterns_are_case_insensitive_and_unicode_aware(evaluate):
    cases = {
        "МОДУЛЬ\u00a0VQ1": True,
        "x модуль  js": True,
        "модульvq": False,
        "мoдуль vq": False,
        None: None,
    }
    evaluate(patterns.matches("value", r"модуль\s+(vq|js)"), cases)


def test_line_feed_is_the_only_line_terminator(evaluate):
    evaluate(
        patterns.matches("value", "a.b$"),
        {"a\rb": True, "a\nb": False, "a-b\n": True, "a-b\r\n": False},
    )


def test_pattern_validation(spark, evaluate):
    evaluate(
        patterns.is_valid_pattern(col("value")),
        {"a+": True, "": True, "a[": False, "*a": False, None: False},
    )
    with pytest.raises(ValueError, match="not a valid regular expression"):
        patterns.require_valid_pattern(spark, "(")


def test_escaped_term_matches_itself(evaluate):
    terms = ["a.b", "[x", r"\E\d", "(a|b)*+?{2}", "^$", "a-b &c #d"]
    evaluate(
        patterns.matches(
            "value", concat(lit("^"), patterns.escape_regex("value"), lit("$"))
        ),
        dict.fromkeys(terms, True),
    )


def test_extract_first_term_returns_leftmost_literal_match_with_ties_by_term_order(
    evaluate,
):
    terms = ["JBBA", "JBBA X", "JBBC X", "JBBC", "Y.2", "щрк", "^", "]"]
    cases = {
        "a jbba x": "jbba",
        "JBBC X JBBA": "JBBC X",
        "Y12 ЩРК": "ЩРК",
        "y.2": "y.2",
        "a]^": "]",
        "none": None,
        None: None,
    }
    evaluate(patterns.extract_first_term("value", terms), cases)
    evaluate(patterns.extract_first_term("value", []), {"anything": None})


def test_text_normalization(evaluate):
    evaluate(
        text.normalize_name("value"),
        {" Кабель\u00a0\t2X10\n": "кабель 2x10", "": "", None: None},
    )
    evaluate(text.fold_lookalikes("value"), {"nrв-23\u00a0 дvк": "NRB-23 ДVK"})
    evaluate(
        records.normalize_place_or_null("value"),
        {" ns01 ": "NS01", "null": None, " ": None, "\u00a0x": "\u00a0X"},
    )


def test_case_folding_is_consistent_with_case_insensitive_matching(table):
    pairs = {
        (letter, variant[0])
        for letter in map(chr, range(0xD800))
        for variant in (letter.lower(), letter.upper())
    }
    pairs_df = table(
        "a string, b string", [pair for pair in pairs if pair[0] != pair[1]]
    )
    matched_df = pairs_df.filter(patterns.matches("a", col("b")))
    assert matched_df.count() > 2000
    assert matched_df.filter(text.fold_case("a") != text.fold_case("b")).collect() == []


def test_required_literal_appears_in_every_match(evaluate):
    cases = {
        "OKR-2$": "OKR-2",
        "^ab.c": "ab",
        "abc?": "ab",
        "ab{0}": "a",
        "ab+": "ab",
        "a*": "",
        "ab|c": "",
        "(ab)?": "",
    }
    evaluate(patterns.extract_required_literal("value"), cases)


def test_char_ngrams_count_code_points(evaluate):
    cases = {
        "aaaa": ["aaa"],
        "ab": [],
        "a\nbc": ["a\nb", "\nbc"],
        "😀a😀b": ["😀a😀", "a😀b"],
    }
    evaluate(text.char_ngrams("value", 3), cases)


def test_in_region_matches_literal_substring(evaluate):
    evaluate(
        records.in_region("value", "NS"),
        {"ns01": True, "TRANSIT": True, "KZ01": False, None: None},
    )
    evaluate(
        records.in_region("value", "NS", ignore_case=False),
        {"ns01": False, "TRANSIT": True},
    )
    evaluate(records.in_region("value", "N."), {"NS01": False, "n.1": True})


def test_unit_count_parsing_and_validation(evaluate):
    evaluate(
        quantities.parse_unit_count("value"),
        {"3": 3, "2.000": 2, "007": 7, "0": None, "2.": None, "2\n": None, "٣": None},
    )
    expected_errors = {
        None: "missing",
        "": "missing",
        "1,5": "not_a_number",
        "1 200": "not_a_number",
        "+1": "not_a_number",
        "0.00": "not_positive",
        "-1.5": "not_positive",
        "0." + "0" * 50 + "1": "fractional",
        "2.000": None,
        "9" * 50: None,
    }
    evaluate(quantities.unit_count_error("value"), expected_errors)


def test_unit_count_overflow_error_identifies_row(table):
    stock_df = table(
        "warehouse string, batch string, qty string", [("KZ01", "B7", "9" * 20)]
    )
    with pytest.raises(SparkRuntimeException, match="too many units.*KZ01.*B7.*9{20}"):
        stock_df.select(
            quantities.parse_unit_count("qty", line=["warehouse", "batch"])
        ).collect()


def test_parse_amount(evaluate):
    evaluate(
        quantities.parse_amount("value"),
        {
            "7.5": Decimal("7.5"),
            "9" * 12: 10**12 - 1,
            "9" * 13: None,
            "1.0001": None,
            "-1": None,
        },
    )


def test_floor_division_is_exact(evaluate):
    evaluate(
        quantities.floor_div(col("value"), 7),
        {n: n // 7 for n in (-8, -7, -1, 0, 6, 2**62 + 1)},
        "value bigint",
    )


def test_date_and_week_start_use_utc(spark, evaluate):
    sunday_night = datetime(2025, 2, 9, 23, 59, 59, 999999, tzinfo=timezone.utc)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        evaluate(
            times.utc_date("value"), {sunday_night: date(2025, 2, 9)}, "value timestamp"
        )
        evaluate(
            times.utc_week_start("value"),
            {sunday_night: date(2025, 2, 3)},
            "value timestamp",
        )


def test_parse_snapshot_name(evaluate):
    cases = {
        "balances/12_ОС_auto_29.02.2024.xlsx": date(2024, 2, 29),
        "balances/12_ТМЦ_Manual_01.03.2025.xlsx": date(2025, 3, 1),
        "balances/12_ОС_auto_29.02.2025.xlsx": None,
        "balances/12_ОС_auto_01.01.0000.xlsx": None,
        "balances/12_OC_auto_01.03.2025.xlsx": None,
        "balances/~$12_ОС_auto_01.03.2025.xlsx": None,
        "balances/12_ОС_auto_01.03.2025 (2).xlsx": None,
        "balances/12_ОС_auto_01.03.2025.xlsx\n": None,
    }
    evaluate(
        file_names.parse_snapshot_name()["snapshot_date"], cases, "file_path string"
    )


def test_parse_archive_name(evaluate):
    cases = {
        f"weekly/7_hw_W25{week:02}.csv.zip": week if 1 <= week <= 53 else None
        for week in (0, 1, 9, 10, 53, 54)
    }
    evaluate(file_names.parse_archive_name()["export_week"], cases, "file_path string")
