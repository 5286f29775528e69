"""Tests for the totals of large rule lists, using synthetic lines and a pure-Python reference implementation."""

import random
import re
from collections import Counter
from itertools import product

from siteledger.operators.matching import match_patterns
from siteledger.plans import reconcile
from siteledger.plans.reconcile import BOOK, TRANSPORT
from tests.support.frames import assert_rows_equal


def compute_rule_totals(table, lines, rules):
    lines = table("source string, site string, text string, qty int", lines)
    totals_df = reconcile.rule_totals(
        lines, reconcile.build_transport_rules(table("match_rules", rules))
    )
    return totals_df.drop("network", "rule_name", "field_pattern", "book_pattern")


def compute_expected_totals(lines, rule_name, field_pattern, book_pattern):
    if {rule_name, field_pattern, book_pattern} & {None, "["}:
        return "invalid", *[None] * 5
    field_counts, book_counts = Counter(), Counter()
    for source, site, text, qty in lines:
        counts, pattern = (
            (book_counts, book_pattern)
            if source == BOOK
            else (field_counts, field_pattern)
        )
        if re.search(pattern, text, re.IGNORECASE):
            counts[site] += qty
    if not (book_counts and field_counts):
        return "missing_field" if book_counts else "missing_book", *[None] * 5
    del field_counts[None], book_counts[None]
    surplus = field_counts - book_counts
    shortage = book_counts - field_counts
    return (
        "ok",
        field_counts.total(),
        book_counts.total(),
        surplus.total(),
        shortage.total(),
        len(surplus + shortage),
    )


def test_totals_match_reference_implementation(table, either_list_size):
    rng = random.Random(3)
    sites = [None, *"abcdefghijkl"]
    texts = ["Модем DVK2", "dvk2 B", "DVK4", "OKR-2", "OKR-20", "😀 ß1", "x", ""]
    lines = [
        tuple(map(rng.choice, ([BOOK, TRANSPORT], sites, texts, [0, 1, 1])))
        for _ in range(150)
    ]
    lines += [
        (BOOK, None, "mast", 1),
        (TRANSPORT, None, "mast", 1),
        (BOOK, "z", "fan", 0),
    ]
    patterns = [
        "DVK2",
        "dvk[0-9]",
        "МОДЕМ.*2",
        r"2\sb",
        "OKR-2$",
        "OKR|DVK4",
        "OKR-20?",
        "😀 ß",
        "^x",
        "^",
        "^$",
    ]
    patterns += ["mast", "fan", "DVK9", "[", None]
    rules = [
        (rule_ord, *rule)
        for rule_ord, rule in enumerate(product(["a", "b", None], patterns, patterns))
    ]
    expected = [
        (rule_ord, *compute_expected_totals(lines, *rule)) for rule_ord, *rule in rules
    ]
    assert {row[1] for row in expected} == {
        "ok",
        "invalid",
        "missing_book",
        "missing_field",
    }
    assert_rows_equal(compute_rule_totals(table, lines, rules), expected)


def test_line_is_matched_once_for_all_rules_sharing_a_pattern(table, monkeypatch):
    matched_dfs = []

    def spy_match_patterns(df, patterns):
        matched_dfs.append(match_patterns(df, patterns))
        return matched_dfs[-1]

    monkeypatch.setattr(reconcile, "match_patterns", spy_match_patterns)
    lines = [
        (source, f"NS{site}", f"modem {site}", 1)
        for source in (BOOK, TRANSPORT)
        for site in range(40)
    ]
    rules = [
        (rule_ord, "modem", "modem", f"modem {rule_ord % 40}$")
        for rule_ord in range(120)
    ]
    assert_rows_equal(
        compute_rule_totals(table, lines, rules),
        [(rule_ord, "ok", 40, 1, 39, 0, 39) for rule_ord in range(120)],
    )
    assert sum(df.count() for df in matched_dfs) == len(lines)
