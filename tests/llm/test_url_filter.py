"""Tests for URL filtering rules and host reputation. All hosts are fictitious."""

import pytest

from siteledger.llm.queries import URL_RULES
from siteledger.llm.url_filter import UrlRule, compute_host_reputation, classify_urls
from tests.llm.support import with_conflicting_columns
from tests.support.frames import assert_rows_equal

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, bad boolean"


def make_url_outcomes(host, num_bad, num_good):
    return [(f"https://{host}/{i}", i < num_bad) for i in range(num_bad + num_good)]


def test_url_parsing_and_rule_matching_edge_cases(table):
    long_path = "/en/" + "x" * 200_000
    expected = {
        "HTTPS://WWW.Example.COM/en/1?x=/y#z": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/fr/a\nb#c": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://me@É.net:80/es/": ("me@É.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), (None, ""), (None, "")]
    classified_df = classify_urls(
        with_conflicting_columns(table(PAGES, rows)), table(OUTCOMES, []), URL_RULES
    )
    assert_rows_equal(
        classified_df.drop("bad_share", "bad_share_bound"),
        [(page_id, *expected[url]) for page_id, url in rows],
    )


def test_hosts_inherit_domain_reputation_and_rules_take_precedence(table):
    outcomes = [
        row
        for site in range(6)
        for row in make_url_outcomes(f"www.good{site}.test", 2, 38)
    ]
    outcomes += [
        row for host in "abc" for row in make_url_outcomes(f"{host}.spam.test", 28, 2)
    ]
    outcomes += (
        make_url_outcomes("unlucky.good0.test", 1, 0)
        + make_url_outcomes("hacked.good1.test", 400, 0)
        + [(None, None)]
    )
    expected = {
        "a.spam.test/": "block",
        "unseen.spam.test:8080/": "block",
        "hacked.good1.test/": "block",
        "unlucky.good0.test/": "allow",
        "www.good2.test/": "allow",
        "unseen.invalid/": "allow",
        "a.spam.test/pardoned": "allow",
    }
    rules = [
        UrlRule("allow", "spam.test", "/pardoned"),
        UrlRule("block", "a.spam.test", "/pardon"),
    ]
    pages_df = table(PAGES, [(i, f"https://{url}") for i, url in enumerate(expected)])
    classified_df = classify_urls(pages_df, table(OUTCOMES, outcomes), rules)
    assert_rows_equal(
        classified_df.select("page_id", "verdict"), enumerate(expected.values())
    )


def test_posteriors_match_hand_computed_values(table):
    counts = {"a.shop.co.uk": (9, 1), "b.shop.co.uk": (5, 5), "c.shop.co.uk": (4, 6)}
    outcomes = [
        row for host, count in counts.items() for row in make_url_outcomes(host, *count)
    ]
    # The suffix and the domain have no siblings, so both get the minimum prior strength of two pages.
    suffix_mean = (18 + 2 * 18.5 / 31) / 32
    domain_mean = (18 + 2 * suffix_mean) / 32
    # The hosts' weighted sum of squares around the pooled rate of 0.6 is 1.4. Sampling variance
    # explains 0.24 * 2 of it, and between-host variance can add at most 0.24 * 18.
    prior_strength = 0.24 * 18 / (1.4 - 0.24 * 2) - 1
    for row in compute_host_reputation(table(OUTCOMES, outcomes)).collect():
        posterior_mean = (counts[row.host][0] + prior_strength * domain_mean) / (
            10 + prior_strength
        )
        lower_bound = (
            posterior_mean
            - 1.644854
            * (posterior_mean * (1 - posterior_mean) / (11 + prior_strength)) ** 0.5
        )
        assert (row.labelled, row.bad_share, row.bad_share_bound) == pytest.approx(
            (10, posterior_mean, lower_bound)
        )


def test_empty_input(table):
    assert_rows_equal(classify_urls(table(PAGES, []), table(OUTCOMES, [])), [])
