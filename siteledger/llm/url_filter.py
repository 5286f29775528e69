"""URL filtering with manual allow/block rules, falling back to empirical Bayes host reputation.

A host's bad-page rate has a beta prior centered on its registered domain's rate, a domain's on its suffix's, and
a suffix's on the global rate. The shrinkage toward the parent at each level is estimated from the variance between
sibling groups. A host is blocked only if its lower posterior bound exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from siteledger.llm.columns import lower_ascii, null_to_empty
from siteledger.operators.joins import lookup_join
from siteledger.operators.rows import union_by_name
from siteledger.session import materialize_as_table

# Common two-label public suffixes. For any other host, the suffix is the last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_LEVELS = ("web", "suffix", "domain", "host")
# Bounds on the prior strength, as a pseudo-count of pages. A level with no sibling groups uses the minimum.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` (given in lowercase) or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and host reputation.

    ``outcomes`` has a ``url`` and a boolean ``bad`` label. The longest matching rule takes precedence, with ties
    going to the first. If no rule matches, a page is blocked when ``bad_share_bound`` exceeds ``max_bad_share``.

    A URL that is null or lacks ``://`` gets an empty host and path, and long URLs are never truncated. A host
    without outcomes falls back to its domain or suffix; with no outcomes at all, only rules can block a page.
    Every row is classified, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces empty output.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
    reputation = compute_host_reputation(
        union_by_name(outcomes.select("url", "bad"), unlabelled), confidence, suffixes
    )
    scores = materialize_as_table(
        reputation.select("host", "bad_share", "bad_share_bound")
    )
    parsed = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    verdict = coalesce("fitting.verdict", reputation_verdict).alias("verdict")
    scored_pages = lookup_join(parsed, scores, ["host"]).withColumn(
        "fitting", _match_rule(rules)
    )
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict,
        "bad_share",
        "bad_share_bound",
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return per-``host`` ``labelled`` and ``bad`` counts, the posterior mean ``bad_share`` and its lower bound.

    A row with a null ``bad`` adds its host to the output without affecting the counts. The bound is one-sided and
    uses the normal approximation.
    """
    counts = outcomes.groupBy(url_host("url").alias("host")).agg(
        count("bad").alias("labelled"), count_if("bad").alias("bad")
    )
    hosts = materialize_as_table(counts.withColumns(_domain_and_suffix(suffixes)))
    global_rate, prior_strengths = _fit_priors(hosts)
    posterior = None
    for parent, level in pairwise(_LEVELS):
        groups = _aggregate_label_counts(hosts, parent, level)
        if posterior is None:
            groups = groups.withColumn("prior", lit(global_rate))
        else:
            groups = lookup_join(
                groups,
                posterior.select(parent, col("bad_share").alias("prior")),
                [parent],
            )
        effective_count = col("labelled") + prior_strengths[level]
        posterior = groups.withColumn(
            "bad_share",
            (col("bad") + prior_strengths[level] * col("prior")) / effective_count,
        )
    bad_share = col("bad_share")
    stddev = sqrt(
        bad_share * (1 - bad_share) / (col("labelled") + prior_strengths["host"] + 1)
    )
    lower_bound = greatest(
        bad_share - NormalDist().inv_cdf(confidence) * stddev, lit(0)
    )
    return posterior.select(
        "host", "labelled", "bad", "bad_share", lower_bound.alias("bad_share_bound")
    )


def url_host(url: Column | str) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return lower_ascii(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path: the text after the host, up to the next ``?`` or ``#``."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    rule_matches = [
        when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _domain_and_suffix(suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive the host's registered domain and suffix. An IP address is its own domain and has an empty suffix."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?$", "")
    is_ip_address = hostname.rlike(r"^([\d.]+|\[.*)$")
    last_one, last_two, last_three = (
        substring_index(hostname, ".", -num_labels) for num_labels in (1, 2, 3)
    )
    has_two_label_suffix = last_two.isin(list(suffixes))
    return {
        "domain": when(is_ip_address, hostname)
        .when(has_two_label_suffix, last_three)
        .otherwise(last_two),
        "suffix": when(is_ip_address, "")
        .when(has_two_label_suffix, last_two)
        .otherwise(last_one),
        "web": lit(""),
    }


def _aggregate_label_counts(hosts: DataFrame, parent: str, level: str) -> DataFrame:
    return hosts.groupBy(parent, level).agg(
        F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")
    )


def _fit_priors(hosts: DataFrame) -> tuple[float, dict[str, float]]:
    """Return the global bad-page rate and a method-of-moments estimate of each level's prior strength.

    Uses the estimator from Kleinman, "Proportions with Extraneous Variance" (1973), pooled over all parents.
    """
    groups = union_by_name(
        *[
            _aggregate_label_counts(hosts, parent, level).select(
                lit(level).alias("level"),
                col(parent).alias("parent"),
                col("labelled").cast("double"),
                "bad",
            )
            for parent, level in pairwise(_LEVELS)
        ]
    )
    labelled, bad = F.sum("labelled"), F.sum("bad")
    variance = bad / labelled * (1 - bad / labelled)
    degrees_of_freedom = count("*") - 1
    sum_of_squares = F.sum(col("bad") ** 2 / col("labelled")) - bad**2 / labelled
    parent_stats = (
        groups.filter(col("labelled") > 0)
        .groupBy("level", "parent")
        .agg(
            labelled.alias("pages"),
            bad.alias("bad_pages"),
            (sum_of_squares - variance * degrees_of_freedom).alias("excess"),
            (
                variance
                * (
                    labelled
                    - F.sum(col("labelled") ** 2) / labelled
                    - degrees_of_freedom
                )
            ).alias("most_excess"),
        )
    )
    global_rate = 0.0
    prior_strengths = dict.fromkeys(_LEVELS, _WEAKEST_PRIOR)
    for level, pages, bad_pages, excess, max_excess in (
        parent_stats.groupBy("level").sum().collect()
    ):
        global_rate = (bad_pages + 0.5) / (pages + 1)
        if max_excess > 1e-9:
            strength = max_excess / excess - 1 if excess > 0 else _STRONGEST_PRIOR
            prior_strengths[level] = min(
                max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR
            )
    return global_rate, prior_strengths
