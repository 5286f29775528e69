"""Rule-based reconciliation of installed units against booked units at each site.

This module uses two schemas. *Lines* come from a ``source`` (the book, or the ``transport`` or
``radio`` network) and have a ``site``, a ``text`` and a ``qty`` of 1 or 0. *Rules* belong to a ``network``
and pair a ``field_pattern`` for that network's lines with a ``book_pattern`` for the book's. A line counts
toward every rule that it matches. All rules and both sides are evaluated in one scan and one shuffle of counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    struct,
    when,
)

from siteledger.functions.constants import nested_literal
from siteledger.functions.patterns import is_valid_pattern
from siteledger.functions.records import in_region, is_main_record, link_unit_type
from siteledger.operators.joins import fan_out_join, lookup_join
from siteledger.operators.matching import match_patterns
from siteledger.session import materialize, materialize_as_table
from siteledger.vocabulary import DEFAULT_REGION

BOOK = "book"
TRANSPORT = "transport"
RADIO = "radio"
RULE_ID = ["network", "rule_ord"]
_PAIR = ["network", "field_pattern", "book_pattern"]


def get_book_lines(register: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Return the region's main asset names as lines. A line without an asset number matches rules but has ``qty`` 0."""
    assets = register.filter(is_main_record() & in_region("site", region))
    return _select_lines(
        assets, BOOK, col("asset_name"), col("asset_id").isNotNull().cast("int")
    )


def get_transport_lines(transport_hw: DataFrame) -> DataFrame:
    """Return the types of all microwave-link units as lines, regardless of region."""
    return _select_lines(transport_hw, TRANSPORT, link_unit_type(), lit(1))


def get_radio_lines(radio_hw: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Return the types of the region's base-station units as lines."""
    return _select_lines(
        radio_hw.filter(col("region_code") == region), RADIO, col("unit_type"), lit(1)
    )


def build_transport_rules(match_rules: DataFrame) -> DataFrame:
    """Build transport network rules from a table of ``rule_ord``, ``rule_name`` and both patterns."""
    network = lit(TRANSPORT).alias("network")
    return match_rules.select(
        network, "rule_ord", "rule_name", "field_pattern", "book_pattern"
    )


def build_rules_from_lists(workbook_rows: DataFrame) -> DataFrame:
    """Build transport network rules from any number of rule workbooks, keyed by file path and row number."""
    return workbook_rows.withColumns(
        {"network": lit(TRANSPORT), "rule_ord": concat_ws(":", "file_path", "row_no")}
    )


def build_radio_rules(catalog: DataFrame) -> DataFrame:
    """Build radio network rules from catalog terms, using each term as the rule name and as both patterns."""
    term = col("term")
    return catalog.select(
        lit(RADIO).alias("network"),
        col("term_ord").cast("bigint").alias("rule_ord"),
        term.alias("rule_name"),
        term.alias("field_pattern"),
        # An empty term would match every line, so null its book pattern to have the rule reported as invalid.
        nullif(term, lit("")).alias("book_pattern"),
    )


def build_pattern_rules(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Build radio network rules from caller-supplied patterns."""
    terms = posexplode(nested_literal(list(patterns), "array<string>")).alias(
        "term_ord", "term"
    )
    return build_radio_rules(spark.range(1, numPartitions=1).select(terms))


def has_valid_patterns() -> Column:
    """Return whether both of a rule's patterns are non-null and compile."""
    return is_valid_pattern(col("field_pattern")) & is_valid_pattern(
        col("book_pattern")
    )


def join_matching_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every valid rule whose pattern for the row's ``source`` matches its ``text``."""
    return match_patterns(rows, _explode_rule_patterns(rules, RULE_ID))


def compute_rule_counts(
    lines: DataFrame, rules: DataFrame, per: Sequence[str] = ("site",)
) -> DataFrame:
    """Compute ``field_count`` and ``book_count`` per rule and site. A count is null if no line on its side matches."""
    return count_matches(join_matching_rules(lines, rules), per)


def count_matches(matches: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate already matched lines into the same counts as ``compute_rule_counts``."""
    is_book = col("source") == BOOK
    qty = col("qty")
    count_exprs = F.sum(when(~is_book, qty)).alias("field_count"), F.sum(
        when(is_book, qty)
    ).alias("book_count")
    return matches.groupBy(*RULE_ID, *per).agg(*count_exprs)


def rule_status(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each rule's ``status`` and an ``in_effect`` flag marking the last ``ok`` rule per network and name.

    Statuses in order of precedence: ``invalid``, ``missing_book``, ``missing_field``, ``ok``.
    """
    match_totals = counts.groupBy(*RULE_ID).agg(
        F.sum("field_count").alias("in_field"), F.sum("book_count").alias("in_book")
    )
    status = (
        when(~_is_valid_rule(), "invalid")
        .when(col("in_book").isNull(), "missing_book")
        .when(col("in_field").isNull(), "missing_field")
        .otherwise("ok")
    )
    rule_name_window = Window.partitionBy("network", "rule_name")
    last_ok_ord = F.max(when(col("status") == "ok", col("rule_ord"))).over(
        rule_name_window
    )
    return (
        rules.join(match_totals, RULE_ID, "left")
        .select(*rules.columns, status.alias("status"))
        .withColumn("in_effect", col("rule_ord").eqNullSafe(last_ok_ord))
    )


def check_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute rule statuses only, pre-aggregating the lines so each distinct text is matched once per source."""
    distinct_texts = lines.groupBy("source", "text").agg(F.sum("qty").alias("qty"))
    return rule_status(compute_rule_counts(distinct_texts, rules, per=()), rules)


def compute_site_discrepancies(counts: DataFrame, status: DataFrame) -> DataFrame:
    """Return both counts and field minus book for each rule in effect and each site with a match on either side."""
    effective_counts = lookup_join(
        counts.dropna(subset="site"), status.filter("in_effect"), RULE_ID, "inner"
    )
    filled_counts = effective_counts.select(
        "rule_name", "site", "field_count", "book_count"
    ).fillna(0)
    return filled_counts.withColumn(
        "discrepancy", col("field_count") - col("book_count")
    )


def reconcile(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Reconcile the union of book lines and one network's lines using that network's rules."""
    counts = materialize(compute_rule_counts(lines, rules))
    return compute_site_discrepancies(counts, rule_status(counts, rules))


def rule_totals(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule with its ``status`` and, if that is ``ok``, its counts and discrepancies summed over all sites.

    To scale to many rules and sites, lines are counted per distinct pattern and compared per pattern pair.
    """
    rule_patterns = _explode_rule_patterns(rules, _PAIR)
    patterns = materialize(
        rule_patterns.drop(*_PAIR)
        .distinct()
        .withColumn("pattern_id", monotonically_increasing_id())
    )
    matches = match_patterns(lines, patterns)
    counts = materialize_as_table(
        matches.groupBy("pattern_id", "site").agg(F.sum("qty").alias("qty"))
    )
    pattern_coverage = lookup_join(
        rule_patterns,
        patterns.join(_compute_pattern_coverage(counts), "pattern_id"),
        ["source", "pattern"],
        "inner",
    )
    totals = _compute_pair_totals(pattern_coverage, counts)
    rules_with_totals = materialize(lookup_join(rules, totals, _PAIR))
    metric_exprs = [
        when(col("status") == "ok", col(name)).alias(name)
        for name in totals.drop(*_PAIR).columns
    ]
    return rule_status(rules_with_totals, rules_with_totals).select(
        *rules.columns, "status", *metric_exprs
    )


def _compute_pattern_coverage(counts: DataFrame) -> DataFrame:
    """Return a ``reach`` struct with the number of ``sites`` and ``units`` for each pattern that matches any line."""
    site_count = count_if(_has_units_at_site())
    unit_count = F.sum(when(_has_units_at_site(), col("qty")).otherwise(0))
    coverage = struct(
        site_count.alias("sites"), unit_count.alias("units"), "pattern_id"
    )
    return counts.groupBy("pattern_id").agg(coverage.alias("reach"))


def _compute_pair_totals(pattern_coverage: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute totals per pattern pair from each side's coverage. A count is null if no line on its side matches.

    Every unit is a surplus or a shortage unless the other side has a matching unit at the same site. Only sites
    common to both sides therefore need comparing, and the join is driven from the side with fewer sites.
    """
    is_book = col("source") == BOOK
    coverage = col("reach")
    coverage_exprs = F.max(when(~is_book, coverage)).alias("field"), F.max(
        when(is_book, coverage)
    ).alias("book")
    pattern_ids = {
        "narrow": least("field", "book")["pattern_id"],
        "wide": greatest("field", "book")["pattern_id"],
    }
    pairs = materialize(
        pattern_coverage.groupBy(_PAIR).agg(*coverage_exprs).withColumns(pattern_ids)
    )
    overlaps = _compute_overlaps(
        pairs.dropna(subset=["field", "book"]).select(*pattern_ids), counts
    )
    pairs_with_overlaps = pairs.join(overlaps, list(pattern_ids), "left").fillna(0)
    return pairs_with_overlaps.select(
        *_PAIR,
        col("field.units").alias("field_count"),
        col("book.units").alias("book_count"),
        (col("field.units") - col("shared_units")).alias("surplus"),
        (col("book.units") - col("shared_units")).alias("shortage"),
        (
            col("field.sites")
            + col("book.sites")
            - col("shared_sites")
            - col("even_sites")
        ).alias("sites_off"),
    )


def _compute_overlaps(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Count the shared units, shared sites and sites with equal counts for each ``narrow``/``wide`` pattern pair."""
    nonzero_counts = counts.filter(_has_units_at_site())
    candidate_sites = fan_out_join(
        nonzero_counts.toDF("narrow", "site", "narrow_qty"), pairs, ["narrow"]
    )
    shared_sites = lookup_join(
        candidate_sites,
        nonzero_counts.toDF("wide", "site", "wide_qty"),
        ["wide", "site"],
        "inner",
    )
    return shared_sites.groupBy("narrow", "wide").agg(
        F.sum(least("narrow_qty", "wide_qty")).alias("shared_units"),
        count("*").alias("shared_sites"),
        count_if(col("narrow_qty") == col("wide_qty")).alias("even_sites"),
    )


def _has_units_at_site() -> Column:
    return col("site").isNotNull() & (col("qty") > 0)


def _explode_rule_patterns(rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    patterns_by_source = create_map(
        lit(BOOK), "book_pattern", "network", "field_pattern"
    )
    return rules.filter(_is_valid_rule()).select(
        *keys, explode(patterns_by_source).alias("source", "pattern")
    )


def _is_valid_rule() -> Column:
    return col("rule_name").isNotNull() & has_valid_patterns()


def _select_lines(rows: DataFrame, source: str, text: Column, qty: Column) -> DataFrame:
    lines = rows.select(
        lit(source).alias("source"), "site", text.alias("text"), qty.alias("qty")
    )
    return lines.dropna(subset="text")
