"""Audit the manually maintained rules and catalog for double counting, coverage gaps and shadowed terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    min_by,
    regexp_instr,
    row_number,
    sort_array,
    struct,
    when,
)

from siteledger.functions.aggregates import total
from siteledger.functions.patterns import escape_regex, is_valid_pattern, with_flags
from siteledger.functions.text import fold_lookalikes
from siteledger.operators.joins import lookup_join
from siteledger.operators.labelling import Catalog
from siteledger.operators.matching import match_patterns
from siteledger.operators.rows import union_by_name
from siteledger.plans.reconcile import BOOK, has_valid_patterns, join_matching_rules
from siteledger.session import materialize


def rule_overlap(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Find pairs of rules in the same network that match the same lines, and count the shared lines per side.

    Lines are pre-aggregated by the set of rules they match. Pairs are generated from those sets, so their
    number depends on the rule list rather than on the number of lines.
    """
    side = when(col("source") == BOOK, "book").otherwise("field").alias("side")
    matched = join_matching_rules(lines.groupBy("source", "text").count(), rules)
    pairs = materialize(
        matched.groupBy("source", "text", "count")
        .agg(sort_array(collect_set("rule_ord")).alias("rules"))
        .groupBy(side, "rules")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("rule_a", explode("rules"))
        .withColumn(
            "rule_b", explode(F.filter("rules", lambda rule: rule >= col("rule_a")))
        )
        .groupBy("side", "rule_a", "rule_b")
        .agg(F.sum("row_count").alias("shared_rows"))
    )
    # A rule paired with itself gives its total match count.
    totals = pairs.filter(col("rule_a") == col("rule_b")).drop("rule_b")
    overlaps = pairs.filter(col("rule_a") < col("rule_b"))
    overlaps = lookup_join(
        overlaps, totals.toDF("side", "rule_a", "rows_a"), ["side", "rule_a"]
    )
    return lookup_join(
        overlaps, totals.toDF("side", "rule_b", "rows_b"), ["side", "rule_b"]
    )


def find_unmatched_texts(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the names and types that no valid rule matches, with their line and site counts."""
    counts = [count("*").alias("row_count"), count_distinct("site").alias("sites")]
    texts = materialize(lines.groupBy("source", "text").agg(*counts))
    return texts.join(
        join_matching_rules(texts, rules), ["source", "text"], "anti"
    ).withColumnRenamed("text", "description")


def compute_term_usage(radio_hw: DataFrame, terms: DataFrame) -> DataFrame:
    """For each catalog term, count the units that contain it, are labelled by it, and match it as a regex.

    A term that labels fewer units than contain it is shadowed by other terms. ``pattern_rows`` is null for
    a term that is not a valid regex.
    """
    term = col("term")
    is_literal = col("source") == "literal"
    checked_terms = terms.filter(term != "").select(
        "term_ord", "term", is_valid_pattern(term).alias("is_pattern")
    )
    patterns_by_mode = create_map(
        lit("literal"),
        escape_regex(term),
        lit("pattern"),
        when(col("is_pattern"), term),
    )
    patterns = checked_terms.select(
        "term_ord", "term", explode(patterns_by_mode).alias("source", "pattern")
    ).dropna()
    type_counts = radio_hw.groupBy(col("unit_type").alias("text")).count()
    matched = materialize(
        match_patterns(
            type_counts.withColumn("source", explode(lit(["literal", "pattern"]))),
            patterns,
        )
    )

    position = regexp_instr("text", with_flags(escape_regex(term)))
    leftmost_term = min_by("term_ord", struct(position, "term_ord")).alias("term_ord")
    usage = union_by_name(
        checked_terms,
        matched.filter(is_literal).select(
            "term_ord", col("count").alias("literal_rows")
        ),
        matched.filter(is_literal)
        .groupBy("text", col("count").alias("won_rows"))
        .agg(leftmost_term),
        matched.filter(~is_literal).select(
            "term_ord", col("count").alias("pattern_rows")
        ),
    )
    return usage.groupBy("term_ord").agg(
        F.max("term").alias("term"),
        total("literal_rows").alias("literal_rows"),
        total("won_rows").alias("won_rows"),
        when(bool_or("is_pattern"), total("pattern_rows")).alias("pattern_rows"),
    )


def lookalike_labels(register: DataFrame, terms: DataFrame) -> DataFrame:
    """Find asset names whose label changes after normalizing Cyrillic homoglyphs and irregular whitespace."""
    names = (
        register.dropna(subset="asset_name")
        .groupBy("asset_name")
        .agg(count("*").alias("row_count"))
    )
    names = (
        Catalog(terms)
        .label(names, "asset_name")
        .withColumn("folded_name", fold_lookalikes("asset_name"))
    )
    names = Catalog(terms, fold_lookalikes).label(
        names, "folded_name", into="folded_equipment"
    )
    changed = names.filter(~col("equipment").eqNullSafe(col("folded_equipment")))
    return changed.select("asset_name", "equipment", "folded_equipment", "row_count")


def check_rule_lists(entries: DataFrame) -> DataFrame:
    """Number the entries of each rule list workbook from 0 and assign each a validation ``status``.

    The status is the first that applies of ``incomplete``, ``bad_pattern``, ``repeated_name`` and ``ok``.
    Partitioning the window by file is safe because a sheet holds at most about a million rows.
    """
    columns = ["rule_name", "field_pattern", "book_pattern"]
    numbered = entries.withColumns(
        {
            "list_pos": row_number()
            .over(Window.partitionBy("file_path").orderBy("row_no"))
            .cast("bigint")
            - 1,
            "nth_of_name": row_number().over(
                Window.partitionBy("file_path", "rule_name").orderBy("row_no")
            ),
        }
    )
    status = (
        when(concat(*columns).isNull(), "incomplete")
        .when(~has_valid_patterns(), "bad_pattern")
        .when(col("nth_of_name") > 1, "repeated_name")
        .otherwise("ok")
    )
    return numbered.select("file_path", "list_pos", *columns, status.alias("status"))
