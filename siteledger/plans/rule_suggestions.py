"""Suggest transport rules for link hardware models that the existing rules do not reconcile individually."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    array_union,
    bool_or,
    col,
    concat,
    count,
    explode,
    format_string,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from siteledger.functions.records import in_region
from siteledger.functions.text import (
    CYRILLIC_HOMOGLYPHS,
    LATIN_HOMOGLYPHS,
    fold_lookalikes,
    char_ngrams,
)
from siteledger.operators.joins import fan_out_join, lookup_join
from siteledger.operators.rows import union_by_name
from siteledger.plans.reconcile import (
    BOOK,
    RULE_ID,
    count_matches,
    join_matching_rules,
    rule_status,
)
from siteledger.session import materialize, run_concurrently
from siteledger.vocabulary import DEFAULT_REGION

_TEXT_KEY = ["source", "text"]
# A model code is letters, digits and an optional variant letter, e.g. NRB-23, DVK2-C or DVK2 C.
_MODEL_CODE_PATTERN = r"(?U)\b\p{L}{2,}[-_]?[0-9]+(?:[-_ ]\p{L})?\b"
_WORD_PATTERN = r"(?U)\b\p{L}{3,}\b"
_NO_VARIANT_LOOKAHEAD = r"(?![-_\s]+[^\W\d_]\b)"


def suggest_rules(
    lines: DataFrame,
    rules: DataFrame,
    region: str = DEFAULT_REGION,
    min_similarity: float = 0.4,
    min_agreement: float = 0.5,
) -> DataFrame:
    """Suggest a rule for each uncovered field model, pairing it with the book term whose counts agree best.

    A unit type's model is its code or, if it has none, each of its words. ``gap`` is ``no_rule`` if some of
    the model's units match no active rule, and ``no_own_rule`` if they are only counted together with other
    models. Candidates are book codes and words with a similar spelling. ``agreement`` is the weighted Jaccard
    similarity of the region's per-site counts (sum of minimums over sum of maximums): 1 means that the
    suggested rule would show no discrepancy. The generated patterns also match Cyrillic homoglyphs.
    """
    site_texts = materialize(
        lines.groupBy(*_TEXT_KEY, "site").agg(F.sum("qty").alias("qty"))
    )
    texts = materialize(
        site_texts.groupBy(_TEXT_KEY)
        .agg(F.sum("qty").alias("qty"))
        .withColumn("models", _extract_models())
    )
    by_site = (
        lookup_join(
            site_texts.filter(in_region("site", region)), texts.drop("qty"), _TEXT_KEY
        )
        .select("source", "site", "qty", explode("models").alias("model"))
        .groupBy("source", "model", "site")
        .agg(F.sum("qty").alias("qty"))
    )
    counts, gaps = run_concurrently(
        lines.sparkSession,
        partial(materialize, by_site),
        partial(_find_coverage_gaps, texts, rules),
    )
    field_counts = (
        counts.filter(col("source") != BOOK)
        .drop("source")
        .toDF("model", "site", "field_qty")
    )
    book_counts = (
        counts.filter(col("source") == BOOK)
        .drop("source")
        .toDF("wording", "site", "book_qty")
    )

    names = (
        union_by_name(counts, gaps)
        .groupBy("source", "model")
        .agg(F.sum("qty").alias("total"), F.max("gap").alias("gap"))
    )
    candidates = _find_similar_book_terms(
        materialize(names.dropna(subset="total")), min_similarity
    )
    best = _select_best_candidates(candidates, field_counts, book_counts).filter(
        col("agreement") >= min_agreement
    )
    return best.select(
        col("model").alias("rule_name"),
        _build_model_pattern(col("model")).alias("field_pattern"),
        _build_model_pattern(col("wording")).alias("book_pattern"),
        "gap",
        "similarity",
        "agreement",
        "shared_sites",
        "field_count",
        "book_count",
    )


def _extract_models() -> Column:
    """Extract normalized model codes such as ``DVK2 C``, plus words for book names and for types without a code."""
    normalized = fold_lookalikes("text")
    codes = transform(
        regexp_extract_all(normalized, lit(_MODEL_CODE_PATTERN), 0),
        lambda code: translate(regexp_replace(code, "[-_](?=[0-9])", ""), "-_", "  "),
    )
    codes_and_words = concat(
        codes, regexp_extract_all(normalized, lit(_WORD_PATTERN), 0)
    )
    return array_distinct(
        when(
            (col("source") != BOOK) & normalized.rlike(_MODEL_CODE_PATTERN), codes
        ).otherwise(codes_and_words)
    )


def _find_coverage_gaps(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``source`` and ``gap`` of field models that have unmatched units or no dedicated active rule."""
    matches = materialize(join_matching_rules(texts.drop("models"), rules))
    active_matches = lookup_join(
        matches,
        rule_status(count_matches(matches), rules).filter("in_effect"),
        RULE_ID,
        "semi",
    )
    coverage = texts.filter(col("source") != BOOK).join(
        active_matches, _TEXT_KEY, "left"
    )
    model_rules = materialize(
        coverage.select("source", "rule_ord", explode("models").alias("model"))
    )
    single_model_aggs = F.min("model").alias("model"), (
        F.min("model") == F.max("model")
    ).alias("alone")
    single_model_rules = (
        model_rules.dropna()
        .groupBy("source", "rule_ord")
        .agg(*single_model_aggs)
        .filter("alone")
    )
    gap = when(bool_or(col("rule_ord").isNull()), "no_rule").when(
        count("alone") == 0, "no_own_rule"
    )
    return (
        union_by_name(model_rules, single_model_rules)
        .groupBy("source", "model")
        .agg(gap.alias("gap"))
        .dropna()
    )


def _select_best_candidates(
    candidates: DataFrame, field_counts: DataFrame, book_counts: DataFrame
) -> DataFrame:
    """Select the candidate book term with the highest ``agreement`` per model, with its supporting counts."""
    overlap = (
        lookup_join(field_counts, candidates, ["model"], "inner")
        .join(book_counts, ["wording", "site"])
        .groupBy(candidates.columns)
        .agg(
            F.sum(least("field_qty", "book_qty")).alias("shared"),
            count("*").alias("shared_sites"),
        )
    )
    agreement = (
        col("shared") / (col("field_count") + col("book_count") - col("shared"))
    ).alias("agreement")
    ranking_key = struct(
        agreement, "similarity", "wording", "shared_sites", "field_count", "book_count"
    )
    return (
        overlap.groupBy("model", "gap")
        .agg(F.max(ranking_key).alias("best"))
        .select("model", "gap", "best.*")
    )


def _find_similar_book_terms(names: DataFrame, threshold: float) -> DataFrame:
    """Pair each model that has a gap with the book terms whose trigram Jaccard ``similarity`` meets ``threshold``."""
    # Pad both ends with a space so that even short codes have enough trigrams to compare.
    with_trigrams = names.withColumn(
        "grams", format_string(" %s ", "model")
    ).withColumn("grams", char_ngrams("grams", 3))
    trigrams = with_trigrams.withColumn("gram", explode("grams"))
    models = trigrams.dropna(subset="gap").select(
        "gram", "grams", "model", "gap", col("total").alias("field_count")
    )
    book_terms = trigrams.filter(col("source") == BOOK).select(
        "gram", "grams", "model", "total"
    )
    pairs = fan_out_join(
        models, book_terms.toDF("gram", "book_grams", "wording", "book_count"), ["gram"]
    )
    common_trigrams = array_intersect("grams", "book_grams")
    similarity = size(common_trigrams) / size(array_union("grams", "book_grams"))
    # The join emits a pair once per common trigram; deduplicate by keeping only the smallest trigram's row.
    similar = pairs.filter(
        (col("gram") == array_min(common_trigrams)) & (similarity >= threshold)
    )
    return similar.select(
        "model",
        "gap",
        "wording",
        similarity.alias("similarity"),
        "field_count",
        "book_count",
    )


def _build_model_pattern(model: Column) -> Column:
    pattern = model
    for latin, cyrillic in zip(LATIN_HOMOGLYPHS, CYRILLIC_HOMOGLYPHS):
        pattern = replace(pattern, lit(latin), lit(f"[{latin}{cyrillic}]"))
    pattern = replace(
        regexp_replace(pattern, "(?<=[^0-9])(?=[0-9])", "[-_]?"),
        lit(" "),
        lit(r"[-_\s]+"),
    )
    suffix = when(model.rlike(r"[0-9]\z"), _NO_VARIANT_LOOKAHEAD).otherwise("")
    return concat(lit(r"\b"), pattern, lit(r"\b"), suffix)
