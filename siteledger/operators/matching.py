"""Match texts against a table of regular expressions."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    contains,
    explode,
    expr,
    lit,
    pmod,
    regexp_instr,
    sequence,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from siteledger.functions.constants import nested_literal, sql_text
from siteledger.functions.patterns import (
    REGEX_FLAGS,
    extract_required_literal,
    with_flags,
)
from siteledger.functions.text import fold_case, char_ngrams
from siteledger.operators.joins import lookup_join
from siteledger.operators.lists import collect_if_small
from siteledger.session import materialize, get_task_count

# Up to roughly this many patterns, matching duplicate texts again is cheaper than a shuffle to deduplicate them.
_MAX_INLINE_PATTERNS = 150
_NGRAM_LENGTH = 3


def match_patterns(df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Return each row once per matching pattern of the same source, with that pattern's identifying columns.

    ``df`` has ``source`` and ``text``; ``patterns_df`` has ``source``, a valid ``pattern`` and the columns
    that identify it. A small pattern set is applied to the rows during the scan. A larger one is applied only
    to the distinct texts, using a join if it is too large to inline into the query plan.
    """
    id_schema = patterns_df.drop("source", "pattern").schema
    patterns_df = patterns_df.withColumn(
        "_required", fold_case(extract_required_literal("pattern"))
    )
    pattern_rows = collect_if_small(patterns_df)
    if pattern_rows and len(pattern_rows) <= _MAX_INLINE_PATTERNS:
        return _match_inline(df, pattern_rows, id_schema)
    texts_df = df.select("source", "text").distinct()
    matches_df = (
        _match_inline(texts_df, pattern_rows, id_schema)
        if pattern_rows
        else _match_in_buckets(texts_df, patterns_df)
    )
    return lookup_join(df, matches_df, ["source", "text"], "inner")


def _match_inline(
    df: DataFrame, pattern_rows: list[Row], id_schema: StructType
) -> DataFrame:
    """Match inlined patterns, checking each one's required literal first so that most rows skip the regex."""
    exprs_by_source = defaultdict(list)
    for position, row in enumerate(pattern_rows):
        condition = f"contains(_folded, {sql_text(row['_required'])}) AND text RLIKE {sql_text(REGEX_FLAGS + row.pattern)}"
        exprs_by_source[row.source].append(f"IF({condition}, {position}, NULL)")
    when_clauses = " ".join(
        f"WHEN {sql_text(source)} THEN array({', '.join(exprs)})"
        for source, exprs in exprs_by_source.items()
    )
    pattern_ids = [
        {name: row[name] for name in id_schema.names} for row in pattern_rows
    ]
    return (
        df.withColumn("_folded", fold_case("text"))
        .withColumn(
            "_position", explode(expr(f"array_compact(CASE source {when_clauses} END)"))
        )
        .withColumn(
            "_identity",
            nested_literal(pattern_ids, ArrayType(id_schema))[col("_position")],
        )
        .select(*df.columns, "_identity.*")
    )


def _match_in_buckets(texts_df: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Hash the texts into buckets and test each pattern only against the texts that contain its rarest n-gram."""
    num_buckets = get_task_count(texts_df.sparkSession)
    texts_df = materialize(texts_df.repartition(num_buckets, "source", "text"))
    texts_df = texts_df.withColumn("_folded", fold_case("text")).withColumn(
        "_clue", _explode_ngrams("_folded")
    )
    patterns_df = materialize(_with_rarest_ngram(patterns_df, texts_df))
    # Safe to broadcast: the alphabet bounds the number of distinct n-grams, however many patterns there are.
    texts_df = texts_df.join(
        broadcast(patterns_df.select("source", "_clue").distinct()),
        ["source", "_clue"],
        "semi",
    )

    join_keys = ["source", "_clue", "_lane"]
    patterns_df = patterns_df.withColumn(
        "_lane", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    texts_df = texts_df.withColumn("_lane", pmod(F.hash("text"), lit(num_buckets)))
    # Unlike regexp_like, regexp_instr reuses the compiled regex across consecutive rows with the same pattern.
    is_match = regexp_instr("text", with_flags(col("pattern"))) > 0
    return (
        patterns_df.repartition(num_buckets, *join_keys)
        .join(texts_df.repartition(num_buckets, *join_keys).hint("merge"), join_keys)
        .filter(contains("_folded", "_required") & is_match)
        .drop("_clue", "_lane", "_folded", "_required", "pattern")
    )


def _with_rarest_ngram(patterns_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Add as ``_clue`` the n-gram of each pattern's required literal that occurs in the fewest texts."""
    ngram_counts_df = texts_df.groupBy("source", "_clue").count()
    pattern_ngrams_df = (
        patterns_df.select("source", "_required")
        .distinct()
        .withColumn("_clue", _explode_ngrams("_required"))
    )
    rarest_ngram = F.min(struct(coalesce("count", lit(0)), "_clue"))["_clue"].alias(
        "_clue"
    )
    rarest_ngrams_df = (
        lookup_join(pattern_ngrams_df, ngram_counts_df, ["source", "_clue"])
        .groupBy("source", "_required")
        .agg(rarest_ngram)
    )
    return lookup_join(patterns_df, rarest_ngrams_df, ["source", "_required"], "inner")


def _explode_ngrams(text_col: str) -> Column:
    """Explode a text into its n-grams plus an empty string, so that a pattern with no n-grams joins to every text."""
    return explode(array_append(char_ngrams(text_col, _NGRAM_LENGTH), ""))
