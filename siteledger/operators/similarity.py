"""An exact similarity join between two lists of names.

Uses prefix and positional filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008): sufficiently similar sets must share one of their rarest elements, so only those are joined, and only
where enough elements remain in both sets. Candidates are then verified on their full sets, and no pair is missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    substring,
    when,
)

from siteledger.functions.aggregates import collect_in_order
from siteledger.functions.evaluation import evaluate_once
from siteledger.functions.text import char_ngrams
from siteledger.operators.joins import fan_out_join, lookup_join
from siteledger.operators.rows import union_by_name
from siteledger.session import materialize

# Tolerance that stops floating-point error from pruning a pair that is exactly at the threshold.
_EPSILON = 1e-9


def find_similar_names(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all left/right name pairs whose trigram sets have a Jaccard ``similarity`` of at least ``threshold``.

    Each input is a single column of distinct names, and the result keeps both column names.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    names = union_by_name(left, right).withColumn(
        "name", coalesce(*left.columns, *right.columns)
    )
    # Each name explodes into one row per trigram, so shuffle a numeric surrogate key instead of the name.
    names = materialize(names.withColumn("id", monotonically_increasing_id()))
    trigram_sets_df = materialize(names.join(_sort_trigrams_by_frequency(names), "id"))
    left_sets_df = (
        trigram_sets_df.select(*left.columns, "id", "grams")
        .dropna()
        .toDF(*left.columns, "left_id", "left_grams")
    )
    right_sets_df = (
        trigram_sets_df.select(*right.columns, "id", "grams")
        .dropna()
        .toDF(*right.columns, "right_id", "right_grams")
    )

    pairs_df = _generate_candidate_pairs(
        left_sets_df, right_sets_df, threshold - _EPSILON
    )
    pairs_df = lookup_join(
        lookup_join(pairs_df, left_sets_df, ["left_id"], "inner"),
        right_sets_df,
        ["right_id"],
        "inner",
    )
    pairs_df = pairs_df.withColumn(
        "shared", evaluate_once(F.size(array_intersect("left_grams", "right_grams")))
    )
    similarity = col("shared") / (
        F.size("left_grams") + F.size("right_grams") - col("shared")
    )
    return pairs_df.filter(similarity >= threshold).select(
        *left.columns, *right.columns, similarity.alias("similarity")
    )


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    """Return each ``id`` with the trigrams of its ``name`` as ``grams``, sorted by global frequency, rarest first."""
    # Pack three 21-bit code points into one bigint, which is cheaper to shuffle and compare than a string.
    first, second, third = (
        F.ascii(substring("text", position, 1)).cast("bigint") for position in (1, 2, 3)
    )
    packed_trigram = evaluate_once(
        shiftleft(first, 42) + shiftleft(second, 21) + third
    ).alias("gram")
    trigrams_df = names.select(
        "id", explode(char_ngrams("name", 3)).alias("text")
    ).select("id", packed_trigram)
    frequencies_df = lookup_join(
        trigrams_df, trigrams_df.groupBy("gram").count(), ["gram"], "inner"
    )
    return frequencies_df.groupBy("id").agg(
        collect_in_order("gram", "count").alias("grams")
    )


def _generate_candidate_pairs(
    left_sets_df: DataFrame, right_sets_df: DataFrame, threshold: float
) -> DataFrame:
    smaller_side = when(col("left_size") <= col("right_size"), "left").otherwise(
        "right"
    )
    min_overlap = (col("left_size") + col("right_size")) * (threshold / (1 + threshold))
    return (
        fan_out_join(
            _explode_prefix_trigrams(left_sets_df, "left", threshold),
            _explode_prefix_trigrams(right_sets_df, "right", threshold),
            ["gram", "smaller"],
        )
        .filter(
            (col("smaller") == smaller_side)
            & (least("left_rest", "right_rest") >= min_overlap)
        )
        .select("left_id", "right_id")
        .distinct()
    )


def _explode_prefix_trigrams(
    sets_df: DataFrame, side: str, threshold: float
) -> DataFrame:
    """Explode each name's prefix trigrams, once for each side that could be the ``smaller`` set.

    The prefix holds every trigram that could be the first one shared with a similar name. The smaller set
    must share a larger fraction of its trigrams, so its prefix is shorter and holds only the very rarest.
    """
    size = col(f"{side}_size")
    min_overlap_ratio = when(
        col("smaller") == side, 2 * threshold / (1 + threshold)
    ).otherwise(threshold)
    prefix = F.slice(
        f"{side}_grams", 1, (size - ceil(size * min_overlap_ratio) + 1).cast("int")
    )
    return (
        sets_df.withColumn(f"{side}_size", F.size(f"{side}_grams"))
        .withColumn("smaller", explode(lit(["left", "right"])))
        .select(
            f"{side}_id", size, "smaller", posexplode(prefix).alias("skipped", "gram")
        )
        .withColumn(f"{side}_rest", size - col("skipped"))
        .drop("skipped")
    )
