"""Suggest a catalog model for asset names whose model code is missing or mistyped.

The classifier is naive Bayes over the words that remain in a name after all catalog terms are removed. Its
only parameters are counts, so a name can be excluded from the training data by subtraction, and every
labelled name also serves as a leave-one-out test case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    inline,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from siteledger.functions.records import is_main_record
from siteledger.functions.text import words
from siteledger.operators.joins import lookup_join
from siteledger.operators.labelling import Catalog
from siteledger.session import materialize, get_task_count

_NAME_COLUMNS = ["name_id", "equipment"]
# Appended to every name. Its counts are the class sizes, and it makes every model a candidate.
_SENTINEL_WORD = ""
# Additive smoothing for word counts and class sizes, so that unseen words have nonzero probability.
_WORD_PRIOR = 0.01
_SIZE_PRIOR = 20.0
# Scores are summed as fixed-point integers, so the result does not depend on summation order.
_SCORE_SCALE = 1_000_000


def suggest_labels(register: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each distinct main asset name with its ``equipment`` label, ``suggested`` label and ``confidence``."""
    names = register.filter(is_main_record()).select("asset_name").dropna().distinct()
    names = catalog.cut_out(catalog.label(names, "asset_name"), "asset_name", "rest")
    names = names.select(
        "asset_name",
        "equipment",
        array_append(words("rest"), _SENTINEL_WORD).alias("words"),
    )
    # Each name expands to one row per word and model, so use a surrogate key to keep those rows small.
    names = materialize(names.withColumn("name_id", monotonically_increasing_id()))
    predictions = (
        _leave_one_out_word_counts(names)
        .groupBy(*_NAME_COLUMNS, "model")
        .agg(F.sum((_log_weight() * _SCORE_SCALE).cast("bigint")).alias("score"))
        .groupBy(*_NAME_COLUMNS)
        .agg(
            sort_array(collect_list(struct("score", "model")), asc=False).alias(
                "ranking"
            )
        )
        .select(
            "name_id",
            col("ranking")[0]["model"].alias("suggested"),
            _softmax_confidence().alias("confidence"),
        )
    )
    return names.join(predictions, "name_id", "left").drop("name_id", "words")


def compute_held_out_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the counts of labelled ``names`` and ``correct`` suggestions, and the ``accuracy``."""
    correct_count = count_if(col("suggested") == col("equipment")).alias("correct")
    counts = suggestions.agg(F.count("equipment").alias("names"), correct_count)
    return counts.withColumn("accuracy", try_divide("correct", "names"))


def _leave_one_out_word_counts(names: DataFrame) -> DataFrame:
    """For each name, ``word`` and ``model``, return the ``count`` of that model's other names containing the word."""
    name_words = names.select(*_NAME_COLUMNS, explode("words").alias("word"))
    word_counts = (
        name_words.dropna(subset="equipment")
        .groupBy("word", col("equipment").alias("model"))
        .count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("uses"),
            collect_list(struct("model", "count")).alias("models"),
        )
    )
    # Salt the sentinel word to avoid join skew: replicate its counts to one bucket per task and hash names across them.
    num_salt_buckets = when(
        col("word") == _SENTINEL_WORD, get_task_count(names.sparkSession)
    ).otherwise(1)
    name_words = name_words.withColumn(
        "lane", pmod(F.hash("name_id"), num_salt_buckets)
    )
    word_counts = word_counts.withColumn(
        "lane", explode(sequence(lit(0), num_salt_buckets - 1))
    )
    # A word that occurs only in this name is out of vocabulary once the name is excluded from training.
    in_vocabulary = col("uses") > col("equipment").isNotNull().cast("int")
    return (
        lookup_join(name_words, word_counts, ["word", "lane"], "inner")
        .filter(in_vocabulary)
        # Group by name before exploding to one row per model, so the larger exploded table is never shuffled.
        .groupBy(*_NAME_COLUMNS)
        .agg(
            (F.count("*") - 1).alias("known_words"),
            collect_list(struct("word", "models")).alias("evidence"),
        )
        .select(*_NAME_COLUMNS, "known_words", inline("evidence"))
        .select(*_NAME_COLUMNS, "known_words", "word", inline("models"))
        .withColumn(
            "count",
            col("count") - col("model").eqNullSafe(col("equipment")).cast("int"),
        )
        .filter(col("count") > 0)
    )


def _log_weight() -> Column:
    """Return a word's log-score term: the sentinel's baseline assumes all words are unseen, and seen words add to it."""
    count = col("count")
    baseline_score = log(count) + col("known_words") * log(
        _WORD_PRIOR / (count + _SIZE_PRIOR)
    )
    return when(col("word") == _SENTINEL_WORD, baseline_score).otherwise(
        log1p(count / _WORD_PRIOR)
    )


def _softmax_confidence() -> Column:
    scores = col("ranking.score")
    return 1 / aggregate(
        scores,
        lit(0.0),
        lambda acc, score: acc + exp((score - scores[0]) / _SCORE_SCALE),
    )
