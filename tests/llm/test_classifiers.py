"""Tests for language identification and quality scoring on held-out documents and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siteledger.llm import quality
from siteledger.llm.language_id import LanguageModel, NgramHasher
from siteledger.llm.quality import QualityModel
from siteledger.llm.queries import (
    document_languages,
    document_quality,
    fit_quality_model,
)
from siteledger.llm.rule_fitting import Condition, fit_rules
from siteledger.llm.tables import read_table
from siteledger.llm.text_statistics import text_statistics
from tests.llm.support import (
    LONG_TEXT,
    TEXT_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import assert_rows_equal

LABELLED_SCHEMA = "lang string, text string"
LABEL_SCHEMA = "doc_id bigint, quality int"
TRAINING_ROWS = [
    ("en", "the cat and the dog"),
    ("ru", "кошка и собака"),
    ("xx", "123"),
    (None, "кошка"),
    ("en", None),
]


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    rows = (
        document_languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 1000
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98


def test_language_model_handles_edge_cases(table):
    model = LanguageModel.fit(
        with_conflicting_columns(table(LABELLED_SCHEMA, TRAINING_ROWS))
    )
    assert model.languages == ("en", "ru")
    rows = [
        (1, None),
        (2, ""),
        (3, "42 ½ !"),
        (None, "THE DOG"),
        (4, "КОШКА"),
        (4, "КОШКА"),
    ]
    rows.append((5, "the cat " * 30_000 + "собака " * 90_000))
    predictions_df = model.predict(
        with_conflicting_columns(table(TEXT_SCHEMA, rows))
    ).withColumn("score", F.round("score", 2))
    expected = [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (None, "en", 1),
        (4, "ru", 1),
        (4, "ru", 1),
        (5, "ru", 1),
    ]
    assert_rows_equal(predictions_df, expected)
    assert_rows_equal(model.predict(table(TEXT_SCHEMA, [])), [])


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(table):
    tied_model = LanguageModel.fit(
        table(LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    )
    assert_rows_equal(
        tied_model.predict(table(TEXT_SCHEMA, [(1, "same")])), [(1, "a", 0.5)]
    )
    assert_rows_equal(
        LanguageModel.fit(table(LABELLED_SCHEMA, [])).predict(
            table(TEXT_SCHEMA, [(1, "same")])
        ),
        [(1, "und", 0)],
    )


def test_fit_rejects_too_many_languages(table):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(table(LABELLED_SCHEMA, TRAINING_ROWS), most_languages=2)


def test_ngram_features_are_independent_of_other_rows_in_batch():
    ((single_features, _),) = NgramHasher().features(pa.array(["middle"]))
    ((batch_features, offsets),) = NgramHasher().features(
        pa.array(["before", "Middle", None, "after"])
    )
    assert np.array_equal(batch_features[:, offsets[1] : offsets[2]], single_features)


def test_quality_recall_on_held_out_documents(spark, data_dir):
    rows = (
        document_quality(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == 1000
    assert all(
        row.held_out == (assign_fold(row.doc_id, 3) == 1)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, table, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    flipped_labels = [
        (doc_id, label ^ (assign_fold(doc_id, 3) == 1))
        for doc_id, label, _ in labels_df.collect()
    ]
    assert fit_quality_model(
        docs_df, table(LABEL_SCHEMA, flipped_labels)
    ) == fit_quality_model(docs_df, labels_df)


def test_text_statistics_match_hand_computed_values(table):
    texts_df = table(
        TEXT_SCHEMA, [(1, "Go go go, 42 ##\nGo go go"), (2, None), (3, "")]
    )
    expected = (8, 17 / 8, 4, 2 / 12, 2 / 17, 1 / 17, 2 / 17, 1, 1 / 8, 5 / 8, 1)
    assert_rows_equal(
        texts_df.select(text_statistics(col("text"))),
        [(expected,), ((0,) * 11,), ((0,) * 11,)],
    )


def test_lasso_selects_sparse_rules_and_recovers_conjunction():
    features = np.random.default_rng(6).random((2000, 3))
    labels = (features[:, 0] > 0.6) & (features[:, 1] <= 0.5)
    _, rules = fit_rules(
        features,
        labels.astype(float),
        ["a", "b", "noise"],
        trees=20,
        depth=3,
        penalty=2,
    )
    top_rule = max(rules, key=lambda rule: abs(rules[rule]))
    conditions = sorted(
        (condition.statistic, condition.above, round(condition.threshold, 1))
        for condition in top_rule
    )
    assert conditions == [("a", True, 0.6), ("b", False, 0.5)] and len(rules) <= 8


def test_score_is_sigmoid_of_summed_rule_weights(table):
    is_long = Condition("words", True, 2)
    few_capitals = Condition("capital_share", False, 0.5)
    model = QualityModel(-1.0, {(is_long,): 0.5, (is_long, few_capitals): 2.0})
    expected = [
        (doc_id, 1 / (1 + np.exp(-log_odds)))
        for doc_id, log_odds in enumerate([-1.0, -0.5, 1.5])
    ]
    assert_rows_equal(
        model.score(table(TEXT_SCHEMA, enumerate(["a b", "A B C", "a b c"]))), expected
    )
    assert str(model).splitlines()[1] == "+2.00 if words > 2 and capital_share <= 0.5"


def test_quality_model_limits_sample_size_and_handles_edge_cases(table, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        quality,
        "fit_rules",
        lambda *args: sample_sizes.append(len(args[0])) or fit_rules(*args),
    )
    rows = [
        (doc_id, generate_text(doc_id, 40) if doc_id % 2 else "BUY!! $$$ " * doc_id)
        for doc_id in range(100)
    ] * 2 + [(None, "x"), (100, None)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)] + [(None, 1), (5, None)]
    model = QualityModel.fit(
        with_conflicting_columns(table(TEXT_SCHEMA, rows)),
        table(LABEL_SCHEMA, labels),
        sample_rows=60,
    )
    assert sample_sizes == [60]
    edge_cases = [
        (1, None),
        (2, ""),
        (None, generate_text(0, 50)),
        (3, LONG_TEXT),
        (4, "WIN!! $$$ " * 50_000),
    ]
    scores = dict(
        model.score(with_conflicting_columns(table(TEXT_SCHEMA, edge_cases))).collect()
    )
    assert (
        scores[1] == scores[2]
        and scores[None] > 0.5 > scores[4]
        and 0 <= scores[3] <= 1
    )
    assert_rows_equal(model.score(table(TEXT_SCHEMA, [])), [])


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(1, 1)], 0.9, 1), ([(1, 0), (1, 1)], 0, 0.1)],
)
def test_quality_model_handles_no_labels_or_single_class(table, labels, low, high):
    docs_df = table(TEXT_SCHEMA, [(1, "text")])
    assert (
        low
        <= QualityModel.fit(docs_df, table(LABEL_SCHEMA, labels))
        .score(docs_df)
        .first()
        .score
        <= high
    )
