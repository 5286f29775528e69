"""A quality classifier built from a few interpretable rules over text statistics, compiled to column expressions."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit, when, xxhash64

from siteledger.llm.columns import pack_into_struct
from siteledger.llm.rule_fitting import Condition, Rule, fit_rules
from siteledger.llm.text_statistics import STATISTICS, text_statistics


@dataclass(frozen=True)
class QualityModel:
    """A rule ensemble whose log odds of good quality are the intercept plus the weights of the matching rules."""

    intercept: float
    rules: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        sample_rows: int = 20_000,
        trees: int = 30,
        depth: int = 3,
        penalty: float = 1.0,
    ) -> QualityModel:
        """Fit the model on ``labels`` (``doc_id``, and ``quality``: 1 for good, 0 for bad).

        Training uses the ``sample_rows`` labelled documents with the smallest id hashes, and only their statistics
        are collected to the driver. Null labels and labels with no matching document are ignored. A document with
        multiple labels takes the minimum. With no training examples, every text scores 0.5.
        """
        sort_keys = [xxhash64("doc_id"), "doc_id"]
        valid_labels_df = (
            labels.select("doc_id", "quality")
            .dropna()
            .join(docs.select("doc_id"), "doc_id", "semi")
        )
        sample_df = (
            valid_labels_df.groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
            .orderBy(sort_keys)
            .limit(sample_rows)
        )
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sample_df), "doc_id")
            .select("doc_id", "quality", _statistics_column())
            .groupBy("doc_id", "quality")
            .agg(F.max("statistics").alias("statistics"))
            .select("doc_id", "quality", "statistics.*")
            .toArrow()
            .sort_by("doc_id")
        )
        features = np.column_stack([examples[name].to_numpy() for name in STATISTICS])
        is_good = examples["quality"].to_numpy() == 1
        return cls(
            *fit_rules(
                features, is_good.astype(float), STATISTICS, trees, depth, penalty
            )
        )

    def probability(self, statistics: Column) -> Column:
        """Compile the rules into a single probability expression over a struct of statistics."""

        def to_predicate(condition: Condition) -> Column:
            compare = operator.gt if condition.above else operator.le
            return compare(statistics[condition.statistic], condition.threshold)

        terms = [
            when(reduce(operator.and_, map(to_predicate, rule)), weight).otherwise(0.0)
            for rule, weight in self.rules.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its text is of good quality.

        Scores depend only on the text, which is never truncated. Null text is treated as empty. Null ids and
        duplicate rows are scored normally, other columns are ignored, and empty input gives an empty result.
        """
        statistics_df = docs.select("doc_id", _statistics_column())
        return statistics_df.select(
            "doc_id", self.probability(col("statistics")).alias("score")
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, keeping all columns. Requires no shuffle."""
        return (
            pack_into_struct(docs, _statistics_column())
            .filter(self.probability(col("statistics")) >= threshold)
            .select("row.*")
        )

    def __str__(self) -> str:
        sorted_rules = sorted(self.rules.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _statistics_column() -> Column:
    return text_statistics(col("text").cast("string")).alias("statistics")


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree, since a long chain of additions could overflow the planner's stack."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
