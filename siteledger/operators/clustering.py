"""Weighted k-means on sparse distributions.

A *mix* is a sparse vector stored as an array of ``(part, share)`` whose shares sum to 1. Centroids are initialized
from the lowest-cost of several k-means++ runs on a sample, then refined with Lloyd's algorithm over all mixes, using
one aggregation per iteration. Only the sample and the centroids are collected to the driver; a centroid has at most
one entry per distinct part.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    desc,
    inline,
    lit,
    map_entries,
    map_from_entries,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from siteledger.functions.constants import nested_literal
from siteledger.functions.evaluation import evaluate_once

Centroid = dict[str, float]

_INIT_SAMPLE_SIZE = 2000
# K-means can converge to a poor local optimum, so initialization is run this many times.
_NUM_RESTARTS = 16
_MAX_ITERATIONS = 100
# Stop iterating once no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 0.002


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model. Mixes are assigned to the nearest of ``centres``; ``means`` holds each cluster's mean."""

    centres: Sequence[Centroid]
    means: Sequence[Centroid]

    @classmethod
    def fit(cls, mixes: DataFrame, count: int, seed: int = 0) -> Clusters:
        """Fit up to ``count`` clusters to a materialized table of distinct ``mix`` values and their ``weight``.

        The result depends on the seed, but not on row order or partitioning.
        """
        if count < 1:
            raise ValueError(f"count must be at least 1, not {count}")
        means = _init_centroids(mixes, count, seed)
        for _ in range(_MAX_ITERATIONS):
            centroids = means
            means = _compute_cluster_means(mixes, means)
            if max(map(_centroid_shift, centroids, means)) <= _CONVERGENCE_TOLERANCE:
                break
        return cls(centroids, means)

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cluster`` and ``distance`` from the cluster mean. Its ``mix`` must be in the training data."""
        mean = map_entries(
            nested_literal(list(self.means), "array<map<string,double>>")[
                col("cluster")
            ]
        )
        shares = map_from_entries("mix")
        diffs = transform(
            mean,
            lambda entry: entry["value"] - coalesce(shares[entry["key"]], lit(0.0)),
        )
        distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
        return df.withColumn("cluster", _nearest_centroid(self.centres)).withColumn(
            "distance", distance
        )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return the index of the centroid ``c`` minimizing ``|c|^2 - 2 * dot(mix, c)``, using only the mix's own parts."""
    shares_by_part = {
        part: [centroid.get(part, 0.0) for centroid in centroids]
        for part in sorted(set().union(*centroids))
    }
    centroid_shares = nested_literal(shares_by_part, "map<string,array<double>>")
    squared_norms = nested_literal(
        [math.hypot(*centroid.values()) ** 2 for centroid in centroids], "array<double>"
    )

    def update_scores(scores: Column, entry: Column) -> Column:
        updated = zip_with(
            scores,
            centroid_shares[entry["part"]],
            lambda score, share: score - 2 * entry["share"] * share,
        )
        return coalesce(updated, scores)

    min_position = aggregate(
        "mix",
        squared_norms,
        update_scores,
        lambda scores: array_position(scores, array_min(scores)),
    )
    return evaluate_once((min_position - 1).cast("int"))


def _compute_cluster_means(
    mixes: DataFrame, centroids: Sequence[Centroid]
) -> list[Centroid]:
    """Return the weighted mean of the mixes nearest to each centroid. Empty clusters keep their centroid."""
    # Sum as decimals because floating-point sums depend on row order.
    weighted_share = (col("share") * col("weight")).cast("decimal(38,18)")
    exploded = mixes.withColumn("cluster", _nearest_centroid(centroids)).select(
        "cluster", "weight", inline("mix")
    )
    sums = defaultdict(dict)
    for cluster, part, total in sorted(
        exploded.groupBy("cluster", "part").agg(F.sum(weighted_share)).collect()
    ):
        sums[cluster][part] = total
    means = list(centroids)
    for cluster, totals in sums.items():
        cluster_weight = sum(totals.values())
        means[cluster] = {
            part: float(total / cluster_weight) for part, total in totals.items()
        }
    return means


def _centroid_shift(old: Centroid, new: Centroid) -> float:
    return math.hypot(*(old.get(part, 0.0) - new.get(part, 0.0) for part in old | new))


def _init_centroids(mixes: DataFrame, count: int, seed: int) -> list[Centroid]:
    """Choose initial centroids by running k-means on a sample.

    Uses priority sampling (Duffield, Lund and Thorup, 2007), so sampled mixes also represent the low-weight mixes
    that were left out.
    """
    uniform = (shiftrightunsigned(xxhash64("mix", lit(seed)), 11) + 1) / 2**53
    ranked = mixes.withColumn("priority", col("weight") / uniform).orderBy(
        desc("priority"), "mix"
    )
    sample = ranked.take(_INIT_SAMPLE_SIZE + 1)
    if not sample:
        return [{}]
    min_weight = sample.pop().priority if len(sample) > _INIT_SAMPLE_SIZE else 0
    weights = np.maximum([row.weight for row in sample], min_weight)
    sampled_mixes = [dict(row.mix) for row in sample]
    parts = sorted(set().union(*sampled_mixes))
    points = np.array([[mix.get(part, 0.0) for part in parts] for mix in sampled_mixes])
    rng = np.random.default_rng(abs(seed))
    runs = [
        _run_local_kmeans(points, weights, min(count, len(points)), rng)
        for _ in range(_NUM_RESTARTS)
    ]
    _, centroids = min(runs, key=lambda run: run[0])
    return [dict(zip(parts, centroid)) for centroid in centroids.tolist()]


def _run_local_kmeans(
    points: np.ndarray, weights: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means once on distinct points with k-means++ initialization, returning the cost and centroids."""
    centroids = np.empty((count, points.shape[1]))
    min_sq_distances = np.inf
    sampling_weights = weights
    for cluster in range(count):
        centroids[cluster] = rng.choice(
            points, p=sampling_weights / sampling_weights.sum()
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - centroids[cluster]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    labels = None
    for _ in range(_MAX_ITERATIONS):
        prev_labels = labels
        labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        for cluster in np.unique(labels):
            centroids[cluster] = np.average(
                points[labels == cluster], axis=0, weights=weights[labels == cluster]
            )
    return weights @ ((points - centroids[labels]) ** 2).sum(axis=1), centroids
