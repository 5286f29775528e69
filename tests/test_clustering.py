"""Tests for weighted k-means on sparse vectors, checked against centroids computed by NumPy from all rows."""

import numpy as np
import pytest

from siteledger.operators.clustering import Clusters

MIX_SCHEMA = "mix array<struct<part: string, share: double>>, weight long"


def fit_and_assign_clusters(spark, rows, num_clusters, partitions=1):
    vectors_df = spark.createDataFrame(
        [(list(vector.items()), weight) for vector, weight in rows], MIX_SCHEMA
    ).repartition(partitions)
    return sorted(Clusters.fit(vectors_df, num_clusters).place(vectors_df).collect())


def test_centroid_is_weighted_mean(spark):
    rows = [({"a": 0.8, "b": 0.2}, 1), ({"a": 1.0}, 3), ({"c": 1.0}, 1)]
    low_weight, high_weight, other = fit_and_assign_clusters(spark, rows, 2)
    assert low_weight.cluster == high_weight.cluster != other.cluster
    assert [low_weight.distance, high_weight.distance, other.distance] == pytest.approx(
        [0.15 * 2**0.5, 0.05 * 2**0.5, 0]
    )


def test_centroids_include_vectors_and_features_outside_initial_sample(spark):
    rng = np.random.default_rng(0)
    shares, weights = rng.dirichlet([0.5] * 4, 2500), rng.integers(1, 4, 2500)
    rows = [
        (dict(zip(["a", "b", "c", f"rare {i}" if i < 60 else "d"], vector)), weight)
        for i, (vector, weight) in enumerate(zip(shares.tolist(), weights.tolist()))
    ]
    assignments = fit_and_assign_clusters(spark, rows, 4)
    features = sorted({feature for vector, _ in rows for feature in vector})
    points = np.array(
        [[dict(row.mix).get(feature, 0) for feature in features] for row in assignments]
    )
    clusters, weights = np.array([(row.cluster, row.weight) for row in assignments]).T
    centroids = [
        np.average(points[clusters == cluster_id], 0, weights[clusters == cluster_id])
        for cluster_id in range(4)
    ]
    distances = np.array(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids]
    )
    assert [row.distance for row in assignments] == pytest.approx(
        distances[clusters, range(len(rows))]
    )
    assert np.mean(distances.argmin(axis=0) == clusters) > 0.99
    assert fit_and_assign_clusters(spark, rows[::-1], 4, partitions=5) == assignments


def test_empty_input_and_fewer_vectors_than_clusters(spark):
    assert fit_and_assign_clusters(spark, [], 3) == []
    assert [
        row[2:]
        for row in fit_and_assign_clusters(spark, [({"a": 0.25, "b": 0.75}, 7)], 3)
    ] == [(0, 0.0)]
    with pytest.raises(ValueError, match="at least 1"):
        fit_and_assign_clusters(spark, [], 0)
