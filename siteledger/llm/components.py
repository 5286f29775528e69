"""Connected components of a document graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siteledger.operators.graphs import connected_groups
from siteledger.session import get_rows_per_task


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in the materialized edges ``(a, b)`` with its smallest reachable ID as ``component_id``.

    Each task first contracts its partition of the edges into star graphs. This preserves connectivity and
    shortens paths, so the distributed search needs few iterations.
    """
    num_tasks = max(math.ceil(edges.count() / get_rows_per_task(edges.sparkSession)), 1)
    star_edges = (
        edges.select("a", "b")
        .repartition(num_tasks)
        .mapInArrow(_contract_to_stars, "a long, b long")
    )
    return connected_groups(star_edges).toDF("doc_id", "component_id")


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    ids, edges = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch({"a": ids, "b": ids[roots]})
