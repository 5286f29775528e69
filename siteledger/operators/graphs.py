"""Connected components and graph reachability."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    when,
)

from siteledger.operators.joins import lookup_join
from siteledger.operators.rows import union_by_name
from siteledger.session import materialize, materialize_as_table, get_rows_per_task

_ROUTE_STEP_TYPE = pa.struct([("node", pa.string()), ("hops", pa.int32())])


def connected_groups(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its connected component's minimum node, ``root``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until every component is a star. The number of iterations is logarithmic in the
    longest path, the edge count never grows, and a node's neighbors are never collected in one place.
    """
    endpoints = [greatest("a", "b").alias("node"), least("a", "b").alias("peer")]
    edges = materialize_as_table(
        links.filter(col("a") != col("b")).select(endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_as_table(_small_star(_large_star(edges)))
    roots = edges.select(col("peer").alias("node"), "peer").distinct()
    return union_by_name(edges, roots).withColumnRenamed("peer", "root")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("peer").alias("node"), col("node").alias("peer"))


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("peer").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its neighborhood's minimum. Edges always point to the smaller node."""
    larger_neighbors = lookup_join(
        _reverse_edges(edges), _min_neighbors(edges), ["node"]
    )
    return larger_neighbors.select(
        col("peer").alias("node"), coalesce("smallest", "node").alias("peer")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    smaller_neighbors = lookup_join(edges, _min_neighbors(edges), ["node"], "inner")
    source_node = when(col("peer") == col("smallest"), col("node")).otherwise(
        col("peer")
    )
    return smaller_neighbors.select(
        source_node.alias("node"), col("smallest").alias("peer")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("node", "peer")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()


def find_reachable_nodes(
    edges: DataFrame, start_nodes: DataFrame, key: str
) -> DataFrame:
    """Return every ``node`` reachable from the start nodes within each key's graph, with its minimum ``hops``.

    ``edges`` has the key, ``node`` and ``peer`` columns; ``start_nodes`` has the key and ``node``. Both must be
    deduplicated. A graph that fits in a single task is searched with an in-memory BFS, regardless of depth.
    Larger graphs use a distributed BFS that advances one hop per iteration.
    """
    # Represent each start node as an edge with a null source.
    graph = union_by_name(edges, start_nodes.withColumnRenamed("node", "peer"))
    oversized_keys = (
        graph.groupBy(key)
        .count()
        .filter(col("count") > get_rows_per_task(edges.sparkSession))
    )
    graph = materialize(lookup_join(graph, oversized_keys, [key]))
    small_graphs = graph.filter(col("count").isNull())
    large_graphs = graph.filter(col("count").isNotNull()).drop("count")

    bfs_udf = arrow_udf(_bfs_per_graph, "array<struct<node:string, hops:int>>")
    edge_lists = small_graphs.groupBy(key).agg(
        collect_list(array("node", "peer")).alias("edges")
    )
    reachable = edge_lists.select(key, inline(bfs_udf("edges")))
    return (
        reachable
        if large_graphs.isEmpty()
        else union_by_name(reachable, _distributed_bfs(large_graphs, key))
    )


def _bfs_per_graph(graphs: pa.Array) -> pa.Array:
    return pa.array(
        [list(_bfs(edges.as_py())) for edges in graphs], pa.list_(_ROUTE_STEP_TYPE)
    )


def _bfs(edges: list[list[str | None]]) -> Iterator[tuple[str, int]]:
    adjacency = defaultdict(list)
    for node, peer in edges:
        adjacency[node].append(peer)
    visited, queue = set(), deque([(None, -1)])
    while queue:
        node, hops = queue.popleft()
        for peer in adjacency[node]:
            if peer not in visited:
                visited.add(peer)
                queue.append((peer, hops + 1))
                yield peer, hops + 1


def _distributed_bfs(graph: DataFrame, key: str) -> DataFrame:
    hops = 0
    visited = graph.filter(col("node").isNull()).select(
        key, col("peer").alias("node"), lit(0).alias("hops")
    )
    while not (frontier := visited.filter(col("hops") == hops)).isEmpty():
        hops += 1
        neighbors = (
            lookup_join(graph, frontier, [key, "node"], "semi")
            .select(key, col("peer").alias("node"))
            .distinct()
        )
        next_frontier = neighbors.join(visited, [key, "node"], "anti").withColumn(
            "hops", lit(hops)
        )
        # Rebalance so that the union does not accumulate partitions with every hop.
        visited = materialize(union_by_name(visited, next_frontier).hint("rebalance"))
    return visited
