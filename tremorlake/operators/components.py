"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tremorlake.operators.skew import join_lookup
from tremorlake.workspace import materialize, materialize_and_count

LINKS_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for undirected ``edges(a, b)``. Each component is labelled with one of its nodes.

    Nodes with only self-loops are omitted. While the graph is large, each pass contracts every node into its neighbour
    with the lowest hash, which removes a constant fraction of the nodes regardless of path length (Boegeholz, Brand
    and Todor, 2020). Once at most ``max_edges_per_task`` edges remain, they are processed in a single task.
    """
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    distinct_edges, n_edges = materialize_and_count(distinct_edges)
    if n_edges <= max_edges_per_task:
        return materialize(
            distinct_edges.coalesce(1).mapInArrow(
                _union_find, "node bigint, component bigint"
            )
        )

    # The edge count decreases on every pass, so salting the hash with it gives each pass a different ordering.
    neighbours = distinct_edges.selectExpr(
        "explode(array(a, b)) AS node", "a", "b"
    ).selectExpr("node", "explode(array(a, b)) peer")
    leaders = materialize(
        neighbours.groupBy("node").agg(
            expr(f"min_by(peer, xxhash64(peer, {n_edges})) AS leader")
        )
    )
    contracted = distinct_edges
    for endpoint in ("a", "b"):
        contracted = join_lookup(
            contracted,
            leaders.selectExpr(f"node AS {endpoint}", f"leader AS leader_{endpoint}"),
            [endpoint],
        )
    labels = connected_components(
        contracted.selectExpr("leader_a AS a", "leader_b AS b"), max_edges_per_task
    )
    labelled_nodes = join_lookup(
        leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
    )
    return materialize(
        labelled_nodes.selectExpr("node", "coalesce(component, leader) AS component")
    )


def reduce_to_spanning_links(
    edges: DataFrame, links_at_once: int = LINKS_PER_TASK // 4
) -> DataFrame:
    """Reduce each batch of ``edges(a, b)`` to at most one edge per node, preserving components without a shuffle."""

    def build_star_edges(edge_arrays: list[np.ndarray]) -> pa.RecordBatch:
        nodes, roots = find_local_components(np.hstack(edge_arrays))
        return pa.record_batch(
            [roots[nodes != roots], nodes[nodes != roots]], names=["a", "b"]
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays, n_buffered = [], 0
        for batch in batches:
            edge_arrays.append(np.array([batch["a"].to_numpy(), batch["b"].to_numpy()]))
            if (n_buffered := n_buffered + len(batch)) >= links_at_once:
                yield build_star_edges(edge_arrays)
                edge_arrays, n_buffered = [], 0
        if n_buffered:
            yield build_star_edges(edge_arrays)

    return edges.select("a", "b").mapInArrow(reduce_partition, "a bigint, b bigint")


def find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a ``2 x n`` edge array and, for each, the smallest node id in its component."""
    nodes, roots = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while roots.size:
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        roots = parent[roots]
        roots = roots[:, roots[0] != roots[1]]
    return nodes, nodes[parent]


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [np.array([batch["a"], batch["b"]]) for batch in batches]
    if edge_arrays:
        yield pa.record_batch(
            list(find_local_components(np.hstack(edge_arrays))),
            names=["node", "component"],
        )
