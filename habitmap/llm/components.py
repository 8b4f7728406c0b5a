"""Connected components of a near-duplicate graph.

Each iteration contracts every partition's edges to a star forest, hooks each node's roots to the
smallest one, and applies pointer jumping. This halves path lengths per iteration. The edges of a
large star are spread across partitions, so no component has to fit in a single task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitmap.storage import Materializer

EDGE_SCHEMA = "node bigint, root bigint"
# Number of edges a task buffers before contracting them.
_MAX_PENDING_EDGES = 2**20

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has the same two columns. Edge direction is ignored and duplicates are allowed.
    """
    while True:
        forest = store(
            edges.hint("rebalance", "root").mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(forest):
            return forest
        edges = _hook_to_min_roots(forest)


def build_star_forest(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    is_non_root = nodes != nodes[parent]
    return nodes[is_non_root], nodes[parent[is_non_root]]


def contract_edges(edge_batches: Iterable[Edges]) -> pa.RecordBatch:
    """Contract a stream of edges to a star forest. Memory scales with nodes rather than edges."""
    buffer = [(np.empty(0, np.int64),) * 2]
    num_pending = 0
    for edges in edge_batches:
        buffer.append(edges)
        num_pending += len(edges[0])
        if num_pending > max(_MAX_PENDING_EDGES, len(buffer[0][0])):
            buffer = [build_star_forest(*map(np.concatenate, zip(*buffer)))]
            num_pending = 0
    return pa.record_batch(
        list(build_star_forest(*map(np.concatenate, zip(*buffer)))),
        names=["node", "root"],
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield contract_edges(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def _is_star_forest(forest: DataFrame) -> bool:
    endpoints = forest.selectExpr(
        "stack(2, node, 1, root, 0) AS (node, parents)"
    ).groupBy("node")
    is_unresolved = F.expr("sum(parents) > 1 OR min(parents) < max(parents)")
    return endpoints.agg(is_unresolved.alias("loose")).filter("loose").isEmpty()


def _hook_to_min_roots(forest: DataFrame) -> DataFrame:
    min_roots = forest.groupBy("node").agg(F.min("root").alias("lowest"))
    other_roots = forest.join(min_roots, "node").filter("root != lowest")
    grandparents = min_roots.selectExpr("node AS lowest", "lowest AS above")
    shortcut_edges = min_roots.join(grandparents, "lowest", "left").selectExpr(
        "node", "coalesce(above, lowest)"
    )
    return shortcut_edges.union(other_roots.select("root", "lowest")).toDF(
        "node", "root"
    )
