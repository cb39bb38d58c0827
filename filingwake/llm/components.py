"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from filingwake.llm.staging import Workspace
from filingwake.operators.skew import salted_join

EDGES_PER_TASK = 1_000_000


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return nodes, nodes[parent]


def connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (`node`, `root`) for each non-root node of a staged edge list; `root` is the smallest id in its component.

    Each task first contracts its own edges into stars. Rounds of hooking and pointer jumping then
    merge stars across tasks, halving the length of every path in each round.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunk_batches(batches, edges_per_task):
            nodes, roots = local_connected_components(
                table[0].to_numpy(), table[1].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    n_partitions = max(1, ceil(edges.count() / edges_per_task))
    while True:
        stars = workspace.stage(
            edges.coalesce(n_partitions).mapInArrow(
                contract_edges, "node long, root long"
            )
        )
        if _are_disjoint_stars(stars):
            return stars
        edges = _compress_paths(stars)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(pending_batch.num_rows for pending_batch in pending) >= n_rows:
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Check whether every node is either a root or the leaf of exactly one edge."""
    node_roles = stars.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) as (node, as_leaf, as_root)"
    )
    return (
        node_roles.groupBy("node")
        .agg((F.sum("as_leaf") + F.max("as_root")).alias("n"))
        .where("n > 1")
        .count()
        == 0
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Redirect each node's parent edge to its grandparent, and its other edges to the parents of both endpoints."""
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    edges = salted_join(edges, parents, ["node"], "root")
    edges = salted_join(edges, parents.toDF("root", "above"), ["root"], "node", "left")
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("above", "root")
    compressed_edges = edges.where(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return compressed_edges.distinct()
