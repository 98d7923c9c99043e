"""Distributed connected components, computed without collecting edges to the driver."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcast.llm.skew import salted_left_join
from termcast.sources.scratch import materialize

MAX_IN_MEMORY_EDGES = 1_000_000


def union_find(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the sets of each (src, dst) pair and return new labels. Each label is the smallest element of its set."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for each node linked to another node, where `component` is the component's minimum id.

    `edges` must have two integer columns. Each iteration hooks nodes to their minimum neighbour and shortcuts paths
    (Liu and Tarjan, SOSA 2019), converging in O(log^2 n) iterations at worst. Tasks also contract their edges locally,
    so most graphs need only one or two. The edge count never grows, and each iteration is materialized in the shared
    scratch directory.
    """
    edges = _contract_edges(edges)
    while not _is_star_forest(edges):
        edges = _contract_edges(_hook_to_min_neighbour(edges))
    roots = edges.select("parent", "parent").toDF("id", "component").distinct()
    return edges.toDF("id", "component").union(roots)


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_buffer = []
        for batch in batches:
            edge_buffer.append(
                np.array([column.to_numpy() for column in batch.columns])
            )
            if (
                sum(endpoints.shape[1] for endpoints in edge_buffer)
                >= MAX_IN_MEMORY_EDGES
            ):
                yield _build_star_edges(np.hstack(edge_buffer))
                edge_buffer = []
        if edge_buffer:
            yield _build_star_edges(np.hstack(edge_buffer))

    endpoints = edges.toDF("a", "b").filter("a != b")
    directed = endpoints.select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    return materialize(
        directed.hint("rebalance", "child").mapInArrow(
            contract_partition, "child long, parent long"
        )
    )


def _build_star_edges(endpoints: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(endpoints.astype(np.int64), return_inverse=True)
    parents = nodes[
        union_find(np.arange(len(nodes)), *node_indices.reshape(endpoints.shape))
    ]
    return pa.record_batch({"child": nodes, "parent": parents}).filter(nodes != parents)


def _hook_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Shortcut each node's minimum edge to its grandparent; move other edges to their endpoints' minimum parents."""
    min_parents = edges.groupBy("child").agg(F.min("parent"))
    with_grandparent = salted_left_join(
        edges, min_parents.toDF("parent", "above"), "parent", "child"
    )
    joined = with_grandparent.join(min_parents.toDF("child", "of_child"), "child")
    new_src = F.when(F.col("parent") == F.col("of_child"), F.col("child")).otherwise(
        F.col("of_child")
    )
    return joined.select(new_src, F.coalesce("above", "parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every child has exactly one parent and no children of its own."""
    node_roles = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    degrees = node_roles.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("degree")
    )
    return degrees.filter("is_child AND degree > 1").count() == 0
