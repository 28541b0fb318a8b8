"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.joins import salted_join, stored, with_group_totals

# Number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_CONTRACTION = 50


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node id in its component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same components, directed from larger ``node`` to smaller ``link``."""
    for batch_group in batched(batches, BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        nodes, (left, right) = np.unique(
            [edges["node"].to_numpy(), edges["link"].to_numpy()], return_inverse=True
        )
        roots = nodes[local_connected_components(len(nodes), left, right)]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "link": roots[roots < nodes]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.selectExpr(
        "stack(2, node, 1, 0, link, 0, 1) AS (node, points, pointed_at)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("sum(points) + max(pointed_at) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Run one round of hooking and pointer jumping.

    Each node's smallest link becomes its parent. Its other links are attached to that parent, and the node is then
    repointed to its grandparent, if it has one.
    """
    edges = stored(
        with_group_totals(edges, ["node"], "link", {"parent": (F.min, "link")})
    )
    hooked_df = edges.filter("link > parent").selectExpr(
        "link AS node", "parent AS link"
    )
    parents_df = edges.select("node", "parent").distinct()
    grandparents_df = salted_join(
        parents_df, parents_df.toDF("parent", "grandparent"), ["parent"], "node", "left"
    )
    return hooked_df.union(
        grandparents_df.select("node", F.coalesce("grandparent", "parent"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the smallest id in its component as ``root``.

    ``edges`` must consist of two non-null id columns.
    """
    while True:
        edges = stored(
            edges.toDF("node", "link")
            .distinct()
            .mapInArrow(_contract_edges, "node long, link long")
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _hook_and_jump(edges)
