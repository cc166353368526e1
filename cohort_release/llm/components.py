"""Cluster near-duplicate pairs into connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from cohort_release.operators.components import connected_components
from cohort_release.operators.joins import join_salted
from cohort_release.session import stored

# Target number of edges to contract per task, at 16 bytes per edge.
EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Disjoint sets over the rows of one task. Stores at most one edge per row, regardless of how many are added."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (
            roots_differ := (left := self.root[left]) != (right := self.root[right])
        ).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(node, root)`` edges with its smallest reachable ``least_key`` as ``component_id``.

    Both inputs should already be materialized. Each task first contracts its local edges. Components that span
    tasks are then merged by iterative star contraction, which never collects a whole component in one place.
    """
    edges = edges.filter(col("node") != col("root")).select("node", "root")
    num_partitions = max(math.ceil(edges.count() / EDGES_PER_TASK), 1)
    star_edges = connected_components(
        edges.repartition(num_partitions).mapInArrow(
            _contract_edges, "high long, low long"
        )
    )
    members = star_edges.select(
        explode(array("high", "low")).alias("node"), "low"
    ).distinct()
    members = stored(members.join(nodes.select("node", "least_key"), "node"), "members")
    labels = stored(
        members.groupBy("low").agg(F.min("least_key").alias("component_id")), "labels"
    )
    return join_salted(members, labels, "low").select("node", "component_id")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.link(*node_indices.reshape(2, -1))
        is_leaf = union_find.root != np.arange(len(nodes))
        yield pa.record_batch(
            [nodes[is_leaf], nodes[union_find.root[is_leaf]]], ["high", "low"]
        )
