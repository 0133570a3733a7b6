"""Connected components of a large graph using iterative local contraction.

Edges are hashed into partitions of bounded size, and each partition is contracted to star graphs in memory. A node
that appears in several partitions connects the roots of its stars, producing a much smaller graph for the next level.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from deskroute.llm.batches import mix64
from deskroute.llm.corpus import broadcast_or_salted_join
from deskroute.sources.storage import materialize

EDGES_PER_PARTITION = 500_000


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map nodes 0 to ``num_nodes - 1`` to the smallest node in their component, using hooking and pointer jumping."""
    parent = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return parent


def _contract_graph(edges: DataFrame, num_partitions: int, level: int) -> DataFrame:
    """Return each ``node`` with its root (``centre``) in each partition, and its lowest-ranked root as ``label``."""

    def contract_partition(partition_edges: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition_edges["left"].to_numpy(), partition_edges["right"].to_numpy()]
        )
        # Duplicates link to their smallest ID, so ranking by ID resolves them at level 0. Later levels use
        # random ranks to avoid slow convergence on long chains.
        ranks = (
            mix64(mix64(endpoints.view(np.uint64)) + np.uint64(level)).view(np.int64)
            if level
            else endpoints
        )
        ranks, first_indices, codes = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = _find_component_roots(*codes.reshape(2, -1), len(ranks))
        return pa.table({"node": nodes, "centre": nodes[roots], "rank": ranks[roots]})

    partitioned_df = edges.withColumn(
        "slice", pmod(xxhash64("left", "right"), lit(num_partitions))
    )
    stars_df = partitioned_df.groupBy("slice").applyInArrow(
        contract_partition, "node long, centre long, rank long"
    )
    label = min_by("centre", "rank").over(Window.partitionBy("node"))
    return materialize(stars_df.select("node", "centre", label.alias("label")))


def _relabel(upper: DataFrame, lower: DataFrame) -> DataFrame:
    joined_df = broadcast_or_salted_join(
        lower, materialize(upper).toDF("label", "upper"), "label", ["node"], "left"
    )
    return joined_df.select("node", coalesce("upper", "label").alias("label"))


def connected_components(
    edges: DataFrame, links_per_slice: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return a materialized DataFrame mapping each ``node`` with an edge to its smallest reachable node, ``component``.

    Edges are integer pairs ``left`` and ``right``. Duplicates, self-loops and edges with a null endpoint are ignored.
    Each node has at most one row per partition, so even the root of a very large component does not become a hot key.
    """
    labels_by_level = []
    edges = materialize(
        edges.filter(col("left") != col("right")).select("left", "right").distinct()
    )
    while True:
        num_partitions = max(1, math.ceil(edges.count() / links_per_slice))
        stars_df = _contract_graph(edges, num_partitions, len(labels_by_level))
        labels = stars_df.select("node", "label")
        labels_by_level.append(labels.distinct() if num_partitions > 1 else labels)
        if num_partitions == 1:
            break
        cross_partition_df = stars_df.filter(col("centre") != col("label"))
        edges = materialize(
            cross_partition_df.select("label", "centre")
            .distinct()
            .toDF("left", "right")
        )
    labels = reduce(_relabel, reversed(labels_by_level))
    if len(labels_by_level) > 1:
        labels = materialize(labels)
        labels = materialize(
            _relabel(
                labels.groupBy("label").agg(F.min("node").alias("smallest")), labels
            )
        )
    return labels.toDF("node", "component")
