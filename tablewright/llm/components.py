"""Distributed connected components for a graph with any number of partitions."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.folders import get_shared_dir


def label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each of `n_nodes` nodes with the smallest node in its connected component."""
    labels = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        left, right = labels[left], labels[right]
    return labels


def _contract_block_edges(edges: pa.Table) -> pa.Table:
    """Contract a block's edges into stars, linking each node to its smallest reachable node."""
    endpoints = pa.chunked_array([*edges["node"].chunks, *edges["hub"].chunks])
    nodes = endpoints.unique().sort()
    left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    hubs = nodes.take(label_components(left, right, len(nodes)))
    return pa.table(
        {"node": nodes, "hub": hubs, "block": pa.repeat(edges["block"][0], len(nodes))}
    )


def connected_components(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Map each `node` in the edge list (`node`, `hub`) to its component's smallest node, as `hub`.

    Nodes must be non-null numbers or strings. Each iteration contracts every block of edges into
    stars and then redirects each edge to its hub's hub (pointer jumping). Edges are hash-partitioned
    by their larger endpoint and the join key includes the block, which avoids skew: the edges of a
    very large star are never shuffled to a single task.
    """
    get_shared_dir(edges.sparkSession)
    edges = edges.select(
        F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")
    )
    edges = edges.distinct().checkpoint()
    n_blocks = edges.count() // edges_per_block + 1
    node_type = edges.schema["node"].dataType.simpleString()
    while True:
        stars = (
            edges.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(n_blocks)))
            .groupBy("block")
            .applyInArrow(
                _contract_block_edges, f"node {node_type}, hub {node_type}, block long"
            )
            .checkpoint()
        )
        # A hub points to itself, so the algorithm has converged once no node has two distinct hubs.
        labels = stars.groupBy("node").agg(
            F.min("hub").alias("hub"), F.max("hub").alias("rival")
        )
        labels = labels.checkpoint()
        if not labels.filter(F.col("hub") != F.col("rival")).count():
            return labels.drop("rival")
        next_hubs = (
            stars.filter(F.col("node") == F.col("hub"))
            .join(labels.select("node", F.col("hub").alias("next_hub")), "node")
            .drop("node")
        )
        edges = stars.join(next_hubs, ["block", "hub"]).select(
            "node", F.col("next_hub").alias("hub")
        )
