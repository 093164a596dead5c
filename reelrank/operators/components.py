"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor 2020).

Each iteration partitions the edges evenly into blocks and merges every node into the lowest-hash
node reachable within any single block. The graph shrinks by a constant factor regardless of its
topology, so even a long path needs few iterations. High-degree nodes only appear as keys of a min
aggregation or of a skewed join that Spark can split.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, struct

from reelrank.functions.numbers import hash_bucket
from reelrank.operators.skew import skew_join
from reelrank.session import core_count
from reelrank.sources.scratch import ScratchTables, materialize

# Maximum edges per block, and the minimum that justifies a separate task.
MAX_BLOCK_EDGES = 2_000_000
MIN_BLOCK_EDGES = 5_000


def connected_groups(movies: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(mid, group_id, group_size)`` given distinct movies and ``(mid, other_mid)`` edges between them.

    Edges are undirected. ``group_id`` is the smallest movie id in the group.
    """
    components = connected_components(
        edges.select("mid", "other_mid")
    ).withColumnRenamed("node", "mid")
    return movies.join(components, "mid", "left").selectExpr(
        "mid",
        "coalesce(component, mid) AS group_id",
        "coalesce(component_size, 1L) AS group_size",
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size)`` for a two-column edge list, materialized as a scratch table.

    Each component is identified by its smallest node id.
    """
    spark = edge_list.sparkSession
    with ScratchTables(spark) as scratch:
        edges, merges = scratch.add(edge_list.toDF("a", "b")), []
        while True:
            n_edges = edges.count()
            parallelism = min(core_count(spark), math.ceil(n_edges / MIN_BLOCK_EDGES))
            n_blocks = max(1, parallelism, math.ceil(n_edges / MAX_BLOCK_EDGES))
            merges.append(
                scratch.add(_find_merge_targets(edges, n_blocks, seed=len(merges)))
            )
            if n_blocks == 1:
                break
            relabelled = _relabel_nodes(
                _relabel_nodes(edges, "a", merges[-1]), "b", merges[-1]
            ).filter("a != b")
            contracted = scratch.add(
                relabelled.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct()
            )
            scratch.release(edges)
            edges = contracted

        # Later iterations cover fewer nodes, so composing the mappings in reverse order is cheapest.
        labels = merges.pop()
        while merges:
            labels = scratch.add(_relabel_nodes(merges.pop(), "target", labels))
        stats = labels.groupBy("target").agg(
            F.min("node").alias("component"), count("*").alias("component_size")
        )
        return materialize(skew_join(labels, stats, "target").drop("target"))


def _find_merge_targets(edges: DataFrame, n_blocks: int, seed: int) -> DataFrame:
    """Return ``(node, target)``, mapping each node to itself or to the connected node that it merges into."""
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_hash", f"xxhash64({seed}, b) AS b_hash"
    )
    blocks = hashed.withColumn(
        "block", hash_bucket(struct("a", "b"), n_blocks)
    ).repartitionById(n_blocks, "block")
    local_roots = blocks.groupBy("block").applyInArrow(
        _find_local_roots, "node bigint, choice bigint"
    )
    return local_roots.groupBy("node").agg(
        expr(f"min_by(choice, xxhash64({seed}, choice)) AS target")
    )


def _find_local_roots(edges: pa.Table) -> pa.Table:
    """Map each node in a block to the lowest-hash node reachable within that block."""
    hashes = np.concatenate([edges["a_hash"], edges["b_hash"]])
    _, first_indices, endpoints = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes, (a, b) = np.concatenate([edges["a"], edges["b"]])[
        first_indices
    ], endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (a != b).any():
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        a, b = parent[a], parent[b]
    return pa.table({"node": nodes, "choice": nodes[parent]})


def _relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their merge targets, leaving unmatched nodes unchanged."""
    joined = skew_join(
        df, merges.select("node", "target").toDF(column, "_target"), column, "left"
    )
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
