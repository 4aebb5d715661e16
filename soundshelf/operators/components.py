"""Connected components by iterative graph contraction.

Neighbour graphs form long chains, so label propagation would need as many iterations as the
longest chain has edges. Instead, each task contracts its edges to one root per local component.
Roots that share a node are then linked, producing a much smaller graph for the next level.
The root is the node with the smallest random hash, so the graph shrinks by a constant factor per
level even when edges are scattered across partitions (Bögeholz, Brand and Todor, 2020).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundshelf.kernels.arrays import coalesce_batches
from soundshelf.operators.joins import skew_join
from soundshelf.runtime import materialize, materialize_with_count

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the component ``root`` of each ``node`` in the undirected ``src``-``dst`` edge list.

    The root is an arbitrary member of the component. Pass isolated nodes as self-loops.
    """
    levels, is_last_level = [], False
    while True:
        local_roots = materialize(_contract_edges(edges, len(levels), edges_per_task))
        if is_last_level:
            levels.append(local_roots)
            break
        min_roots = materialize(
            local_roots.groupBy("node").agg(
                F.min("root").alias("home"), F.count("*").alias("claims")
            )
        )
        levels.append(min_roots.select("node", F.col("home").alias("root")))
        shared_nodes = skew_join(
            local_roots, min_roots.filter("claims > 1"), "node", spread_by="root"
        )
        root_edges, n_edges = materialize_with_count(
            shared_nodes.filter("root != home").select("root", "home").distinct()
        )
        if n_edges == 0:
            break
        edges = root_edges.toDF("src", "dst").union(root_edges.select("home", "root"))
        # Range partitioning on (src, dst) co-locates a node's edges but splits high-degree nodes.
        n_tasks = math.ceil(2 * n_edges / edges_per_task)
        edges = edges.repartitionByRange(n_tasks, "src", "dst").sortWithinPartitions(
            "src", "dst"
        )
        is_last_level = n_tasks == 1

    roots = levels.pop()
    for level in reversed(levels):
        merged_roots = roots.select(
            F.col("node").alias("root"), F.col("root").alias("merged")
        )
        joined = skew_join(level, merged_roots, "root", spread_by="node", how="left")
        roots = joined.select("node", F.coalesce("merged", "root").alias("root"))
    return roots


def _contract_edges(edges: DataFrame, level: int, edges_per_task: int) -> DataFrame:
    """Map each node to the root of its local component within each chunk of edges."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, edges_per_task):
            endpoints = pa.concat_arrays(
                chunk["src"].chunks + chunk["dst"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[codes] = np.concatenate([chunk["src_hash"], chunk["dst_hash"]])
            hash_order = np.argsort(hashes)
            src, dst = np.argsort(hash_order)[codes].reshape(2, -1)
            nodes = endpoints.dictionary.take(hash_order)
            roots = nodes.take(_find_component_roots(src, dst, len(nodes)))
            yield pa.record_batch({"node": nodes, "root": roots})

    node_type = edges.schema["src"].dataType.simpleString()
    hash_cols = {
        f"{name}_hash": F.xxhash64(F.lit(level), name) for name in ("src", "dst")
    }
    return (
        edges.select("src", "dst")
        .withColumns(hash_cols)
        .mapInArrow(contract_partition, f"node {node_type}, root {node_type}")
    )


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    parent = np.arange(n_nodes)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
