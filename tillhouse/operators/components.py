"""Connected components by randomized contraction.

In each iteration, every task runs union-find on its local edges, and every node takes the first
label, in a random order, that any task assigned to it. Nodes with the same label are merged and
the resulting self-loops are dropped. Each iteration removes at least a constant fraction of the
nodes, even on a long chain, and a node's edges never need to be shuffled to a single task. The
task count shrinks with the edge count, and the last iteration runs once the edges fit in one task.
The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import lookup
from tillhouse.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 2_000_000


def connected_components(
    edges_df: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, a representative node ID.

    Node IDs must be non-null bigints. ``max_edges_in_memory`` bounds the number of edges a task
    holds at a time.
    """
    edges_df = materialize(edges_df.filter("a != b").select("a", "b").distinct())
    label_stack = []
    while (num_tasks := math.ceil(edges_df.count() / max_edges_in_memory)) > 1:
        labels_df = materialize(
            _contract_edges(
                edges_df.coalesce(num_tasks), len(label_stack), max_edges_in_memory
            )
        )
        label_stack.append(labels_df)
        edges_df = materialize(_relabel_edges(edges_df, labels_df))

    components_df = materialize(
        _contract_edges(edges_df.coalesce(1), len(label_stack), max_edges_in_memory)
    )
    while label_stack:
        final_labels_df = components_df.toDF("component", "merged_into")
        components_df = materialize(
            lookup(label_stack.pop(), final_labels_df, "component").select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return components_df


def _relabel_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    a_labeled_df = lookup(edges_df, labels_df.toDF("a", "label_a"), "a")
    both_labeled_df = lookup(
        a_labeled_df, labels_df.toDF("b", "label_b"), "b", keys_from=edges_df
    )
    return (
        both_labeled_df.filter("label_a != label_b")
        .selectExpr("least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b")
        .distinct()
    )


def _contract_edges(
    edges_df: DataFrame, seed: int, max_edges_in_memory: int
) -> DataFrame:
    # Nested functions are serialized with the task, so executors do not need this package installed.
    def union_find(batches):
        table = pa.Table.from_batches(batches)
        endpoints = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
        hashes = np.concatenate([table["lot_a"].to_numpy(), table["lot_b"].to_numpy()])
        nodes, first_index, inverse_index = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_index])
        nodes, (a, b) = nodes[hash_order], np.argsort(hash_order)[
            inverse_index
        ].reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.record_batch({"node": nodes, "component": nodes[root]})

    def label_chunks(batches):
        chunk, buffered_rows = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, max_edges_in_memory):
                chunk.append(batch.slice(offset, max_edges_in_memory))
                buffered_rows += chunk[-1].num_rows
                if buffered_rows >= max_edges_in_memory:
                    yield union_find(chunk)
                    chunk, buffered_rows = [], 0
        if chunk:
            yield union_find(chunk)

    def hash_node(node_col: str):
        return F.xxhash64(F.lit(seed), node_col)

    return (
        edges_df.withColumns({"lot_a": hash_node("a"), "lot_b": hash_node("b")})
        .mapInArrow(label_chunks, "node bigint, component bigint")
        .groupBy("node")
        .agg(F.min_by("component", hash_node("component")).alias("component"))
    )
