"""Connected components of a graph of any size or diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020): every node merges into the member of its neighbourhood with the
lowest hash, until no edges remain. Each iteration is expected to remove at least a quarter of the
nodes, using only aggregations and equi-joins. Before each iteration, every task rewrites its local
components as star graphs, which that iteration then contracts completely.
"""

import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from civiclake.functions.sql import aliased_exprs
from civiclake.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCHES_IN_MEMORY = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    ``edges_df`` has two numeric or string columns. Edges with a null endpoint are ignored. Every
    step is checkpointed, so losing an executor recomputes at most part of one step.
    """
    merge_dfs = []
    while (
        stars := materialize(_build_star_edges(edges_df, seed=len(merge_dfs)))
    ).count:
        merge_dfs.append(
            materialize(_find_merge_targets(stars.rows, seed=len(merge_dfs))).rows
        )
        edges_df = _contract_edges(stars.rows, merge_dfs[-1])
    labels_df = (merge_dfs.pop() if merge_dfs else stars.rows).toDF("node", "component")
    for merge_df in reversed(merge_dfs):
        joined_df = merge_df.join(
            labels_df.toDF("target", "component"), "target", "left"
        )
        component_sql = "coalesce(component, target) AS component"
        labels_df = materialize(joined_df.selectExpr("node", component_sql)).rows
    return labels_df


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node id in each node's component, given the edges ``src``-``dst``.

    Node ids range from 0 to ``num_nodes - 1``.
    """
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _hash_rank_sql(node_col: str, seed: int) -> str:
    return f"xxhash64({seed}, {node_col})"


def _build_star_edges(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_local_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_IN_MEMORY):
            endpoints = pa.concat_arrays(
                [batch[column] for column in "ab" for batch in chunk]
            )
            ranks = np.concatenate(
                [batch[f"rank_{column}"] for column in "ab" for batch in chunk]
            )
            rank_order = np.argsort(ranks)
            encoded = endpoints.take(rank_order).dictionary_encode()
            node_ids = np.empty_like(rank_order)
            node_ids[rank_order] = encoded.indices
            nodes = encoded.dictionary
            root = find_component_roots(len(nodes), *node_ids.reshape(2, -1))
            star_edges = pa.record_batch([nodes.take(root), nodes], ["centre", "leaf"])
            yield star_edges.filter(root != np.arange(len(nodes)))

    valid_edges_df = edges_df.toDF("a", "b").filter("a != b")
    return (
        valid_edges_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .hint("rebalance", "a")
        .select(
            "a",
            "b",
            *aliased_exprs(
                rank_a=_hash_rank_sql("a", seed), rank_b=_hash_rank_sql("b", seed)
            ),
        )
        .mapInArrow(build_local_stars, valid_edges_df.toDF("centre", "leaf").schema)
    )


def _find_merge_targets(stars_df: DataFrame, seed: int) -> DataFrame:
    return (
        stars_df.selectExpr("explode(array(centre, leaf)) AS node", "centre")
        .groupBy("node")
        .agg(
            *aliased_exprs(
                target=f"min(struct({_hash_rank_sql('centre', seed)} AS rank, centre)).centre"
            )
        )
    )


def _contract_edges(stars_df: DataFrame, merge_df: DataFrame) -> DataFrame:
    contracted_df = stars_df.join(merge_df.toDF("centre", "a"), "centre").join(
        merge_df.toDF("leaf", "b"), "leaf"
    )
    return contracted_df.select("a", "b")
