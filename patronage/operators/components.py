"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative: the node with the lowest hash among itself and its
neighbours. On average this removes a constant fraction of the nodes regardless of graph topology, so even
long chains converge in a logarithmic number of iterations. Once the graph is too small to justify further
shuffles, it is solved in memory in a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from patronage.operators.joins import join_lookup
from patronage.sources.scratch import stage


def connected_components(edges: DataFrame, max_task_edges: int = 250_000) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the id of one of the component's nodes.

    ``edges`` must have two bigint columns. Nodes that have only self-loops are omitted.
    """
    edges = _normalize_edges(edges)
    contractions = []
    while edges.count() > max_task_edges:
        leaders = _choose_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        edges = _normalize_edges(
            _relabel_and_reverse_edges(
                _relabel_and_reverse_edges(edges, leaders), leaders
            )
        )

    components = edges.groupBy().applyInArrow(
        _label_in_memory, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        leader_components = components.withColumnRenamed("node", "leader")
        labeled_nodes = join_lookup(
            leaders, stage(leader_components), "leader", "left", spread_by="node"
        )
        components = labeled_nodes.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least(*edges.columns).alias("node"), greatest(*edges.columns).alias("other")
    )
    return stage(ordered.filter(col("node") != col("other")).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = array("node", "other")
    candidates = edges.select(
        explode(endpoints).alias("node"), endpoints.alias("ends")
    ).withColumn("choice", explode("ends"))
    return stage(
        candidates.groupBy("node").agg(
            min_by("choice", xxhash64(lit(seed), "choice")).alias("leader")
        )
    )


def _relabel_and_reverse_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge's source node with its leader and reverse the edge."""
    return join_lookup(edges, leaders, "node", spread_by="other").selectExpr(
        "other AS node", "leader AS other"
    )


def _label_in_memory(edges: pa.Table) -> pa.Table:
    nodes, endpoint_indexes = np.unique(
        [edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    left, right = endpoint_indexes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes, "component": nodes[root]})
