"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from dayvane.functions.tally import WriteMetrics
from dayvane.operators.lookup import Lookup
from dayvane.sources.scratch import materialize

_EDGES_PER_TASK = 50_000
_BATCHES_PER_CHUNK = 25


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``.

    A component is identified by one of its nodes. Each iteration merges every node into the node
    with the lowest hash among itself and its neighbours, until no edges remain. The graph shrinks
    by a constant factor on average, so even a long chain needs only O(log n) iterations.
    """
    leader_mappings = []
    for seed in count():
        metrics = WriteMetrics(n_edges="count(*)")
        undirected_df = edges.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges = materialize(metrics.over(undirected_df), "edges")
        if not metrics["n_edges"]:
            break
        # Coalesce as the graph shrinks: a partition with too few edges may have none to contract.
        n_partitions = math.ceil(metrics["n_edges"] / _EDGES_PER_TASK)
        edges = materialize(
            _contract_to_stars(edges.coalesce(n_partitions), seed), "stars"
        )
        candidates_df = edges.selectExpr("stack(2, a, b, b, b) AS (node, choice)")
        min_hash_node = F.min(struct(xxhash64(lit(seed), "choice"), "choice"))["choice"]
        leaders = Lookup(
            candidates_df.groupBy("node").agg(min_hash_node.alias("leader")), ["node"]
        )
        leader_mappings.append(leaders.rows)
        source_mapped_df = leaders.join_to(edges.selectExpr("a AS node", "b"))
        mapped_df = leaders.join_to(
            source_mapped_df.selectExpr("b AS node", "leader AS other")
        )
        edges = mapped_df.where("leader != other").selectExpr(
            "leader AS a", "other AS b"
        )

    labels_df = leader_mappings.pop() if leader_mappings else edges
    for leaders in reversed(leader_mappings):
        label_lookup = Lookup(labels_df.toDF("leader", "component"), ["leader"])
        labels_df = label_lookup.join_to(leaders, "left").selectExpr(
            "node", "nvl(component, leader)"
        )
    return labels_df.toDF("node", "component")


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node index in its component."""
    parents = np.arange(n_nodes)
    while not np.array_equal(*(roots := (parents[src], parents[dst]))):
        np.minimum.at(parents, np.maximum(*roots), np.minimum(*roots))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
    return parents


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Reduce the edge list while preserving components. Output edges have ``hash(b) <= hash(a)``.

    This is an iteration's partial aggregate: each task replaces its local components with stars.
    """
    hashed_df = edges.selectExpr(
        "*", *(f"xxhash64({seed}, {c}) AS hash_{c}" for c in "ab")
    )
    return hashed_df.mapInPandas(_contract_partition, edges.schema)


def _contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges["a"], edges["b"]])
        hash_order = np.argsort(
            np.concatenate([edges["hash_a"], edges["hash_b"]]), kind="stable"
        )
        node_indices = np.empty(len(endpoints), np.int64)
        node_indices[hash_order], nodes = pd.factorize(endpoints[hash_order])
        roots = local_connected_components(len(nodes), *np.split(node_indices, 2))
        yield pd.DataFrame({"a": nodes, "b": nodes[roots]})
