"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into the node with the smallest hash within two hops. This collapses
a high-degree node and its neighbours at once and shrinks even a path graph by a constant factor, so
n nodes need O(log n) iterations, each over fewer edges than the last. As in the paper, union-find takes
over once few enough edges remain, since job overhead would dominate the final iterations.
High-degree nodes and giant components are salted in every join to avoid skew.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.operators.joins import ROWS_PER_SALT, KeySalter, lookup
from mergelens.session import ship_package, materialize_as_parquet

EDGES_PER_TASK = 200_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find on array indices, merging each ``left`` with its ``right`` in place.

    On entry and on return, ``roots`` maps every index to the smallest index in its component.
    """
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _deduplicate_edges(pairs: DataFrame) -> DataFrame:
    """Return the distinct undirected edges ``a``-``b``, excluding self-loops."""
    ordered = pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize_as_parquet(
        ordered.filter(F.col("a") != F.col("b")).distinct(), "edges"
    )


def _contract_graph(
    edges: DataFrame, seed: int, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Run one contraction and return the ``node``-to-``target`` mapping and the remaining edges between targets."""
    adjacency = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    salter = KeySalter(adjacency, "neighbour", rows_per_salt)
    hashed_endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in adjacency.columns
    )
    one_hop_min = adjacency.groupBy("neighbour").agg(
        F.min(F.least(*hashed_endpoints)).alias("best")
    )
    two_hop_candidates = salter.lookup(
        adjacency, one_hop_min, "neighbour", spread_by="node"
    ).groupBy("node")
    contraction = materialize_as_parquet(
        two_hop_candidates.agg(F.min("best")["id"].alias("target")), "contraction"
    )

    remapped = edges.withColumn("edge", F.hash("a", "b"))
    for endpoint in edges.columns:
        joined = salter.lookup(
            remapped,
            contraction.withColumnRenamed("node", endpoint),
            endpoint,
            spread_by="edge",
        )
        remapped = joined.drop(endpoint).withColumnRenamed("target", endpoint)
    return contraction, _deduplicate_edges(remapped)


def _contract_in_single_task(edges: DataFrame) -> DataFrame:
    """Map all nodes of each component to one ``target``. The caller must check that the edges fit in one task."""

    def find_components(table: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        roots = np.arange(len(endpoints.dictionary))
        union_pairs(roots, *endpoints.indices.to_numpy().reshape(2, -1))
        return pa.table(
            {"node": endpoints.dictionary, "target": endpoints.dictionary.take(roots)}
        )

    ship_package(edges.sparkSession)
    grouped = edges.withColumn("task", F.lit(0)).groupBy("task")
    return materialize_as_parquet(
        grouped.applyInArrow(find_components, edges.toDF("node", "target").schema),
        "contraction",
    )


def _compose_contractions(
    earlier: DataFrame, later: DataFrame, rows_per_salt: int
) -> DataFrame:
    """Compose two consecutive contractions into a single ``node``-to-``target`` mapping."""
    salter = KeySalter(earlier, "target", rows_per_salt)
    joined = salter.lookup(
        earlier, later.toDF("target", "final"), "target", spread_by="node", how="left"
    )
    return joined.select("node", F.coalesce("final", "target").alias("target"))


def with_component(
    nodes: DataFrame,
    node_col: str,
    pairs: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add a ``component`` column identifying each node's connected component.

    ``pairs`` is an edge list with columns ``a`` and ``b``. Each component is labelled with one of its node ids.
    """
    contractions = []
    edges = _deduplicate_edges(pairs)
    while (edge_count := edges.count()) > edges_per_task:
        contraction, edges = _contract_graph(edges, len(contractions), rows_per_salt)
        contractions.append(contraction)
    if edge_count:
        contractions.append(_contract_in_single_task(edges))

    labelled = nodes.withColumn("component", F.col(node_col))
    if not contractions:
        return labelled
    # Compose in reverse order so that each mapping is joined only once, to a smaller one.
    mapping = reduce(
        lambda acc, earlier: _compose_contractions(earlier, acc, rows_per_salt),
        reversed(contractions),
    )
    joined = lookup(
        labelled, mapping.toDF("component", "_target"), ["component"], "left"
    )
    return joined.withColumn("component", F.coalesce("_target", "component")).drop(
        "_target"
    )
