"""Near-duplicate document detection using SimHash and BK-trees (Burkhard and Keller, 1973).

1. Deduplicate fingerprints, so any number of exact copies becomes a single node.
2. Two fingerprints within the radius match on all bits of at least one of a few masks (Manku, Jain and
   Das Sarma, 2007). For each mask, shard the fingerprints by the masked bits. Split oversized shards,
   such as those containing a large group of near duplicates, into pieces.
3. Build each piece's BK-trees on the executors and probe them with fingerprints from the pieces of the
   same shard, traversing only the edges that can lead to a node within the radius.
4. Reduce each search's matches to a spanning forest, then merge the forests into connected components.
5. Select each component's representative from the per-fingerprint aggregates, and attach it to the
   documents with a single salted join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mergelens.llm.batches import (
    Columns,
    annotate,
    iter_rows,
    map_partitions,
    expand_ranges,
)
from mergelens.llm.selection import (
    IDENTITY_COLUMNS,
    select_identity_and_text,
    keep_documents,
    exclude_documents,
)
from mergelens.operators.components import union_pairs, with_component
from mergelens.operators.joins import broadcast_if_small, lookup, salted_lookup
from mergelens.session import get_parallelism, materialize_as_parquet

SEED = 42
PIECE_SIZE = 4096
TREE_BROADCAST_BYTES = 8 * 1024**2

_BITS = 64
_EDGES_PER_NODE = _BITS + 1
_BYTES_PER_NODE = 12
_ROOT = -1
_PROBE_BATCH_SIZE = 256
_NODES_PER_TREE = 64
_MAX_MASKS = 64


def simhash(text: str, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def agreement_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    The number and width of the masks grow with the number of fingerprints.
    """
    num_blocks = radius + 1
    while (
        num_fingerprints
        > _NODES_PER_TREE * 2 ** (_BITS * (num_blocks - radius) / num_blocks)
        and math.comb(num_blocks + 1, radius) <= _MAX_MASKS
    ):
        num_blocks += 1
    block_masks = [
        2**high - 2**low
        for low, high in pairwise(
            _BITS * i // num_blocks for i in range(num_blocks + 1)
        )
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _hamming_distance(fingerprints: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((fingerprints ^ other).view(np.uint64)).astype(np.int64)


def build_bk_trees(nodes: np.ndarray, mask: int) -> np.ndarray:
    """Build one BK-tree per distinct value of the masked bits, level by level.

    Return each node's parent edge, encoded as the parent's index times 65 plus their Hamming distance.
    """
    _, roots, tree_idx = np.unique(nodes & mask, return_index=True, return_inverse=True)
    edges = np.full(len(nodes), _ROOT)
    pending = np.arange(len(nodes))
    parents = roots[tree_idx]
    while (needs_insert := pending != parents).any():
        pending = pending[needs_insert]
        parents = parents[needs_insert]
        candidate_edges = parents * _EDGES_PER_NODE + _hamming_distance(
            nodes[pending], nodes[parents]
        )
        unique_edges, first_idx, edge_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = unique_edges
        parents = pending[first_idx][edge_idx]
    return edges


def search_bk_trees(
    nodes: np.ndarray, edges: np.ndarray, mask: int, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of probe-node pairs that match under the mask and are within the radius.

    At a node with distance d, the triangle inequality limits the search to edges d - radius to d + radius.
    """
    keys, roots = np.unique(nodes & mask, return_index=True)
    children = np.argsort(edges)
    edges = edges[children]
    tree_idx = np.searchsorted(keys, probes & mask).clip(max=len(keys) - 1)
    candidate_idx = np.flatnonzero(keys[tree_idx] == probes & mask)
    for offset in range(0, len(candidate_idx), _PROBE_BATCH_SIZE):
        probe_idx = candidate_idx[offset : offset + _PROBE_BATCH_SIZE]
        node_idx = roots[tree_idx[probe_idx]]
        while len(probe_idx):
            distance = _hamming_distance(probes[probe_idx], nodes[node_idx])
            yield probe_idx[distance <= radius], node_idx[distance <= radius]
            start = np.searchsorted(
                edges, node_idx * _EDGES_PER_NODE + np.maximum(distance - radius, 0)
            )
            stop = np.searchsorted(
                edges,
                node_idx * _EDGES_PER_NODE + np.minimum(distance + radius, _BITS) + 1,
            )
            probe_idx = np.repeat(probe_idx, stop - start)
            node_idx = children[expand_ranges(start, stop - start)]


def _build_shard_trees(
    distinct_df: DataFrame, masks: list[int], shards: int, piece_size: int
) -> DataFrame:
    """Return one row per shard piece, containing its ``nodes`` and the ``edges`` of their BK-trees."""
    sharded_df = distinct_df.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<long>"))
    ).withColumn(
        "shard",
        F.pmod(
            F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))), F.lit(shards)
        ),
    )
    piece_counts_df = sharded_df.groupBy("mask", "shard").agg(
        F.ceil(F.count("*") / piece_size).alias("pieces")
    )
    oversized_df = broadcast_if_small(
        materialize_as_parquet(
            piece_counts_df.filter(F.col("pieces") > 1), "full-shards"
        )
    )
    pieces_df = (
        lookup(sharded_df, oversized_df, ["mask", "shard"], "left")
        .fillna(1, "pieces")
        .groupBy(
            "mask",
            "shard",
            "pieces",
            F.pmod(F.hash("fingerprint"), "pieces").alias("piece"),
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
    )

    def build_partition_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = batch.to_struct_array()
            edges = [
                build_bk_trees(row["nodes"].values.to_numpy(), row["mask"].as_py())
                for row in rows
            ]
            yield {**dict(zip(batch.column_names, batch.columns)), "edges": edges}

    schema = "mask long, shard long, pieces long, piece long, nodes array<long>, edges array<int>"
    return materialize_as_parquet(
        map_partitions(pieces_df, build_partition_trees, schema), "bk-trees"
    )


def find_spanning_links(
    fingerprints: DataFrame,
    radius: int,
    piece_size: int = PIECE_SIZE,
    broadcast_bytes: int = TREE_BROADCAST_BYTES,
) -> DataFrame:
    """Return links ``a``, ``b`` spanning the connected components of fingerprints within the radius.

    The trees are broadcast to all executors if their estimated size is at most ``broadcast_bytes``.
    Otherwise, a shuffle join sends each tree only to the pieces of its own shard. In both cases, work
    is partitioned by piece pair, so an oversized shard is spread across all tasks.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"The radius must be from 0 to {_BITS - 1} bits.")
    distinct_df = materialize_as_parquet(
        fingerprints.select("fingerprint").distinct(), "fingerprints"
    )
    num_fingerprints = distinct_df.count()
    masks = agreement_masks(radius, num_fingerprints)
    trees_df = _build_shard_trees(
        distinct_df, masks, 1 + 2 * num_fingerprints // piece_size, piece_size
    )
    target_pieces = F.explode(F.sequence("piece", F.col("pieces") - 1))
    pair_keys = ["mask", "shard", "piece", "origin"]
    probes_df = trees_df.select("mask", "shard", target_pieces, "piece", "nodes").toDF(
        *pair_keys, "probes"
    )
    if num_fingerprints * len(masks) * _BYTES_PER_NODE <= broadcast_bytes:
        repartitioned_df = probes_df.repartition(
            get_parallelism(trees_df.sparkSession), *pair_keys
        )
        pairs_df = repartitioned_df.join(
            F.broadcast(trees_df), ["mask", "shard", "piece"]
        )
    else:
        pairs_df = probes_df.join(
            trees_df.withColumn("origin", F.explode(F.sequence(F.lit(0), "piece"))),
            pair_keys,
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in iter_rows(batches):
            nodes, edges, probes = (
                row[name].values.to_numpy() for name in ("nodes", "edges", "probes")
            )
            vertices = np.concatenate([nodes, probes])
            roots = np.arange(len(vertices))
            for probe_idx, node_idx in search_bk_trees(
                nodes, edges.astype(np.int64), row["mask"].as_py(), probes, radius
            ):
                union_pairs(roots, len(nodes) + probe_idx, node_idx)
            differs_from_root = vertices != vertices[roots]
            yield {
                "a": vertices[differs_from_root],
                "b": vertices[roots[differs_from_root]],
            }

    return map_partitions(pairs_df, search_partition, "a long, b long")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's identity columns, fingerprint and group representative (``keeper``)."""

    def hash_texts(texts: list[str]) -> Columns:
        return {"fingerprint": [simhash(text, shingle_words) for text in texts]}

    hashed_df = materialize_as_parquet(
        annotate(select_identity_and_text(docs), hash_texts, "fingerprint long").drop(
            "text"
        ),
        "signed",
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *IDENTITY_COLUMNS)
    distinct_df = materialize_as_parquet(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")), "pooled"
    )
    components_df = materialize_as_parquet(
        with_component(
            distinct_df, "fingerprint", find_spanning_links(distinct_df, radius)
        ),
        "grouped",
    )
    representatives_df = components_df.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    lookup_df = salted_lookup(
        components_df.drop("first"),
        representatives_df,
        "component",
        spread_by="fingerprint",
    ).drop("component")
    members_df = salted_lookup(hashed_df, lookup_df, "fingerprint", spread_by="doc_id")
    return members_df.withColumn("kept", sort_key == F.col("keeper"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` and ``kept`` for each document.

    Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Text shorter than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0 and is matched
    like any other. Fingerprints are linked if their Hamming distance is at most ``radius``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null;
    that document is marked ``kept``. Duplicate rows get the same result.
    """
    groups_df = _group_near_duplicates(docs, shingle_words, radius)
    return groups_df.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id"), "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicates`` group, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties on id are broken using the text;
    if both id and text are equal, an arbitrary row is kept.
    """
    counts_df = (
        _group_near_duplicates(docs, shingle_words, radius)
        .groupBy(*IDENTITY_COLUMNS, "kept")
        .count()
    )
    duplicates_df = materialize_as_parquet(
        counts_df.filter(~F.col("kept") | (F.col("count") > 1)), "duplicates"
    )
    unaffected_df = exclude_documents(docs, duplicates_df)
    kept_duplicates_df = duplicates_df.filter("kept")
    if kept_duplicates_df.isEmpty():
        return unaffected_df
    return unaffected_df.union(
        keep_documents(docs, kept_duplicates_df).dropDuplicates(["doc_id", "text"])
    )
