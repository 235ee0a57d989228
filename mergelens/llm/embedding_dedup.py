"""Find near-duplicate embeddings with the epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Two unit vectors have cosine similarity of at least c if and only if they are within epsilon = sqrt(2 - 2c)
of each other, and projection never increases that distance. The distinct vectors are therefore sorted by
their cell in a grid of width epsilon on the leading principal axes, and the sorted sequence is self-joined:
a pair of intervals is pruned if their bounding boxes are more than epsilon apart, and split otherwise. Spark
splits down to blocks, with one join per level; each task continues within its pair of blocks and compares
the remaining candidates in double precision. Vectors within half the threshold angle of a common centre are
guaranteed to be linked, so a dense cluster is counted without pairwise comparisons. The result is exact.

The amount of pruning depends on the data. If no direction has a spread near epsilon, nothing can be pruned
and the cost is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement, product
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergelens.llm.batches import Columns, iter_rows, to_list_array, map_partitions
from mergelens.operators.components import union_pairs, with_component
from mergelens.operators.joins import salted_lookup
from mergelens.operators.ranking import with_running_totals
from mergelens.session import get_parallelism, materialize_as_parquet

MAX_BLOCK_VALUES = 2**21

_FANOUT = 8
_LEAF_SIZE = 512
_PAIRS_PER_TILE = 8
_ROUNDING_MARGIN = 1e-6
_CENTRE_CANDIDATES = 64


class Grid(NamedTuple):
    """Orthonormal ``axes``, one per column, and the minimum cosine similarity for linking two vectors."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        """The maximum distance between linked unit vectors, plus a margin for rounding error."""
        return math.sqrt(2 - 2 * self.min_cosine) + _ROUNDING_MARGIN

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Project vectors onto the axes. Truncating mismatched dimensions is safe, as it never increases distances."""
        n_dims = min(unit_vectors.shape[1], len(self.axes))
        return unit_vectors[:, :n_dims] @ self.axes[:n_dims]


def _to_unit_vectors(values: pa.Array, length: int) -> np.ndarray:
    vectors = values.to_numpy().astype(np.float64).reshape(-1, length)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _principal_axes(distinct_df: DataFrame, length: int, n_axes: int) -> np.ndarray:
    """Compute the leading principal axes of the unit vectors of this length from moments aggregated in Spark."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            augmented = np.column_stack(
                [
                    np.ones(len(batch)),
                    _to_unit_vectors(batch["embedding"].flatten(), length),
                ]
            )
            total += augmented.T @ augmented
        yield {"cell": np.arange(total.size), "total": total.ravel()}

    vectors = distinct_df.filter(F.col("length") == length).select("embedding")
    partial_sums = map_partitions(vectors, compute_moments, "cell long, total double")
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
    )
    means = totals.to_numpy().reshape(length + 1, -1) / totals[0].as_py()
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return np.linalg.eigh(covariance).eigenvectors[:, ::-1][:, :n_axes].copy()


def _assign_grid_blocks(
    distinct_df: DataFrame, grid: Grid, block_size: int
) -> DataFrame:
    """Add each vector's projected ``point``, its ``rank`` among vectors of the same length, and its ``block``."""

    def project_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for length in batch["length"].unique():
                group = batch.filter(pc.equal(batch["length"], length))
                points = grid.project(
                    _to_unit_vectors(group["embedding"].flatten(), length.as_py())
                )
                point_array = to_list_array(
                    np.arange(len(group) + 1) * points.shape[1], points.ravel()
                )
                yield {
                    **dict(zip(group.column_names, group.columns)),
                    "point": point_array,
                }

    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in [*distinct_df.dtypes, ("point", "array<double>")]
    )
    projected_df = map_partitions(distinct_df, project_partition, schema)
    binned_df = projected_df.withColumn(
        "cell", F.transform("point", lambda x: F.floor(x / grid.epsilon))
    )
    ranked_df = with_running_totals(
        binned_df, ["length"], ["cell", "point", "node"], rank=F.lit(1)
    ).drop("cell")
    return materialize_as_parquet(
        ranked_df.withColumn("block", F.floor((F.col("rank") - 1) / block_size)),
        "grid-order",
    )


def close_blocks(ordered_df: DataFrame, grid: Grid, n_blocks: int) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) that remain after bounding-box pruning at every level."""
    axes = range(grid.axes.shape[1])

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy("length", interval.alias("interval")).agg(
            F.array(*(F.min(F.col(low_col)[axis]) for axis in axes)).alias("low"),
            F.array(*(F.max(F.col(high_col)[axis]) for axis in axes)).alias("high"),
        )

    def compute_gap(axis: int) -> Column:
        sides = (("left", "right"), ("right", "left"))
        return F.greatest(
            F.lit(0),
            *(F.col(f"{a}_low")[axis] - F.col(f"{b}_high")[axis] for a, b in sides),
        )

    block_boxes = materialize_as_parquet(
        compute_bounding_boxes(ordered_df, F.col("block"), "point", "point"), "boxes"
    )
    is_close = reduce(add, (compute_gap(axis) ** 2 for axis in axes)) <= grid.epsilon**2
    root_intervals = block_boxes.filter(F.col("interval") == 0)
    pairs = root_intervals.select(
        "length", F.col("interval").alias("left"), F.col("interval").alias("right")
    )
    for level in reversed(range(int(math.log(n_blocks, _FANOUT)) + 1)):
        level_boxes = compute_bounding_boxes(
            block_boxes, F.floor(F.col("interval") / _FANOUT**level), "low", "high"
        )
        for side in ("left", "right"):
            pairs = (
                pairs.join(
                    level_boxes.withColumn(side, F.floor(F.col("interval") / _FANOUT)),
                    ["length", side],
                )
                .drop(side)
                .withColumnsRenamed(
                    {"interval": side, "low": f"{side}_low", "high": f"{side}_high"}
                )
            )
        pairs = pairs.filter((F.col("left") <= F.col("right")) & is_close).select(
            "length", "left", "right"
        )
    return pairs


def close_leaves(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield the leaf interval pairs whose bounding boxes are within ``epsilon`` of each other.

    Continues the ``close_blocks`` recursion within a task. The two intervals must be equal or disjoint.
    """
    left_pts, right_pts = points[left], points[right]
    gaps = np.maximum(
        left_pts.min(axis=0) - right_pts.max(axis=0),
        right_pts.min(axis=0) - left_pts.max(axis=0),
    )
    if np.linalg.norm(gaps.clip(min=0)) > epsilon:
        return
    if max(len(left_pts), len(right_pts)) <= _LEAF_SIZE:
        yield left, right
        return

    def split(interval: slice) -> list[slice]:
        middle = (interval.start + interval.stop) // 2
        is_leaf = interval.stop - interval.start <= _LEAF_SIZE
        return (
            [interval]
            if is_leaf
            else [slice(interval.start, middle), slice(middle, interval.stop)]
        )

    is_self_join = left == right
    for pair in (
        combinations_with_replacement(split(left), 2)
        if is_self_join
        else product(split(left), split(right))
    ):
        yield from close_leaves(points, *pair, epsilon)


def _union_neighbours(
    roots: np.ndarray, adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Union adjacent nodes, using one edge per row and column each round. Converges quickly even on dense clusters."""
    while (unmerged := adjacency & (roots[left, None] != roots[right])).any():
        rows = np.flatnonzero(unmerged.any(axis=1))
        columns = np.flatnonzero(unmerged.any(axis=0))
        union_pairs(roots, left[rows], right[unmerged[rows].argmax(axis=1)])
        union_pairs(roots, left[unmerged[:, columns].argmax(axis=0)], right[columns])


def find_dense_core(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return a mask of the vectors within half the threshold angle of a common centre, which form a clique.

    The centre is the mean of the neighbours of the highest-degree vector in a small sample. A poor choice
    affects only performance, never correctness.
    """
    sample = unit_vectors[:: math.ceil(len(unit_vectors) / _CENTRE_CANDIDATES)]
    pivot = sample[(sample @ sample.T >= min_cosine).sum(axis=1).argmax()]
    centre = (unit_vectors @ pivot >= min_cosine) @ unit_vectors
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2)
    return unit_vectors @ centre > (
        half_angle_cosine + _ROUNDING_MARGIN
    ) * np.linalg.norm(centre)


def link_vectors(
    unit_vectors: np.ndarray,
    copies: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    grid: Grid,
) -> tuple[np.ndarray, np.ndarray]:
    """Link two equal or disjoint index ranges, and return each vector's link count and union-find root."""
    links = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    points = grid.project(unit_vectors)

    def compare(left_idx: np.ndarray, right_idx: np.ndarray) -> None:
        indices = (
            left_idx
            if left_idx[0] == right_idx[0]
            else np.concatenate([left_idx, right_idx])
        )
        left_slice = slice(0, len(left_idx))
        right_slice = slice(len(indices) - len(right_idx), len(indices))
        candidates = unit_vectors[indices]
        for rows, columns in close_leaves(
            points[indices], left_slice, right_slice, grid.epsilon
        ):
            adjacency = candidates[rows] @ candidates[columns].T >= grid.min_cosine
            if rows == columns:
                adjacency = np.triu(adjacency, 1)
            if adjacency.any():
                rows, columns = indices[rows], indices[columns]
                links[rows] += adjacency @ copies[columns]
                links[columns] += copies[rows] @ adjacency
                _union_neighbours(roots, adjacency, rows, columns)

    in_core = find_dense_core(unit_vectors, grid.min_cosine)
    left_core = left[in_core[left]]
    right_core = right[in_core[right]]
    left_rest = left[~in_core[left]]
    right_rest = right[~in_core[right]]
    if left[0] == right[0]:
        links[left_core] = copies[left_core].sum() - copies[left_core]
        pending_pairs = [(left_core, right_rest), (left_rest, right_rest)]
    else:
        links[left_core], links[right_core] = (
            copies[right_core].sum(),
            copies[left_core].sum(),
        )
        pending_pairs = [(left_core, right_rest), (left_rest, right)]
    if len(left_core) and len(right_core):
        roots[in_core] = left_core[0]
    for left_idx, right_idx in pending_pairs:
        if len(left_idx) and len(right_idx):
            compare(left_idx, right_idx)
    return links, roots


def _link_blocks(row: pa.StructScalar, grid: Grid) -> Columns:
    """Return the local ``links`` count and union-find ``root`` of each linked node in a block pair."""
    sides = (
        [row["left_block"]]
        if row["left"] == row["right"]
        else [row["left_block"], row["right_block"]]
    )
    nodes, copies, values = (
        pa.concat_arrays([side[field].values for side in sides]) for field in range(3)
    )
    nodes = nodes.to_numpy()
    copies = copies.to_numpy()
    unit_vectors = _to_unit_vectors(values, row["length"].as_py())
    left = np.arange(len(sides[0][0]))
    right = np.arange(len(nodes) - len(sides[-1][0]), len(nodes))
    links, roots = link_vectors(unit_vectors, copies, left, right, grid)
    is_linked = links > 0
    return {
        "node": nodes[is_linked],
        "links": links[is_linked],
        "root": nodes[roots[is_linked]],
    }


def _join_block_vectors(pairs: DataFrame, ordered_df: DataFrame) -> DataFrame:
    """Add ``left_block`` and ``right_block``, salting the join key by tile to spread a block's pairs across tasks."""
    members = F.sort_array(
        F.collect_list(F.struct("rank", "node", "copies", "embedding"))
    )
    blocks = ordered_df.groupBy("length", "block").agg(members.alias("members"))
    payload = F.struct(
        "members.node", "members.copies", F.flatten("members.embedding").alias("values")
    )
    joined_df = pairs
    n_partitions = max(
        get_parallelism(pairs.sparkSession), pairs.count() // _PAIRS_PER_TILE
    )
    for side, other_side in (("left", "right"), ("right", "left")):
        keys = ["length", side, "tile"]
        tile = F.floor(F.col(other_side) / _PAIRS_PER_TILE)
        side_df = blocks.select(
            "length", F.col("block").alias(side), payload.alias(f"{side}_block")
        )
        replicas = (
            pairs.withColumn("tile", tile)
            .select(keys)
            .distinct()
            .join(side_df.hint("merge"), ["length", side])
        )
        joined_df = (
            joined_df.withColumn("tile", tile)
            .repartition(n_partitions, *keys)
            .join(replicas.hint("merge"), keys)
        )
    return joined_df


def _compute_links(
    distinct_df: DataFrame, min_cosine: float, grid_axes: int, block_size: int | None
) -> DataFrame:
    """Compute partial link counts and spanning edges for the distinct vectors, without materializing every pair."""
    spark = distinct_df.sparkSession
    most_common = (
        distinct_df.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    )
    if most_common is None:
        return distinct_df.select(
            "node", F.col("copies").alias("links"), F.col("node").alias("root")
        )
    length, count = most_common
    grid = Grid(_principal_axes(distinct_df, length, grid_axes), min_cosine)
    target_block_size = max(
        _LEAF_SIZE, math.ceil(count / (2 * spark.sparkContext.defaultParallelism))
    )
    block_size = block_size or min(
        target_block_size, math.ceil(MAX_BLOCK_VALUES / length)
    )

    ordered_df = _assign_grid_blocks(distinct_df, grid, block_size)
    pairs = materialize_as_parquet(
        close_blocks(ordered_df, grid, math.ceil(count / block_size)), "close-blocks"
    )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_link_blocks(row, grid) for row in iter_rows(batches))

    links = map_partitions(
        _join_block_vectors(pairs, ordered_df),
        link_partition,
        "node long, links long, root long",
    )
    return materialize_as_parquet(links, "links")


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    grid_axes: int = 8,
    block_size: int | None = None,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows are linked if their ``embedding`` values have cosine similarity of at least ``min_cosine``, so
    duplicate rows are linked too. ``component_id`` is the smallest id in the connected component, and the row
    with that id is marked ``kept``. Vectors that are null, empty or zero, or contain a null or non-finite
    element, have no links. Vectors of different lengths are never linked to each other. Null ids are ignored
    when choosing ``component_id``, and their rows are kept only if the component has no non-null id.
    ``grid_axes`` and ``block_size`` affect only performance.
    """
    input_type = dict(vectors.select("embedding").dtypes)["embedding"]
    embedding = F.col("embedding").cast(
        input_type if input_type == "array<float>" else "array<double>"
    )
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    valid_embedding = F.when(
        is_finite & F.exists(embedding, lambda x: x != 0), embedding
    )
    cleaned_df = vectors.select("vec_id", valid_embedding.alias("embedding"))

    # Deduplicate identical vectors into one node, with a 128-bit digest as the join key back to the rows.
    digest = F.struct(
        *(F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("high", "low"))
    )
    vector_counts = (
        cleaned_df.dropna(subset="embedding")
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"))
    )
    node_columns = {
        "digest": digest,
        "length": F.size("embedding"),
        "node": F.monotonically_increasing_id(),
    }
    distinct_df = materialize_as_parquet(
        vector_counts.withColumns(node_columns), "vectors"
    )

    links = _compute_links(
        distinct_df.drop("digest"), min_cosine, grid_axes, block_size
    )
    link_totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = distinct_df.select("digest", "node", "copies").join(
        link_totals, "node", "left"
    )
    nodes = with_component(
        nodes, "node", links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )

    valid_df = cleaned_df.dropna(subset="embedding").select(
        "vec_id", digest.alias("digest")
    )
    members = materialize_as_parquet(
        salted_lookup(valid_df, nodes, "digest", spread_by="vec_id").drop("digest"),
        "members",
    )
    component_ids = members.groupBy("component").agg(
        F.min("vec_id").alias("component_id")
    )
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    invalid_df = cleaned_df.filter(F.col("embedding").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    labelled_df = salted_lookup(members, component_ids, "component", spread_by="vec_id")
    result = labelled_df.select("vec_id", n_links, "component_id").union(invalid_df)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
