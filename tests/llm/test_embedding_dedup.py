"""Test the epsilon grid order join against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mergelens.llm import embedding_dedup
from tests.comparison import assert_same_rows, rows_of
from tests.llm.made_up import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def deduplicate_brute_force(vectors, min_cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, component_ids = unit_vectors @ unit_vectors.T >= min_cosine, np.arange(
        len(vectors)
    )
    while not np.array_equal(
        next_ids := np.where(adjacency, component_ids, len(vectors)).min(axis=1),
        component_ids,
    ):
        component_ids = next_ids[next_ids]
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, int(root), bool(root == vec_id))
        for vec_id, root in enumerate(component_ids)
    ]


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "block_size"), [(3, 0.998, 20), (32, 0.9, 1100)]
)
def test_neighbour_counts_and_components_match_brute_force(
    spark, dimensions, min_cosine, block_size
):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(200, dimensions))[rng.integers(200, size=1800)]
    vectors[:600] = vectors[0]
    vectors[300:] += rng.normal(scale=0.33, size=(1500, dimensions))
    vectors = rng.permutation(vectors).astype(np.float32)
    embeddings_df = table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )
    result_df = embedding_dedup.find_near_duplicates(
        embeddings_df, min_cosine, block_size=block_size
    )
    assert_same_rows(
        rows_of(result_df), deduplicate_brute_force(vectors.astype(float), min_cosine)
    )


def test_handles_edge_case_vectors_and_threshold_boundary(spark):
    cases = [
        ((1, [1.0, 0.0, 0.0, 0.0]), (4, 1, True)),
        ((2, [9.0, 3.0, 3.0, 1.0]), (4, 1, False)),
        ((3, [9.0, -3.0, -3.0, -1.000001]), (0, 3, True)),
        ((4, [1e300, 0.0, -0.0, 0.0]), (4, 1, False)),
        ((5, [1e-300, 0.0, 0.0, 0.0]), (4, 1, False)),
        ((None, [1.0, -0.0, 0.0, 0.0]), (4, 1, False)),
        ((6, [1.0, 0.0]), (1, 6, True)),
        ((6, [1.0, 0.0]), (1, 6, True)),
        ((7, [1.0, 0.0, 0.0, 0.0, 0.0]), (0, 7, True)),
        ((None, None), (0, None, True)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0.0, 0.0],
        [1.0, math.nan, 0.0, 0.0],
        [math.inf, 0.0, 0.0, 0.0],
    ]
    cases += [
        ((vec_id, vector), (0, vec_id, True))
        for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, [row for row, _ in cases], EMBEDDINGS_SCHEMA)
    )
    expected = [(row[0], *result) for row, result in cases]
    assert_same_rows(
        rows_of(embedding_dedup.find_near_duplicates(embeddings_df)), expected
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, None)], [(1, 0, 1, True)])]
)
def test_handles_table_without_valid_vectors(spark, rows, expected):
    result_df = embedding_dedup.find_near_duplicates(
        table(spark, rows, EMBEDDINGS_SCHEMA)
    )
    assert rows_of(result_df) == expected
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]


def test_prunes_distant_block_pairs_and_leaf_pairs(spark):
    grid = embedding_dedup.Grid(np.eye(1), min_cosine=0.9)
    blocks_df = spark.range(100).select(
        F.lit(1).alias("length"),
        F.expr("id AS block"),
        F.expr("array(id / 3) AS point"),
    )
    expected_pairs = [
        (1, left, right)
        for left in range(100)
        for right in (left, left + 1)
        if right < 100
    ]
    assert_same_rows(
        rows_of(embedding_dedup.close_blocks(blocks_df, grid, 100)), expected_pairs
    )

    points = np.arange(16 * 512.0)[:, None]
    full_slice = slice(0, 16 * 512)
    assert (
        len(
            list(
                embedding_dedup.close_leaves(points, full_slice, full_slice, epsilon=1)
            )
        )
        == 16 + 15
    )


@pytest.mark.parametrize("block_size", [150, 2000])
def test_dense_cluster_with_outliers_and_duplicates_matches_brute_force(
    spark, block_size
):
    rng = np.random.default_rng(9)
    noise_scales = np.repeat([0.02, 0.2, 0.35, 5.0], [500, 150, 150, 200])[:, None]
    vectors = rng.normal(size=32) + noise_scales * rng.normal(size=(1000, 32))
    vectors = vectors[rng.integers(1000, size=1400)]
    embeddings_df = table(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    assert_same_rows(
        rows_of(
            embedding_dedup.find_near_duplicates(embeddings_df, block_size=block_size)
        ),
        deduplicate_brute_force(vectors, 0.9),
    )


def test_links_near_duplicates_without_pairwise_comparison(monkeypatch):
    monkeypatch.delattr(embedding_dedup, "close_leaves")
    vectors = 1 + np.random.default_rng(10).normal(scale=0.05, size=(3000, 16))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    indices = np.arange(3000)
    grid = embedding_dedup.Grid(np.eye(16), min_cosine=0.9)
    neighbour_counts, roots = embedding_dedup.link_vectors(
        unit_vectors, np.ones(3000, int), indices[:1000], indices[1000:], grid
    )
    assert (
        neighbour_counts.tolist() == [2000] * 1000 + [1000] * 2000 and not roots.any()
    )
