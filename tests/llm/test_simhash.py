"""Test SimHash and BK-trees against reference fingerprints and brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from mergelens.llm import queries, simhash
from tests.comparison import assert_same_rows, rows_of
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.test_plan_shapes import get_query_plan


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(pairs):
    components = defaultdict(frozenset)
    for a, b in pairs:
        if b not in components[a]:
            merged = components[a] | components[b] | {a, b}
            components.update(dict.fromkeys(merged, merged))
    return components


def make_near_duplicate_fingerprints(count):
    """Generate fingerprints by flipping bits of earlier ones, producing chains, dense clusters and near misses."""
    rng = random.Random(9)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < count:
        base = fingerprints[2] if rng.random() < 0.33 else rng.choice(fingerprints)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


def make_corpus_with_duplicates():
    rng = random.Random(10)
    originals = [generate_text(rng, 300) for _ in range(15)]
    texts = [
        f"{rng.choice(originals)} {generate_text(rng, rng.randint(0, 6))}"
        for _ in range(120)
    ]
    texts += [originals[0].upper()] * 60 + [
        "One",
        "one\x0b",
        "one two",
        "one\xa0two",
        "É",
        "é",
        "a b c d",
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize("radius", [0, 1, 3, 7])
def test_bk_tree_search_matches_brute_force(radius):
    nodes = np.unique(make_near_duplicate_fingerprints(500))
    hits = simhash.search_bk_trees(
        nodes, simhash.build_bk_trees(nodes, 0), 0, nodes, radius
    )
    actual = [
        (a, b)
        for probe, node in hits
        for a, b in zip(nodes[probe].tolist(), nodes[node].tolist())
        if a < b
    ]
    assert sorted(actual) == sorted(
        tuple(sorted(pair)) for pair in find_pairs_within_radius(nodes.tolist(), radius)
    )


@pytest.mark.parametrize(
    ("fingerprints", "masks"), [(10**3, 4), (10**8, 10), (10**11, 20)]
)
def test_any_three_bits_are_excluded_by_at_least_one_mask(fingerprints, masks):
    actual_masks = simhash.agreement_masks(3, fingerprints)
    assert len(actual_masks) == masks
    for bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(bits) for mask in actual_masks)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_shard_splitting_preserves_components_with_and_without_broadcast(
    spark, broadcast_bytes
):
    fingerprints = make_near_duplicate_fingerprints(700).tolist()
    links_df = simhash.find_spanning_links(
        table(spark, zip(fingerprints), "fingerprint long"), 3, 16, broadcast_bytes
    )
    assert find_connected_components(rows_of(links_df)) == find_connected_components(
        find_pairs_within_radius(fingerprints, 3)
    )
    assert ("Broadcast" in get_query_plan(links_df)) == bool(broadcast_bytes)


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    rows = make_corpus_with_duplicates() + make_edge_case_rows()
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    components = find_connected_components(
        find_pairs_within_radius([fp for _, fp in fingerprints], 3)
    )
    assert max(map(len, components.values())) > 3
    expected = []
    for doc_id, fp in fingerprints:
        member_ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] | {fp} and other_id is not None
        ]
        min_id = min(member_ids, default=None)
        expected.append((doc_id, f"{fp:016x}", min_id, doc_id == min_id))
    input_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(rows_of(queries.simhash_duplicates(spark, input_dir)), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    edge_case_rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [
                *edge_case_rows,
                (9, edge_case_rows[3][1] + " more"),
                (None, edge_case_rows[5][1]),
            ],
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        [row[:5] for row in rows_of(deduplicated_df)],
        edge_case_rows[1:6] + edge_case_rows[7:],
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
