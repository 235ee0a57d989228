"""Test greedy string tiling against a brute-force reference implementation."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mergelens.llm import decontamination, queries
from tests.comparison import assert_same_rows, rows_of
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.llm.test_helpers import reference_word_spans

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_TEXT = "Which river flows through the old town and which mountain rises behind the new harbour"


def reference_greedy_tiling(item, document, min_tile):
    """Build tiles by repeatedly marking the longest remaining match across all pairs of start positions."""
    item, document, tiles = list(item), list(document), []

    def get_match_length(item_start, doc_start):
        pairs = [*zip(item[item_start:], document[doc_start:]), (0, 1)]
        return next(
            i
            for i, (item_word, doc_word) in enumerate(pairs)
            if item_word is None or item_word != doc_word
        )

    while True:
        matches = (
            (*starts, get_match_length(*starts))
            for starts in product(range(len(item)), range(len(document)))
        )
        item_start, doc_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_tile:
            return tiles
        item[item_start : item_start + length] = document[
            doc_start : doc_start + length
        ] = [None] * length
        tiles.append((item_start, doc_start, length))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=18),
    st.lists(st.integers(1, 3), max_size=25),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(item, document, min_tile):
    word_arrays = (np.array(words, np.uint64) for words in (item, document))
    tiles = decontamination.greedy_tiles(
        *word_arrays, np.arange(len(document)), min_tile
    )
    assert tiles == reference_greedy_tiling(item, document, min_tile)


@pytest.mark.parametrize("as_if_large", [False, True])
def test_candidate_pruning_misses_no_overlaps_with_shared_boilerplate(
    spark, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 8)
        monkeypatch.setattr(decontamination, "BENCHMARK_BROADCAST_BYTES", 0)
    rng = random.Random(14)
    letters = "abcdefg"
    boilerplate = list("wxyzw")
    items = [
        boilerplate + rng.choices(letters, k=rng.randint(0, 12)) for _ in range(40)
    ]
    docs = []
    for _ in range(30):
        item, split_index = rng.choice(items), rng.randint(0, 10)
        docs.append(
            item[split_index:]
            + rng.choices(letters, k=rng.randint(0, 6))
            + item[rng.randint(0, 4) : split_index]
        )
    expected = [
        (doc_id, item_id, coverage)
        for (doc_id, words), (item_id, item) in product(
            enumerate(docs), enumerate(items)
        )
        if (
            coverage := sum(
                length for _, _, length in reference_greedy_tiling(item, words, 3)
            )
            / len(item)
        )
        >= 0.6
    ]
    benchmark_df = table(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, enumerate(map(" ".join, docs))), benchmark_df, 3, 0.6
    )
    assert 30 < len(expected) < 600
    assert_same_rows(rows_of(overlaps_df.drop("tiles")), expected)


def test_tile_offsets_locate_reordered_passage(spark):
    text = "😀 So: WHICH mountain rises behind the new harbour? Also, which river flows through the old-town."
    overlap = decontamination.find_overlaps(
        make_documents_df(spark, [(1, text)]),
        table(spark, [(7, BENCHMARK_TEXT)], BENCHMARK_SCHEMA),
    ).first()
    assert (overlap.item_id, overlap.coverage) == (7, 14 / 15)
    assert [
        (text[tile.start : tile.end], tile.item_word, tile.words)
        for tile in overlap.tiles
    ] == [
        ("WHICH mountain rises behind the new harbour", 8, 7),
        ("which river flows through the old-town", 0, 7),
    ]


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    edge_case_rows = make_edge_case_rows()
    halves = (BENCHMARK_TEXT[:37], BENCHMARK_TEXT[42:])
    contaminated_rows = [
        (1, f"{edge_case_rows[3][1]} {BENCHMARK_TEXT}"),
        (-6, BENCHMARK_TEXT),
        (-6, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
    ]
    clean_rows = [
        *edge_case_rows,
        *((doc_id, half, None, None, None) for doc_id, half in enumerate(halves, 2)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*contaminated_rows, (4, "la " * 50_000), *clean_rows])
    )
    items = [
        (8, BENCHMARK_TEXT),
        (7, BENCHMARK_TEXT),
        (7, BENCHMARK_TEXT),
        (1, None),
        (2, ""),
        (3, "123"),
        (None, "la " * 500),
    ]
    benchmark_df = with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA))
    expected = [(doc_id, True, 3, 7, 1.0, 1) for doc_id, _ in contaminated_rows] + [
        (4, True, 1, None, 1.0, 1)
    ]
    expected += [(row[0], False, 0, None, 0.0, 0) for row in clean_rows]
    assert_same_rows(
        rows_of(decontamination.flag_contaminated(docs_df, benchmark_df)), expected
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows([row[:5] for row in rows_of(clean_df)], clean_rows)


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    def read_normalised_texts(table_name):
        rows = rows_of(queries.read_table(spark, sample_dir, table_name))
        return {
            row[0]: f" {' '.join(word for word, _, _ in reference_word_spans(row[1]))} "
            for row in rows
        }

    items = read_normalised_texts("benchmark").values()
    expected_ids = {
        doc_id
        for doc_id, text in read_normalised_texts("documents").items()
        if any(item in text for item in items)
    }
    flagged_df = queries.benchmark_contamination(spark, sample_dir).filter(
        "contaminated"
    )
    assert expected_ids and {row.doc_id for row in flagged_df.collect()} == expected_ids


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, BENCHMARK_TEXT)]), ([(1, BENCHMARK_TEXT)], [])]
)
def test_handles_empty_documents_or_benchmark_table(spark, rows, items):
    result_df = decontamination.flag_contaminated(
        make_documents_df(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert rows_of(result_df) == [
        (doc_id, False, 0, None, 0.0, 0) for doc_id, _ in rows
    ]
