"""Find benchmark items in documents by greedy string tiling (Wise, 1993), even when their text is reordered.

A tile is a sequence of at least ``min_tile`` consecutive words shared by an item and a document. Tiles are
matched longest first, cannot overlap on either side, and may appear in any order. A document is contaminated
when its tiles cover at least ``min_coverage`` of some item.

1. Every n-gram of ``min_tile`` words is a seed. One pass reduces each document to the words covered by seeds
   that pass a Bloom filter built from the benchmark; for most documents no words remain.
2. These seeds are joined to the benchmark seeds. Pairs whose shared seeds cannot reach the coverage are pruned.
3. The remaining pairs are tiled, using Karp-Rabin rolling hashes to find the longest matches.

No text is shuffled, and neither the filter nor the coverage bound causes false negatives. A benchmark too
large to broadcast uses a salted join, so an item quoted by much of the corpus does not overload one task.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mergelens.llm.batches import (
    Columns,
    annotate,
    iter_rows,
    to_list_array,
    map_partitions,
)
from mergelens.llm.selection import (
    IDENTITY_COLUMNS,
    select_identity_and_text,
    exclude_documents,
)
from mergelens.llm.words import RollingHash, Words, mix64, split_words
from mergelens.operators.joins import skew_safe_lookup, lookup
from mergelens.session import materialize_as_parquet

MAX_FILTER_CELLS = 2**22
BENCHMARK_BROADCAST_BYTES = 32 * 1024**2
TILINGS_PER_SALT = 50_000

# Seeds that occur in the benchmark more often than this are boilerplate, such as question templates.
_COMMON_SEED_THRESHOLD = 32
_BLOOM_FILTER_SHIFTS = (40, 46, 52, 58)
_TILE_FIELDS = (
    "tiles array<struct<start: long, end: long, item_word: long, words: long>>"
)


class Tile(NamedTuple):
    """A matching span: its start positions in the item and the document, and its length, all in words."""

    in_item: int
    in_document: int
    length: int


class _TilingSequence:
    """Tiling state of an item or document. ``places`` holds the original word positions, used to detect gaps."""

    def __init__(self, words: np.ndarray, places: np.ndarray):
        self.words, self._places = words, places
        self._hashes = RollingHash(words)
        self.marked = np.zeros(len(words), bool)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all windows of ``length`` contiguous, unmarked words."""
        hashes = self._hashes.windows(length)
        marked_cumsum = np.cumulative_sum(self.marked, include_initial=True)
        is_contiguous = (
            self._places[length - 1 :] - self._places[: len(hashes)] == length - 1
        )
        starts = np.flatnonzero(
            is_contiguous & (marked_cumsum[length:] == marked_cumsum[: len(hashes)])
        )
        return starts, hashes[starts]


def greedy_tiles(
    item: np.ndarray, document: np.ndarray, places: np.ndarray, min_tile: int
) -> list[Tile]:
    """Tile two sequences of word hashes, breaking ties by earliest position in the item, then in the document.

    The longest match is found by binary search on its length, so repetitive text adds no extra cost.
    """
    item_seq = _TilingSequence(item, np.arange(len(item)))
    doc_seq = _TilingSequence(document, places)

    def has_no_match(length: int) -> bool:
        return set(item_seq.free_runs(length)[1].tolist()).isdisjoint(
            doc_seq.free_runs(length)[1].tolist()
        )

    tiles = []
    lengths = range(min_tile, min(len(item), len(document)) + 1)
    while lengths := lengths[: bisect_left(lengths, True, key=has_no_match)]:
        length, lengths = lengths[-1], lengths[:-1]
        doc_starts_by_hash = defaultdict(deque)
        for doc_start, window_hash in zip(
            *(values.tolist() for values in doc_seq.free_runs(length))
        ):
            doc_starts_by_hash[window_hash].append(doc_start)
        for item_start, window_hash in zip(
            *(values.tolist() for values in item_seq.free_runs(length))
        ):
            item_span = slice(item_start, item_start + length)
            while (
                doc_starts_by_hash[window_hash] and not item_seq.marked[item_span].any()
            ):
                doc_start = doc_starts_by_hash[window_hash].popleft()
                doc_span = slice(doc_start, doc_start + length)
                if not doc_seq.marked[doc_span].any() and np.array_equal(
                    item[item_span], document[doc_span]
                ):
                    item_seq.marked[item_span] = doc_seq.marked[doc_span] = True
                    tiles.append(Tile(item_start, doc_start, length))
        lengths = range(
            min_tile, min(lengths.stop, np.count_nonzero(~item_seq.marked) + 1)
        )
    return tiles


def _hash_seeds(words: Words, min_tile: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and a mask of the n-grams that lie within one text."""
    hashes = mix64(RollingHash(words.hashes).windows(min_tile))
    text_ends = np.repeat(words.offsets[1:], np.diff(words.offsets))[: len(hashes)]
    return hashes, np.arange(len(hashes)) + min_tile <= text_ends


def _tokenize_benchmark(benchmark: DataFrame, min_tile: int) -> DataFrame:
    def tokenize_batch(texts: list[str]) -> Columns:
        words = split_words(texts)
        hashes, is_valid = _hash_seeds(words, min_tile)
        offsets = np.searchsorted(np.flatnonzero(is_valid), words.offsets)
        return {
            "item_words": to_list_array(words.offsets, words.hashes.view(np.int64)),
            "seeds": to_list_array(offsets, hashes[is_valid].view(np.int64)),
        }

    items = annotate(
        benchmark.select("item_id", "text"),
        tokenize_batch,
        "item_words array<long>, seeds array<long>",
    )
    return materialize_as_parquet(
        items.drop("text").withColumn("item", F.monotonically_increasing_id()), "items"
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of at most 32 MiB, in which each seed sets four bits of one 64-bit cell."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    cells = np.zeros(
        min(MAX_FILTER_CELLS, 2 ** math.ceil(math.log2(4 * seeds.count() + 1))),
        np.int64,
    )
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
    )
    by_cell = seeds.groupBy(F.col("seed").bitwiseAND(len(cells) - 1).alias("cell"))
    cell_masks = by_cell.agg(F.bit_or(bitmask).alias("bits")).toArrow()
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells.view(np.uint64)


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_tile: int
) -> DataFrame:
    """Extract each document's words covered by seeds that pass the filter, with word and code point offsets."""
    filter_broadcast = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_batch(texts: list[str]) -> Columns:
        words = split_words(texts)
        hashes, is_candidate = _hash_seeds(words, min_tile)
        cells = filter_broadcast.value[hashes & (len(filter_broadcast.value) - 1)]
        for shift in _BLOOM_FILTER_SHIFTS:
            is_candidate &= (cells >> (hashes >> shift & 63) & 1) == 1
        hits = np.flatnonzero(is_candidate)
        is_covered = np.zeros(len(words.hashes), bool)
        is_covered[hits[:, None] + np.arange(min_tile)] = True
        covered_indices = np.flatnonzero(is_covered)
        seeds = hashes[hits].view(np.int64).tolist()
        offsets = np.searchsorted(covered_indices, words.offsets)
        return {
            "seeds": [
                list(set(seeds[start:stop]))
                for start, stop in pairwise(np.searchsorted(hits, words.offsets))
            ],
            "words": to_list_array(
                offsets, words.hashes[covered_indices].view(np.int64)
            ),
            "places": to_list_array(
                offsets,
                covered_indices - np.repeat(words.offsets[:-1], np.diff(offsets)),
            ),
            "starts": to_list_array(offsets, words.starts[covered_indices]),
            "stops": to_list_array(offsets, words.stops[covered_indices]),
        }

    schema = ", ".join(
        f"{name} array<long>"
        for name in ("seeds", "words", "places", "starts", "stops")
    )
    excerpts = annotate(select_identity_and_text(docs), extract_batch, schema).drop(
        "text"
    )
    return materialize_as_parquet(
        excerpts.withColumn("row", F.monotonically_increasing_id()), "excerpts"
    )


def _build_seed_index(
    items: DataFrame, min_tile: int, min_coverage: float
) -> DataFrame:
    """Index each item's seeds, with the most words each can ``cover`` and the number the item still ``lacks``.

    Boilerplate seeds would cause a large many-to-many join. If they cannot reach the coverage on their own,
    they are assumed to match and omitted from the index: any contaminated document shares another seed too.
    """
    required_words = (F.size("item_words") * min_coverage - 1e-6).alias("needed")
    seeds = items.select(
        "item", required_words, F.posexplode("seeds").alias("place", "seed")
    )
    common_flags = seeds.groupBy("seed").agg(
        (F.count("*") > _COMMON_SEED_THRESHOLD).alias("is_stock")
    )
    prev_common_pos = F.max(F.when(F.col("is_stock"), F.col("place"))).over(
        Window.partitionBy("item")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_words = F.when(
        F.col("is_stock"), F.least(F.col("place") - prev_common_pos, F.lit(min_tile))
    ).otherwise(0)
    seed_stats = lookup(seeds, common_flags, ["seed"]).withColumn("adds", added_words)
    seed_stats = seed_stats.withColumn(
        "beyond", F.col("needed") - F.sum("adds").over(Window.partitionBy("item"))
    )
    can_skip = F.col("beyond") > 0
    index = (
        seed_stats.filter(~(F.col("is_stock") & can_skip))
        .groupBy(
            "item",
            "seed",
            F.when(can_skip, F.col("beyond")).otherwise(F.col("needed")).alias("lacks"),
        )
        .agg((F.count("*") * min_tile).alias("cover"))
    )
    return materialize_as_parquet(index, "seed-index")


def _tile_documents(
    docs: DataFrame, benchmark: DataFrame, min_tile: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return the excerpts of all documents and the overlaps that reach ``min_coverage``."""
    if min_tile < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "Tiles need at least one word, and the coverage must be above 0 and at most 1."
        )
    items = _tokenize_benchmark(benchmark, min_tile)
    excerpts = _extract_candidate_excerpts(docs, _build_bloom_filter(items), min_tile)
    candidate_docs = excerpts.filter(F.size("seeds") > 0)

    seeds = candidate_docs.select("row", F.explode("seeds").alias("seed"))
    candidate_pairs = (
        skew_safe_lookup(
            seeds,
            _build_seed_index(items, min_tile, min_coverage),
            "seed",
            "row",
            BENCHMARK_BROADCAST_BYTES,
        )
        .groupBy("row", "item", "lacks")
        .agg(F.sum("cover").alias("cover"))
        .filter(F.col("cover") >= F.col("lacks"))
        .select("row", "item")
    )
    pair_excerpts = candidate_pairs.join(candidate_docs.drop("seeds"), "row")
    pairs = skew_safe_lookup(
        pair_excerpts,
        items.drop("seeds"),
        "item",
        "row",
        BENCHMARK_BROADCAST_BYTES,
        TILINGS_PER_SALT,
    )
    key_fields = pairs.select("row", *IDENTITY_COLUMNS, "item_id").dtypes

    def tile_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            coverage, spans = [], []
            for pair in iter_rows([batch]):
                columns = ("item_words", "words", "places", "starts", "stops")
                item, words, positions, starts, stops = (
                    pair[name].values.to_numpy() for name in columns
                )
                tiles = greedy_tiles(
                    item.view(np.uint64), words.view(np.uint64), positions, min_tile
                )
                coverage.append(sum(tile.length for tile in tiles) / len(item))
                spans.append(
                    sorted(
                        (starts[pos], stops[pos + size - 1], item_pos, size)
                        for item_pos, pos, size in tiles
                    )
                )
            yield {
                **{name: batch[name] for name, _ in key_fields},
                "coverage": coverage,
                "tiles": spans,
            }

    schema = ", ".join([*map(" ".join, key_fields), "coverage double", _TILE_FIELDS])
    return excerpts, map_partitions(pairs, tile_partition, schema).filter(
        F.col("coverage") >= min_coverage
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for each pair that reaches ``min_coverage``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Coverage is the fraction of the item's words
    covered by tiles. Each tile holds its code point range in the document, its starting word index in the item,
    and its word count. Texts are tokenized by ``split_words``, so case and punctuation are ignored. A text that
    is null, empty or shorter than ``min_tile`` words has no overlaps. Duplicate rows and rows with null ids on
    either side are treated like any other row.
    """
    return _tile_documents(docs, benchmark, min_tile, min_coverage)[1].select(
        "doc_id", "item_id", "coverage", "tiles"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``contaminated``, ``n_items`` and its best match.

    The best match is the ``item_id`` from ``find_overlaps`` with the highest ``coverage`` (the smallest id on
    a tie), along with its ``n_tiles``. Uncontaminated documents have a null ``item_id`` and 0 for all metrics.
    """
    excerpts, overlaps = _tile_documents(docs, benchmark, min_tile, min_coverage)
    best_match = F.min(
        F.struct(
            -F.col("coverage"), "item_id", F.size("tiles").alias("n_tiles"), "coverage"
        )
    )
    overlap_stats = overlaps.groupBy("row").agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    return excerpts.join(overlap_stats, "row", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        *(F.zeroifnull(f"best.{name}").alias(name) for name in ("coverage", "n_tiles")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = 5, min_coverage: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that have no match in ``find_overlaps``, preserving all columns."""
    overlaps = _tile_documents(docs, benchmark, min_tile, min_coverage)[1]
    return exclude_documents(
        docs,
        materialize_as_parquet(
            overlaps.select(IDENTITY_COLUMNS).distinct(), "contaminated"
        ),
    )
