"""N-gram language model scoring with stupid backoff (Brants et al., 2007), implemented as a join.

A word's score is count(n-gram) / count(context) for the longest corpus n-gram ending at that word,
multiplied by ``alpha`` for each backoff step. The model is never broadcast or collected:

1. Documents are tokenized into words and stored in blocks.
2. Each block is exploded into its distinct n-grams and their counts. This map-side aggregation emits
   each n-gram once per block regardless of its frequency, which avoids hot keys.
3. The n-grams are hash-partitioned into shards. Each shard sums the counts by key into a count table
   and joins the totals back to its input rows.
4. The totals are shuffled back to their source block, which applies backoff per word and sums the log
   scores per document.

All n-grams for a (block, shard) pair are shuffled as one row of compressed columns. The numbers of
blocks and shards scale with the corpus, keeping per-task memory bounded. When both are so large that
these rows would be nearly empty, an intermediate aggregation stage is added. Each of its groups (a relay)
sums a range of shards for a few thousand blocks, and replaces those blocks in the join.

N-grams are keyed by a 56-bit hash: with 10**12 distinct n-grams, about one lookup in 70,000 hits a
hash collision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from mergelens.llm.batches import (
    Columns,
    iter_rows,
    map_partitions,
    lengths_to_offsets,
    rebatch_by_text_size,
    sanitize_text,
)
from mergelens.llm.words import HASH_BASE, mix64, split_words
from mergelens.session import get_parallelism, materialize_as_parquet

KEY_BITS = 56

_SHARD_KEY = ["n", "shard"]
_COUNTED_FIELDS = "block long, n int, shard int, keys binary, counts binary"
_COUNTED_SCHEMA = pa.schema(
    {
        "block": "int64",
        "n": "int32",
        "shard": "int32",
        "keys": "binary",
        "counts": "binary",
    }
)
_JOINED_FIELDS = "block long, n int, shard int, totals binary"


class ShardingConfig(NamedTuple):
    """Target number of words per block and per shard. A task needs 100 bytes of memory per word.

    A task receives input from at most about ``fan_in`` blocks; larger corpora are aggregated through relays.
    """

    block_words: int = 1_500_000
    shard_words: int = 2_000_000
    fan_in: int = 8192


class CountTables(NamedTuple):
    """Materialized n-gram counts of a corpus: one row of sorted keys and counts per order ``n`` and shard."""

    rows: DataFrame
    order: int
    words: int


class _ColumnCodec:
    """Encodes integer columns as compressed byte planes. Sorted keys should be delta-encoded."""

    def __init__(self):
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> bytes:
        byte_width = max(1, math.ceil(int(values.max(initial=0)).bit_length() / 8))
        stream = self._compressor.compressobj(size=byte_width * len(values))
        chunks = [bytes([byte_width])]
        for plane in values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        return b"".join([*chunks, stream.flush()])

    def unpack(self, encoded: pa.BinaryScalar) -> np.ndarray:
        data = encoded.as_py()
        planes = np.frombuffer(
            self._decompressor.decompress(data[1:]), np.uint8
        ).reshape(data[0], -1)
        values = np.zeros((planes.shape[1], 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            values[:, byte_index] = plane
        return values.view("<u8").ravel()

    def pack_keys(self, keys: np.ndarray) -> bytes:
        return self.pack(np.diff(keys, prepend=np.uint64(0)))

    def unpack_keys(self, encoded: pa.BinaryScalar) -> np.ndarray:
        return np.cumsum(self.unpack(encoded))


class _Blocks(NamedTuple):
    rows: DataFrame
    count: int
    words: int


def _blocks(docs: DataFrame, block_words: int) -> _Blocks:
    """Tokenize documents and materialize them as dictionary-encoded blocks, most frequent words first."""

    def encode_block(pending: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> Columns:
        doc_ids, lengths, hashes = zip(*pending)
        vocabulary, word_ids, counts = np.unique(
            np.concatenate(hashes), return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts, kind="stable")
        codec = _ColumnCodec()
        return {
            "doc_ids": [pa.concat_arrays(doc_ids)],
            "lengths": [np.concatenate(lengths)],
            "size": [len(word_ids)],
            "vocabulary": [codec.pack_keys(vocabulary[frequency_order])],
            "words": [codec.pack(np.argsort(frequency_order)[word_ids])],
        }

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending, size = [], 0
        for batch in rebatch_by_text_size(batches):
            words = split_words(batch["text"].to_pylist())
            doc_ids = pa.concat_arrays([batch["doc_id"]])
            pending.append(
                (doc_ids, np.diff(words.offsets), words.hashes >> (64 - KEY_BITS))
            )
            size += len(words.hashes) + len(batch)
            if size >= block_words:
                yield encode_block(pending)
                pending, size = [], 0
        if pending:
            yield encode_block(pending)

    schema_ddl = "doc_ids array<long>, lengths array<long>, size long, vocabulary binary, words binary"
    blocks = map_partitions(
        docs.select(F.col("doc_id").cast("long"), sanitize_text()),
        build_blocks,
        schema_ddl,
    )
    materialized = materialize_as_parquet(
        blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks"
    )
    return _Blocks(
        materialized,
        *materialized.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first(),
    )


def _hash_ngrams(
    block: pa.StructScalar, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each order n, a mask of n-gram end positions, and the n-gram hashes. N-grams never span documents."""
    codec = _ColumnCodec()
    lengths = block["lengths"].values.to_numpy()
    keys = word_hashes = codec.unpack_keys(block["vocabulary"])[
        codec.unpack(block["words"])
    ]
    end_mask = np.ones(len(word_hashes), bool)
    doc_starts = lengths_to_offsets(lengths)[:-1]
    yield 1, end_mask, keys
    for n in range(2, order + 1):
        keys = mix64(np.roll(keys, 1) * HASH_BASE + word_hashes) >> (64 - KEY_BITS)
        end_mask[doc_starts[lengths > n - 2] + n - 2] = False
        yield n, end_mask, keys[end_mask]


def _partition_by_hash_range(
    block_id: int | None, n: int, keys: np.ndarray, counts: np.ndarray, span: int
) -> Columns:
    """Split sorted keys and their counts into one row per non-empty hash range of width ``span``."""
    codec = _ColumnCodec()
    shard_ids = (keys // span).astype(np.int32)
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    partitions = [slice(*bounds) for bounds in pairwise([*shard_starts, len(keys)])]
    return {
        "block": [block_id] * len(partitions),
        "n": [n] * len(partitions),
        "shard": shard_ids[shard_starts],
        "keys": [codec.pack_keys(keys[partition]) for partition in partitions],
        "counts": [codec.pack(counts[partition]) for partition in partitions],
    }


class _CountTable:
    """The n-gram counts of one shuffle group, summed by key."""

    def __init__(self, rows: pa.Table):
        self._rows, self._packer = rows, _ColumnCodec()
        keys = list(map(self._packer.unpack_keys, rows["keys"]))
        counts = map(self._packer.unpack, rows["counts"])
        self._row_ends = np.cumsum(list(map(len, keys)))
        self._keys, self._places = np.unique(np.concatenate(keys), return_inverse=True)
        self.totals = np.zeros(len(self._keys), np.uint64)
        np.add.at(self.totals, self._places, np.concatenate(list(counts)))

    def as_rows(self, block_id: int | None, span: int) -> pa.Table:
        columns = _partition_by_hash_range(
            block_id, self._rows["n"][0].as_py(), self._keys, self.totals, span
        )
        return pa.table(columns, _COUNTED_SCHEMA)

    def joined_back(self, totals: np.ndarray) -> pa.Table:
        """Return the ``totals`` for each input row's keys, in key order. Rows without a block id are dropped."""
        packed = [
            self._packer.pack(row_totals)
            for row_totals in np.split(totals[self._places], self._row_ends[:-1])
        ]
        return (
            self._rows.select(["block", *_SHARD_KEY])
            .append_column("totals", [packed])
            .drop_null()
        )


class _NgramShuffle:
    """Shuffles n-grams from blocks to shards and routes the totals back to the blocks."""

    def __init__(self, blocks: _Blocks, sizing: ShardingConfig, other_words: int = 0):
        min_shards = math.ceil((blocks.words + other_words) / sizing.shard_words)
        self._blocks = blocks
        self._shards = max(get_parallelism(blocks.rows.sparkSession), min_shards)
        self._relays = min(
            self._shards, max(1, math.ceil(blocks.count / sizing.fan_in))
        )
        self.span = -(-(2**KEY_BITS) // self._shards)

    def exploded(self, order: int, weight: int = 1) -> DataFrame:
        """Return each block's distinct n-grams, with their counts multiplied by ``weight``."""
        span = self.span * self._relays

        def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in iter_rows(batches):
                for n, _, ngrams in _hash_ngrams(block, order):
                    keys, counts = np.unique(ngrams, return_counts=True)
                    yield _partition_by_hash_range(
                        block["block"].as_py(), n, keys, counts * weight, span
                    )

        return map_partitions(self._blocks.rows, explode_ngrams, _COUNTED_FIELDS)

    def _by_relay(
        self, rows: DataFrame, relay_id: Column, shard_range: Column
    ) -> GroupedData:
        keyed_rows = rows.withColumns(
            {"relay": relay_id.cast("long"), "reach": shard_range.cast("long")}
        )
        return keyed_rows.repartition(self._shards, "relay", "reach", "n").groupBy(
            "relay", "reach", "n"
        )

    def _at_relays(self, exploded: DataFrame) -> GroupedData:
        return self._by_relay(
            exploded, F.pmod(F.hash("block"), F.lit(self._relays)), F.col("shard")
        )

    def at_shards(
        self, exploded: DataFrame, reference_counts: DataFrame | None = None
    ) -> GroupedData:
        """Group ``exploded`` (pre-aggregated if relays are used) and any ``reference_counts`` by order and shard."""
        span = self.span

        def pre_aggregate(rows: pa.Table) -> pa.Table:
            return _CountTable(rows).as_rows(rows["relay"][0].as_py(), span)

        rows = (
            exploded
            if self._relays == 1
            else self._at_relays(exploded).applyInArrow(pre_aggregate, _COUNTED_FIELDS)
        )
        rows = rows if reference_counts is None else rows.union(reference_counts)
        return rows.repartitionById(self._shards, "shard").groupBy(_SHARD_KEY)

    def joined(
        self, exploded: DataFrame, reference_counts: DataFrame | None = None
    ) -> DataFrame:
        """Join each row of ``exploded`` to the count tables."""

        def join_shard_totals(rows: pa.Table) -> pa.Table:
            table = _CountTable(rows)
            return table.joined_back(table.totals)

        def join_relay_totals(rows: pa.Table, shard_totals: pa.Table) -> pa.Table:
            return _CountTable(rows).joined_back(_concat_shard_totals(shard_totals))

        joined = self.at_shards(exploded, reference_counts).applyInArrow(
            join_shard_totals, _JOINED_FIELDS
        )
        if self._relays == 1:
            return joined
        totals_by_relay = self._by_relay(
            joined, F.col("block"), F.floor(F.col("shard") / self._relays)
        )
        return (
            self._at_relays(exploded)
            .cogroup(totals_by_relay)
            .applyInArrow(join_relay_totals, _JOINED_FIELDS)
        )


def _concat_shard_totals(joined: pa.Table) -> np.ndarray:
    """Concatenate a block's or relay's totals for one order. Shards are hash ranges, so the result is in key order."""
    return np.concatenate(
        [
            np.empty(0, np.uint64),
            *map(_ColumnCodec().unpack, joined.sort_by("shard")["totals"]),
        ]
    )


class _Scorer(NamedTuple):
    """Stupid backoff scorer. With ``leave_out``, a document's own n-grams are subtracted from the counts."""

    order: int
    alpha: float
    corpus_words: int
    leave_out: bool

    def _counts(
        self, ngrams: np.ndarray, doc_indices: np.ndarray, joined: pa.Table
    ) -> np.ndarray:
        """Return the corpus count of each n-gram in a block. ``joined`` has one total per distinct key, in key order."""
        inverse = np.unique(ngrams, return_inverse=True)[1]
        counts = _concat_shard_totals(joined).astype(np.float64)[inverse]
        if self.leave_out:
            _, inverse, in_doc_counts = np.unique(
                inverse << 32 | doc_indices, return_inverse=True, return_counts=True
            )
            counts -= in_doc_counts[inverse]
        return counts

    def _score_block(self, block: pa.StructScalar, joined: pa.Table) -> Columns:
        lengths = block["lengths"].values.to_numpy()
        doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        counts_by_order = (
            (
                end_mask,
                self._counts(
                    ngrams,
                    doc_indices[end_mask],
                    joined.filter(joined["n"].to_numpy() == n),
                ),
            )
            for n, end_mask, ngrams in _hash_ngrams(block, self.order)
        )
        _, lower_order_counts = next(counts_by_order)
        oov_counts = np.bincount(
            doc_indices[lower_order_counts == 0], minlength=len(lengths)
        )
        scores = (lower_order_counts + 1) / (
            self.corpus_words - self.leave_out * lengths + 1
        )[doc_indices]
        for end_mask, counts in counts_by_order:
            context_counts = np.maximum(
                np.roll(lower_order_counts, 1)[end_mask], counts
            ).clip(min=1)
            scores[end_mask] = np.where(
                counts > 0, counts / context_counts, self.alpha * scores[end_mask]
            )
            lower_order_counts[end_mask] = counts
        log_scores = np.bincount(doc_indices, np.log(scores), len(lengths)).astype(
            float
        )
        return {
            "doc_id": block["doc_ids"].values,
            "n_words": lengths,
            "n_unknown": oov_counts,
            "log_score": log_scores,
        }

    def sum_per_document(self, blocks: _Blocks, joined: DataFrame) -> DataFrame:
        def score_block(block: pa.Table, block_totals: pa.Table) -> pa.Table:
            return pa.table(self._score_block(block.to_struct_array()[0], block_totals))

        num_partitions = max(1, blocks.count)
        words, counts = (
            df.repartition(num_partitions, "block").groupBy("block")
            for df in (blocks.rows, joined)
        )
        schema_ddl = "doc_id long, n_words long, n_unknown long, log_score double"
        scores = words.cogroup(counts).applyInArrow(score_block, schema_ddl)
        return scores.withColumn(
            "perplexity", F.exp(F.try_divide(-F.col("log_score"), "n_words"))
        )


def score(
    docs: DataFrame,
    order: int = 3,
    alpha: float = 0.4,
    sizing: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Score each full document against the n-gram counts of all other documents (leave-one-out).

    Returns one row per document: ``doc_id``, ``n_words``, ``n_unknown`` (words in no other document),
    ``log_score`` (the sum of natural logarithms) and ``perplexity``. A document's own n-grams are excluded
    to avoid inflating its score, but duplicate documents and rows still inflate each other's scores.
    Text is tokenized with ``split_words``. Leading words use the available context, and a unigram
    scores (count + 1) / (words + 1). Null text or text with no words has a log score of 0 and null perplexity.
    """
    blocks = _blocks(docs, sizing.block_words)
    shuffle = _NgramShuffle(blocks, sizing)
    joined = shuffle.joined(shuffle.exploded(order))
    return _Scorer(order, alpha, blocks.words, leave_out=True).sum_per_document(
        blocks, joined
    )


def count_ngrams(
    corpus: DataFrame, order: int = 3, sizing: ShardingConfig = ShardingConfig()
) -> CountTables:
    """Count all n-grams in a trusted reference corpus and materialize them for reuse by ``score_against``."""
    blocks = _blocks(corpus, sizing.block_words)
    shuffle = _NgramShuffle(blocks, sizing)
    span = shuffle.span

    def sum_counts(rows: pa.Table) -> pa.Table:
        return _CountTable(rows).as_rows(None, span)

    rows = shuffle.at_shards(shuffle.exploded(order)).applyInArrow(
        sum_counts, _COUNTED_FIELDS
    )
    return CountTables(
        materialize_as_parquet(rows.drop("block"), "ngram-counts"), order, blocks.words
    )


def score_against(
    docs: DataFrame,
    counts: CountTables,
    alpha: float = 0.4,
    sizing: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Score documents like ``score``, using a reference corpus's counts without adding or subtracting n-grams."""
    blocks = _blocks(docs, sizing.block_words)
    shuffle = _NgramShuffle(blocks, sizing, other_words=counts.words)
    span = shuffle.span

    def reshard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec = _ColumnCodec()
        for row in iter_rows(batches):
            yield _partition_by_hash_range(
                None,
                row["n"].as_py(),
                codec.unpack_keys(row["keys"]),
                codec.unpack(row["counts"]),
                span,
            )

    reference_counts = map_partitions(counts.rows, reshard_counts, _COUNTED_FIELDS)
    joined = shuffle.joined(shuffle.exploded(counts.order, weight=0), reference_counts)
    return _Scorer(counts.order, alpha, counts.words, leave_out=False).sum_per_document(
        blocks, joined
    )
