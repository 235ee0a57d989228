"""Test skewed duplicate groups too large for one task, simulated by lowering the number of rows per salt."""

import random
from functools import partial

from pyspark.sql import functions as F

from mergelens.llm import decontamination, embedding_dedup, simhash
from mergelens.operators.joins import salted_lookup
from tests.comparison import assert_same_rows, rows_of
from tests.llm.made_up import make_documents_df, generate_text, table
from tests.llm.test_decontamination import BENCHMARK_SCHEMA, BENCHMARK_TEXT
from tests.llm.test_embedding_dedup import EMBEDDINGS_SCHEMA


def test_salting_preserves_duplicate_text_groups(spark, monkeypatch):
    monkeypatch.setattr(
        simhash, "salted_lookup", partial(salted_lookup, rows_per_salt=2)
    )
    rng = random.Random(17)
    base_text = generate_text(rng, 20_000)
    texts = (
        [base_text] * 10
        + [f"{base_text} {i}" for i in range(20)]
        + [generate_text(rng, 50)]
    )
    result_df = simhash.near_duplicates(
        make_documents_df(spark, enumerate(texts))
    ).drop("fingerprint")
    assert_same_rows(
        rows_of(result_df),
        [*((doc_id, 0, doc_id == 0) for doc_id in range(30)), (30, 30, True)],
    )


def test_salting_preserves_duplicate_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(
        embedding_dedup, "salted_lookup", partial(salted_lookup, rows_per_salt=2)
    )
    vectors = [[1.0, 0.0]] * 10 + [[1.0, i / 1000] for i in range(20)] + [[0.0, 1.0]]
    result_df = embedding_dedup.find_near_duplicates(
        table(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    )
    assert_same_rows(
        rows_of(result_df),
        [*((vec_id, 29, 0, vec_id == 0) for vec_id in range(30)), (30, 0, 30, True)],
    )


def test_hot_item_in_large_benchmark_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BROADCAST_BYTES", 0)
    monkeypatch.setattr(decontamination, "TILINGS_PER_SALT", 2)
    rng = random.Random(18)
    texts = [f"{generate_text(rng, 20)} {BENCHMARK_TEXT}" for _ in range(100)] + [
        generate_text(rng, 50)
    ]
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, enumerate(texts)),
        table(spark, [(1, BENCHMARK_TEXT)], BENCHMARK_SCHEMA),
    )
    doc_ids, coverages, partition_ids = zip(
        *rows_of(overlaps_df.select("doc_id", "coverage", F.spark_partition_id()))
    )
    assert sorted(doc_ids) == list(range(100)) and set(coverages) == {1.0}
    assert max(map(partition_ids.count, partition_ids)) < 75
