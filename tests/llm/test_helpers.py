"""Test the word splitting, batching, sampling, optimiser and calibration helpers."""

import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mergelens.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    annotate,
    map_partitions,
    slice_by_bytes,
)
from mergelens.llm.learning import (
    Ftrl,
    SparseRows,
    balanced_sample,
    collect_sample,
    fit_temperature,
    softmax,
)
from mergelens.llm.words import split_words
from tests.llm.made_up import make_documents_df
from tests.test_plan_shapes import get_query_plan


def reference_word_spans(text):
    normalised = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in text
    )
    return [
        (match[0], *match.span())
        for match in re.finditer(r"[぀-鿿]|[^ ぀-鿿]+", normalised)
    ]


@given(st.lists(st.text("aAbé1 .\n\x00İ漢字😀́"), max_size=5))
def test_words_and_hashes_map_one_to_one(texts):
    words = split_words(texts)
    expected = [reference_word_spans(text) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    all_spans = [span for text_spans in expected for span in text_spans]
    assert list(zip(words.starts, words.stops)) == [
        (start, stop) for _, start, stop in all_spans
    ]
    pairs = set(zip(words.hashes.tolist(), (word for word, _, _ in all_spans)))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


@given(st.lists(st.integers(0, 900), max_size=30))
def test_slices_cover_each_row_once_and_exceed_byte_limit_by_at_most_one_text(lengths):
    batches = [
        lengths[batch_slice]
        for batch_slice in slice_by_bytes(
            pa.array(["x" * length for length in lengths], pa.string()), 500
        )
    ]
    assert [length for batch in batches for length in batch] == lengths
    assert all(batch and sum(batch[1:]) <= 500 for batch in batches)


@pytest.mark.parametrize("own_bound", [None, 100_000])
def test_map_partitions_respects_batch_byte_limit(spark, configure, own_bound):
    if own_bound:
        configure({BATCH_BYTES_SETTING: own_bound})
    texts_df = spark.range(400, numPartitions=1).select(
        F.repeat(F.lit("x"), 20_000).alias("text")
    )
    batch_sizes_df = map_partitions(
        texts_df,
        lambda batches: ({"rows": [len(batch)]} for batch in batches),
        "rows int",
    )
    batch_sizes = [row.rows for row in batch_sizes_df.collect()]
    assert sum(batch_sizes) == 400 and (max(batch_sizes) - 1) * 20_000 <= (
        own_bound or BATCH_BYTES
    )


def test_filter_on_annotated_column_evaluates_udf_once_without_shuffle(spark):
    annotated_df = annotate(
        make_documents_df(spark, [(1, "ab"), (2, "c")]),
        lambda texts: {"n": list(map(len, texts))},
        "n int",
    )
    plan = get_query_plan(annotated_df.filter("n > 1"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The input is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        annotate(malformed_df, lambda texts: {"seen": texts}, "seen string")
        .select("seen")
        .first()[0]
        == "a�b"
    )


def test_balanced_sample_is_bounded_keeps_minority_class_and_ignores_partitioning(
    spark,
):
    labelled_df = spark.range(20_000).withColumn(
        "label", (F.col("id") < 30).cast("int")
    )
    sample, repartitioned_sample = (
        collect_sample(balanced_sample(df, 400, "id"), 400)
        for df in (labelled_df, labelled_df.repartition(5))
    )
    class_counts = Counter(sample["label"].to_pylist())
    assert (
        sample == repartitioned_sample
        and class_counts[1] == 30
        and 150 < class_counts[0] < 250
    )


def test_balanced_sample_rejects_high_cardinality_labels(spark):
    with pytest.raises(ValueError, match="different labels"):
        balanced_sample(spark.range(1000).withColumn("label", F.col("id")), 100, "id")


def test_l1_penalty_zeroes_weights_of_uninformative_features():
    rng = np.random.default_rng(1)
    labels = rng.integers(3, size=600)
    features = np.column_stack([labels, rng.integers(3, 200, size=600)])
    rows = SparseRows(np.arange(601) * 2, features.ravel(), np.ones(1200))
    weights = Ftrl(l1=1.0).fit(rows, labels, 3, 200)
    assert (rows.logits(weights).argmax(axis=1) == labels).all()
    assert weights[:, :3].all() and not weights[:, 3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(size=(20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)
