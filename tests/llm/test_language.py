"""Test language identification using held-out accuracy and reference n-gram counts."""

import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mergelens.llm import language, queries
from mergelens.llm.learning import in_fold
from tests.comparison import assert_same_rows, rows_of
from tests.llm.made_up import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_tables,
)


def make_corpus(size):
    rng = random.Random(3)
    langs = rng.choices(list(SYLLABLES), [6, 3, 1], k=size)
    return [
        (doc_id, generate_text(rng, rng.randint(8, 80), lang), lang)
        for doc_id, lang in enumerate(langs)
    ]


def test_ngrams_are_counted_within_each_text():
    texts = ["Abab, ab!", "", "12", "ab\nçá AB", "ба"]
    counts = language.ngram_counts(texts)
    for text, start, stop in zip(texts, counts.offsets, counts.offsets[1:]):
        normalised = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        expected = Counter(
            normalised[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalised) - n + 1)
        )
        assert sorted(counts.values[start:stop]) == sorted(expected.values())


def test_idf_uses_full_corpus_regardless_of_sample_size(spark):
    rows = make_corpus(300)
    model = language.train(
        make_documents_df(spark, rows).repartition(3), max_examples=30
    )
    doc_frequencies = Counter(
        language.ngram_counts([text for _, text, _ in rows]).features.tolist()
    )
    for feature, count in doc_frequencies.items():
        assert model.idf[feature] == pytest.approx(1 + math.log(301 / (1 + count)))
    assert 0 < len(model.features) < len(doc_frequencies)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    predictions_df = queries.language_id(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = predictions_df.select(
        "doc_id", "held_out", "score", F.expr("lang = lang_pred AS right")
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    accuracy = sum(row.right for row in held_out_rows) / len(held_out_rows)
    assert accuracy > 0.98
    assert sum(row.score for row in held_out_rows) / len(
        held_out_rows
    ) == pytest.approx(accuracy, abs=0.02)


def test_ambiguous_text_score_matches_class_prior(spark):
    rows = [
        (doc_id, "kalo mi", "rare" if doc_id % 10 == 0 else "usual")
        for doc_id in range(5000)
    ]
    model = language.train(make_documents_df(spark, rows), max_examples=600)
    prediction = language.identify(make_documents_df(spark, rows[:1]), model).first()
    assert (prediction.lang_pred, prediction.score) == (
        "usual",
        pytest.approx(0.9, abs=0.04),
    )


def test_held_out_labels_and_source_column_do_not_affect_predictions(spark, tmp_path):
    docs_df = make_documents_df(spark, make_corpus(200))
    tampered_df = docs_df.withColumns(
        {
            "lang": F.when(~in_fold(4, 2), F.col("lang")).otherwise("xx"),
            "source": F.lit("x"),
        }
    )
    expected, actual = (
        rows_of(queries.language_id(spark, write_tables(tmp_path / name, documents=df)))
        for name, df in (("honest", docs_df), ("tampered", tampered_df))
    )
    assert_same_rows(actual, expected)


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    rng = random.Random(4)
    model = language.train(
        with_conflicting_columns(
            make_documents_df(spark, make_corpus(200) + make_edge_case_rows())
        )
    )
    mixed_language_row = (
        7,
        generate_text(rng, 20) + " " * 100_000 + generate_text(rng, 20_000, "east"),
    )
    rows = language.identify(
        with_conflicting_columns(
            make_documents_df(spark, [*make_edge_case_rows(), mixed_language_row])
        ),
        model,
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0.0)] * 3
    assert [row.lang_pred for row in rows[5:]] == [
        "north",
        "north",
        "south",
        "north",
        "south",
        "east",
    ]
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in rows)
    assert language.identify(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([(1, "kalo mi", "north")], ("north", 1.0))],
)
def test_trains_on_empty_or_single_language_corpus(spark, rows, expected):
    predictions_df = language.identify(
        make_documents_df(spark, [(2, "zado")]),
        language.train(make_documents_df(spark, rows)),
    )
    assert rows_of(predictions_df.select("lang_pred", "score")) == [expected]
