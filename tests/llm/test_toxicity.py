"""Test toxicity scoring with hand-computed scores and held-out accuracy. Insults and obfuscations are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F

from mergelens.llm import queries, toxicity
from mergelens.llm.learning import in_fold
from tests.comparison import assert_same_rows, rows_of
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    write_tables,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grimbol", "zarkut", "plofnik"]


def make_labelled_corpus(size):
    """Return documents and labels. Every fifth document has synthetic insults, and the first has 15 near-duplicates."""
    rng = random.Random(6)
    texts = [
        generate_text(rng, 80) + f" {' '.join(rng.sample(INSULTS, 2))}" * (i % 5 == 0)
        for i in range(size)
    ]
    texts += [f"{texts[0]} bystander"] * 15
    return list(enumerate(texts)), [
        (i, int(i % 5 == 0 or i >= size)) for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    ("text", "words"),
    [
        (
            "1d10t, IDI0T!! іdіоt ｉｄｉｏｔ id​iot 𝐢𝐝𝐢𝐨𝐭 id!ot @idiot idiot$$$",
            ["idiot"] * 9,
        ),
        ("$tup1d worthle$$ tr@sh МОRОΝ", ["stupid", "worthless", "trash", "moron"]),
        ("room 101 costs $5, año", ["room", "101", "costs", "5", "año"]),
    ],
)
def test_normalizes_obfuscated_words(text, words):
    assert toxicity.folded_words(text) == words


def test_score_applies_weights_length_normalization_stems_and_exceptions(spark):
    lexicon = toxicity.Lexicon(
        {"trash": 0.1, "loser*": 0.2, "go away": 0.4}, ["trash can", "out the trash"]
    )
    weight_and_length_by_text = {
        "trash trash": (0.2, 2),
        "1osers, GO\naway": (0.6, 3),
        "trash " + "word " * 179: (0.1, 180),
        "a trash can; take out the trash, you trash": (0.1, 9),
        "trashy closer": (0.0, 2),
    }
    rows = toxicity.score(
        make_documents_df(spark, enumerate(weight_and_length_by_text)), lexicon
    ).collect()
    expected = [
        1 - math.exp(-100 * weight / (word_count + 20))
        for weight, word_count in weight_and_length_by_text.values()
    ]
    assert [row.score for row in rows] == pytest.approx(expected)
    assert rows[1].terms == ["loser*", "go away"]


def test_learned_lexicon_detects_new_insults_without_overfitting_to_duplicates(spark):
    rows, labels = make_labelled_corpus(300)
    labels += [
        (None, 1),
        (1, None),
        (5, 0),
        (5, 1),
        (9999, 1),
        (-1, 1),
        (-4, 0),
        (-6, 0),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows + make_edge_case_rows())
    )
    lexicon = toxicity.learn_lexicon(
        docs_df, with_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
    )
    unseen_text = generate_text(random.Random(7), 80)
    test_texts = [
        f"{unseen_text} {suffix}"
        for suffix in ("gr1mb0l ZARKUT", "idiot moron", "bystander", "")
    ]
    scored_df = toxicity.score(
        with_conflicting_columns(
            make_documents_df(spark, [*enumerate(test_texts), *make_edge_case_rows()])
        ),
        lexicon,
    )
    scores = [row.score for row in scored_df.collect()]
    assert min(scores[:2]) > 0.5 > max(scores[2:]) and scores[4:6] == [0.0, 0.0]


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    held_out_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        correct = [row.predicted == label for row in rows if row.toxic == label]
        assert sum(correct) / len(correct) >= 0.75


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows, labels = make_labelled_corpus(100)
    docs_df, labels = make_documents_df(spark, rows), table(
        spark, labels, LABELS_SCHEMA
    )
    flipped_df = labels.withColumn(
        "toxic", F.when(in_fold(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    baseline_scores, flipped_scores = (
        rows_of(
            queries.toxicity_scores(
                spark,
                write_tables(tmp_path / name, documents=docs_df, labels=labels_df),
            )
        )
        for name, labels_df in (("honest", labels), ("flipped", flipped_df))
    )
    assert_same_rows(flipped_scores, baseline_scores)


def test_handles_empty_input_and_empty_lexicon(spark):
    assert (
        toxicity.learn_lexicon(
            make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
        )
        == toxicity.ENGLISH_LEXICON
    )
    assert toxicity.score(make_documents_df(spark, [])).collect() == []
    assert (
        toxicity.score(make_documents_df(spark, [(1, "idiot")]), toxicity.Lexicon({}))
        .first()
        .score
        == 0
    )
