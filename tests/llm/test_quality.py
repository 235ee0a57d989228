"""Test the co-trained quality classifier using held-out accuracy. Low-quality texts are intentionally corrupted."""

import random

import pytest
from pyspark.sql import functions as F

from mergelens.llm import quality, queries
from tests.comparison import rows_of
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    held_out_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    rows = held_out_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert sum(row.predicted == row.quality for row in rows) / len(rows) > 0.95
    for score_col in ("content_score", "metadata_score", "score"):
        assert (
            sum((row[score_col] - row.quality) ** 2 for row in rows) / len(rows) < 0.06
        )


def test_co_training_propagates_labels_from_content_to_metadata_view(spark):
    """Uppercase text is labelled low quality. Documents from source ``farm`` are unlabelled but all uppercase."""
    rng, rows = random.Random(12), []
    for doc_id in range(1200):
        is_low_quality = doc_id % 2
        text = generate_text(rng, 60)
        source = "web" if doc_id < 200 else ("library", "farm")[is_low_quality]
        rows.append((doc_id, text.upper() if is_low_quality else text, "north", source))
    docs_df = make_documents_df(spark, rows)
    labels_df = table(spark, [(i, 1 - i % 2) for i in range(200)], LABELS_SCHEMA)

    def compute_metadata_accuracy(rounds):
        scores_df = quality.classify(docs_df, labels_df, rounds=rounds).filter(
            "doc_id >= 200"
        )
        return scores_df.agg(
            F.avg(F.expr("int((metadata_score < 0.5) = (doc_id % 2 = 1))"))
        ).first()[0]

    assert (
        compute_metadata_accuracy(rounds=0) < 0.75
        and compute_metadata_accuracy(rounds=2) > 0.95
    )


def test_handles_edge_case_rows_and_labels(spark):
    labels = [
        (-1, 0),
        (-2, 0),
        (-3, None),
        (-4, 1),
        (-6, 0),
        (-6, 1),
        (None, 1),
        (77, 0),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    rows = rows_of(
        quality.classify(
            docs_df, with_conflicting_columns(table(spark, labels, LABELS_SCHEMA))
        )
    )
    assert len(set(rows)) < len(rows) == len(make_edge_case_rows())
    assert all(0 <= score <= 1 for row in rows for score in row[1:])


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, "kalo")], [(1, 0.5, 0.5, 0.5)])]
)
def test_scores_default_to_one_half_without_labels(spark, rows, expected):
    assert (
        rows_of(
            quality.classify(
                make_documents_df(spark, rows), table(spark, [], LABELS_SCHEMA)
            )
        )
        == expected
    )
