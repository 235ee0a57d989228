"""Test Stupid Backoff scoring against hand-computed values, a pure Python reference and SQL."""

import math
import random
from collections import Counter

import duckdb
import pytest

from mergelens.llm import backoff, queries
from tests.comparison import assert_same_rows, rows_of
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_helpers import reference_word_spans

TINY_SIZING = backoff.ShardingConfig(block_words=1, shard_words=10_000)
LOW_FAN_IN_SIZING = TINY_SIZING._replace(fan_in=2)


def tokenize(text):
    return [word for word, _, _ in reference_word_spans(text or "")]


def count_ngrams(words):
    """Count n-grams up to order 4. The empty n-gram holds the total word count."""
    return Counter(
        tuple(words[start : start + n])
        for n in range(5)
        for start in range(len(words) - max(0, n - 1))
    )


def reference_score(doc_id, words, counts, order):
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while len(ngram) > 1 and not counts[ngram]:
            ngram = ngram[1:]
            log_score = log_score + math.log(0.4)
        smoothing = len(ngram) == 1
        log_score += math.log(
            (counts[ngram] + smoothing) / (counts[ngram[:-1]] + smoothing)
        )
    oov_count = sum(not counts[word,] for word in words)
    return (
        doc_id,
        len(words),
        oov_count,
        log_score,
        math.exp(-log_score / len(words)) if words else None,
    )


def assert_close(df, expected):
    """Assert that the rows match, allowing for accumulated floating-point error."""
    actual, expected = (
        sorted(rows, key=lambda row: str(row[:3])) for rows in (rows_of(df), expected)
    )
    assert actual == [
        tuple(value and pytest.approx(value, rel=1e-9) for value in row)
        for row in expected
    ]


def make_corpus():
    """Build a corpus in which a third of the documents share a passage and some are shorter than an n-gram."""
    rng = random.Random(13)
    passage = generate_text(rng, 30)
    return [
        (
            doc_id,
            generate_text(rng, rng.choice([1, 2, 3, 400]))
            + f" {passage}" * (doc_id % 3 == 0),
        )
        for doc_id in range(150)
    ]


def test_scores_match_hand_computed_values(spark):
    rows = rows_of(
        backoff.score(
            make_documents_df(spark, [(1, "a b c d"), (2, "A b, c. b x")])
        ).orderBy("doc_id")
    )
    first_score = (2 / 6) * (1 / 1) * (1 / 1) * (0.16 * 1 / 6)
    second_score = (2 / 5) * (1 / 1) * (1 / 1) * (0.16 * 2 / 5) * (0.16 * 1 / 5)
    assert rows[0] == pytest.approx(
        (1, 4, 1, math.log(first_score), first_score ** (-1 / 4))
    )
    assert rows[1] == pytest.approx(
        (2, 5, 1, math.log(second_score), second_score ** (-1 / 5))
    )


@pytest.mark.parametrize(
    ("order", "sizing"), [(1, TINY_SIZING), (4, TINY_SIZING), (3, LOW_FAN_IN_SIZING)]
)
def test_leave_one_out_scores_match_reference_across_blocks_and_shards(
    spark, order, sizing
):
    rows = make_corpus() + make_edge_case_rows()
    tokenized_docs = [
        (row[0], words, count_ngrams(words))
        for row in rows
        for words in [tokenize(row[1])]
    ]
    counts, expected = Counter(), []
    for _, _, doc_counts in tokenized_docs:
        counts.update(doc_counts)
    for doc_id, words, doc_counts in tokenized_docs:
        counts.subtract(doc_counts)
        expected.append(reference_score(doc_id, words, counts, order))
        counts.update(doc_counts)
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).repartition(4)
    assert_close(backoff.score(docs_df, order, sizing=sizing), expected)


@pytest.mark.parametrize(
    ("trusted", "sizing"),
    [
        (make_corpus()[:40], TINY_SIZING),
        (make_corpus(), LOW_FAN_IN_SIZING),
        ([], TINY_SIZING),
    ],
)
def test_scores_against_trusted_corpus_match_reference(spark, trusted, sizing):
    rows = make_corpus() + make_edge_case_rows()
    counts = sum((count_ngrams(tokenize(text)) for _, text in trusted), Counter())
    count_tables = backoff.count_ngrams(
        make_documents_df(spark, trusted).repartition(5), sizing=sizing
    )
    actual_df = backoff.score_against(
        make_documents_df(spark, rows).repartition(3), count_tables, sizing=sizing
    )
    assert_close(
        actual_df,
        [reference_score(row[0], tokenize(row[1]), counts, 3) for row in rows],
    )


def test_sample_documents_match_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    assert_close(
        queries.backoff_scores(spark, sample_dir),
        connection.sql(queries.BACKOFF_SCORES_SQL).fetchall(),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "...")]])
def test_handles_corpus_with_no_words(spark, rows):
    assert_same_rows(
        rows_of(backoff.score(make_documents_df(spark, rows))),
        [(doc_id, 0, 0, 0.0, None) for doc_id, _ in rows],
    )
