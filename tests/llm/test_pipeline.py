"""Test the corpus pipeline on documents with known issues. The credential is synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from mergelens.llm.queries import tokenizer_path
from tests.comparison import assert_same_rows, rows_of
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
    write_tables,
)
from tests.llm.test_decontamination import BENCHMARK_SCHEMA, BENCHMARK_TEXT


def write_input_tables(spark, tables_dir, rows):
    return write_tables(
        tables_dir,
        documents=make_documents_df(spark, rows),
        benchmark=table(spark, [(1, BENCHMARK_TEXT)], BENCHMARK_SCHEMA),
    )


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(15)
    clean_rows = [
        (doc_id, generate_text(rng, 600, lang), lang)
        for doc_id, lang in enumerate(["north", "south"] * 15)
    ]
    text_before_secret = generate_text(rng, 90)
    unlabelled_text = generate_text(rng, 90, "south")
    dirty_rows = [
        (100, "12345 ...", "north"),
        (101, clean_rows[0][1], "north"),
        (102, clean_rows[1][1] + " za", "south"),
        (
            103,
            f"{generate_text(rng, 90)} {BENCHMARK_TEXT[42:]} {generate_text(rng, 9)} {BENCHMARK_TEXT[:37]}",
            "north",
        ),
        (104, f"{text_before_secret} password=made-up-for-the-test", "north"),
        (105, unlabelled_text, None),
    ]
    result_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, clean_rows + dirty_rows)
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    retained_rows = [
        *clean_rows,
        (104, f"{text_before_secret} [SECRET]", "north"),
        (105, unlabelled_text, "south"),
    ]
    expected = [
        (doc_id, lang, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text, lang in retained_rows
    ]
    assert_same_rows(rows_of(result_df.select("doc_id", "lang", "ids")), expected)


@pytest.mark.parametrize(
    ("place", "dropped"), [(0, [0, 1, 2]), (1, [0, 5]), (2, []), (3, []), (4, [])]
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, place, dropped):
    _, stage = corpus_pipeline.STAGES[place]
    docs_df = make_documents_df(spark, make_edge_case_rows())
    result_df = stage(
        spark,
        with_conflicting_columns(docs_df),
        write_input_tables(spark, tmp_path, []),
    )
    retained_rows = [
        row for i, row in enumerate(make_edge_case_rows()) if i not in dropped
    ]
    if stage is corpus_pipeline.encode_tokens:
        assert [(row.doc_id, row.n_tokens > 0) for row in result_df.collect()] == [
            (row[0], bool(row[1])) for row in retained_rows
        ]
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_same_rows(
            rows_of(result_df.drop("lang")),
            [row[:2] + row[3:] for row in retained_rows],
        )


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, [(1, "kalo"), (2, "42"), (3, None)])
    filtered_df = corpus_pipeline.keep_identified_languages(
        spark, docs_df, str(tmp_path)
    )
    assert rows_of(filtered_df.select("doc_id", "lang")) == [(1, "und")]


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).collect()
        == []
    )


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.selectExpr("CAST(raise_error('stopped') AS string) AS text")

    rng = random.Random(16)
    stages = corpus_pipeline.STAGES
    first_text = generate_text(rng, 80)
    second_text = generate_text(rng, 80)
    tables_dir = write_input_tables(
        spark,
        tmp_path,
        [
            (1, first_text),
            (2, first_text),
            (3, second_text),
            (4, "42"),
            (5, BENCHMARK_TEXT),
        ],
    )
    args = ["--tables", tables_dir, "--output", str(tmp_path / "output")]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.main(args)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    corpus_pipeline.main(args)

    assert re.findall(r"kept (\d of \d)", capsys.readouterr().out) == [
        "4 of 5",
        "3 of 4",
        "2 of 3",
        "2 of 2",
        "2 of 2",
    ]
    encoded_df = spark.read.parquet(f"{tmp_path}/output/bpe_encoding.parquet")
    assert_same_rows(rows_of(encoded_df.select("doc_id")), [(1,), (3,)])
