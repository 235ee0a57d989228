"""Corpus pipeline: language filtering, near-deduplication, decontamination, secret redaction and tokenization.

Each stage takes a session, the previous stage's output and the input table directory. Every stage except
the last returns only the ``documents`` columns. Empty input produces empty output. Each result is
materialized to shared storage, so losing an executor reruns only that executor's tasks, and an
interrupted job reruns only its current stage::

    spark-submit corpus_pipeline.py --tables data/corpus --output data/tokens
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.llm import bpe, decontamination, language, secret_scan, simhash
from mergelens.llm.queries import read_table, tokenizer_path
from mergelens.session import build_session, new_scratch_dir, materialize_as_parquet
from mergelens.sources.folders import Folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5

# Inputs below this size per core have too few row groups to use every core, so they are repartitioned first.
_SMALL_INPUT_BYTES_PER_CORE = 8 * 1024**2


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or scores below ``MIN_LANGUAGE_SCORE``.

    The model is trained on documents with a ``lang`` label and predicts it for the rest. If none are
    labeled, every document containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    model = language.train(docs)
    is_accepted = (
        F.col("score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else F.col("text").rlike(r"\p{L}")
    )
    accepted_docs = language.identify(docs.select(DOCUMENT_COLUMNS), model).filter(
        is_accepted
    )
    return accepted_docs.withColumn(
        "lang", F.coalesce(F.col("lang").cast("string"), "lang_pred")
    ).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest id. Texts that are null or have no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap at least half of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    redacted_columns = {
        "text": F.coalesce("redacted", "text"),
        "n_chars": F.coalesce(F.length("redacted"), "n_chars"),
    }
    return (
        secret_scan.redact(docs.select(DOCUMENT_COLUMNS))
        .withColumns(redacted_columns)
        .select(DOCUMENT_COLUMNS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids and decoded text. Null or empty text produces no tokens."""
    encoded = bpe.encode(
        docs.select(DOCUMENT_COLUMNS), tokenizer_path(), round_trip=True
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "ids", "decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if (
        Folder(spark, sf_dir).bytes_in("documents.parquet")
        < cores * _SMALL_INPUT_BYTES_PER_CORE
    ):
        return materialize_as_parquet(docs.repartition(cores), "documents")
    return docs


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Write each stage's result to ``<output_dir>/<stage>.parquet`` and return the results by stage name.

    Each result is written to a temporary path and renamed on completion. Stages with existing output are
    skipped, so rerunning resumes an interrupted job. Use a new ``output_dir`` for different documents.
    """
    output = Folder(spark, output_dir)
    results = {}
    docs = _read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not output.has(f"{name}.parquet"):
            temp_name = f"_unfinished-{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output.path}/{temp_name}")
            output.rename(temp_name, f"{name}.parquet")
        docs = results[name] = read_table(spark, output.path, name)
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to ``documents`` and return the token ids of the cleaned corpus."""
    *_, encoded = build(spark, sf_dir, new_scratch_dir(spark, "corpus")).values()
    return encoded


def main(argv: Sequence[str] | None = None) -> None:
    """Build or resume a corpus, and print how many documents each stage kept."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables",
        metavar="PATH",
        required=True,
        help="the folder of documents and benchmark",
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        required=True,
        help="a new folder, or that of a stopped job",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    input_count = read_table(spark, args.tables, "documents").count()
    for name, result in build(spark, args.tables, args.output).items():
        output_count = result.count()
        print(f"{name}: kept {output_count} of {input_count}")
        input_count = output_count


if __name__ == "__main__":
    main()
