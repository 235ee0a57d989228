"""Queries that run each operator over its full input table, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mergelens.llm import (
    backoff,
    bpe,
    decontamination,
    embedding_dedup,
    language,
    pseudonyms,
    quality,
    secret_scan,
    simhash,
    toxicity,
)
from mergelens.llm.learning import in_fold

TOKENIZER_FILE = "word_bpe_49k.json"
KEY_SETTING = "spark.mergelens.pseudonyms.secret"

# Fallback when no key is configured. It is public, so anyone can reverse pseudonyms generated with it.
DEMONSTRATION_KEY = "demonstration"

_GENERIC_SECRETS = ("assign", "access", "hex")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _predicted() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = language.identify(docs, language.train(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for the generic kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _GENERIC_SECRETS
        ),
        F.sha2(format_spans(filter_by_kind(*_GENERIC_SECRETS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a learned lexicon, holding out one of five label folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    lexicon = toxicity.learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", _predicted()
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and near-duplicate group at a cosine similarity of at least 0.9."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each text with the session's key, and count the replacements by kind."""
    key = spark.conf.get(KEY_SETTING, DEMONSTRATION_KEY)

    def count_replacements(kind: str) -> Column:
        return (
            F.size(F.filter("replaced", lambda x: x == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pseudonyms.pseudonymise(
        read_table(spark, data_dir, "documents"), key
    ).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        *(count_replacements(fmt.kind) for fmt in pseudonyms.FORMATS),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer_path(), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and blended quality scores, holding out one of five label folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    scores = quality.classify(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted(),
        "content_score",
        "metadata_score",
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram backoff score and perplexity from leave-one-document-out counts."""
    return backoff.score(read_table(spark, data_dir, "documents"), order=3, alpha=0.4)


BACKOFF_SCORES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        regexp_replace(lower(coalesce(text, '')), '[\x{3040}-\x{9FFF}]', ' \0 ', 'g'), '[\p{L}\p{M}\p{N}]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ngrams AS (
    SELECT *, lag(word) OVER reading AS back1, lag(word, 2) OVER reading AS back2
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(back1) OVER (PARTITION BY back1, word)
            - count(back1) OVER (PARTITION BY back1, word, doc_id) AS c2,
        count(back2) OVER (PARTITION BY back2, back1, word)
            - count(back2) OVER (PARTITION BY back2, back1, word, doc_id) AS c3
    FROM ngrams
), scored AS (
    SELECT doc_id, c1, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER reading
        WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER reading
        ELSE pow(0.4, least(place, 3) - 1) * (c1 + 1) / (c0 + 1) END AS score
    FROM counted WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (c1 = 0) AS n_unknown,
    coalesce(sum(ln(score)), 0) AS log_score, exp(-avg(ln(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that cover at least half of a benchmark item with matching spans of five or more words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(
        docs, benchmark, min_tile=5, min_coverage=0.5
    )
