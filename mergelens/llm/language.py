"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

Spark computes document frequencies over all labelled documents and builds the feature vectors. The weights
are fitted with follow-the-regularised-leader (FTRL) on a bounded sample, then calibrated by temperature
scaling on a held-out split of that sample. The model's size depends only on the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.llm.batches import (
    Columns,
    annotate,
    map_partitions,
    rebatch_by_text_size,
    sanitize_text,
)
from mergelens.llm.learning import (
    SPARSE_FIELDS,
    Ftrl,
    SparseRows,
    balanced_sample,
    collect_sample,
    fit_temperature,
    prior_shift,
    softmax,
)
from mergelens.llm.words import code_points, build_lowercase_table

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

_CALIBRATION_SHARE = 0.2
_LETTERS = build_lowercase_table("LM")

# Knuth's constant for 32-bit multiplicative hashing.
_GOLDEN_RATIO = 0x9E3779B1


def ngram_counts(texts: Sequence[str]) -> SparseRows:
    """Count the hashed n-grams of lower-cased letters in each text.

    Each run of non-letters is treated as a single space, as are the start and end of the text.
    """
    codes, bounds = code_points(texts)
    letters = _LETTERS(codes)
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[bounds[:-1]] = True
    key_dtype = np.uint32 if len(bounds) * FEATURES < 2**32 else np.uint64
    row_start_keys = np.arange(len(bounds), dtype=key_dtype) << FEATURE_BITS
    letters = letters[keep_mask] + 1
    row_keys = np.repeat(row_start_keys[:-1], np.diff(bounds))[keep_mask]

    keys = []
    hashes = np.zeros(len(letters) + 1, np.uint32)
    for offset in range(LONGEST_NGRAM):
        hashes = (hashes[:-1] + letters[offset:]) * _GOLDEN_RATIO
        in_same_text = row_keys[offset:] == row_keys[: len(hashes)]
        keys.append((row_keys[offset:] | (hashes >> (32 - FEATURE_BITS)))[in_same_text])
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return SparseRows(
        np.searchsorted(unique_keys, row_start_keys),
        (unique_keys % FEATURES).astype(np.intp),
        counts,
    )


def tf_idf(texts: Sequence[str], idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear term frequency."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.features)
    norms = np.sqrt(counts.row_sums(values**2), dtype=np.float32)
    return counts._replace(values=values / counts.spread(norms))


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every feature over ``docs``, pre-aggregating counts per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freq = np.zeros(FEATURES, np.int64)
        for batch in rebatch_by_text_size(batches):
            np.add.at(doc_freq, ngram_counts(batch["text"].to_pylist()).features, 1)
        feature_ids = np.flatnonzero(doc_freq)
        yield {"feature": feature_ids, "documents": doc_freq[feature_ids]}

    partial_counts = map_partitions(
        docs.select(sanitize_text()), count_partition, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freq = np.zeros(FEATURES)
    doc_freq[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    # Every text contains the space unigram, so the maximum frequency equals the document count.
    return (1 + np.log((1 + doc_freq.max()) / (1 + doc_freq))).astype(np.float32)


class LanguageModel(NamedTuple):
    """A language classifier. ``weights`` has one row per language and one column per entry in ``features``."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    shift: np.ndarray | float = 0.0

    def predict(self, texts: Sequence[str]) -> Columns:
        """Return the most likely language of each text and its calibrated probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        feature_to_column = np.zeros(FEATURES, np.int32)
        feature_to_column[self.features] = np.arange(1, len(self.features) + 1)
        rows = tf_idf(texts, self.idf)
        rows = rows._replace(features=feature_to_column.take(rows.features))
        logits = rows.logits(np.pad(self.weights, ((0, 0), (1, 0))))
        probabilities = softmax(logits / self.temperature + self.shift)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        class_names = np.array([*self.languages, UNDETERMINED], object)
        return {
            "lang_pred": class_names[
                np.where(has_letter, probabilities.argmax(axis=1), -1)
            ],
            "score": probabilities.max(axis=1) * has_letter,
        }


def train(
    docs: DataFrame, max_examples: int = 6000, optimiser: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    Training and calibration use at most ``max_examples`` full texts, with an equal quota per language;
    increase it as the number of languages grows. Rows are not deduplicated. If there is no training
    data, the model predicts ``und`` for every text.
    """
    labelled = docs.select(
        "doc_id", sanitize_text(), F.col("lang").cast("string").alias("label")
    )
    labelled = labelled.filter(F.col("label").isNotNull())
    idf = inverse_document_frequencies(labelled)
    broadcast_idf = docs.sparkSession.sparkContext.broadcast(idf)

    sample = balanced_sample(labelled, max_examples, "doc_id", "text").filter(
        F.col("text").rlike(r"\p{L}")
    )
    vectors = annotate(
        sample,
        lambda texts: tf_idf(texts, broadcast_idf.value).columns(),
        SPARSE_FIELDS,
    )
    examples = collect_sample(vectors.drop("text"), max_examples)
    if not len(examples):
        return LanguageModel(
            [], idf, np.empty(0, np.intp), np.empty((0, 0), np.float32)
        )

    rows = SparseRows.from_table(examples)
    languages, first_indices, labels = np.unique(
        examples["label"].to_numpy(), return_index=True, return_inverse=True
    )
    held_out = np.arange(len(labels)) >= len(labels) * (1 - _CALIBRATION_SHARE)
    held_out[first_indices] = False
    weights = optimiser.fit(
        rows.take(np.flatnonzero(~held_out)),
        labels[~held_out],
        len(languages),
        FEATURES,
    )
    temperature = fit_temperature(
        rows.take(np.flatnonzero(held_out)).logits(weights), labels[held_out]
    )
    active_features = np.flatnonzero(weights.any(axis=0))
    shift = prior_shift(examples, labels, len(languages))
    return LanguageModel(
        languages.tolist(),
        idf,
        active_features,
        weights[:, active_features],
        temperature,
        shift,
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text as the only input.

    Texts that are null, empty or contain no letters get ``und`` with score 0. Ties go to the first
    language in sort order. Returns one row per input row, including duplicates.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
