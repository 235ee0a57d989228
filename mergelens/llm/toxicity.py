"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on deobfuscated text.

A text's ``density`` is its total match weight per hundred words, and its score is ``1 - exp(-density)``.
This treats each match as independent evidence, which makes the log-likelihood of the labels concave in the
weights. ``learn_lexicon`` learns terms and weights for any language from labelled documents.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergelens.llm.batches import (
    Columns,
    annotate,
    map_partitions,
    lengths_to_offsets,
    rebatch_by_text_size,
    sanitize_text,
)
from mergelens.llm.learning import (
    SPARSE_FIELDS,
    SparseRows,
    binary_labels,
    collect_sample,
    sample_labelled_docs,
)
from mergelens.session import get_parallelism, materialize_as_parquet

# Added to every word count, so that a single match in a short text does not produce an extreme density.
PADDING_WORDS = 20

# Cyrillic, Greek and phonetic homoglyphs of each Latin letter, covering both upper and lower case.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEETSPEAK_TABLE = str.maketrans(SUBSTITUTIONS)
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_STEM_LENGTHS = range(3, 9)
_MIN_LIFT = 5
_FIT_STEPS = 150


class _FoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first use."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        category = unicodedata.category(chr(code))
        if category[0] in "LMN":
            lower = char.lower()[0]
            latin_letters = (
                _HOMOGLYPH_TO_LETTER.get(variant)
                for variant in (char, lower, char.upper())
            )
            self[code] = next(filter(None, latin_letters), lower)
        else:
            self[code] = "" if category == "Cf" else " "
        return self[code]


_FOLDING_TABLE = _FoldingTable()


def _decode_leetspeak(match: re.Match) -> str:
    """Decode a run of digits and symbols as leetspeak if it is adjacent to a letter."""
    run, text, (start, end) = match[0], match.string, match.span()
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if not (follows_letter or precedes_letter):
        return run
    if not (follows_letter and precedes_letter):
        run = re.sub(r"[@!]+|\${3,}", " ", run)
    return run.translate(_LEETSPEAK_TABLE)


def folded_words(text: str) -> list[str]:
    """Split text into lowercase words, removing invisible characters and normalising homoglyphs and leetspeak.

    Standalone numbers are preserved. At a word boundary, ``@``, ``!`` and three or more ``$`` are treated
    as punctuation. Accents are also preserved, since they distinguish words in most languages.
    """
    return (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, unicodedata.normalize("NFKC", text))
        .translate(_FOLDING_TABLE)
        .split()
    )


class Lexicon(NamedTuple):
    """Weighted terms, plus an allowlist of phrases in which matches are ignored.

    Both match whole words; a trailing ``*`` makes the last word a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# Seed lexicon for English: common insults and the benign phrases that contain them.
ENGLISH_LEXICON = Lexicon(
    {
        "asshole*": 2.0,
        "bastard*": 1.5,
        "bitch*": 2.0,
        "cretin*": 1.5,
        "dumb": 0.5,
        "dumbass*": 2.0,
        "fuck*": 2.0,
        "go to hell": 2.0,
        "idiot*": 1.5,
        "imbecile*": 1.5,
        "jerk": 1.0,
        "kill yourself": 4.0,
        "loser*": 1.0,
        "moron*": 1.5,
        "pathetic": 0.5,
        "piece of shit": 3.0,
        "scum*": 1.5,
        "shut up": 0.5,
        "stupid": 1.0,
        "trash": 0.5,
        "worthless": 0.5,
    },
    (
        "bastard file",
        "dumb luck",
        "dumb terminal*",
        "idiot proof",
        "jerk chicken",
        "keep it simple stupid",
        "knee jerk",
        "pathetic fallacy",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash bin*",
        "trash can",
        "trash cans",
        "trash folder",
    ),
)


def _search_key(phrase: str) -> str:
    return f" {' '.join(folded_words(phrase))}{'' if phrase.endswith('*') else ' '}"


class _LexiconMatcher:
    """Matches terms and exceptions with a single automaton. Term ids follow the input order."""

    _EXCEPTION = -1

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        term_ids_by_key = defaultdict(set)
        for term_id, phrase in (
            *enumerate(terms),
            *((self._EXCEPTION, exception) for exception in exceptions),
        ):
            if (key := _search_key(phrase)).strip():
                # Leetspeak "1" is decoded as "i" but can also mean "l", so index both spellings.
                for spelling in (key, key.replace("l", "i")):
                    term_ids_by_key[spelling].add(term_id)
        self._automaton = ahocorasick.Automaton()
        for key, term_ids in term_ids_by_key.items():
            self._automaton.add_word(key, (len(key), tuple(term_ids)))
        self._automaton.make_automaton()

    def _counts(self, words: list[str]) -> Counter:
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = (
            (end - length, -end, term_id)
            for end, (length, term_ids) in matches
            for term_id in term_ids
        )
        counts, exception_end = Counter(), 0
        for _, negated_end, term_id in sorted(spans):
            if term_id == self._EXCEPTION:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                counts[term_id] += 1
        return counts

    def rates(self, texts: Sequence[str]) -> SparseRows:
        """Return each term's matches per hundred words, as one sparse row per text."""
        lengths, term_ids, rates = [], [], []
        for words in map(folded_words, texts):
            counts = self._counts(words)
            lengths.append(len(counts))
            term_ids += counts
            rates += (
                100 * count / (len(words) + PADDING_WORDS) for count in counts.values()
            )
        return SparseRows(
            lengths_to_offsets(lengths), np.array(term_ids, np.intp), np.array(rates)
        )


def score(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for the full text, and the matched ``terms`` in order of appearance.

    All matches outside an exception phrase count, including overlapping ones. Null or empty text scores 0.
    Every row, including duplicates, gets its own result.
    """
    vocab = list(lexicon.weights)
    weights = np.array(list(lexicon.weights.values()), float)
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(
        _LexiconMatcher(vocab, lexicon.exceptions)
    )

    def score_batch(texts: list[str]) -> Columns:
        rates = broadcast_matcher.value.rates(texts)
        terms = pa.ListArray.from_arrays(
            rates.offsets, pa.array(vocab, pa.string()).take(rates.features)
        )
        return {"score": 1 - np.exp(-rates.dot(weights)), "terms": terms}

    return annotate(docs, score_batch, "score double, terms array<string>")


def _candidate_terms(sample: DataFrame, num_clean: int, num_toxic: int) -> list[str]:
    """Return the words and stems that occur in at least two toxic documents and have high lift over clean ones."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches):
            doc_freqs = Counter(), Counter()
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                words = set(folded_words(text))
                stems = {
                    word[:length]
                    for word in words
                    for length in _STEM_LENGTHS
                    if length <= len(word)
                }
                doc_freqs[label].update([*words, *(f"{stem}*" for stem in stems)])
            for label, counts in enumerate(doc_freqs):
                yield {
                    "term": list(counts),
                    "label": [label] * len(counts),
                    "holders": list(counts.values()),
                }

    by_term = map_partitions(
        sample, count_doc_freqs, "term string, label int, holders long"
    ).groupBy("term")
    clean_freq, toxic_freq = (
        F.sum(F.col("holders") * (F.col("label") == label).cast("int"))
        for label in (0, 1)
    )
    is_candidate = (toxic_freq >= 2) & (
        toxic_freq * (num_clean + 1) >= _MIN_LIFT * (clean_freq + 0.5) * num_toxic
    )
    return sorted(
        by_term.agg(is_candidate.alias("telling"))
        .filter("telling")
        .toArrow()["term"]
        .to_pylist()
    )


def _fit_weights(
    rates: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_terms: int,
    l1: float,
):
    """Maximise the penalised likelihood by expectation-maximisation, which keeps weights non-negative.

    Weights are fitted jointly, so a word that only co-occurs with an insult, such as any other word in a
    heavily duplicated toxic document, converges to zero weight.
    """
    weights, base_rate = np.full(num_terms, 0.1), 0.02
    exposure = rates.feature_sums(sample_weights, num_terms) + l1
    for _ in range(_FIT_STEPS):
        weighted_inverse_probs = (
            labels * sample_weights / (1 - np.exp(-rates.dot(weights) - base_rate))
        )
        weights *= rates.feature_sums(weighted_inverse_probs, num_terms) / exposure
        base_rate = max(
            1e-4, base_rate * weighted_inverse_probs.sum() / sample_weights.sum()
        )
    return weights


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    initial: Lexicon = ENGLISH_LEXICON,
    max_examples: int = 8000,
    l1: float = 0.5,
) -> Lexicon:
    """Extend and reweight the ``initial`` lexicon so that ``score`` predicts ``labels.toxic``.

    Training uses at most ``max_examples`` labelled documents, half from each class, which also bounds
    the lexicon size. Null labels and labels with no matching document are ignored; a document with
    conflicting labels is treated as toxic. Initial terms absent from the sample keep their weights.
    If there are no toxic documents, ``initial`` is returned unchanged.
    """
    valid_labels = materialize_as_parquet(binary_labels(labels, "toxic"), "labels")
    sampled_docs = sample_labelled_docs(
        docs.select("doc_id", sanitize_text()), valid_labels, max_examples
    )
    sample = materialize_as_parquet(
        sampled_docs.repartition(get_parallelism(docs.sparkSession)), "toxicity-sample"
    )
    class_counts = dict(sample.groupBy("label").count().collect())
    if 1 not in class_counts:
        return initial

    terms = list(
        dict.fromkeys(
            [
                *initial.weights,
                *_candidate_terms(sample, class_counts.get(0, 0), class_counts[1]),
            ]
        )
    )
    broadcast_matcher = docs.sparkSession.sparkContext.broadcast(
        _LexiconMatcher(terms, initial.exceptions)
    )
    features_df = annotate(
        sample,
        lambda texts: broadcast_matcher.value.rates(texts).columns(),
        SPARSE_FIELDS,
    )
    examples = collect_sample(features_df.drop("text"), max_examples)
    rates = SparseRows.from_table(examples)
    is_toxic, sample_weights = (
        examples[name].to_numpy() for name in ("label", "stands_for")
    )
    weights = _fit_weights(
        rates, is_toxic, sample_weights / sample_weights.min(), len(terms), l1
    ).round(3)
    fitted = {
        terms[term_id]: float(weights[term_id]) for term_id in np.unique(rates.features)
    }
    return initial._replace(
        weights={
            term: weight
            for term, weight in {**initial.weights, **fitted}.items()
            if weight
        }
    )
