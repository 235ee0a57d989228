"""Byte-pair encoding by dynamic programming over prefixes, without replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that
encoding the pair's text returns the same two tokens. Each prefix of a word therefore has a unique last
token: the in-vocabulary suffix that is compatible with the last token of the preceding text. An Aho-Corasick
automaton finds these suffixes in one pass, and the token ids are recovered by backtracking from the end.
The running time is linear in the word length.

The vocabulary is the ``tokenizer.json`` of a byte-level BPE, and the ids match those of the tokenizers
library. The merges are never passed to that library; see ``_PreTokenizer`` for how it is used.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, pre_tokenizers

from mergelens.llm.batches import (
    Columns,
    annotate,
    to_list_array,
    lengths_to_offsets,
    prepare_workers,
)

_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_LENGTH = 40
_DECODE_BATCH_SIZE = 64

# Offset added to a word's last byte when the vocabulary uses an end-of-word suffix.
_WORD_END_SHIFT = 256

# Pre-tokenization pattern for byte-level vocabularies that do not define their own.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NORMALISERS = {
    **{form: partial(unicodedata.normalize, form) for form in ("NFC", "NFD")},
    "Lowercase": lambda text: text.replace("Σ", "σ").lower(),
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_PROBE_TEXT = "It's  9.50\t €,\nnäive 世界! \r\n\nEnd.\n"


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused code point above 255."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    substitutes = iter(sorted(char for char in alphabet if ord(char) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


@cache
def _is_unicode_stable(character: str) -> bool:
    """Return whether this character is normalised and split identically in all Unicode versions in use."""
    return (
        unicodedata.ucd_3_2_0.category(character) != "Cn"
        or unicodedata.category(character)[0] in "PS"
    )


class _PreTokenizer:
    """Normalises text and splits it into words according to the tokenizer settings.

    The tokenizers library is several times slower, so it is only a fallback: for texts with characters recent
    enough that its Unicode tables may differ from Python's, or for all texts if the settings are uncommon.
    """

    def __init__(self, settings: dict, tokenizer: Tokenizer):
        def get_steps(section: str, sequence_key: str) -> list[dict]:
            return (
                settings[section].get(sequence_key, [settings[section]])
                if settings[section]
                else []
            )

        split_steps = get_steps("pre_tokenizer", "pretokenizers")
        if not split_steps or split_steps[-1]["type"] != "ByteLevel":
            raise ValueError("Only byte-level vocabularies are supported.")
        normalisers = [
            step
            for step in get_steps("normalizer", "normalizers")
            if step != _COLLAPSE_WHITESPACE
        ]
        self._library = tokenizer
        self._normalisers = [_NORMALISERS.get(step["type"]) for step in normalisers]
        self._word = regex.compile(
            split_steps[0].get("pattern", {}).get("Regex", _DEFAULT_WORD_PATTERN)
        )
        has_one_pattern = (
            len(split_steps) - 1 + split_steps[-1].get("use_regex", True) == 1
        )
        self._is_common = (
            has_one_pattern
            and all(self._normalisers)
            and self._own(_PROBE_TEXT) == self._by_library(_PROBE_TEXT)
        )

    def _own(self, text: str) -> list[str]:
        for normalise in self._normalisers:
            text = normalise(text)
        return self._word.findall(text, concurrent=False)

    def _by_library(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        byte_decoder = decoders.ByteLevel()
        return [
            byte_decoder.decode([word])
            for word, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def __call__(self, text: str) -> list[str]:
        use_fast_path = self._is_common and (
            text.isascii() or all(map(_is_unicode_stable, set(text)))
        )
        return self._own(text) if use_fast_path else self._by_library(text)


class _BoundedCache(dict):
    """Caches a function's results for short keys, evicting all entries when full."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        result = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = result
        return result


class Codec:
    """BPE encoder and decoder for one vocabulary. Raises ``ValueError`` if the vocabulary is unsupported."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(settings | empty_model))
        self._split = _PreTokenizer(settings, tokenizer)
        self._decoder = tokenizer.decoder

        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options += [
            token["normalized"] and settings["normalizer"] for token in added_tokens
        ]
        if (
            "merges" not in model
            or any(unsupported_options)
            or not model["vocab"].keys() >= set(_bytes_to_unicode())
        ):
            raise ValueError(
                "Only plain BPE vocabularies with a token for every byte are supported."
            )

        self._specials = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._specials).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )
        self._marks_word_ends = bool(model.get("end_of_word_suffix"))
        self._load_merges(model)
        self._pairs = _BoundedCache(lambda pair: self._compatible(*pair))
        self._words = _BoundedCache(self._encode_word)

    def _load_merges(self, model: dict) -> None:
        """Index the merges and build the automaton from the tokens whose text encodes back to the same token."""
        vocab = model["vocab"]
        word_end_suffix = model.get("end_of_word_suffix")
        token_texts = {}
        for byte, char in enumerate(_bytes_to_unicode()):
            token_texts[vocab[char]] = chr(byte)
            if word_end_suffix:
                token_texts[vocab[char + word_end_suffix]] = chr(byte + _WORD_END_SHIFT)
        self._merge_ranks, self._origins = {}, [(-1, 0, 0)] * len(self._names)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        rank_by_token = {
            left + right: rank for rank, (left, right) in enumerate(merges)
        }
        for rank, parts in enumerate(merges):
            if rank_by_token["".join(parts)] != rank or any(
                rank_by_token.get(part, -1) > rank for part in parts
            ):
                raise ValueError(
                    "Each token must come from one merge of earlier tokens."
                )
            left, right, token_id = (
                vocab[parts[0]],
                vocab[parts[1]],
                vocab["".join(parts)],
            )
            if (
                left in token_texts
                and right in token_texts
                and self._compatible(left, right)
            ):
                token_texts[token_id] = token_texts[left] + token_texts[right]
            self._merge_ranks[left, right], self._origins[token_id] = rank, (
                rank,
                left,
                right,
            )

        self._suffixes = ahocorasick.Automaton()
        for token_id, token_text in token_texts.items():
            self._suffixes.add_word(token_text, (token_id, len(token_text)))
        self._suffixes.make_automaton()

    def _compatible(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        merge_ranks = self._merge_ranks
        origins = self._origins
        rank_limit = math.inf
        while merge_ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, left_inner), (right_rank, right_inner, _) = (
                origins[left],
                origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False

    def _encode_word(self, word: str) -> bytes:
        word = word.encode().decode("latin-1")
        if self._marks_word_ends:
            word = word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)
        is_compatible = self._pairs
        last_tokens = []
        prefix_end = -1
        for end, suffix in self._suffixes.iter(word):
            if end > prefix_end:
                token_id, length = suffix
                if (
                    length > end
                    or is_compatible[last_tokens[end - length][0], token_id]
                ):
                    last_tokens.append(suffix)
                    prefix_end = end
        ids = array("i")
        while prefix_end >= 0:
            token_id, length = last_tokens[prefix_end]
            ids.append(token_id)
            prefix_end -= length
        ids.reverse()
        return ids.tobytes()

    def _encode_text(self, text: str) -> bytes:
        segments = self._special.split(text)
        segments[::2] = (
            b"".join(map(self._words.__getitem__, self._split(segment)))
            for segment in segments[::2]
        )
        segments[1::2] = (
            array("i", [self._specials[token]]).tobytes() for token in segments[1::2]
        )
        return b"".join(segments)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids for each text."""
        encoded = [np.frombuffer(self._encode_text(text), np.int32) for text in texts]
        return to_list_array(
            lengths_to_offsets(list(map(len, encoded))), np.concatenate(encoded)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        unknown_id = len(self._names) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._names.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets]
            tokens = tokens.drop_null()
        token_lists = to_list_array(offsets, tokens)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Build the codec once per Python worker, so that it and its caches are reused across tasks."""
    return Codec(definition)


def _broadcast_vocabulary(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Validate and broadcast the vocabulary file, which only needs to exist on the driver."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    _get_codec(definition)
    return spark.sparkContext.broadcast(definition)


def encode(docs: DataFrame, tokenizer_path: str, round_trip: bool = False) -> DataFrame:
    """Add an ``ids`` column of token ids and, if ``round_trip`` is set, a ``decoded`` column in the same pass.

    No truncation, padding or extra tokens are applied. A special token that appears in a text maps to its own id.
    A null or empty text produces no ids. Every row gets a result, including duplicates.
    """
    vocab_broadcast = _broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: list[str]) -> Columns:
        codec = _get_codec(vocab_broadcast.value)
        ids = codec.encode(texts)
        return (
            {"ids": ids, "decoded": codec.decode(ids)} if round_trip else {"ids": ids}
        )

    return annotate(
        docs,
        encode_batch,
        "ids array<int>, decoded string" if round_trip else "ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. Null and unknown ids are skipped,
    and a null or empty list decodes to an empty string.
    """
    prepare_workers(encoded_df.sparkSession)
    vocab_broadcast = _broadcast_vocabulary(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), _DECODE_BATCH_SIZE):
                yield _get_codec(vocab_broadcast.value).decode(
                    ids.slice(start, _DECODE_BATCH_SIZE)
                )

    return encoded_df.withColumn(
        "decoded",
        F.arrow_udf(decode_batches, "string")(F.col("ids").cast("array<long>")),
    )
