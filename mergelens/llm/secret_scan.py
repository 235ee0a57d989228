"""Detect and redact secrets using a keyword prefilter, anchored regexes and checksum validation.

A single Aho-Corasick pass over the normalised text finds every candidate start offset. Each rule's regex
runs only at those offsets, so the cost is nearly independent of the number of rules. Formats with an
embedded checksum must also pass validation, which filters out placeholder keys in documentation.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from mergelens.llm.batches import Columns, annotate

SPANS_FIELD = "secrets array<struct<kind: string, start: long, end: long>>"

# Encoding alphabets and the Bech32 checksum generator (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

_HEX_AS_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)


class Span(NamedTuple):
    """The location of a secret as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Rule(NamedTuple):
    """A detection rule for one kind of secret. Every match of ``pattern`` must start with one of ``keywords``.

    Keyword matching is case-insensitive and treats all hexadecimal digits as equivalent.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool] = bool


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_long_value(match: re.Match) -> bool:
    return len(match[2]) >= 12


def _is_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], BASE62)


def _is_valid_base58check(match: re.Match) -> bool:
    number = _decode_base_n(match[0], BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _is_valid_bech32(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    expanded_prefix = [
        *(ord(char) >> 5 for char in prefix),
        0,
        *(ord(char) & 31 for char in prefix),
    ]
    checksum = 1
    for value in (*expanded_prefix, *map(BECH32.index, data)):
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (top_bits >> bit & 1)
    return checksum == 1


def _is_valid_luhn(match: re.Match) -> bool:
    weighted_digits = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(match[0]))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


# Generic patterns first, then published formats with an embedded checksum.
RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        _has_long_value,
    ),
    Rule("access", ("AKIA",), re.compile(r"AKIA[A-Z0-9]{14,}")),
    Rule("hex", ("0" * 16,), re.compile(r"[0-9a-f]{16,}")),
    Rule(
        "token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(
            r"(?:gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})"
        ),
        _is_valid_crc32,
    ),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        re.compile(rf"[xyz]prv[{BASE58}]{{107}}"),
        _is_valid_base58check,
    ),
    Rule(
        "identity",
        ("AGE-SECRET-KEY-1", "nsec1"),
        re.compile(rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}|nsec1[{BECH32}]{{58}}"),
        _is_valid_bech32,
    ),
    Rule(
        "card",
        ("0" * 15,),
        re.compile(r"(?<!\w)(?<!\d\.)\d{15,16}\b", re.ASCII),
        _is_valid_luhn,
    ),
)


def _normalise_text(text: str) -> str:
    """Map each code point to one lowercase ASCII character, replacing hexadecimal digits with ``0``."""
    return text.encode("ascii", "replace").lower().translate(_HEX_AS_ZERO).decode()


@lru_cache(maxsize=4)
def _build_prefilter(rules: tuple[Rule, ...]) -> ahocorasick.Automaton:
    """Build an automaton that maps each normalised keyword to its length and rule indices."""
    rules_by_keyword = defaultdict(set)
    for rule_idx, rule in enumerate(rules):
        for keyword in rule.keywords:
            rules_by_keyword[_normalise_text(keyword)].add(rule_idx)
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in rules_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), rule_indices))
    automaton.make_automaton()
    return automaton


def _find_spans(
    text: str, rules: Sequence[Rule], prefilter: ahocorasick.Automaton
) -> list[Span]:
    matches, resume_offsets = [], [0] * len(rules)
    for last_idx, (length, rule_indices) in prefilter.iter(_normalise_text(text)):
        start = last_idx + 1 - length
        for rule_idx in rule_indices:
            if start >= resume_offsets[rule_idx] and (
                match := rules[rule_idx].pattern.match(text, start)
            ):
                resume_offsets[rule_idx] = match.end()
                if rules[rule_idx].accepts(match):
                    matches.append((start, rule_idx, match.end()))
    return [
        Span(rules[rule_idx].kind, start, end)
        for start, rule_idx, end in sorted(matches)
    ]


def _redact_spans(text: str, spans: Sequence[Span], marker: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], marker]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add a ``secrets`` column with the spans found in the full text, sorted by start offset, then rule order.

    Each rule yields its leftmost non-overlapping matches. A match that fails validation is discarded,
    and scanning resumes after it. Spans of different kinds may overlap. Null or empty text yields no
    spans. Every row, including duplicates, gets its own result.
    """

    def scan_batch(texts: list[str]) -> Columns:
        prefilter = _build_prefilter(rules)
        return {"secrets": [_find_spans(text, rules, prefilter) for text in texts]}

    return annotate(docs, scan_batch, SPANS_FIELD)


def redact(
    docs: DataFrame, marker: str = "[SECRET]", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Like ``scan``, but also add ``redacted``: the text with each run of overlapping spans replaced by ``marker``.

    ``redacted`` is null when no secrets are found, which avoids sending clean text back to the JVM.
    """

    def redact_batch(texts: list[str]) -> Columns:
        prefilter = _build_prefilter(rules)
        secrets = [_find_spans(text, rules, prefilter) for text in texts]
        redacted = [
            _redact_spans(text, spans, marker) if spans else None
            for text, spans in zip(texts, secrets)
        ]
        return {"secrets": secrets, "redacted": redacted}

    return annotate(docs, redact_batch, f"{SPANS_FIELD}, redacted string")
