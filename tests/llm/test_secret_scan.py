"""Test secret scanning against reference regular expressions. All credentials here are synthetic."""

import hashlib
import random
import re
import zlib

import numpy as np

from mergelens.llm import queries, secret_scan
from tests.comparison import assert_same_rows, rows_of
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    write_tables,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"token TOKEN Secret secretoken passwd password api_key apiKey ſecret AKIA akia AKIAEXAMPLE".split(),
    *"0123abcd deadbeef DEADBEEF 0123456789 MADEUP é 😀 - x".split(),
    *["=", ":", " = ", '"', "'", " ", "\n", '": "'],
]


def find_generic_secret_spans(text):
    spans = [
        (*match.span(), 0)
        for match in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 12
    ]
    spans += [
        (*match.span(), 1)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        (*match.span(), 2)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    sorted_spans = sorted(spans, key=lambda span: (span[0], span[2]))
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, end, kind in sorted_spans
    ]


def encode_base_n(alphabet, number, width):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def make_fake_keys():
    """Return a fake key with a valid checksum for each format. None is a real credential."""
    body = "MadeUp" * 5
    wallet = bytes.fromhex("0488ade4") + bytes(74)
    wallet += hashlib.sha256(hashlib.sha256(wallet).digest()).digest()[:4]
    return {
        "token": f"ghp_{body}{encode_base_n(secret_scan.BASE62, zlib.crc32(body.encode()), 6)}",
        "wallet": encode_base_n(secret_scan.BASE58, int.from_bytes(wallet), 111),
        "identity": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
        "card": "4111111111111111",
    }


def test_generic_secret_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(5)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=60))) for doc_id in range(1500)]
    rows += [
        *make_edge_case_rows(),
        (1500, "a" * 300_000 + " token" + " " * 100_000 + "= madeupmadeup"),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        spans = ",".join(find_generic_secret_spans(text or ""))
        counts = (spans.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    assert (np.array([row[1:4] for row in expected]).sum(axis=0) > 100).all()
    tables_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(rows_of(queries.secret_spans(spark, tables_dir)), expected)


def test_detects_keys_only_with_valid_checksum(spark):
    keys = make_fake_keys()
    texts = [
        f"é😀 {candidate}."
        for key in keys.values()
        for candidate in (key, key[:-1] + "7")
    ]
    scanned_rows = secret_scan.scan(
        make_documents_df(spark, enumerate(texts))
    ).collect()
    key_spans = [
        [tuple(span) for span in row.secrets if span.kind != "hex"]
        for row in scanned_rows
    ]
    assert key_spans == [
        spans for kind, key in keys.items() for spans in ([(kind, 3, 3 + len(key))], [])
    ]


def test_redacts_overlapping_spans_once_and_skips_clean_texts(spark):
    texts = [
        'é token = "0123456789abcdef00" and AKIAMADEUPMADEUP00!',
        "token = short",
        None,
    ]
    redacted_df = secret_scan.redact(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    )
    assert [row.redacted for row in redacted_df.collect()] == [
        'é [SECRET]" and [SECRET]!',
        None,
        None,
    ]


def test_handles_empty_table(spark):
    assert secret_scan.scan(make_documents_df(spark, [])).collect() == []
