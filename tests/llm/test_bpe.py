"""Test byte-pair encoding against the tokenizers library and with exact round trips."""

import hashlib
import json
import random
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mergelens.llm import bpe, queries
from tests.comparison import assert_same_rows, rows_of
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
    write_tables,
)

EDGE_CASE_FRAGMENTS = [
    *"a b aa ing the 's 'LL ' ! ... 1 23 ΟΔΟΣ İ ß ﬁ é é ̣ 漢 😀 </w> <|endoftext|> <|startoftext|>".split(),
    *[
        "<|ENDOFTEXT|>",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "​",
        " ",
        "Ᲊ",
    ],
]


def get_vocabulary_path(name):
    return Path(queries.tokenizer_path()).with_name(name)


def assert_matches_reference_tokenizer(codec, tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(texts)
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    config_json = get_vocabulary_path(request.param).read_text(encoding="utf-8")
    return bpe.Codec(config_json), Tokenizer.from_str(config_json)


@settings(max_examples=400, deadline=None)
@given(
    pieces=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=25
    )
)
def test_encode_and_decode_match_reference_on_arbitrary_text(both, pieces):
    assert_matches_reference_tokenizer(*both, ["".join(pieces)])


def test_merge_tie_breaking_matches_reference(both):
    rng = random.Random(11)
    texts = ["".join(letters) for letters in product("ah!", repeat=7)] + [
        char * 333 for char in "a.-o"
    ]
    texts += [
        "".join(rng.choices("aeinorst", k=rng.randint(1, 60))) for _ in range(3000)
    ]
    assert_matches_reference_tokenizer(*both, texts)


def test_token_unreachable_by_merges_is_not_emitted():
    config = json.loads(
        get_vocabulary_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    byte_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"] |= {
        "vocab": byte_vocab | {"ab": 258, "bc": 257, "abc": 256},
        "merges": ["a b", "b c", "a bc"],
    }
    config_json = json.dumps(config | {"added_tokens": []})
    assert_matches_reference_tokenizer(
        bpe.Codec(config_json), Tokenizer.from_str(config_json), ["abc", "bcabcab"]
    )


def test_unicode_normalisation_and_splitting_match_reference(both):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_matches_reference_tokenizer(
        *both,
        [
            f"A{char}\u0323!{char}1"
            for char in filter(bpe._is_unicode_stable, characters)
        ],
    )


def test_respects_pre_tokenizer_options_and_rejects_unsupported_models():
    config = json.loads(
        get_vocabulary_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    config_json = json.dumps(config)
    assert_matches_reference_tokenizer(
        bpe.Codec(config_json),
        Tokenizer.from_str(config_json),
        ["".join(EDGE_CASE_FRAGMENTS), ""],
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain BPE"):
        bpe.Codec(json.dumps(config))


def test_token_digests_match_reference_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    rows = (
        rows_of(queries.read_table(spark, sample_dir, "documents"))
        + make_edge_case_rows()
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected = []
    for row, encoded in zip(
        rows,
        tokenizer.encode_batch(
            [row[1] or "" for row in rows], add_special_tokens=False
        ),
    ):
        texts = " ".join(map(str, encoded.ids)), tokenizer.decode(
            encoded.ids, skip_special_tokens=False
        )
        expected.append(
            (
                row[0],
                len(encoded.ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    tables_dir = write_tables(
        tmp_path, documents=with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(rows_of(queries.token_digests(spark, tables_dir)), expected)


def test_lossless_vocabulary_round_trips_and_skips_unknown_ids(spark):
    path = str(get_vocabulary_path("byte_bpe_50k.json"))
    rows = [(1, "".join(EDGE_CASE_FRAGMENTS)), *make_edge_case_rows()]
    decoded_df = bpe.decode(
        bpe.encode(with_conflicting_columns(make_documents_df(spark, rows)), path), path
    )
    assert rows_of(decoded_df.select("decoded")) == [(row[1] or "",) for row in rows]
    edge_case_ids_df = table(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert rows_of(bpe.decode(edge_case_ids_df, path).select("decoded")) == [
        ("",),
        ("",),
        ("ab",),
    ]
    assert (
        bpe.decode(bpe.encode(make_documents_df(spark, []), path), path).collect() == []
    )
