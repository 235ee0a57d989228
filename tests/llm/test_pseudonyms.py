"""Test pseudonym validity, consistency across formats and exact round trips. All PII here is synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv6Address

import pytest
from pyspark.sql import functions as F

from mergelens.llm import pseudonyms, queries
from tests.comparison import rows_of
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.test_plan_shapes import get_query_plan

SECRET_KEY = "made-up key"
VALID_PII = {
    "Ann.Léa+7@mail.example.com": "email",
    "ANN.LÉA+7@MAIL.EXAMPLE.COM": "email",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "667-05-1120": "ssn",
    "2024-02-29": "date",
    "02/29/2024": "date",
    "29.02.2024": "date",
    "February 29, 2024": "date",
    "29 February 2024": "date",
    "192.0.2.17": "ip",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+12025550143": "phone",
    "+44 20 7946 0958": "phone",
}
INVALID_PII = (
    "4111111111111112 GB83WEST12345698765432 666-05-1120 123-00-1120 2023-02-29 13/13/2020 1899-12-31 "
    "256.0.2.17 1.2.3.4.5 x4111111111111111 0.4111111111111111 +1 23 45 ann@localhost version 4.0."
)


def pseudonymise_texts(spark, texts, key=SECRET_KEY):
    return [
        row.text
        for row in pseudonyms.pseudonymise(
            make_documents_df(spark, enumerate(texts)), key
        ).collect()
    ]


def digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return [
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.islower() else char
        )
        for char in text
    ]


def test_pseudonyms_are_valid_format_preserving_and_consistent_across_formats(spark):
    replacements = dict(zip(VALID_PII, pseudonymise_texts(spark, VALID_PII)))
    by_type = {
        pii_type: [
            replacements[value] for value in VALID_PII if VALID_PII[value] == pii_type
        ]
        for pii_type in VALID_PII.values()
    }
    assert all(replacements[value] != value for value in VALID_PII)
    assert all(
        shape(replacements[value]) == shape(value)
        for value, pii_type in VALID_PII.items()
        if pii_type not in ("ip", "date")
    )

    for card in map(digits, by_type["card"]):
        assert (
            sum(
                map(
                    int,
                    card[::-2] + "".join(str(2 * int(digit)) for digit in card[-2::-2]),
                )
            )
            % 10
            == 0
        )
    for iban in (value.replace(" ", "") for value in by_type["iban"]):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    date_formats = ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y")
    assert len(set(map(datetime.strptime, by_type["date"], date_formats))) == 1
    assert digits(by_type["card"][0]) == digits(by_type["card"][1])
    assert (
        len({digits(phone)[-10:] for phone in by_type["phone"][:3]}) == 1
        and by_type["phone"][3][:4] == "+44 "
    )
    assert by_type["email"][0].upper() == by_type["email"][1] and by_type["email"][
        0
    ].endswith(".com")
    assert not set(pseudonymise_texts(spark, VALID_PII, "another key")) & set(
        replacements.values()
    )


def test_pseudonymisation_round_trips_and_leaves_invalid_pii_unchanged(spark):
    mixed_text = (
        f"😀 {INVALID_PII} " + "; ".join(VALID_PII) + ". At 2024-02-29T10:00:00."
    )
    rows = [
        (1, mixed_text),
        (2, "word " * 60_000 + mixed_text),
        (3, INVALID_PII),
        *make_edge_case_rows(),
    ]
    pseudonymised_df = pseudonyms.pseudonymise(
        with_conflicting_columns(make_documents_df(spark, rows)), SECRET_KEY
    )
    (short_text, pii_types), (long_text, _), *other_rows = rows_of(
        pseudonymised_df.select("text", "replaced")
    )
    assert (
        pii_types == [*VALID_PII.values(), "date"]
        and INVALID_PII in short_text
        and long_text.endswith(short_text)
    )
    assert not any(value in short_text.replace(INVALID_PII, "") for value in VALID_PII)
    assert other_rows == [(row[1], []) for row in rows[2:]]
    restored_df = pseudonyms.depseudonymise(
        make_documents_df(spark, [(1, short_text), (2, long_text)]), SECRET_KEY
    )
    assert rows_of(restored_df.select("doc_id", "text")) == rows[:2]


def test_detects_pii_next_to_words_or_numbers(spark):
    templates = {
        "4111 1111 1111 1111": "since 2024 {} 2027",
        "5555-5555-5555-4444": "in 1999 {}",
        "BE68 5390 0754 7034": "{} 250 EUR",
        "ES91 2100 0418 4502 0005 1332": "{} BANK",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "{} 7",
        "2024/02/29": "on {} 12:00",
    }
    texts = [template.format(value) for value, template in templates.items()]
    pseudonymised = pseudonymise_texts(spark, [*templates, *texts])
    standalone = pseudonymised[: len(texts)]
    in_context = pseudonymised[len(texts) :]
    assert not set(standalone) & set(templates) and [
        card[:2] for card in standalone[:2]
    ] == ["41", "55"]
    assert in_context == list(map(str.format, templates.values(), standalone))
    assert [
        row.text
        for row in pseudonyms.depseudonymise(
            make_documents_df(spark, enumerate(in_context)), SECRET_KEY
        ).collect()
    ] == texts


def test_ipv6_pseudonyms_are_consistent_across_notations_and_non_addresses_are_unchanged(
    spark,
):
    addresses = [
        "2001:db8::17",
        "2001:0DB8:0:0:0:0:0:0017",
        "2001:db8::18",
        "fe80::1:2",
        "fd12:1:2:3:4:5::7",
    ]
    non_addresses = "feed::add A::B 2024:01:31 10:20:30 2001:1:2:3::4:5:6:7"
    *pseudonymised, unchanged = pseudonymise_texts(spark, [*addresses, non_addresses])
    assert (
        unchanged == non_addresses
        and pseudonymised[0] == pseudonymised[1] != pseudonymised[2]
        and pseudonymised[3].startswith("fe80:")
    )
    assert not set(map(IPv6Address, pseudonymised)) & set(map(IPv6Address, addresses))
    restored_rows = pseudonyms.depseudonymise(
        make_documents_df(spark, enumerate(pseudonymised)), SECRET_KEY
    ).collect()
    assert [IPv6Address(row.text) for row in restored_rows] == list(
        map(IPv6Address, addresses)
    )


def test_long_email_address_is_fully_replaced(spark):
    [pseudonym] = pseudonymise_texts(spark, ["a" * 30_000 + "@example.org"])
    assert (
        re.fullmatch(r"[a-z]{30000}@[a-z]{7}\.org", pseudonym)
        and "a" * 8 not in pseudonym
    )


def test_feistel_network_permutes_entire_domain(spark):
    input_digits = F.array(
        F.col("id") % 7, F.floor(F.col("id") / 7) % 10, F.floor(F.col("id") / 70)
    )
    pairs = rows_of(
        spark.range(910).select(
            input_digits,
            pseudonyms.feistel(input_digits, F.lit([7, 10, 13]), SECRET_KEY),
        )
    )
    assert sorted(permuted for _, permuted in pairs) == sorted(
        original for original, _ in pairs
    )
    assert sum(original == permuted for original, permuted in pairs) < 10


def test_dates_round_trip_including_range_boundaries(spark):
    dates = [
        date(1900, 1, 1) + timedelta(offset)
        for offset in (*range(0, 73_049, 331), 73_048)
    ]
    docs_df = make_documents_df(spark, [(1, " ".join(map(str, dates)))])
    assert (
        pseudonyms.depseudonymise(
            pseudonyms.pseudonymise(docs_df, SECRET_KEY), SECRET_KEY
        )
        .first()
        .text
        == docs_df.first().text
    )


def test_replaces_sample_pii_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.pseudonymised_texts(spark, sample_dir)
    plan = get_query_plan(result_df)
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    pattern = r"\S+@\S+\.com|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    before, after = (
        [
            value
            for (text,) in rows_of(df.orderBy("doc_id").select("text"))
            for value in re.findall(pattern, text)
        ]
        for df in (queries.read_table(spark, sample_dir, "documents"), result_df)
    )
    assert before and len(before) == len(after) and not set(before) & set(after)
    assert len(set(before)) == len(set(after)) == len(set(zip(before, after)))


def test_accepts_empty_table_and_rejects_empty_key(spark):
    assert pseudonymise_texts(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        pseudonymise_texts(spark, [], key="")
