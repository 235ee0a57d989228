"""Format-preserving pseudonymisation of PII, using only Spark SQL expressions.

A value that passes its format's validation is encoded as an array of mixed-radix digits. A keyed Feistel
network encrypts the array, and the result is rendered in the original format with recomputed check
digits. Pseudonyms are therefore valid, consistent across documents and formats, collision-free and
reversible with the key. No shuffle or mapping table is needed.

The round function is keyed SHA-256. This is the construction behind FF1, not a certified FF1
implementation. A digest of the key appears as a literal in the query plan, so treat plans and event logs
as being as sensitive as the key itself.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 10

# Each character is replaced within its own range: digits, or upper- or lower-case Latin or Cyrillic letters.
ALPHABETS = (
    ("0", "9"),
    ("a", "z"),
    ("A", "Z"),
    ("à", "ö"),
    ("À", "Ö"),
    ("ø", "þ"),
    ("Ø", "Þ"),
    ("а", "я"),
    ("А", "Я"),
)

# Dates are permuted among the 73,049 = 17 x 4,297 days of the years 1900 to 2099.
FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# Country calling codes of one, two or three digits.
_COUNTRY_CODE_PATTERN = (
    r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SYMBOL_PATTERN = "[" + "".join(f"{first}-{last}" for first, last in ALPHABETS) + "]"

Permute = Callable[[Column, Column], Column]


class PiiFormat(NamedTuple):
    """The regex and rewrite function for one kind of PII.

    ``rewrite`` takes a match and a function that maps digits and radices to permuted digits. It returns
    the pseudonym, or null if the match fails validation.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permute], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _case_when(cases: Iterable[tuple[Column, Column | int | str]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases, F)


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.flatten(
            F.zip_with(segments, replacements, lambda left, right: F.array(left, right))
        ),
        "",
    )


def _extract_numbers(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\d+"), 0).cast("array<long>")


def feistel(
    digits: Column, radices: Column, secret: str, backward: bool = False
) -> Column:
    """Encrypt a mixed-radix digit array with a keyed Feistel network, or decrypt it if ``backward`` is set.

    The two halves are the even and odd indices. Each round adds a hash of one half to the other.
    """

    def apply_round(state: Column, round_num: Column, radices: Column) -> Column:
        def shift_digit(digit: Column, index: Column, seed: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, index), 256)
            offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = F.pmod(
                digit - offset if backward else digit + offset, radices[index]
            )
            return F.when(index % 2 == round_num % 2, shifted).otherwise(digit)

        fixed_half = F.filter(state, lambda _, index: index % 2 != round_num % 2).cast(
            "array<string>"
        )
        return _let(
            F.sha2(
                F.concat_ws("|", F.lit(secret), F.size(state), round_num, fixed_half),
                256,
            ),
            lambda seed: F.transform(
                state, lambda digit, index: shift_digit(digit, index, seed)
            ),
        )

    rounds = F.lit(sorted(range(FEISTEL_ROUNDS), reverse=backward))
    initial = digits.cast("array<long>")
    return _let(
        radices,
        lambda bound: F.aggregate(
            rounds, initial, lambda state, n: apply_round(state, n, bound)
        ),
    )


def _permute_characters(
    text: Column, permute: Permute, char_pattern: str = "[0-9]"
) -> Column:
    """Apply ``permute`` to the characters matching ``char_pattern``, leaving all others unchanged."""

    def find_alphabet(char: Column) -> Column:
        alphabets = F.lit(
            [[ord(first), ord(last) - ord(first) + 1] for first, last in ALPHABETS]
        )
        return F.filter(
            alphabets,
            lambda alphabet: (F.ascii(char) - alphabet[0]).between(0, alphabet[1] - 1),
        )[0]

    def substitute(chars: Column, alphabets: Column) -> Column:
        digits = F.zip_with(
            chars, alphabets, lambda char, alphabet: F.ascii(char) - alphabet[0]
        )
        permuted = permute(digits, F.transform(alphabets, lambda alphabet: alphabet[1]))
        codes = F.zip_with(
            permuted,
            alphabets,
            lambda digit, alphabet: F.lpad(F.hex(alphabet[0] + digit), 4, "0"),
        )
        return F.transform(codes, lambda code: F.decode(F.unhex(code), "UTF-16BE"))

    replacements = _let(
        F.regexp_extract_all(text, F.lit(char_pattern), 0),
        lambda chars: _let(
            F.transform(chars, find_alphabet),
            lambda alphabets: substitute(chars, alphabets),
        ),
    )
    return _interleave(F.split(text, char_pattern), replacements)


def _rewrite_email(match: Column, permute: Permute) -> Column:
    address = F.regexp_replace(match, r"[^.]*$", "")
    return F.concat(
        _permute_characters(address, permute, _SYMBOL_PATTERN),
        F.substring_index(match, ".", -1),
    )


def _rewrite_phone(match: Column, permute: Permute) -> Column:
    country_code = F.regexp_extract(match, f"^{_COUNTRY_CODE_PATTERN}", 0)
    national_number = F.regexp_replace(match, f"^{_COUNTRY_CODE_PATTERN}", "")
    is_valid = F.regexp_count(match, F.lit(r"\d")).between(8, 15)
    return F.when(
        is_valid, F.concat(country_code, _permute_characters(national_number, permute))
    )


def _rewrite_card(match: Column, permute: Permute) -> Column:
    def append_luhn_digit(payload: Column) -> Column:
        digits = F.regexp_extract_all(F.reverse(payload), F.lit(r"\d"), 0).cast(
            "array<int>"
        )
        weighted = F.transform(digits, lambda digit, index: digit * (2 - index % 2))
        total = F.aggregate(
            weighted, F.lit(0), lambda acc, x: acc + x - (x > 9).cast("int") * 9
        )
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    payload = F.left(match, F.length(match) - 1)
    permuted = F.concat(
        F.substring(payload, 1, 2),
        _permute_characters(F.substr(payload, F.lit(3)), permute),
    )
    return F.when(
        append_luhn_digit(payload) == match, _let(permuted, append_luhn_digit)
    )


def _iban_pattern() -> str:
    """Build the IBAN regex. Space-grouped IBANs stop at their country's length to avoid matching trailing text."""

    def build_pattern(length: int, countries: str) -> str:
        num_groups, remainder = divmod(length - 4, 4)
        last_group = f" [A-Z0-9]{{{remainder}}}" if remainder else ""
        return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z0-9]{{4}}){{{num_groups}}}{last_group}"

    fallback = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(starmap(build_pattern, _IBAN_COUNTRIES_BY_LENGTH.items()))}|{fallback})"


def _rewrite_iban(match: Column, permute: Permute) -> Column:
    country_code = F.substring(match, 1, 2)
    account = F.substr(match, F.lit(5))

    def build_iban(account: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(account, country_code, F.lit("00")), F.lit(r"\w"), 0
        )
        values = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        return F.format_string("%s%02d%s", country_code, 98 - remainder, account)

    return F.when(
        build_iban(account) == match,
        _let(_permute_characters(account, permute), build_iban),
    )


def _rewrite_ssn(match: Column, permute: Permute) -> Column:
    def format_ssn(digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    area, group, serial = (_extract_numbers(match)[index] for index in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return F.when(is_valid, _let(permute(digits, F.lit([898, 99, 9999])), format_ssn))


def _rewrite_ipv4(match: Column, permute: Permute) -> Column:
    permuted = permute(_extract_numbers(match), F.lit([256] * 4)).cast("array<string>")
    return F.when(
        F.array_max(_extract_numbers(match)) < 256, F.array_join(permuted, ".")
    )


def _rewrite_ipv6(match: Column, permute: Permute) -> Column:
    def rewrite_groups(groups: Column) -> Column:
        permuted = F.concat(
            F.slice(groups, 1, 1), permute(F.slice(groups, 2, 7), F.lit([2**16] * 7))
        )
        return F.lower(
            F.array_join(F.transform(permuted, lambda group: F.hex(group)), ":")
        )

    num_omitted = 8 - F.regexp_count(match, F.lit(r"\w+"))
    expanded = F.replace(
        match, F.lit("::"), F.concat(F.lit(":"), F.repeat(F.lit("0:"), num_omitted))
    )
    groups = F.transform(
        F.split(expanded, ":"), lambda group: F.conv(group, 16, 10).cast("long")
    )
    return F.when(
        ~match.contains("::") | (num_omitted > 0), _let(groups, rewrite_groups)
    )


# The first group of a global, unique-local or link-local IPv6 address, and any subsequent group.
_IPV6_START = r"(?i:[23]\p{XDigit}{3}|f[cd]\p{XDigit}{2}|fe80)"
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"

# Avoid matching a year followed by four digit groups as the start of a card number.
_NOT_A_LEADING_YEAR = r"(?!(?:19|20)\d\d(?:[ -]\d{4}){4}(?!\w))"

# Supported Spark datetime patterns, mapped to the regexes that match them.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MMMM d, yyyy": rf"{_MONTH_PATTERN} \d\d?, \d{{4}}",
    "d MMMM yyyy": rf"\d\d? {_MONTH_PATTERN} \d{{4}}",
}


def _rewrite_date(match: Column, permute: Permute) -> Column:
    def with_format(build_expr: Callable[[str], Column]) -> Column:
        return _case_when(
            (match.rlike(pattern), build_expr(fmt))
            for fmt, pattern in _DATE_LAYOUTS.items()
        )

    def format_date(digits: Column) -> Column:
        new_date = F.date_add(
            F.lit(FIRST_DAY), (digits[0] * minor + digits[1]).cast("int")
        )
        return with_format(lambda fmt: F.date_format(new_date, fmt))

    def rewrite_day(day_offset: Column) -> Column:
        permuted = permute(
            F.array(F.floor(day_offset / minor), day_offset % minor),
            F.lit([major, minor]),
        )
        return F.when(
            day_offset.between(0, major * minor - 1), _let(permuted, format_date)
        )

    major, minor = _DAY_RADICES
    return _let(
        F.date_diff(
            with_format(lambda fmt: F.try_to_date(match, fmt)), F.lit(FIRST_DAY)
        ),
        rewrite_day,
    )


_MAILBOX_CHARACTER = r"[\p{L}\p{N}._%+-]"
EMAIL_FORMAT = PiiFormat(
    "email",
    _MAILBOX_CHARACTER + r"++@(?:[\p{L}\p{N}-]{1,63}+\.){1,16}\p{L}{2,63}+",
    _rewrite_email,
)
NUMERIC_FORMATS = (
    PiiFormat("iban", _iban_pattern(), _rewrite_iban),
    PiiFormat(
        "card",
        _NOT_A_LEADING_YEAR
        + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _rewrite_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    PiiFormat("date", "|".join(_DATE_LAYOUTS.values()), _rewrite_date),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _rewrite_ipv4),
    PiiFormat(
        "ipv6",
        f"{_IPV6_START}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{0,5}}:{_IPV6_GROUP}{{1,6}})",
        _rewrite_ipv6,
    ),
    PiiFormat(
        "phone",
        rf"(?:{_COUNTRY_CODE_PATTERN}[ .-]?)?(?:\(\d{{3}}\) ?\d{{3}}[ .-]|\d{{3}}[.-]\d{{3}}[.-])\d{{4}}"
        rf"|{_COUNTRY_CODE_PATTERN}(?:\d{{6,14}}|(?:[ -]\d{{1,8}}){{2,5}})",
        _rewrite_phone,
    ),
)
FORMATS = (EMAIL_FORMAT, *NUMERIC_FORMATS)

# Numeric formats match only when they are not part of a longer word or dotted number.
_CANDIDATE_PATTERN = (
    rf"(?<!{_MAILBOX_CHARACTER}){EMAIL_FORMAT.pattern}"
    rf"|(?=[0-9A-Zf+(])(?<!\w)(?<!\d\.)(?:{'|'.join(fmt.pattern for fmt in NUMERIC_FORMATS)})(?:(?=T\d\d:)|(?!\w|\.\d))"
)


def _replace_pii(docs: DataFrame, key: str, backward: bool) -> DataFrame:
    if not key:
        raise ValueError("The key must not be empty.")

    def build_replacement(match: Column, fmt: PiiFormat) -> Column:
        secret = hashlib.sha256(f"{fmt.kind}|{key}".encode()).hexdigest()
        rewritten = fmt.rewrite(
            match, lambda digits, radices: feistel(digits, radices, secret, backward)
        )
        return F.struct(
            F.lit(fmt.kind).alias("kind"), match.alias("old"), rewritten.alias("new")
        )

    def rewrite_match(match: Column) -> Column:
        return _case_when(
            (match.rlike(f"^(?:{fmt.pattern})$"), build_replacement(match, fmt))
            for fmt in FORMATS
        )

    text = F.col("text").cast("string")
    matches_col = f"_found_{uuid.uuid4().hex}"
    valid = F.filter(matches_col, lambda entry: entry["new"].isNotNull())
    replacements = F.transform(
        matches_col, lambda entry: F.coalesce(entry["new"], entry["old"])
    )
    results = {
        "text": F.when(
            F.size(valid) > 0,
            _interleave(F.split(text, _CANDIDATE_PATTERN), replacements),
        ).otherwise(text),
        "replaced": F.coalesce(valid["kind"], F.array()),
    }
    candidates = F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    return (
        docs.withColumn(matches_col, F.transform(candidates, rewrite_match))
        .withColumns(results)
        .drop(matches_col)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymise PII throughout ``text`` and add ``replaced``, the kind of each replacement in order.

    Supports e-mail addresses, IBANs, payment cards, US social security numbers, dates, IP addresses
    and telephone numbers. Country codes, top-level domains, a card's two-digit network prefix and the
    first group of an IPv6 address are preserved. Values that fail validation, such as a number with a
    wrong check digit or 30 February, are left unchanged, as are null and empty texts. Returns one row
    per input row, including duplicates.
    """
    return _replace_pii(docs, key, backward=False)


def depseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymise``.

    Only formatting is lost: leading zeros are dropped in IP addresses and next to month names, and IPv6
    addresses are restored in lower case with ``::`` expanded to give all eight groups.
    """
    return _replace_pii(docs, key, backward=True)
