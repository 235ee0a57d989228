"""Strict parsing of the API's JSON, with declared schemas and without leaving the JVM."""

from collections.abc import Callable
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from mergelens.schemas import TIME_COLUMNS

# Times are read as text first, so that an unreadable one can be told from an absent one.
_PAYLOAD_SCHEMA = """
    id bigint, number bigint, state string, title string, user struct<id: bigint, login: string>,
    created_at string, updated_at string, closed_at string, merged_at string
"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# The API's time format, as in 2024-01-31T09:00:00Z.
_API_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

# A JSON string, with what stands between its quotes as the first group.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# The next number with a fraction or an exponent outside strings, and all that stands before it.
_NEXT_DECIMAL_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)'
)

# The JSON types by a value's first character, strings being marked "s". Others open a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def api_time(text: Column) -> Column:
    """The UTC clock time in ``text``; null unless it is a real time in the API's format."""
    return F.when(text.rlike(_API_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body mentions it."""
    return F.get(F.transform(F.array(value), body), 0)


def _sentinel_token(text: Column) -> Column:
    """A word that ``text`` does not hold, since it would have to hold its own hash."""
    return F.lpad(F.hex(F.xxhash64(text)), 16, "0")


def _parse_array(text: Column, element_type: str) -> Column:
    """The elements of ``text`` if it is one JSON array of such elements and nothing else, or null.

    ``from_json`` ignores whatever follows the first value. So the text is parsed as the middle item of
    an enclosing list, between two sealed ones. Text that adds an item, or closes the list and opens
    another, cannot leave it with exactly three items of which the outer two bear the seal.
    """

    def elements_if_sound(whole: Column, seal: Column) -> Column:
        first, elements, last = (F.get(whole["items"], place) for place in range(3))
        is_sealed = first.cast("string").contains(seal) & last.cast("string").contains(
            seal
        )
        is_sound = (
            whole["_corrupt_record"].isNull()
            & (F.array_size(whole["items"]) == 3)
            & is_sealed
        )
        return F.when(is_sound & F.forall(elements, F.isnotnull), elements)

    def parsed(text: Column, seal: Column) -> Column:
        sealed = F.concat(F.lit('[{"state":"'), seal, F.lit('"}]'))
        enclosed = F.concat(
            F.lit('{"items":['),
            sealed,
            F.lit(","),
            text,
            F.lit(","),
            sealed,
            F.lit("]}"),
        )
        schema = f"items array<array<{element_type}>>, _corrupt_record string"
        return _let(
            F.from_json(enclosed, schema, _STRICT_JSON_OPTIONS),
            lambda whole: elements_if_sound(whole, seal),
        )

    return _let(
        text, lambda once: _let(_sentinel_token(once), lambda seal: parsed(once, seal))
    )


def object_count(text: Column) -> Column:
    """How many objects a JSON array holds; null if ``text`` is anything but an array of objects."""
    return F.array_size(_parse_array(text, "struct<state: string>")).cast("long")


def split_objects(text: Column) -> Column:
    """Each element of a sound JSON array of objects as compact JSON text, every digit intact.

    The parser would pass decimals through a double, so they cross it as strings between two seals.
    """

    def split(seal: Column) -> Column:
        opening = F.concat(F.lit('"'), seal)
        closing = F.concat(seal, F.lit('"'))
        quoted = F.regexp_replace(
            text,
            _NEXT_DECIMAL_PATTERN,
            F.concat(F.lit("$1"), opening, F.lit("$2 "), closing),
        )
        unquoted = F.concat(F.lit(" "), closing)
        return F.transform(
            _parse_array(quoted, "string"),
            lambda each: F.replace(F.replace(each, opening), unquoted),
        )

    return _let(_sentinel_token(text), split)


def parse_object(payload: Column) -> Column:
    """The declared fields of one pull-request object; a value of the wrong type becomes null."""
    return F.from_json(
        payload, f"{_PAYLOAD_SCHEMA}, _corrupt_record string", _STRICT_JSON_OPTIONS
    )


def parse_objects(text: Column) -> Column:
    """``parse_object`` for each object of a JSON array; null where ``object_count`` is.

    A sound text is parsed once. Only one with a value of the wrong type is taken apart.
    """
    sound = F.transform(
        _parse_array(text, f"struct<{_PAYLOAD_SCHEMA}>"),
        lambda parsed: parsed.withField("_corrupt_record", F.lit(None).cast("string")),
    )
    one_by_one = F.when(
        object_count(text).isNotNull(), F.transform(split_objects(text), parse_object)
    )
    return F.coalesce(sound, one_by_one)


def typed_fields(parsed: Column) -> list[Column]:
    """The result of ``parse_object`` as the columns of a raw pull request."""
    plain = [
        parsed[name].alias(name) for name in ("id", "number", "state", "title", "user")
    ]
    return plain + [api_time(parsed[name]).alias(name) for name in TIME_COLUMNS]


def has_bad_value(parsed: Column) -> Column:
    """Whether a declared field is present but unreadable. Absent and null fields are fine."""
    bad_times = (
        parsed[name].isNotNull() & api_time(parsed[name]).isNull()
        for name in TIME_COLUMNS
    )
    return reduce(or_, bad_times, parsed["_corrupt_record"].isNotNull())


def _tag_strings(text: Column) -> Column:
    return F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1"')


def parse_pull_request(payload: Column) -> Column:
    """All fields of ``raw_pull_requests`` in one object, as a struct. A value of another JSON type is null.

    Unlike in ``parse_object`` that goes for texts too, which are told apart as in ``marked_objects``.
    """

    def text(value: Column) -> Column:
        return F.when(value.startswith("s"), F.substr(value, F.lit(2)))

    def integer(value: Column) -> Column:
        return F.when(value.rlike(r"\A-?\d+\z"), value.try_cast("long"))

    def record(value: Column, **readers: Callable[[Column], Column]) -> Column:
        def typed(fields: Column) -> Column:
            return F.struct(
                *(
                    read(fields[f"s{name}"]).alias(name)
                    for name, read in readers.items()
                )
            )

        schema = ", ".join(f"s{name} string" for name in readers)
        return F.when(value.startswith("{"), _let(F.from_json(value, schema), typed))

    def labels(value: Column) -> Column:
        elements = F.when(value.startswith("["), F.from_json(value, "array<string>"))
        return F.transform(elements, lambda each: record(each, name=text))

    readers = {
        **dict.fromkeys(("id", "number"), integer),
        **dict.fromkeys(("state", "title", "body"), text),
        **dict.fromkeys(TIME_COLUMNS, lambda value: api_time(text(value))),
        "user": lambda value: record(value, id=integer, login=text, type=text),
        "labels": labels,
    }
    return _let(_tag_strings(payload), lambda marked: record(marked, **readers))


def parse_tagged_objects(text: Column) -> Column:
    """Each object of a JSON array as a map of texts, for when no field is known in advance.

    As text, the number 7 and the string "7" are alike, so every string is first marked with a leading
    "s". ``field_name`` and ``json_type`` read the entries.
    """
    return _parse_array(_tag_strings(text), "map<string, string>")


def field_name(marked_key: Column) -> Column:
    """The name of a field of ``marked_objects``."""
    return F.substr(marked_key, F.lit(2))


def json_type(marked_value: Column) -> Column:
    """The type of a value of ``marked_objects``: string, number, boolean, object, array or null."""
    opening = F.substring(F.coalesce(marked_value, F.lit("null")), 1, 1)
    types = F.create_map(
        *map(F.lit, chain.from_iterable(_JSON_TYPE_BY_FIRST_CHAR.items()))
    )
    return F.coalesce(F.try_element_at(types, opening), F.lit("number"))


def block_filter_pushdown(costly: Column) -> Column:
    """Keep a filter on the result from being pushed below it, which would parse the text again."""
    return F.explode(F.array(costly))
