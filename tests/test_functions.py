"""Test column expressions against pure Python reference implementations."""

import json
import math
from datetime import date, datetime, timedelta
from fractions import Fraction

import pyarrow as pa
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mergelens.functions import numbers, payloads, times
from tests.comparison import rows_of


def evaluate(spark, expression, *columns):
    """Evaluate ``expression`` on columns given as equal-length lists and return the results as a list."""
    arrow_table = pa.table(
        {f"c{index}": column for index, column in enumerate(columns)}
    )
    df = spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )
    return [row[0] for row in rows_of(df.select(expression(*map(F.col, df.columns))))]


def round_half_away_from_zero(value):
    return int(math.copysign(math.floor(abs(Fraction(value)) + Fraction(1, 2)), value))


def test_cycle_time_matches_floating_point_rounding_for_all_durations(spark):
    start = datetime(2024, 3, 10)
    durations = range(-40_000, 40_000)
    ends = [start + timedelta(seconds=seconds) for seconds in durations]
    expected = [
        round_half_away_from_zero(seconds / 3600 * 100) / 100 for seconds in durations
    ]
    assert (
        evaluate(spark, times.cycle_time_hours, [start] * len(ends), ends) == expected
    )


def test_cycle_time_truncates_timestamps_to_seconds_including_pre_epoch(spark):
    starts = [datetime(year, 1, 1, 0, 0, 0, 900_000) for year in (2024, 1960, 2024)]
    ends = [start + timedelta(seconds=17.2) for start in starts[:2]] + [None]
    assert evaluate(spark, times.cycle_time_hours, starts, ends) == [0.01, 0.01, None]


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    dst_gap_timestamps = [datetime(2024, 3, 10, 2, 30)]
    assert evaluate(spark, times.hour_start, dst_gap_timestamps) == [
        datetime(2024, 3, 10, 2)
    ]
    assert evaluate(
        spark, times.cycle_time_hours, dst_gap_timestamps, [datetime(2024, 3, 10, 4)]
    ) == [1.5]


def test_weeks_start_on_sunday(spark):
    timestamps = [datetime(2024, 1, 6, 23, 59, 59), datetime(2024, 1, 7), None]
    assert evaluate(spark, times.weekday_index, timestamps) == [6, 0, None]
    assert evaluate(spark, times.weekday_name, [6, 0, None]) == [
        "Saturday",
        "Sunday",
        None,
    ]
    assert evaluate(spark, times.week_start, timestamps) == [
        date(2023, 12, 31),
        date(2024, 1, 7),
        None,
    ]


def test_nearest_quotient(spark):
    pairs = [(dividend, divisor) for dividend in range(-30, 31) for divisor in range(9)]
    expected = [
        round_half_away_from_zero(Fraction(*pair)) if pair[1] else None
        for pair in pairs
    ]
    assert evaluate(spark, numbers.nearest_quotient, *zip(*pairs)) == expected


def test_parses_only_valid_timestamps_in_api_format(spark):
    texts = [
        "2024-02-29T02:30:00Z",
        "2023-02-29T02:30:00Z",
        "2024-02-29T24:00:00Z",
        "2024-02-29T02:30:00",
        "2024-02-29T02:30:00+01:00",
        "2024-2-29T02:30:00Z",
        "2024-02-29T02:30:00Z\n",
        "0000-01-01T00:00:00Z",
    ]
    assert (
        evaluate(spark, payloads.api_time, texts)
        == [datetime(2024, 2, 29, 2, 30)] + [None] * 7
    )


def test_detects_json_field_types_regardless_of_string_content(spark):
    fields = {
        "n": (-7, "number"),
        "digits": ("7", "string"),
        "": ("", "string"),
        'a"\\': ('{"x": null} ' * 20_000, "string"),
        "word": ("true", "string"),
        "flag": (False, "boolean"),
        "nothing": (None, "null"),
        "list": (["s"], "array"),
    }
    text = json.dumps([{name: value for name, (value, _) in fields.items()}])
    text = text.removesuffix("}]") + ', "twice": {"a": 1, "a": 2}}]'

    def get_field_types(json_col):
        entries = F.map_entries(payloads.parse_tagged_objects(json_col)[0])
        return F.transform(
            entries,
            lambda entry: F.array(
                payloads.field_name(entry.key), payloads.json_type(entry.value)
            ),
        )

    [actual] = evaluate(spark, get_field_types, [text])
    assert dict(actual) == {
        name: json_type for name, (_, json_type) in fields.items()
    } | {"twice": "object"}


def test_rejects_json_array_with_trailing_content(spark):
    # These JSON strings are intentionally malformed.
    texts = [
        '[{"id":1}]],"x":[[1]',
        '[{"id":1}]],"complete":true} junk',
        '[]],"items":[[{}],[{"id":1}]',
        "[],[]]} x",
    ]
    assert evaluate(spark, payloads.object_count, texts) == [None] * 4
    assert evaluate(spark, payloads.parse_objects, texts) == [None] * 4


def test_split_objects_preserves_numeric_precision(spark):
    objects = [
        '{"a":0.12345678901234567890123,"b":[9007199254740993.0,-1e400,2E-7,123456789012345678901234567890]}',
        '{"1.5":"2.5 \\" 3.5\\\\","c":{"d":-0.10},"e":true,"f":-4}',
        '{"long":"' + "0.5 " * 50_000 + '","g":[' + "7," * 50_000 + "1.0]}",
    ]
    assert evaluate(spark, payloads.split_objects, [f"[ {' , '.join(objects)} ]"]) == [
        objects
    ]


def test_field_with_wrong_json_type_is_null_instead_of_coerced(spark):
    labels = [
        {"name": "bug"},
        {"name": 1},
        None,
        "bug",
        [{"name": "x"}],
        {"name": 's "q"'},
    ]
    texts = [
        json.dumps(
            {
                "id": 2**63,
                "number": 1.0,
                "state": 7,
                "title": {"a": "b"},
                "body": "",
                "labels": labels,
            }
        ),
        json.dumps(
            {
                "id": -1,
                "number": "2",
                "user": {"id": 3, "login": True, "type": "Bot"},
                "labels": {"name": "x"},
            }
        ),
        json.dumps({"user": '{"id": 3}', "labels": []}),
    ]
    first, second, third = evaluate(spark, payloads.parse_pull_request, texts)
    assert [first[name] for name in ("id", "number", "state", "title", "body")] == [
        None
    ] * 4 + [""]
    assert [label and label["name"] for label in first["labels"]] == [
        "bug",
        None,
        None,
        None,
        None,
        's "q"',
    ]
    assert (second["id"], second["number"], second["labels"]) == (-1, None, None)
    assert (second["user"], third["user"], third["labels"]) == (
        {"id": 3, "login": None, "type": "Bot"},
        None,
        [],
    )


_JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e300, 1e300)
    | st.text(max_size=5)
)
_KNOWN_FIELD_NAMES = ["id", "user", "title", "items", "complete", "_corrupt_record"]
_FIELD_NAMES = st.sampled_from(_KNOWN_FIELD_NAMES) | st.text(max_size=3)
_JSON_VALUES = st.recursive(
    _JSON_SCALARS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_FIELD_NAMES, children, max_size=3),
    max_leaves=5,
)
_JSON_ARRAYS = st.lists(
    st.dictionaries(_FIELD_NAMES, _JSON_VALUES, max_size=4), max_size=3
)
# Simulate malformed JSON by truncating the text or appending trailing content.
_JSON_TEXTS = st.builds(
    lambda value, indent, end, suffix: json.dumps(
        value, indent=indent, ensure_ascii=not indent
    )[:end]
    + suffix,
    _JSON_ARRAYS | _JSON_ARRAYS | _JSON_VALUES,
    st.sampled_from([None, 2]),
    st.sampled_from([None] * 5 + [-1, 7]),
    st.sampled_from(
        [""] * 8
        + ["\n", "]", "}", " []", ",1", ",[]", "]}", ',"more":1', ',"complete":true}']
    ),
)


def _parse_object_array(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return (
        value
        if isinstance(value, list) and all(isinstance(item, dict) for item in value)
        else None
    )


def _as_int64_or_none(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.lists(_JSON_TEXTS, min_size=25, max_size=25))
def test_array_parsing_matches_strict_json_parser(spark, texts):
    def parse_array(json_col):
        return F.struct(
            payloads.object_count(json_col).alias("count"),
            payloads.split_objects(json_col).alias("texts"),
            payloads.parse_objects(json_col)["id"].alias("ids"),
        )

    for text, result in zip(texts, evaluate(spark, parse_array, texts)):
        objects = _parse_object_array(text)
        if objects is None:
            assert (result["count"], result["ids"]) == (None, None), text
        else:
            assert result["count"] == len(objects), text
            assert [
                json.loads(object_json) for object_json in result["texts"]
            ] == objects, text
            assert result["ids"] == [
                _as_int64_or_none(obj.get("id")) for obj in objects
            ], text
