"""Edge case tests for column expressions. The malformed strings are synthetic test data."""

import math
import re
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, to_json

from matinee.functions import numbers, text, times, vectors
from matinee.functions.json import parse_json, with_sorted_keys
from tests.support import records


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [
            row["out"]
            for row in records(df.select(expression(col("value")).alias("out")))
        ]

    return evaluate


@pytest.fixture(scope="module")
def check(evaluate):
    def check(expression, cases, data_type="string"):
        assert dict(zip(cases, evaluate(expression, cases, data_type))) == cases

    return check


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_clean_text(check):
    cases = {
        None: "",
        " A <b>good</b>\n film ": "A good film",
        "a\x00b\xa0c\x1fd\N{IDEOGRAPHIC SPACE}": "a b c d",
        "zero\N{ZERO WIDTH SPACE}width &amp;": "zero\N{ZERO WIDTH SPACE}width &amp;",
        "1 < 2\nand 3 > 2": "1 2",
        "<> x < y": "<> x < y",
        "<<a>>": ">",
    }
    check(text.clean_text, cases)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab<> \n\x00\xa0\x85\xe9", max_size=12), min_size=100, max_size=100
    )
)
def test_clean_text_and_strip_match_python_reference(evaluate, texts):
    expected = [
        " ".join(re.sub(r"<[^>]+>|\x00", " ", value).split()) for value in texts
    ]
    assert evaluate(text.clean_text, texts) == expected
    assert evaluate(text.strip, texts) == [value.strip() for value in texts]


def test_parse_json_requires_entire_string_to_be_valid(check):
    invalid = [None, "", "{} x", "1, 2", "[1]]", "{'a': 1}", "[NaN]", '{"a": ']
    cases = {" null ": "null", '{"a": 1}\n': '{"a":1}', **dict.fromkeys(invalid)}
    check(lambda value: to_json(parse_json(value)), cases)


def test_sorts_json_keys(check):
    cases = {
        '{"b": [{"z": 1, "y": null}], "a": "x"}': '{"a":"x","b":[{"y":null,"z":1}]}',
        "?": "?",
    }
    check(with_sorted_keys, cases)


def test_parses_numbers(check):
    invalid_cases = dict.fromkeys(
        [None, "", "abc", "NaN", "Infinity", "1d", "0x10", "1e999", "1,5"]
    )
    check(
        numbers.parse_decimal, {" 35e-1\t": 3.5, ".5": 0.5, "+4.": 4.0, **invalid_cases}
    )
    check(
        numbers.parse_integer,
        {" -12": -12, "12.0": None, str(2**63): None, **invalid_cases},
    )
    truncation_cases = {
        "12.0": 12,
        "-1.9": -1,
        "35e-1": 3,
        "1e-999999999": 0,
        "1.99999999999999999999999": 1,
        f"{2**63 - 1}.5": 2**63 - 1,
        str(-(2**63)): -(2**63),
        "9007199254740993e0": 9007199254740993,
        str(2**63): None,
    }
    check(numbers.parse_whole_part, {**truncation_cases, **invalid_cases})


def test_parses_event_times(check):
    out_of_range = [
        "2025-02-30T00:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:60",
        "0000-01-01T00:00:00",
    ]
    malformed = [
        None,
        "2025-01-01",
        "2025-01-01T00:00",
        "2025-01-01T00:00:00+0100",
        "yesterday",
    ]
    cases = {
        " 2025-04-15 08:30:00 ": utc_datetime(2025, 4, 15, 8, 30),
        "2025-04-15T08:30:00.1234567899Z": utc_datetime(2025, 4, 15, 8, 30, 0, 123456),
        "2025-04-15T08:30:00-05:30": utc_datetime(2025, 4, 15, 14),
        "2025-04-15T08:30:00.5+23:00": utc_datetime(2025, 4, 14, 9, 30, 0, 500000),
        **dict.fromkeys(out_of_range + malformed),
    }
    check(times.parse_event_time, cases)


def test_parses_timestamps_from_version_names(check):
    expected_time = utc_datetime(2025, 3, 1, 8, 24)
    invalid_export_names = dict.fromkeys(
        ["latest", "20250230000000", "20250301082400\n", "20250301240000"]
    )
    check(
        times.parse_export_name,
        {
            "20250301082400": expected_time,
            "250301082400": expected_time,
            **invalid_export_names,
        },
    )
    invalid_snapshot_names = dict.fromkeys(
        ["2025-03-01-08-24_tmp", "2025-3-1-8-24", "2025-03-01-08-60"]
    )
    valid_snapshot_names = {
        "2025-03-01-08-24": expected_time,
        "25-03-01-08-24": expected_time,
    }
    check(times.parse_snapshot_name, {**valid_snapshot_names, **invalid_snapshot_names})


def test_out_of_range_epoch_seconds_are_null(check):
    check(
        times.from_epoch_seconds,
        {60: utc_datetime(1970, 1, 1, 0, 1), 2**62: None},
        "bigint",
    )


def test_parse_vector_column_returns_null_for_invalid_vectors(spark):
    invalid = [
        None,
        "",
        "[]",
        "[1, null]",
        '["1"]',
        "[NaN]",
        "[1e999]",
        "[1, 2",
        "[1] x",
        "[[1]]",
    ]
    df = spark.createDataFrame([(t,) for t in [" [1, -2e-1]\n", *invalid]], "v string")
    parsed = [row[0] for row in vectors.parse_vector_column(df, "v").collect()]
    assert parsed == [[1.0, -0.2]] + [None] * len(invalid)


def test_unit_length_normalizes_at_any_scale(evaluate):
    inputs = [[3 * scale, -4 * scale] for scale in (1.0, 1e300, 1e-300)] + [[0.0, 0.0]]
    *normalized, zero_vector = evaluate(vectors.unit_length, inputs, "array<double>")
    assert normalized == [pytest.approx([0.6, -0.8])] * 3 and zero_vector == [0, 0]


@pytest.mark.parametrize("size, dimension", [(2, None), (2, 2), (40, 40)])
def test_cosine_similarity(spark, size, dimension):
    ones = [1.0] * size
    axis_vector = [2.0] + [0.0] * (size - 1)
    pairs = [
        (ones, axis_vector),
        (ones, [0.0] * size),
        (ones + [1.0], ones),
        (None, ones),
    ]
    df = spark.createDataFrame(pairs, "a array<double>, b array<double>")
    actual = [
        row[0] for row in df.select(vectors.cosine("a", "b", dimension)).collect()
    ]
    assert actual == [pytest.approx(size**-0.5), None, None, None]


@pytest.mark.parametrize("dimension", [None, 2, 3])
def test_cosine_handles_extreme_magnitudes_and_unexpected_dimensions(spark, dimension):
    scales = (1.0, 1e200, 1e-200, 1e-160, 1e308)
    pairs = [([a, a], [b, 0.0]) for a in scales for b in scales]
    df = spark.createDataFrame(pairs, "a array<double>, b array<double>")
    actual = [
        row[0] for row in df.select(vectors.cosine("a", "b", dimension)).collect()
    ]
    assert actual == pytest.approx([0.5**0.5] * len(pairs), rel=1e-12)


def test_key_sorting_preserves_numeric_precision_and_malformed_json(spark):
    large_integer = "9" * 41
    malformed = [
        '{"b": 1e999, 1e5: 2}',
        '{"b": 01e9, "a": 1}',
        '{"b": 1e999',
        "[1e5 1e5]",
    ]
    cases = {
        f'{{"b": 1e999, "a": [{large_integer}, ",1e5"]}}': f'{{"a":[{large_integer},",1e5"],"b":1e999}}'
    }
    cases |= {text: text for text in ["-1e999", *malformed]}
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(df.select("text", with_sorted_keys(df["text"])).collect()) == cases
