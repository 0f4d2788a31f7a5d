"""Tests for column expressions against handwritten cases and Python reference implementations."""

import itertools
import sys
from datetime import date, datetime, timedelta

import numpy
import pytest
from pyspark.sql.functions import col, concat, length, lit, repeat, struct, transform

from fleetlake.functions import json_text, object_keys, text, times
from fleetlake.functions.columns import fingerprint
from tests.records import evaluate_expression

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
CAR = "\N{AUTOMOBILE}"

TEXT_CASES = {
    text.whole_number: {
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "7.0": None,
        "7\n": None,
        "\N{ARABIC-INDIC DIGIT THREE}": None,
        "": None,
    },
    text.strip: {f"\t a b{NO_BREAK_SPACE}\n": "a b", " ": "", "\x1fa": "\x1fa"},
    text.strip_start: {f"{NO_BREAK_SPACE} a ": "a "},
    text.strip_end: {f" {CAR}\N{IDEOGRAPHIC SPACE}": f" {CAR}"},
    text.capitalize: {"last 30 DAYS": "Last 30 days", "éTÉ": "Été", "": ""},
    text.mask_parameters: {
        "a=1&b=2 c= d": "a=**** c= d",
        f"k={NO_BREAK_SPACE}v": f"k={NO_BREAK_SPACE}v",
        "a=****": "a=****",
    },
    text.mask_identifier: {
        "INC0000042": "******0042",
        "0042": "0042",
        CAR * 5: "*" + CAR * 4,
    },
    times.tracker_time: {
        "2024-03-31T01:30:00.5Z": datetime(2024, 3, 31, 1, 30, 0, 500_000),
        "2024-02-29T23:59:59.000001+0000": datetime(2024, 2, 29, 23, 59, 59, 1),
        "2024-02-29T23:59:59Z": None,
        "2024-02-29T23:59:59.1234567Z": None,
        "2024-02-29T23:59:59.000+0100": None,
        "2023-02-29T00:00:00.0Z": None,
    },
    times.dotted_time: {
        "07.11.2024 11:48:33": datetime(2024, 11, 7, 11, 48, 33),
        "7.11.2024 11:48:33": None,
        "31.11.2024 11:48:33": None,
        "07.11.2024 24:00:00": None,
    },
    times.dashed_time: {
        "2024-11-07 11:48:33": datetime(2024, 11, 7, 11, 48, 33),
        "2024": None,
    },
    object_keys.top_folder: {"a/b/c": "a", "a": "a", "/a": ""},
    object_keys.parent_folder: {"a/b/c": "a/b/", "a": "", "a/": "a/"},
    object_keys.stem: {
        "a_timestamp/b_timestamp=1_timestamp.csv": "b",
        "b.csv": "b.csv",
    },
    object_keys.day_folder_digits: {
        "a/year=2024/month=3/day=09/b": "2024309",
        "a/b": "",
    },
    object_keys.day_folder_date: {
        "a/year=2024/month=3/day=009/b": date(2024, 3, 9),
        "a/year=2024/month=02/day=30/year=2024/month=02/day=01/b": None,
        "a/year=0/month=1/day=1/b": None,
        "a/year=10000/month=1/day=1/b": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(crowded_spark, function):
    cases = {**TEXT_CASES[function], None: None}
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(crowded_spark, function, "text string", cases),
            )
        )
        == cases
    )


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    assert sorted(text.WHITE_SPACE + separators) == whitespace


def test_equals_ignore_case_applies_to_ascii_letters_only(spark):
    words = ["DAILY", "da\N{LATIN SMALL LETTER DOTLESS I}ly", "daily\n"]
    actual = evaluate_expression(
        spark, lambda word: text.equals_ignore_case(word, "daily"), "word string", words
    )
    assert actual == [True, False, False]


def test_joined_line_renders_null_as_empty_field(spark):
    actual = evaluate_expression(
        spark, text.joined_line, "a string, b string, c int", [("x,y", None, 3)]
    )
    assert actual == ["x,y,,3"]


def test_berlin_to_utc_handles_summer_winter_and_dst_transitions(crowded_spark):
    cases = {
        "2024-08-01 07:00:00": "01.08.2024 05:00:00",
        "2024-12-06 07:00:00": "06.12.2024 06:00:00",
        "2024-03-31 02:30:00": "31.03.2024 01:30:00",
        "2024-10-27 02:30:00": "27.10.2024 00:30:00",
    }

    def format_as_utc(local_time):
        return times.format_dotted_time(
            times.berlin_to_utc(times.dashed_time(local_time))
        )

    assert evaluate_expression(
        crowded_spark, format_as_utc, "text string", cases
    ) == list(cases.values())


def test_elapsed_days_are_floored_and_seconds_truncated(crowded_spark):
    start = datetime(2024, 3, 31, 0, 0, 0, 900_000)
    intervals = [
        (start, start + timedelta(seconds=duration))
        for duration in (-0.5, 86_399.9, 86_400)
    ]
    schema = "start timestamp_ntz, end timestamp_ntz"
    assert evaluate_expression(
        crowded_spark, times.elapsed_days, schema, intervals
    ) == [-1, 0, 1]
    assert evaluate_expression(
        crowded_spark, times.seconds_between, schema, intervals
    ) == [0, 86_399, 86_400]


def test_working_days_match_numpy_in_both_directions(spark):
    days = [datetime(1969, 12, 22, 13) + timedelta(days=offset) for offset in range(22)]
    pairs = list(itertools.product([*days, datetime(2024, 1, 6)], repeat=2))
    actual = evaluate_expression(
        spark, times.working_days, "start timestamp_ntz, end timestamp_ntz", pairs
    )
    assert actual == [
        numpy.busday_count(start.date(), end.date()) for start, end in pairs
    ]


def test_calendar_labels_at_year_boundary(spark):
    label_funcs = (
        times.week_label,
        times.month_label,
        times.date_key,
        times.weekday_name,
    )
    (actual,) = evaluate_expression(
        spark,
        lambda time: struct(
            *[func(time) for func in label_funcs], times.week_start(time)
        ),
        "time timestamp_ntz",
        [datetime(2024, 12, 31, 23, 59)],
    )
    assert tuple(actual) == (
        "2024_1",
        "2024_12",
        20241231,
        "Tuesday",
        date(2024, 12, 30),
    )


def test_strict_json_requires_valid_objects_and_preserves_number_literals(spark):
    # The malformed documents are synthetic test data.
    cases = {
        '{"a": 1.50, "b": "2.50"}': "1.50",
        '{"b": "x\\" 1.0", "a": -1E2}': "-1E2",
        '{"a": true}': "true",
        '{"a": "first", "a": "last"}': "last",
        '{"a": 1} trailing': None,
        '{"a": 1}, {"a": 2}': None,
        '{"a": 1, "b": ': None,
        '{"a": 1,}': None,
        '{"a": 01.5}': None,
        '{"a": NaN}': None,
        "{'a': 1}": None,
        '[{"a": 1}]': None,
        '{"a": 1}],"x":[': None,
        '{"a": 1}],"x":[1': None,
        '{"a": 1}]} trailing': None,
    }

    def extract_field(document):
        return json_text.parse_strict(
            json_text.keep_number_text(document), "struct<a string>"
        )["a"]

    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, extract_field, "document string", cases),
            )
        )
        == cases
    )


def test_regex_patterns_handle_very_long_strings(spark):
    long_text = 'x\\" 1.5 ' * 200_000
    document = f'{{"a": "{long_text}", "b": [{"1, " * 200_000} 2.50]}}'
    (quoted,) = evaluate_expression(
        spark, json_text.keep_number_text, "document string", [document]
    )
    assert quoted == document.replace("2.50", '"2.50"')


def test_strict_json_has_no_value_length_limit(spark):
    digit = col("id").cast("string")
    long_text = repeat(digit, 21_000_000)
    long_number = repeat(digit, 2000)
    document = concat(lit('["'), long_text, lit('", '), long_number, lit("]"))
    lengths = transform(json_text.parse_strict(document, "array<string>"), length)
    assert spark.range(7, 8).select(lengths).first()[0] == [21_000_000, 2000]


def test_safe_names_are_unique_short_and_prevent_path_traversal(spark):
    names = ["trips", "", "..", "a/b", "a-b", "a b", "_hidden", "x" * 300, "x" * 301]
    actual = evaluate_expression(spark, object_keys.safe_name, "name string", names)
    assert actual[0] == "trips" and len(set(actual)) == len(names)
    assert all(
        len(name) < 100 and "/" not in name and name[0] not in "._" for name in actual
    )


def test_fingerprint_distinguishes_null_positions(spark):
    rows = [("x", None), (None, "x"), ("x", ""), ("", "x")]
    actual = evaluate_expression(
        spark, lambda *columns: fingerprint(columns), "a string, b string", rows
    )
    assert len(set(actual)) == len(rows)
