import json
from fnmatch import fnmatchcase

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, parse_json

from lakehaul.functions import formatting, globs, paths, strict_json, times
from tests import support
from tests.support import timestamp_at, create_df

few_large_examples = settings(
    max_examples=10, deadline=None, derandomize=True, database=None
)


def evaluate_column_function(spark, function, sql_type, values):
    df = create_df(spark, f"value {sql_type}", [(value,) for value in values])
    return dict(
        zip(values, df.select(function("value")).toArrow().column(0).to_pylist())
    )


def check(spark, function, sql_type, expected):
    assert (
        evaluate_column_function(spark, function, sql_type, list(expected)) == expected
    )


def test_format_size(spark):
    expected_sizes = {
        0: "0 B",
        1023: "1023 B",
        1024: "1.0 KB",
        1280: "1.2 KB",
        1792: "1.8 KB",
        1048575: "1024.0 KB",
        2**40: "1.0 TB",
        2**60: "1024.0 PB",
        -1: None,
        None: None,
    }
    check(spark, formatting.format_size, "bigint", expected_sizes)
    check(spark, formatting.format_speed, "double", {0.5: "0 B/s", 1023.9: "1023 B/s"})


def test_format_duration(spark):
    valid_cases = {
        0.0: "0s",
        59.9: "59s",
        60.0: "1m 00s",
        4984.0: "1h 23m 04s",
        90000.0: "25h 00m 00s",
    }
    invalid_cases = dict.fromkeys([-1.0, float("inf"), float("nan"), None], "—")
    check(spark, formatting.format_duration, "double", valid_cases | invalid_cases)


def test_format_decimal_rounds_exact_binary_value(spark):
    values = [thousandths / 1000 for thousandths in range(3000)] + [1e15 + 0.5]
    expected = {value: f"{value:.2f}" for value in values}
    check(spark, lambda value: formatting.format_decimal(value, 2), "double", expected)


@pytest.mark.parametrize(
    ("style", "text"),
    [
        ("iso", "2025-03-09T02:30:09Z"),
        ("stamp", "20250309_023009"),
        ("minute", "2025-03-09 02:30"),
        ("day", "2025-03-09"),
        ("time", "02:30:09"),
    ],
)
def test_format_timestamp_uses_utc_during_session_time_zone_dst_gap(spark, style, text):
    with support.settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        expected = {timestamp_at(8 * 86400 + 9009.9): text, None: None}
        check(
            spark,
            lambda value: formatting.format_timestamp(value, style),
            "timestamp",
            expected,
        )


def test_parse_timestamp_rejects_invalid_values_and_formats(spark):
    rejected = [
        "2025-02-30T10:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T00:00:05",
        "2025-03-01T00:00:05Z\n",
        "2025-3-1T00:00:05Z",
        "0000-03-01T00:00:05Z",
        "",
    ]
    expected = {"2025-03-01T00:00:05Z": timestamp_at(5), **dict.fromkeys(rejected)}
    check(spark, times.parse_timestamp, "string", expected)


def test_transfer_rate_is_zero_unless_duration_is_positive(spark):
    expected = {4.0: 25.0, 0.0: 0.0, -1.0: 0.0, None: 0.0}
    check(
        spark,
        lambda seconds: times.transfer_rate(lit(100), seconds),
        "double",
        expected,
    )


def test_file_extension(spark):
    with_extension = {
        "a.PDF": ".pdf",
        "a.tar.gz": ".gz",
        ".env": ".env",
        "M.DÄT": ".dät",
        "a.pdf\n": ".pdf\n",
    }
    without_extension = dict.fromkeys(["README", "x.", "a.b.", "v1.2/plain"], "")
    check(spark, paths.file_extension, "string", with_extension | without_extension)


def test_object_key(spark):
    expected = {
        None: "x/a",
        "": "x/a",
        "/": "x/a",
        "p": "p/x/a",
        "//p": "p/x/a",
        "p/": "p//x/a",
    }
    check(
        spark, lambda prefix: paths.object_key(prefix, lit("x/a")), "string", expected
    )


def test_parent_folder_and_top_prefix(spark):
    check(
        spark,
        paths.parent_folder,
        "string",
        {"/a/b/c": "/a/b", "/a": "", "a": "", "a//": "a/"},
    )
    check(spark, paths.top_prefix, "string", {"é/b/c": "é/", "/a": "/", "a": ""})


@few_large_examples
@given(
    patterns=st.lists(
        st.text("ab*?[]!-^&\\.{\n📁", max_size=6), min_size=60, max_size=60
    ),
    names=st.lists(
        st.text("abB]![-^&\\.{\n📁", min_size=1, max_size=3), min_size=40, max_size=40
    ),
)
@example(
    patterns="*.pdf [a-c] [!a-c] [c-a] [!c-a] []] [!]] [a-] [[]?] [!] [] ?".split(),
    names=[
        "a.pdf",
        ".h.pdf",
        "A.PDF",
        "a.pdf\n",
        "b",
        "d",
        "]",
        "-",
        "[1]",
        "[!]",
        "[]",
        "📁",
        "\n",
    ],
)
@example(patterns=["*a" * 20 + "b"], names=["a" * 200])
def test_globs_match_fnmatchcase(spark, patterns, names):
    cases = [(name, [pattern]) for pattern in patterns for name in names]
    df = create_df(spark, "name string, globs array<string>", cases)
    result_df = df.select(
        "*", globs.matches_glob_regex("name", globs.globs_to_regex("globs"))
    )
    for name, (pattern,), matched in result_df.collect():
        assert matched == fnmatchcase(name, pattern), (name, pattern)


def test_with_json_object_parses_only_single_valid_object(spark):
    # Synthetic inputs: valid JSON, every truncation of it, and other malformed variants.
    valid_json = '{"a": "x\\"y", "b": [1, {"c": null}], "a2": 1e3}'
    texts = [valid_json[:length] for length in range(len(valid_json) + 1)]
    texts += [valid_json[start:] for start in range(1, len(valid_json))]
    texts += [
        valid_json + suffix
        for suffix in (" \t\r", valid_json, ",{}", "]", "]}", " x", '],"k":[{}', "/**/")
    ]
    texts += [
        "{}",
        "[{}]",
        "null",
        "7",
        '""',
        "{'a': 1}",
        '{"a": 01}',
        '{"z": "\t"}',
        '{"a": 1,}',
    ]
    texts += ['{"a": 1, "a": 2}', '{"z": "\\q"}', "﻿{}"]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    df = create_df(spark, "text string", [(text,) for text in texts])
    parsed_df = strict_json.with_json_object(df, "text", {"a": "variant"}, "parsed")
    assert dict(parsed_df.selectExpr("text", "parsed IS NOT NULL").collect()) == {
        text: is_json_object(text) for text in texts
    }


@pytest.mark.parametrize(
    ("reader", "accepted"),
    [
        (strict_json.json_string, {'"7"': "7", '"true"': "true"}),
        (strict_json.json_integer, {"7": 7}),
        (strict_json.json_number, {"7": 7.0, "7.0": 7.0, "0.1": 0.1, "1e2": 100.0}),
        (strict_json.json_boolean, {"true": True}),
        (strict_json.json_strings, {"[]": [], '["a"]': ["a"]}),
    ],
)
def test_json_readers_return_null_on_type_mismatch(spark, reader, accepted):
    texts = [
        '"7"',
        '"true"',
        "7",
        "7.0",
        "0.1",
        "1e2",
        "true",
        "null",
        "[]",
        '["a"]',
        '["a", 1]',
        "{}",
    ]
    expected = {text: accepted.get(text) for text in texts}
    check(spark, lambda text: reader(parse_json(text)), "string", expected)
