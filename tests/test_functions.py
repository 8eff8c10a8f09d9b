"""Test column functions against Python's built-in parsers. All malformed input is synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, format_string, lit

from millrace.functions import json_values as js
from millrace.functions import log_text, numbers, times
from tests.support import plain
from tests.support.build import timestamp_at, create_df, create_text_df
from tests.support.compare import assert_rows_equal, collect_tuples

TEXT = "text"


def generate_mutations(seeds, alphabet, count):
    """Return the seeds plus random variants with up to two characters inserted, deleted or replaced."""
    rng, mutations = random.Random(7), set(seeds)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        mutations.add(text)
    return sorted(mutations)


def applied(spark, values, column_fn):
    """Apply a column function to the values and return (input, result) pairs."""
    return collect_tuples(
        create_text_df(spark, values).select(TEXT, column_fn(col(TEXT)))
    )


@pytest.mark.parametrize("objects_only", [False, True])
def test_json_parsing_matches_strict_python_parser(spark, objects_only):
    seeds = [
        '{"a": 1, "a": "x"}',
        ' {"a": {"b": [1, null]}} ',
        '{"a": "}"}',
        "[1, 2.5]",
        "{}",
        "1",
    ]
    seeds += [
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 1,}',
        "\ufeff{}",
        '{"a": "\\u00e9\\n"}',
        "true",
        "",
        "[1.0, -1e10]",
    ]
    input_df = create_text_df(
        spark, [None, *generate_mutations(seeds, '{}[]",: \n1x\\', 4000)]
    )
    parsed_df = js.with_json(input_df, "value", col(TEXT), objects_only)
    for text, rendered in collect_tuples(parsed_df.select(TEXT, js.render("value"))):
        expected = plain.parse_strict_json(text)
        if objects_only and not isinstance(expected, dict):
            expected = plain.INVALID
        assert plain.parse_strict_json(rendered) == expected, text


@pytest.mark.parametrize("exact_numbers", [False, True])
def test_members_preserve_json_type(spark, exact_numbers):
    cases = {
        '"7"': ("string", "7", None, False),
        '""': ("string", "", None, True),
        "7": ("number", None, 7, False),
        "7.0": ("number", None, None, False),
        "7e0": ("number", None, None, False),
        "-0.00": ("number", None, None, True),
        "-0e5": ("number", None, None, True),
        "1e400": ("number", None, None, False),
        str(-(2**63)): ("number", None, -(2**63), False),
        str(2**63): ("number", None, None, False),
        "false": ("boolean", None, None, True),
        "null": ("null", None, None, True),
        "[ ]": ("array", None, None, True),
        '{"m": 1}': ("object", None, None, False),
    }
    wrapped = format_string('{"M": 0, "m": %s}', TEXT)
    parsed_df = js.with_json_object(
        create_text_df(spark, cases), "json", wrapped, exact_numbers
    )
    value = js.member("json", "m")
    result_columns = [
        js.json_kind(value),
        js.as_string(value),
        js.as_integer(value),
        js.is_falsy(value),
    ]
    assert_rows_equal(
        parsed_df.select(TEXT, *result_columns),
        [(text, *row) for text, row in cases.items()],
    )


def test_iso_timestamp_parsing_matches_python(spark):
    seeds = [
        "2024-03-10T02:30:00Z",
        "2024-02-29 23:59:59.5-05:00",
        "20240310T010203.000000+0530",
    ]
    seeds += [
        "2023-02-28",
        "20240310",
        "2024-03-10T01",
        "2024-03-10T0102-00",
        "0001-01-01T00:00+23:59",
    ]
    seeds += [
        "2024-03-10T01:02:03.123456789-00:00",
        "2024-03-10T01:02:03.120000",
        "1582-10-10",
    ]
    values = generate_mutations(seeds, "0123469-:.TZ+ \n٣", 8000)
    timestamp_ntz = times.parse_timestamp_ntz(col(TEXT))
    parsed_df = create_text_df(spark, values).select(TEXT, timestamp_ntz.alias("wall"))
    actual_df = parsed_df.withColumn(
        "canonical", times.canonical_iso(col(TEXT), col("wall"))
    )
    expected = [
        (
            text,
            timestamp and timestamp.replace(tzinfo=None),
            timestamp and timestamp.isoformat(),
        )
        for text, timestamp in zip(values, map(plain.iso_time, values))
    ]
    assert_rows_equal(actual_df, expected)


def test_date_range_prefilter_handles_basic_and_extended_iso_formats(spark):
    in_range = ["2024-03-08", "20240308", "2024-03-12T23:59:59-11:00", "20240312 23"]
    out_of_range = ["2024-03-07T23:59:59", "20240313", "2024-03-13"]
    filtered_df = create_text_df(spark, in_range + out_of_range).filter(
        times.may_fall_between(col(TEXT), date(2024, 3, 8), date(2024, 3, 12))
    )
    assert_rows_equal(filtered_df, [(text,) for text in in_range])


def test_rfc3339_requires_and_applies_utc_offset(spark):
    valid = [
        "2024-03-10T02:30:00Z",
        "2024-03-10T02:30:00.1234569-23:59",
        "1969-12-31T23:59:59.5+00:30",
    ]
    valid += ["9999-12-31T00:00:00.000001Z"]
    invalid = [
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00Z",
        "2024-02-30T00:00:00Z",
        "",
        None,
    ]
    invalid += [
        "2024-03-10T02:30:00+0100",
        "2024-03-10T02:30:60Z",
        "2024-03-10T02:30:00Z\n",
    ]
    expected = [(text, datetime.fromisoformat(text).astimezone(UTC)) for text in valid]
    actual = applied(spark, valid + invalid, times.rfc3339_instant)
    assert_rows_equal(actual, expected + [(text, None) for text in invalid])


def test_time_step_excludes_start_and_includes_end(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)
    input_df = create_df(
        spark,
        "time timestamp",
        [(timestamp_at(),), (timestamp_at(microseconds=1),), (before_epoch,)],
    )
    rounded_df = input_df.select(
        times.floor_to_step("time", times.HOUR),
        times.step_end("time", times.HOUR),
        times.utc_date("time"),
    )
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    assert collect_tuples(rounded_df) == [
        (timestamp_at(), timestamp_at(), timestamp_at().date()),
        (timestamp_at(), timestamp_at(hours=1), timestamp_at().date()),
        (epoch - times.HOUR, epoch, date(1969, 12, 31)),
    ]
    with pytest.raises(ValueError, match="longer than zero"):
        times.step_end("time", timedelta(0))


NUMBER_SEEDS = [
    "12.5",
    " -1_000.2_5e+1_0 ",
    ".5",
    "64.",
    "Infinity",
    "-inf",
    "nan",
    "1e999",
    "0x1p4",
]


def test_lenient_number_parsing_matches_python(spark):
    values = generate_mutations(NUMBER_SEEDS, "01_.eE+-dfn \t\u00a0٣", 6000)
    expected = [(text, plain.number(text)) for text in values]
    assert_rows_equal(applied(spark, values, numbers.lenient_number), expected)


def test_finite_decimal_rejects_non_finite_and_non_decimal_input(spark):
    def parse_expected(text):
        number = plain.number(text) if set(text) <= set("0123456789.eE+- ") else None
        return None if number is None or abs(number) == float("inf") else number

    values = generate_mutations(NUMBER_SEEDS, "01_.eE+-df \t", 4000)
    assert_rows_equal(
        applied(spark, values, numbers.finite_decimal),
        zip(values, map(parse_expected, values)),
    )


def test_severity_mapping_is_case_insensitive(spark):
    expected = {
        "Trace": "DEBUG",
        "WARN": "WARNING",
        "exception": "ERROR",
        "fatal": "CRITICAL",
    }
    expected |= {"error ": "INFO", "audit": "INFO", None: "INFO"}
    assert dict(applied(spark, expected, log_text.map_severity)) == expected
    assert log_text.severities_at_or_above("error") == ["ERROR", "CRITICAL"]
    assert log_text.severities_at_or_above("loud") == log_text.severities_at_or_above(
        "INFO"
    )


def test_component_is_derived_from_logger_only_when_null(spark):
    rows = [(None, "app.cli.main", "cli"), (None, "app", None), (None, "lib.cli", None)]
    rows += [("", "app.cli", ""), (None, "app.", ""), (None, None, None)]
    input_df = create_df(
        spark, "component string, logger string, expected string", rows
    )
    derived = log_text.derive_component(col("component"), col("logger"))
    assert_rows_equal(input_df.withColumn("expected", derived), rows)


def test_phrase_match_is_literal_and_ascii_case_insensitive(spark):
    expected = {"x A.b (É)\\E y": True, "aXb (É)\\E": False, "a.b (é)\\E": False}
    actual = applied(
        spark, expected, lambda line: log_text.contains_phrase(line, "a.B (É)\\e")
    )
    assert dict(actual) == expected


def test_extract_message_strips_surrounding_metadata(spark):
    lines = [
        "2024-03-13T01:44:48 gated[888]: disk  is full",
        "\x1b[2m2024-03-13T01:44:48.5Z\x1b[0m disk is full trace_id=ab12",
        json.dumps({"event": "disk is full", "level": "error"})[:-5],
    ]
    extracted = applied(
        spark, lines, lambda line: log_text.extract_message(lit(None), line)
    )
    assert {text for _, text in extracted} == {"disk is full"}
