"""Tests for response envelopes, cleaning, stages and batch transforms. Corrupt documents are synthetic."""

import json
import random
from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pytest

from millrace.jobs.intake import explode_responses
from millrace.operators import cleaning, models
from millrace.operators.batches import (
    NUMBER_AND_FORWARD_FILL,
    BatchTransform,
    transform_batches,
)
from millrace.session import session_settings
from tests.support import plain
from tests.support.build import timestamp_at, create_df, table
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples


def test_cleaning_matches_python_reference_on_random_records(spark):
    choices = {
        "id": [1, -1, 2**63, 1.0, "1", True, None],
        "type": ["type1", "", 2, None],
        "name": ["é 流", ["x"]],
        "timestamp": [
            "2024-03-10T23:30:00-05:00",
            "20240310",
            "2024-02-30",
            20240310,
            [1, "a"],
            None,
        ],
        "value": [
            19.99,
            20,
            "50",
            " 80 ",
            100,
            100.01,
            "inf",
            "-inf",
            "nan",
            True,
            "7d",
            [],
            None,
        ],
        "is_valid": [True, True, "false", [0], 0.5, False, 0, "", {}, None],
        "extra": [None, {"deep": [1, None, {"value": 1.5}]}],
    }
    rng = random.Random(5)
    records = [
        {
            name: rng.choice(values)
            for name, values in choices.items()
            if rng.random() < 0.8
        }
        for _ in range(1500)
    ]
    raw_df = table(
        spark,
        "raw_workflow_data",
        [{"raw_json": json.dumps(record)} for record in records],
    )
    cleaned_df = cleaning.clean_records(cleaning.parse_records(raw_df), timestamp_at())
    valid_records = {
        row_id: record
        for row_id, record in enumerate(records, 1)
        if plain.verdict(record) == "valid"
    }

    expected = [
        (row_id, *plain.cleaned(record), timestamp_at())
        for row_id, record in valid_records.items()
    ]
    assert_rows_equal(cleaned_df.select("row_id", *cleaning.CLEANED_COLUMNS), expected)
    for row in collect_dicts(cleaned_df):
        record = valid_records[row["row_id"]]
        other_fields = {
            name: record[name] for name in ("is_valid", "extra") if name in record
        }
        assert json.loads(row["other_json"]) == other_fields
        assert row["value_raw"] == ("7d" if record.get("value") == "7d" else None)


@pytest.mark.parametrize(("null_is_absent", "kept"), [(False, [1]), (True, [1, 3])])
def test_typed_columns_can_be_cleaned(spark, null_is_absent, kept):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 5)
    rows = [
        (1, timestamp, 120.0, True),
        (2, timestamp, 120.0, False),
        (3, timestamp, 120.0, None),
    ]
    typed_df = create_df(
        spark, "id long, timestamp timestamp_ntz, value double, is_valid boolean", rows
    )
    cleaned_df = cleaning.clean_records(
        cleaning.pack_records(typed_df, typed_df.columns, null_is_absent)
    )
    expected = [(record_id, timestamp.isoformat(), 100.0) for record_id in kept]
    assert_rows_equal(cleaned_df.select("id", "timestamp", "value"), expected)


def test_string_columns_are_coerced_before_cleaning(spark):
    invalid = ["false", " FALSE ", "0", "-0.00", ".0", "0e5"]
    valid = [None, "", " ", "no", "[]", "1e-400", "0x0"]
    rows = [("+007", flag) for flag in invalid + valid] + [
        (text, None) for text in ("a-7", " 7", str(2**63))
    ]
    input_df = create_df(spark, "id string, is_valid string", rows)
    cleaned_df = cleaning.clean_records(
        cleaning.pack_records(input_df, input_df.columns)
    )
    expected = [(7, "+007")] * len(valid) + [
        (None, "a-7"),
        (None, " 7"),
        (None, str(2**63)),
    ]
    assert_rows_equal(cleaned_df.select("id", "id_text"), expected)


NUMBERS = [
    "1e999",
    "-1E-400",
    "1" + "0" * 41 + "1",
    "0." + "1" * 50,
    "7.0",
    "1.71e9",
    "-0",
    "0.00000001",
    "9" * 1001,
]
JSON_EXCEEDING_PARSER_LIMITS = [
    "[" * 5000 + '"]\\"é",{"a":1e999}' + "]" * 5000,
    f'{{"{"n" * 50_001}":1,"{"m" * 50_001}":[2]}}',
]


def test_json_values_are_preserved_verbatim_in_records_and_responses(spark, warehouse):
    values = [*NUMBERS, *JSON_EXCEEDING_PARSER_LIMITS]
    df = table(
        spark,
        "raw_workflow_data",
        [{"raw_json": f'{{"x": {text}, "timestamp":{text}}}'} for text in values],
    )
    cleaned_df = cleaning.clean_records(cleaning.parse_records(df))
    assert_rows_equal(
        cleaned_df.select("timestamp", "other_json"),
        [(text, f'{{"x":{text}}}') for text in values],
    )
    responses_df = table(
        spark,
        "api_responses",
        [{"body": f'{{"data": [{", ".join(values)}]}}'}, {"body": '{"data": 1e9}'}],
    )
    assert_rows_equal(
        explode_responses(warehouse, responses_df).select("position", "record_json"),
        enumerate(values),
    )


def test_only_strict_json_violations_are_malformed(spark):
    nested = "[" * 2000 + "%s" + "]" * 2000
    long_text = "x" * 20_000_001
    verdicts = {
        text: "invalid" if text == "-0" else "valid"
        for text in [*NUMBERS, *JSON_EXCEEDING_PARSER_LIMITS]
    }
    verdicts |= dict.fromkeys(
        [nested % text for text in ("1,", "01", "NaN", "'a'", '"\t"', "[}", "]", "[")],
        "malformed",
    )
    verdicts |= {
        "0." + "0" * 1001: "invalid",
        "0" + "1" * 1001: "malformed",
        f'1, "name": "{long_text}"': "valid",
    }
    raw_df = table(
        spark,
        "raw_workflow_data",
        [{"raw_json": f'{{"is_valid": {text}}}'} for text in verdicts],
    )
    assert_rows_equal(
        cleaning.validate_rows(raw_df).select("row_id", "verdict"),
        enumerate(verdicts.values(), 1),
    )


def test_fields_with_type_mismatches_are_rescued(spark):
    records = [
        '{"id": "a-7", "type": 1e999, "name": true, "timestamp": 7.50, "value": " 7d\\n", "other": 1}',
        '{"id": 1, "id": 7.0, "type": null, "name": [1.0], "timestamp": "soon", "value": {"a": null}}',
        '{"id": 7, "type": "t", "value": "nan"}',
        '{"id": "dropped", "is_valid": false}',
    ]
    raw_df = table(
        spark, "raw_workflow_data", [{"raw_json": record} for record in records]
    )
    expected = [
        (1, "id", "string", "a-7", '"a-7"'),
        (1, "type", "number", "1e999", "1e999"),
        (1, "name", "boolean", "true", "true"),
        (1, "timestamp", "number", "7.50", "7.50"),
        (1, "value", "string", " 7d\n", '" 7d\\n"'),
        (2, "id", "number", "7.0", "7.0"),
        (2, "name", "array", None, "[1.0]"),
        (2, "value", "object", None, '{"a":null}'),
    ]
    assert_rows_equal(
        cleaning.explode_rescued_fields(
            cleaning.clean_records(cleaning.parse_records(raw_df)), "row_id"
        ),
        expected,
    )


def test_unknown_and_null_types_count_as_other(spark):
    records_df = create_df(
        spark, "type string", [("type1",), ("type2",), ("Type1",), (None,)]
    )
    assert collect_tuples(models.count_by_type(records_df)) == [(4, 1, 1, 2)]
    assert collect_tuples(models.count_by_type(records_df.limit(0))) == [(0, 0, 0, 0)]
    dfs_by_type = models.split_by_type(records_df)
    assert {name: collect_tuples(df) for name, df in dfs_by_type.items()} == {
        "type1": [("type1",)],
        "type2": [("type2",)],
    }


def test_daily_summary_uses_source_date_without_timezone_conversion(spark):
    rows = [
        {"timestamp": "2024-03-10T23:30:00-05:00", "value": "250", "type": "type1"},
        {"timestamp": "20240310", "value": "nan"},
        {"timestamp": "soon"},
    ]
    summary_df = models.build_daily_summary(
        models.stage_records(table(spark, "raw_workflow_data", rows))
    )
    expected = [
        (date(2024, 3, 10), 2, 1, 0, 250.0, 250.0, 250.0),
        (None, 1, 0, 0, None, None, None),
    ]
    assert_rows_equal(summary_df, expected)


@pytest.fixture
def batches(spark):
    rng = random.Random(11)
    rows = [
        (
            row_id,
            rng.choice([1, 1, 1, 2, 3, 4, None]),
            rng.choice([None, None, float(row_id)]),
        )
        for row_id in rng.sample(range(-500, 500), 400)
    ]
    return rows, create_df(spark, "row_id long, run_id long, value double", rows)


def test_batch_results_are_independent_of_arrow_chunk_size(spark, many_tasks, batches):
    rows, input_df = batches
    expected = []
    for run_id in (1, 2, 3, 4):
        last_value = None
        for position, (row_id, _, value) in enumerate(
            sorted(r for r in rows if r[1] == run_id), 1
        ):
            last_value = last_value if value is None else value
            expected.append(
                (
                    row_id,
                    run_id,
                    position,
                    last_value,
                    value is None and last_value is not None,
                )
            )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        assert_rows_equal(
            transform_batches(input_df, "run_id", "row_id", NUMBER_AND_FORWARD_FILL),
            expected,
        )


def test_batch_transform_accepts_custom_pandas_function(batches):
    rows, input_df = batches
    middle_row_transform = BatchTransform.of_frames(
        lambda batch: pd.DataFrame({"row_id": [batch["row_id"][len(batch) // 2]]}),
        "row_id long",
    )
    row_ids_by_batch = [
        sorted(row[0] for row in rows if row[1] == run_id) for run_id in (1, 2, 3, 4)
    ]
    expected = [(batch[len(batch) // 2],) for batch in row_ids_by_batch]
    assert_rows_equal(
        transform_batches(input_df, "run_id", "row_id", middle_row_transform), expected
    )


def test_transform_receives_all_rows_of_large_batch_in_order(spark):
    def summarize_chunks(chunks):
        row_count = max_chunk_size = 0
        for chunk in chunks:
            assert chunk["row_id"].to_pylist() == list(
                range(row_count, row_count + len(chunk))
            )
            row_count = row_count + len(chunk)
            max_chunk_size = max(max_chunk_size, len(chunk))
        yield pa.record_batch({"seen": [row_count], "largest": [max_chunk_size]})

    input_df = spark.range(250_000).selectExpr("249999 - id AS row_id", "'bulk' AS run")
    stats_df = transform_batches(
        input_df,
        "run",
        "row_id",
        BatchTransform(summarize_chunks, "seen long, largest int"),
    )
    assert collect_tuples(stats_df) == [(250_000, 10_000)]


def test_large_integers_keep_precision_in_columns_with_nulls(spark):
    schema = "run_id long, row_id long, n long"
    rows = [(i, 1, 2**53 + 1 if i % 2 else None) for i in range(50)]
    rows.append((1, 2, None))
    for identity in (
        BatchTransform(iter, schema),
        BatchTransform.of_frames(lambda batch: batch, schema),
    ):
        assert_rows_equal(
            transform_batches(
                create_df(spark, schema, rows), "run_id", "row_id", identity
            ),
            rows,
        )
