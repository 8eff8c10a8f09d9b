"""Boundary-case tests for named queries, using small synthetic inputs and hand-computed expected results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from millrace.plans import insights, logs, quality, reports, runs
from millrace.sources.tables import table_path
from tests.support.build import timestamp_at, make_request_log_entry, table
from tests.support.compare import assert_rows_equal

DAY = date(2024, 3, 10)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                table(spark, table_name, rows).toArrow(),
                table_path(str(tmp_path), table_name),
            )
        return query(spark, str(tmp_path))

    return run_query


def landed(*records, **columns):
    return [{"raw_json": json.dumps(record), **columns} for record in records]


def test_trace_summary(answer):
    entries = [
        *[{"entry_id": 1, "line": "trace_id=k7-b", "level": "error"}] * 2,
        {
            "line": "trace_id= trace_id=k7 trace_id=z",
            "level": "ERROR",
            "host": "b.test",
            "event_time": timestamp_at(hours=1),
        },
        {"line": "xtrace_id=K_7é"},
        {"line": "TRACE_ID=k7"},
    ]
    expected = [
        ("k7", 2, 2, 1, timestamp_at(), timestamp_at(hours=1)),
        ("K_7", 1, 1, 0, timestamp_at(), timestamp_at()),
    ]
    assert_rows_equal(answer(insights.trace_summary, log_entries=entries), expected)


def test_exception_groups(answer):
    frames = [
        {"filename": "main.py", "name": "run"},
        {"filename": "db.py", "name": "connect"},
    ]
    exception_line = json.dumps(
        {
            "exception": [
                {"exc_type": "OSError", "frames": frames},
                {"exc_type": "Cause"},
            ]
        }
    )
    entries = [
        *[{"entry_id": 1, "line": exception_line}] * 2,
        {"line": exception_line, "host": "b.test", "event_time": timestamp_at(hours=1)},
        {"line": '{"exception": [{"exc_type": 5, "frames": []}]}'},
        {"line": '{"exception": []}'},
        {"line": exception_line[:-1]},
    ]
    expected = [
        ("OSError", "db.py", "connect", 2, 2, timestamp_at(), timestamp_at(hours=1)),
        (None, None, None, 1, 1, timestamp_at(), timestamp_at()),
    ]
    assert_rows_equal(answer(insights.exception_groups, log_entries=entries), expected)


def test_latest_run_logs(answer):
    workflow_runs = [
        {"run_name": "tied"},
        {"run_name": "latest"},
        {"run_name": "older", "start_time": timestamp_at(hours=-1)},
    ]
    workflow_runs += [
        {"workflow_id": 2, "run_name": "talkative"},
        {"workflow_id": 2, "run_name": "silent"},
    ]
    log_events = [
        ("latest", 5),
        ("latest", 1),
        ("latest", 1),
        ("Latest", 0),
        ("tied", 0),
        ("older", 0),
        ("talkative", 0),
    ]
    entries = [
        {"line": json.dumps({"run": name}), "event_time": timestamp_at(minutes=minutes)}
        for name, minutes in log_events
    ]
    result_df = answer(
        insights.latest_run_logs,
        workflow_runs=workflow_runs,
        log_entries=[*entries, {"entry_id": 1, **entries[0]}],
    )
    assert_rows_equal(
        result_df.select("workflow_id", "run_id", "position", "entry_id"),
        [(1, 2, 1, 2), (1, 2, 2, 3), (1, 2, 3, 1)],
    )


def test_api_request_log(answer):
    entries = [
        make_request_log_entry(
            "finished", "a", timestamp_at(seconds=9), status_code=500
        ),
        make_request_log_entry(
            "finished",
            "a",
            timestamp_at(seconds=2),
            status_code=599,
            process_time_ms="12.50",
            client_host="c",
        ),
        make_request_log_entry("started", "a", timestamp_at(), method="GET", path=7),
        make_request_log_entry(
            "finished",
            "b",
            timestamp_at(),
            status_code=600,
            process_time_ms="12.5",
            path="/b",
        ),
        make_request_log_entry("started", 7, timestamp_at()),
        {**make_request_log_entry("started", "c", timestamp_at()), "service": "API"},
    ]
    expected = [
        (
            "a",
            timestamp_at(),
            timestamp_at(seconds=2),
            "GET",
            None,
            None,
            599,
            Decimal("12.50"),
        ),
        ("b", None, timestamp_at(), None, "/b", None, None, None),
    ]
    assert_rows_equal(answer(insights.api_request_log, log_entries=entries), expected)


def test_endpoint_health_hourly(answer):
    responses = [
        (0, 399, "1.00"),
        (10, 400, "2.00"),
        (20, 499, None),
        (59.99, 500, "4.50"),
        (60, 200, None),
    ]
    entries = [
        make_request_log_entry(
            "finished",
            str(status),
            timestamp_at(minutes=minutes),
            path="/a",
            status_code=status,
            process_time_ms=latency_ms,
        )
        for minutes, status, latency_ms in responses * 2
    ]
    expected = [
        (timestamp_at(), None, "/a", 4, 2, 1, 2.5, Decimal("4.50")),
        (timestamp_at(hours=1), None, "/a", 1, 0, 0, None, None),
    ]
    assert_rows_equal(
        answer(
            insights.endpoint_health_hourly,
            log_entries=[
                *entries,
                make_request_log_entry("started", "x", timestamp_at()),
            ],
        ),
        expected,
    )


def test_log_delivery_lag(answer):
    entries = [
        *[{"entry_id": 1, "received_at": timestamp_at(hours=1)}] * 3,
        {"received_at": timestamp_at(seconds=3602)},
        {"host": "b.test"},
    ]
    expected = [("a.test", 2, 1, 1, 3601.0, 3602.0), ("b.test", 1, 0, 0, 0.0, 0.0)]
    assert_rows_equal(answer(insights.log_delivery_lag, log_entries=entries), expected)


def test_top_five_loggers_break_ties_by_code_point_with_nulls_last(answer):
    loggers = [None, "é", "b", "a", "Z", "c", "😀", "😀"]
    entries = [{"component": "cli", "logger": logger} for logger in loggers]
    entries.append({"component": "cli", "event_time": timestamp_at(microseconds=1)})
    top_loggers_df = (
        answer(logs.cli_log_dashboard, log_entries=entries)
        .filter("panel = 'top_loggers'")
        .drop("panel")
    )
    assert_rows_equal(
        top_loggers_df,
        [
            (timestamp_at(), "😀", 2.0),
            *[(timestamp_at(), logger, 1.0) for logger in "Zabc"],
            (timestamp_at(hours=1), None, 1.0),
        ],
    )


def test_record_schema_drift(answer):
    raw_rows = [
        {"raw_json": '{"a": "x", "a": 1.0, "A": {"deep": 1}}'},
        {"raw_json": "[1]"},
        *landed({}, {"a": "1"}),
    ]
    raw_rows += landed({"a": 2, "is_valid": None}, loaded_at=timestamp_at(days=1))
    expected = [
        ("a", "number", 2, 0.5, timestamp_at(), timestamp_at(days=1)),
        ("a", "string", 1, 0.25, timestamp_at(), timestamp_at()),
        ("A", "object", 1, 0.25, timestamp_at(), timestamp_at()),
        ("is_valid", "null", 1, 0.25, timestamp_at(days=1), timestamp_at(days=1)),
    ]
    assert_rows_equal(
        answer(quality.record_schema_drift, raw_workflow_data=raw_rows), expected
    )


def test_late_record_report(answer):
    arrivals = [
        ("2024-03-10T23:59-11:00", 47.9),
        ("20240310", 48),
        ("20240310", 100),
        ("20240311", 71),
        ("soon", 900),
    ]
    raw_rows = [
        {"timestamp": text, "loaded_at": timestamp_at(hours=hours)}
        for text, hours in arrivals
    ]
    assert_rows_equal(
        answer(quality.late_record_report, raw_workflow_data=raw_rows),
        [(DAY, 3, 2, 4, timestamp_at(hours=100))],
    )


def test_post_validation_error_rate(answer):
    valid_record = {"id": 1, "timestamp": "20240301", "value": "inf", "type": "type2"}
    raw_rows = landed(
        *[valid_record] * 99,
        {"id": "1", "value": "-inf", "type": "Type1"},
        {"is_valid": 0}
    )
    raw_rows += landed(
        *[valid_record] * 100,
        valid_record | {"value": "nan"},
        loaded_at=timestamp_at(days=1)
    )
    expected = [
        (DAY, 100, 1, 1, 1, 1, 1, 0.01, False),
        (date(2024, 3, 11), 101, 0, 0, 1, 0, 1, 1 / 101, True),
    ]
    assert_rows_equal(
        answer(quality.post_validation_error_rate, raw_workflow_data=raw_rows), expected
    )


def test_hourly_value_categories(answer):
    base_record = {"timestamp": "2024-03-10T23:30:00-05:00"}
    raw_rows = landed(
        base_record | {"value": 100},
        base_record | {"value": 100.5},
        base_record | {"value": None},
        base_record,
        base_record | {"is_valid": ""},
    )
    raw_rows += landed({"timestamp": "2024-03-11T04:30:00Z", "value": 20}, {"value": 1})
    expected = [
        (DAY, 23, "very_high", 2, 1, 0.5),
        (DAY, 23, "unknown", 1, 0, 0.25),
        (DAY, 23, None, 1, 0, 0.25),
        (date(2024, 3, 11), 4, "medium", 1, 0, 1.0),
    ]
    assert_rows_equal(
        answer(reports.hourly_value_categories, raw_workflow_data=raw_rows), expected
    )


def test_record_version_history(answer):
    raw_rows = [
        {"id": 1, "loaded_at": timestamp_at(hours=2)},
        {"id": 1, "value": "5"},
        {"id": 1, "value": "5"},
        {"id": 2},
        {},
    ]
    history_df = answer(
        quality.record_version_history, raw_workflow_data=raw_rows
    ).select("row_id", "change", "valid_to")
    assert_rows_equal(
        history_df,
        [
            (2, "new", timestamp_at()),
            (3, "repeat", timestamp_at(hours=2)),
            (1, "update", None),
            (4, "new", None),
        ],
    )


def test_source_freshness(answer):
    schedules = [
        {"cron": cron}
        for cron in ("0 * * * *", "0 * * * *", "0 0 * * *", "0 0 * * *", None)
    ]
    load_ages = [(1, 2), (1, 9), (2, 2.5), (3, 47), (4, -1), (5, 900)]
    raw_rows = [
        {
            "run_id": run_id,
            "loaded_at": runs.FRESHNESS_CHECK_TIME - timedelta(hours=hours),
        }
        for run_id, hours in load_ages
    ]
    workflow_runs = [{"workflow_id": workflow_id} for workflow_id in range(1, 6)]
    result_df = answer(
        runs.source_freshness,
        workflows=schedules,
        workflow_runs=workflow_runs,
        raw_workflow_data=raw_rows,
    )
    expected = [
        (1, 1, 2.0, False),
        (2, 1, 2.5, True),
        (3, 24, 47.0, False),
        (4, 24, None, True),
        (5, None, 900.0, None),
    ]
    assert_rows_equal(result_df.drop("last_loaded_at"), expected)


def test_stale_rerun_plan(answer):
    workflow_runs = [
        {"status": "failed" if run_id in (2, 3) else "success"}
        for run_id in range(1, 9)
    ]
    edges = [
        (1, 2),
        (3, 4),
        (2, 4),
        (4, 5),
        (3, 5),
        (5, 6),
        (6, 6),
        (6, 7),
        (1, 8),
        (2, 99),
    ]
    inputs = [
        {"upstream_run_id": upstream_id, "run_id": run_id}
        for upstream_id, run_id in edges
    ]
    expected = [
        (2, 2, 0, False),
        (3, 3, 0, False),
        (4, 2, 1, False),
        (5, 3, 2, False),
        (6, 3, None, True),
        (7, 3, None, True),
    ]
    assert_rows_equal(
        answer(runs.stale_rerun_plan, workflow_runs=workflow_runs, run_inputs=inputs),
        expected,
    )
