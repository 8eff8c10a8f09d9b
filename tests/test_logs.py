"""Tests for log analytics. All log entries are synthetic."""

import json
import random
from datetime import timedelta
from itertools import pairwise, product
from unittest import mock

import pytest
from pyspark.sql.functions import col, struct, to_json, when

from millrace.jobs import dashboards
from millrace.logs import classifier, incidents, messages, metrics, selection
from millrace.logs.selection import Matcher, TimeRange
from tests.support.build import timestamp_at, create_df, table, create_text_df
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples


def entries(spark, rows):
    return table(spark, "log_entries", rows)


def ids(df):
    return sorted(row[0] for row in collect_tuples(df.select("entry_id")))


@pytest.mark.parametrize(
    ("operator", "value", "matched"),
    [
        ("=", "error", [1]),
        ("!=", "error", [2, 3, 4, 5]),
        ("=~", "error|warning", [1]),
        ("=~", "err.r|x", [1]),
        ("!~", "error.*", [3, 4, 5]),
    ],
)
def test_label_matchers_use_full_match(spark, operator, value, matched):
    logs_df = entries(
        spark,
        [{"level": level} for level in ("error", "errors", "ERROR", "error\n", None)],
    )
    assert (
        ids(selection.select_logs(logs_df, [Matcher("level", operator, value)]))
        == matched
    )


def test_time_range_excludes_start_and_includes_end(spark):
    times = (
        timestamp_at(),
        timestamp_at(microseconds=1),
        timestamp_at(hours=1),
        timestamp_at(hours=1, microseconds=1),
    )
    logs_df = entries(spark, [{"event_time": time} for time in times])
    assert ids(
        selection.select_logs(logs_df, during=TimeRange(timestamp_at(hours=1)))
    ) == [2, 3]


def test_tail_logs_applies_service_filter_and_line_limit(spark):
    logs_df = entries(
        spark, [{"service": service} for service in ("a", "a", "a", "b", None)]
    )
    assert ids(selection.tail_logs(logs_df, ["a"], 2)) == [2, 3]
    assert ids(selection.tail_logs(logs_df, lines=1)) == [3, 4]


def test_log_dashboard_applies_step_and_time_range(spark, warehouse):
    minutes_and_levels = [
        (0, "error"),
        (1, "error"),
        (5, "error"),
        (6, "info"),
        (11, "error"),
    ]
    rows = [
        {"job": "app", "event_time": timestamp_at(minutes=m), "level": level}
        for m, level in minutes_and_levels
    ]
    step = timedelta(minutes=5)
    time_range = TimeRange(timestamp_at(minutes=10), timedelta(minutes=10))
    dashboard = dashboards.APPLICATION_DASHBOARD
    dashboards.refresh_log_dashboard(
        warehouse, entries(spark, rows), dashboard, step, time_range
    )

    rates_df = (
        warehouse.read("application_series")
        .filter("panel = 'rate_by_level'")
        .drop("panel")
    )
    assert_rows_equal(
        rates_df,
        [
            (timestamp_at(minutes=5), "error", 2 / 300),
            (timestamp_at(minutes=10), "info", 1 / 300),
        ],
    )
    latest_df = warehouse.read("application_latest").select("panel", "entries")
    assert_rows_equal(
        latest_df, [("errors", 2), ("top_components", 1), ("top_loggers", 1)]
    )
    lines_df = (
        warehouse.read("application_lines")
        .orderBy("panel", "position")
        .select("panel", "entry_id")
    )
    assert collect_tuples(lines_df) == [
        ("all", 4),
        ("all", 3),
        ("all", 2),
        ("problems", 3),
        ("problems", 2),
    ]


@pytest.fixture
def busy_log(spark, many_tasks):
    """Build error logs skewed toward one host, with many tied timestamps and a third of the rows duplicated."""
    rng = random.Random(4)
    rows = [
        {
            "entry_id": entry_id,
            "host": rng.choice(["hub", "hub", "hub", "edge"]),
            "event_time": timestamp_at(minutes=rng.randint(0, 900)),
            "level": "error",
            "component": rng.choice(["a", "b", None]),
            "line": f"{rng.choice(['needle', 'hay'])} {entry_id}",
        }
        for entry_id in range(500)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row["event_time"], row["entry_id"]))
    rows_by_host = {
        host: [row for row in sorted_rows if row["host"] == host]
        for host in ("hub", "edge")
    }
    return entries(spark, rows + rows[::3]), rows_by_host


def test_search_finds_context_lines_across_partitions(busy_log):
    logs_df, rows_by_host = busy_log
    expected = []
    for rows in rows_by_host.values():
        lines = [None, *[row["line"] for row in rows], None]
        expected += [
            context
            for context in zip(lines, lines[1:], lines[2:])
            if "needle" in context[1]
        ]
    matches_df = selection.search_with_context(logs_df, "NEEDLE")
    assert_rows_equal(matches_df.select("line_before", "line", "line_after"), expected)


def test_search_prunes_rows_before_sorting_and_keeps_distant_context(spark):
    line_by_minute = {
        -9000: "far",
        -5001: "x",
        -5000: "before",
        10: "needle",
        7000: "after",
        7001: "x",
        9000: "far",
    }
    logs_df = entries(
        spark,
        [
            {"event_time": timestamp_at(minutes=minute), "line": line}
            for minute, line in line_by_minute.items()
        ],
    )
    with mock.patch.object(
        selection, "with_neighbors", wraps=selection.with_neighbors
    ) as with_neighbors_spy:
        matches_df = selection.search_with_context(logs_df, "needle")
    assert_rows_equal(
        matches_df.select("line_before", "line", "line_after"),
        [("before", "needle", "after")],
    )
    assert with_neighbors_spy.call_args.args[0].count() == 3


def test_error_bursts_split_on_gaps_over_five_minutes(busy_log):
    logs_df, rows_by_host = busy_log
    expected = []
    for host, rows in rows_by_host.items():
        times = [row["event_time"] for row in rows]
        boundaries = [
            i
            for i in range(1, len(rows))
            if times[i] - times[i - 1] > timedelta(minutes=5)
        ]
        for start, end in pairwise([0, *boundaries, len(rows)]):
            components = {row["component"] for row in rows[start:end]} - {None}
            expected.append(
                (host, times[start], times[end - 1], end - start, len(components))
            )
    assert_rows_equal(incidents.detect_error_bursts(logs_df), expected)


def test_errors_are_counted_for_each_overlapping_run(spark, busy_log):
    (logs_df, rows_by_host), rng, runs, expected = busy_log, random.Random(8), [], []
    for run_id in range(1, 101):
        host, start = rng.choice(["hub", "edge", "idle"]), timestamp_at(
            minutes=rng.randint(-20, 920)
        )
        end = start + timedelta(minutes=rng.choice([0, 1, 7, 600]))
        times = [
            row["event_time"]
            for row in rows_by_host.get(host, ())
            if start <= row["event_time"] <= end
        ]
        runs.append({"host": host, "start_time": start, "end_time": end})
        expected.append(
            (
                run_id,
                "success",
                len(times),
                min(times, default=None),
                max(times, default=None),
            )
        )
    assert_rows_equal(
        incidents.count_errors_during_runs(
            table(spark, "workflow_runs", runs), logs_df
        ),
        expected,
    )


def test_hourly_volume_at_threshold_is_not_anomalous(spark):
    volumes = {
        (-2, 0): 1,
        (-1, 0): 5,
        (0, 0): 9,
        (1, 0): 10,
        (-2, 5): 4,
        (-1, 5): 4,
        (1, 5): 4,
    }
    rows = [
        {"component": "cli", "event_time": timestamp_at(days=day, hours=hour)}
        for (day, hour), volume in volumes.items()
        for _ in range(volume)
    ]
    scored_df = metrics.detect_volume_anomalies(
        entries(spark, rows), "component", timestamp_at().date()
    )
    assert scored_df.count() == 48
    anomalies_df = scored_df.filter("anomaly").select(
        "hour_start", "entries", "expected", "spread"
    )
    assert_rows_equal(
        anomalies_df,
        [(timestamp_at(days=1), 10, 3.0, 2.0), (timestamp_at(hours=5), 0, 4.0, 1.0)],
    )
    assert metrics.detect_volume_anomalies(
        entries(spark, rows), "component", timestamp_at(days=-2).date()
    ).isEmpty()


def test_finds_frequent_messages_in_high_cardinality_logs(spark):
    bucket = col("id") % 1000
    event = (
        when(bucket < 10, "one percent")
        .when(bucket < 14, "too rare")
        .otherwise(col("id").cast("string"))
    )
    logs_df = spark.range(300_000).select(
        to_json(struct(event.alias("event"))).alias("line")
    )
    [(message, occurrences, total)] = collect_tuples(
        messages.find_frequent_messages(logs_df)
    )
    assert (message, total) == ("one percent", 300_000)
    assert occurrences == pytest.approx(3000, abs=300)


def test_template_mining_recovers_known_templates(spark, many_tasks):
    names = ["ash", "birch", "cedar", "elm", "fir"]
    lines = [
        f"user {user} opened {item} in 12 ms" for user, item in product(names, names)
    ]
    lines += [
        json.dumps({"event": f"index {name} is ready trace_id=ab1"}) for name in names
    ]
    lines += ["run started", "run ended", *names]
    rows = [{"line": line} for line in lines]
    rows.append(
        {
            "line": "disk 3 caught fire",
            "level": "error",
            "event_time": timestamp_at(days=2),
        }
    )
    templates = {
        row["template"]: row
        for row in collect_dicts(messages.mine_templates(entries(spark, rows)))
    }

    expected = {
        "user <*> opened <*> in <*> ms": 25,
        "index <*> is ready": 5,
        "disk <*> caught fire": 1,
    }
    expected |= dict.fromkeys(["run started", "run ended", *names], 1)
    assert {template: row["entries"] for template, row in templates.items()} == expected
    assert (
        templates["user <*> opened <*> in <*> ms"]["example_values"]
        == '["ash","ash","12"]'
    )
    new_templates = [
        (row["template"], row["error_entries"])
        for row in templates.values()
        if row["is_new"]
    ]
    assert new_templates == [("disk <*> caught fire", 1)]


def test_classifier_predicts_levels_for_held_out_messages(spark):
    rng = random.Random(6)
    keywords_by_level = {
        "error": ["failed", "refused", "lost"],
        "info": ["saved", "ready"],
        "debug": ["probing"],
    }
    neutral_words = "the a table index batch for on shelf peer queue lock page".split()

    def generate_example():
        level = rng.choice(list(keywords_by_level))
        words = [rng.choice(keywords_by_level[level]), *rng.sample(neutral_words, 4)]
        return " ".join(rng.sample(words, 5)), level

    training = [generate_example() for _ in range(600)] + [
        ("lost and failed 7", "info")
    ] * 20
    held_out = dict(generate_example() for _ in range(200)).items() - set(training)
    model = classifier.train_classifier(
        create_df(spark, "message string, level string", training)
    )
    lines_df = create_text_df(spark, [*dict(held_out), "lost and failed 1234", ""])
    predicted = {
        row["text"]: row["predicted_level"]
        for row in collect_dicts(model.predict(lines_df, "text"))
    }
    assert len(held_out & predicted.items()) >= 0.98 * len(held_out)
    assert (
        predicted["lost and failed 1234"] == "info"
        and predicted[""] in keywords_by_level
    )


@pytest.mark.parametrize(
    ("level", "expected"), [("warning", [(2, "warning", 1.0)]), ("WARN", [])]
)
def test_only_levels_seen_in_training_are_predicted(spark, level, expected):
    logs_df = entries(
        spark, [{"level": level, "line": '{"event": "slow"}'}, {"line": "anything"}]
    )
    assert_rows_equal(classifier.classify_plain_lines(logs_df), expected)
