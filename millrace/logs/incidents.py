"""Incident analysis: traces, exceptions, error bursts and workflow run logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    try_element_at,
    try_variant_get,
    unix_micros,
    when,
)

from millrace.functions import json_values as js
from millrace.functions.log_text import extract_trace_id
from millrace.functions.times import to_micros, floor_to_step
from millrace.logs.selection import ENTRY_ORDER, ERROR_MATCHER, select_logs
from millrace.operators.ordering import (
    RunningAggregate,
    add_running_aggregates,
    add_row_numbers,
)
from millrace.operators.rows import get_latest_per_key
from millrace.operators.runs import RUN_ORDER
from millrace.scratch import materialize

MAX_BURST_GAP = timedelta(minutes=5)


def summarize_traces(entries: DataFrame) -> DataFrame:
    """Return the entry, host and error counts and the time range for each trace id."""
    traced_entries = entries.filter(col("line").contains("trace_id=")).select(
        extract_trace_id(col("line")).alias("trace_id"),
        *ENTRY_ORDER,
        "host",
        ERROR_MATCHER.condition().alias("is_error"),
    )
    return (
        traced_entries.dropna(subset="trace_id")
        .distinct()
        .groupBy("trace_id")
        .agg(
            count("*").alias("entries"),
            count_distinct("host").alias("hosts"),
            count_if("is_error").alias("error_entries"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def group_exceptions(entries: DataFrame) -> DataFrame:
    """Count structured tracebacks by the raised exception's type and its innermost frame."""
    line = col("line")
    parsed = js.with_json_object(
        entries.filter(js.may_contain_key(line, "exception")), "json", line
    )
    exception = try_variant_get("json", "$.exception[0]", "variant")
    frame = try_element_at(js.as_array(js.member(exception, "frames")), lit(-1))
    exception_entries = parsed.filter(exception.isNotNull()).select(
        js.string_member(exception, "exc_type").alias("exc_type"),
        js.string_member(frame, "filename").alias("filename"),
        js.string_member(frame, "name").alias("frame_name"),
        *ENTRY_ORDER,
        "host",
    )
    return (
        exception_entries.distinct()
        .groupBy("exc_type", "filename", "frame_name")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("host").alias("hosts"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def detect_error_bursts(
    entries: DataFrame, max_gap: timedelta = MAX_BURST_GAP
) -> DataFrame:
    """Sessionize each host's errors into bursts; a gap longer than ``max_gap`` starts a new burst.

    Errors in the same time bucket of length ``max_gap`` always share a burst, so they are pre-aggregated.
    The window then processes one row per bucket and component, regardless of the host's error volume.
    """
    errors = (
        select_logs(entries, [ERROR_MATCHER])
        .select("host", "component", *ENTRY_ORDER)
        .distinct()
    )
    buckets = errors.groupBy(
        "host", "component", floor_to_step("event_time", max_gap)
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count("*").alias("errors"),
    )
    host_window = Window.partitionBy("host").orderBy("first_time", "component")
    previous_error_time = F.max("last_time").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = unix_micros("first_time") - unix_micros(previous_error_time)
    return (
        buckets.withColumn("opens_burst", gap > to_micros(max_gap))
        .withColumn("burst", count_if("opens_burst").over(host_window))
        .groupBy("host", "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("errors").alias("errors"),
            count_distinct("component").alias("components"),
        )
        .drop("burst")
    )


def count_errors_during_runs(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the errors on each finished run's host between its start and end times, inclusive.

    To avoid a range join, start, error and end events are unioned into one timeline per host. A
    run's count is the running error total at its end minus the total at its start.
    """
    start, error, end = range(3)
    # On timestamp ties, starts sort before errors and ends sort after them.
    bounds = explode(create_map(lit(start), "start_time", lit(end), "end_time"))
    run_events = runs.filter(
        col("host").isNotNull() & (col("end_time") >= col("start_time"))
    ).select("host", bounds.alias("mark", "time"), col("run_id").alias("id"), "status")
    error_events = select_logs(entries, [ERROR_MATCHER]).select(
        "host",
        lit(error).alias("mark"),
        col("event_time").alias("time"),
        col("entry_id").alias("id"),
    )
    timeline = run_events.unionByName(error_events.distinct(), allowMissingColumns=True)

    is_error = col("mark") == error
    error_time = when(is_error, col("time"))
    running_aggregates = {
        "errors_so_far": RunningAggregate("sum", is_error.cast("long")),
        "previous_error": RunningAggregate("max", error_time),
        "next_error": RunningAggregate("min", error_time, from_end=True),
    }
    error_count = F.max("errors_so_far") - F.min("errors_so_far")
    return (
        add_running_aggregates(
            timeline, ["host"], ["time", "mark", "id"], running_aggregates
        )
        .filter(~is_error)
        .groupBy(col("id").alias("run_id"), "status")
        .agg(
            error_count.alias("errors"),
            when(error_count > 0, F.min("next_error")).alias("first_error_at"),
            when(error_count > 0, F.max("previous_error")).alias("last_error_at"),
        )
    )


def get_latest_run_logs(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the entries that reference each workflow's latest run, numbered chronologically."""
    run_names = runs.select("workflow_id", *RUN_ORDER, "run_name")
    latest_runs = materialize(get_latest_per_key(run_names, ["workflow_id"], RUN_ORDER))
    line = col("line")
    parsed = js.with_json_object(
        entries.filter(js.may_contain_key(line, "run")), "json", line
    )
    detail_cols = ("run_id", "entry_id", "event_time", "level", "line")
    run_logs = (
        parsed.withColumn("run_name", js.string_member("json", "run"))
        .join(latest_runs, "run_name")
        .select("workflow_id", *detail_cols)
        .distinct()
    )
    return add_row_numbers(run_logs, ["workflow_id"], ENTRY_ORDER).select(
        "workflow_id", "position", *detail_cols
    )
