"""Reconstruct API traffic from the start and finish events logged for each request."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nvl2,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
)

from millrace.functions.json_values import (
    as_integer,
    member,
    string_member,
    with_json_object,
)
from millrace.functions.sketches import distinct_sketch
from millrace.functions.times import HOUR, to_micros, floor_to_step, utc_date
from millrace.logs.selection import ENTRY_ORDER

API_SERVICE = "api"
STARTED = "Request started"
FINISHED = "Request finished"
UNKNOWN_CLIENT = "unknown"
SLOW_REQUEST_THRESHOLD = timedelta(seconds=30)

_MILLISECONDS_PATTERN = r"\A[0-9]{1,10}\.[0-9]{2}\z"
_REQUEST_FIELDS = ("method", "path", "client_host")


def _parse_api_lines(entries: DataFrame) -> DataFrame:
    return with_json_object(
        entries.filter(col("service") == API_SERVICE), "json", col("line")
    )


def _pair_request_events(
    entries: DataFrame, start_cols: Sequence[Column], finish_cols: Sequence[Column]
) -> DataFrame:
    """Return the time and given columns of the earliest ``start`` and ``finish`` event per request ID.

    Events are paired with an aggregation instead of a join. This needs only one shuffle, collapses
    duplicates map-side, and handles out-of-order events in a stream.
    """
    event = col("event")
    fields = {name: string_member("json", name) for name in ("request_id", "event")}
    return (
        _parse_api_lines(entries)
        .withColumns(fields)
        .filter(event.isin(STARTED, FINISHED) & col("request_id").isNotNull())
        .select(
            "request_id",
            when(event == STARTED, struct(*ENTRY_ORDER, *start_cols)).alias("start"),
            when(event == FINISHED, struct(*ENTRY_ORDER, *finish_cols)).alias("finish"),
        )
        .groupBy("request_id")
        .agg(F.min("start").alias("start"), F.min("finish").alias("finish"))
    )


def build_request_log(entries: DataFrame) -> DataFrame:
    """Return one row per request with its timestamps, method, path, client, status and duration."""
    status = as_integer(member("json", "status_code"))
    duration = string_member("json", "process_time_ms")
    request_cols = [string_member("json", name).alias(name) for name in _REQUEST_FIELDS]
    response_cols = [
        when(status.between(100, 599), status).cast("int").alias("status_code"),
        when(duration.rlike(_MILLISECONDS_PATTERN), duration)
        .cast("decimal(12,2)")
        .alias("duration_ms"),
    ]
    start, finish = col("start"), col("finish")
    return _pair_request_events(
        entries, request_cols, request_cols + response_cols
    ).select(
        "request_id",
        start["event_time"].alias("started_at"),
        finish["event_time"].alias("finished_at"),
        *[
            nvl2(start, start[name], finish[name]).alias(name)
            for name in _REQUEST_FIELDS
        ],
        "finish.status_code",
        "finish.duration_ms",
    )


def classify_requests(
    entries: DataFrame, slow_threshold: timedelta = SLOW_REQUEST_THRESHOLD
) -> DataFrame:
    """Return each request with its ``state``: ``unfinished``, ``slow``, or null otherwise."""
    started_at = col("start.event_time")
    finished_at = col("finish.event_time")
    is_slow = unix_micros(finished_at) - unix_micros(started_at) > to_micros(
        slow_threshold
    )
    state = when(started_at.isNotNull() & finished_at.isNull(), "unfinished").when(
        is_slow, "slow"
    )
    return _pair_request_events(
        entries, [string_member("json", "path").alias("path")], []
    ).select(
        "request_id",
        state.alias("state"),
        "start.path",
        started_at.alias("started_at"),
        finished_at.alias("finished_at"),
    )


def compute_endpoint_health(requests: DataFrame) -> DataFrame:
    """Aggregate request counts, errors and latency per endpoint and hour of completion."""
    status = col("status_code")
    duration = col("duration_ms")
    return (
        requests.filter(col("finished_at").isNotNull())
        .groupBy(
            floor_to_step("finished_at", HOUR).alias("hour_start"), "method", "path"
        )
        .agg(
            count("*").alias("requests"),
            count_if(status.between(400, 499)).alias("client_errors"),
            count_if(status.between(500, 599)).alias("server_errors"),
            try_divide(F.sum(duration).cast("double"), count(duration)).alias(
                "mean_ms"
            ),
            F.max(duration).alias("max_ms"),
        )
    )


def estimate_latency_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate latency percentiles per endpoint using mergeable sketches with a rank error of 0.05%."""
    estimates = percentile_approx("duration_ms", [p / 100 for p in percentiles], 2000)
    endpoints = (
        requests.filter(col("duration_ms").isNotNull())
        .groupBy("method", "path")
        .agg(count("*").alias("requests"), estimates.alias("estimates"))
    )
    percentile_cols = {
        f"p{p}_ms": col("estimates")[index] for index, p in enumerate(percentiles)
    }
    return endpoints.withColumns(percentile_cols).drop("estimates")


def estimate_distinct_clients(entries: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Estimate distinct clients per UTC date and over the trailing window ending on that date.

    One HLL sketch is built per date. The trailing estimate merges sketches instead of rescanning the logs.
    """
    client = string_member("json", "client_host")
    daily = (
        _parse_api_lines(entries)
        .filter(client != UNKNOWN_CLIENT)
        .groupBy(utc_date("event_time").alias("seen_on"))
        .agg(count("*").alias("entries"), distinct_sketch(client).alias("sketch"))
    )
    day_offset = explode(sequence(lit(0), lit(trailing_days - 1)))
    is_same_day = col("days_later") == 0
    return (
        daily.withColumn("days_later", day_offset)
        .groupBy(date_add("seen_on", "days_later").alias("date"))
        .agg(
            F.max(when(is_same_day, col("entries"))).alias("entries"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("clients"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                f"clients_{trailing_days}d"
            ),
        )
        .dropna(subset="entries")
    )
