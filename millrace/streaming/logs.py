"""Streaming jobs for log ingestion, tailing, metrics and alerts."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import HOUR, MINUTE, timestamp_literal, step_end, utc_date
from millrace.jobs.upkeep import (
    HOURLY,
    LIVE_LOGS,
    get_partition_grain,
    time_partition_column,
)
from millrace.logs.metrics import count_over_time, add_log_rate, sum_by
from millrace.logs.parsing import to_log_entries
from millrace.logs.requests import SLOW_REQUEST_THRESHOLD, classify_requests
from millrace.logs.selection import (
    ERROR_MATCHER,
    TAIL_LINES,
    filter_by_services,
    select_logs,
    tail_logs,
)
from millrace.operators.checks import DEFAULT_ERROR_THRESHOLD
from millrace.scratch import staged
from millrace.sinks.files import Footprint, rebalance_partitions
from millrace.sinks.mutations import insert_if_absent, overwrite_partitions, upsert_rows
from millrace.sinks.warehouse import PartitionOverwrite, Warehouse, filter_partitions
from millrace.streaming.runtime import (
    Pace,
    append_batch,
    start_merge_stream,
    start_stream,
)

FOLLOWED_LINES = "followed_lines"
LOG_SERIES = "log_series"
SEEN_ERRORS = "seen_errors"
ERROR_COUNTS = "error_counts"
ERROR_ALERTS = "error_alerts"
HANGING_REQUESTS = "hanging_requests"

_TAIL_BATCH_ID = -1


def stream_logs(
    scraped: DataFrame, warehouse: Warehouse, pace: Pace = Pace(), grain: str = HOURLY
) -> StreamingQuery:
    """Label, parse and deduplicate scraped lines, and append them to the log table.

    Duplicates share an event time, so deduplication only checks the matching time partition and
    needs no streaming state. Compaction keeps that partition's file count low.
    """
    grain = get_partition_grain(warehouse, LIVE_LOGS, grain)

    def merge_batch(entries: DataFrame) -> None:
        insert_if_absent(warehouse, LIVE_LOGS, entries, ["entry_id"], grain)

    entries = to_log_entries(scraped).select(
        "*", time_partition_column(col("event_time"), grain)
    )
    return start_merge_stream(entries, warehouse, LIVE_LOGS, merge_batch, pace)


def follow_logs(
    stream_df: DataFrame,
    stored: DataFrame,
    warehouse: Warehouse,
    since: datetime,
    services: Sequence[str] | None = None,
    tail_lines: int = TAIL_LINES,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Write the services' most recent stored lines to ``followed_lines``, then append incoming lines.

    ``since`` splits the two phases on ``received_at``, so no line is lost or duplicated even
    when the stream overlaps the stored table.
    """
    is_new = col("received_at") >= timestamp_literal(since)

    def select_output(lines_df: DataFrame, phase: str) -> DataFrame:
        return lines_df.select(
            lit(phase).alias("phase"), "service", "entry_id", "event_time", "line"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(warehouse, FOLLOWED_LINES, batch_df, batch_id)

    write_batch(
        select_output(tail_logs(stored.filter(~is_new), services, tail_lines), "tail"),
        _TAIL_BATCH_ID,
    )
    follow_df = select_output(
        filter_by_services(stream_df.filter(is_new), services), "follow"
    )
    return start_stream(follow_df, warehouse, FOLLOWED_LINES, write_batch, pace)


def stream_log_metrics(
    entries: DataFrame,
    warehouse: Warehouse,
    by: Sequence[str] = ("level", "component"),
    step: timedelta = MINUTE,
    pace: Pace = Pace(),
    grain: str = HOURLY,
) -> StreamingQuery:
    """Maintain log counts and rates per time window and label set in ``log_series``.

    The stream is stateless: each micro-batch adds its counts to those in the affected partitions.
    The rewritten rows record the batch ID, which makes retrying a batch idempotent.
    """
    grain = get_partition_grain(warehouse, LOG_SERIES, grain)

    def prepare_for_write(counts_df: DataFrame, batch_id: int) -> DataFrame:
        metrics_df = add_log_rate(counts_df, step).withColumn(
            "batch_id", lit(batch_id).cast("long")
        )
        return rebalance_partitions(
            metrics_df.select("*", time_partition_column(col("step_end"), grain)), grain
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with staged(
            prepare_for_write(count_over_time(batch_df, by, step), batch_id),
            warehouse.spark,
        ) as new_df:
            if not warehouse.exists(LOG_SERIES):
                warehouse.write(LOG_SERIES, new_df, "fail", grain)
                return
            partitions = Footprint.of(new_df, grain).partitions
            existing_df = filter_partitions(
                warehouse.read_for_change(LOG_SERIES), grain, partitions
            )
            if partitions and existing_df.filter(col("batch_id") == batch_id).isEmpty():
                warehouse.apply(
                    PartitionOverwrite(
                        LOG_SERIES,
                        prepare_for_write(
                            sum_by(new_df.unionByName(existing_df), by), batch_id
                        ),
                        partitions,
                    )
                )

    return start_stream(
        entries.select("event_time", *by), warehouse, LOG_SERIES, write_batch, pace
    )


def stream_error_alerts(
    entries: DataFrame,
    warehouse: Warehouse,
    threshold: int = DEFAULT_ERROR_THRESHOLD,
    step: timedelta = HOUR,
    pace: Pace = Pace(),
    grain: str = HOURLY,
) -> StreamingQuery:
    """Maintain distinct error counts per component and time window in ``error_counts``.

    A count that exceeds the threshold gets a single row in ``error_alerts``, even if it keeps growing.
    Errors are deduplicated against the time-partitioned ``seen_errors`` table, so the stream is
    stateless. Each micro-batch recomputes counts only for the affected partitions.
    """
    grain = get_partition_grain(warehouse, SEEN_ERRORS, grain)

    def merge_batch(batch_df: DataFrame) -> None:
        insert_if_absent(warehouse, SEEN_ERRORS, batch_df, ["entry_id"], grain)
        partitions = Footprint.of(batch_df, grain).partitions
        counts_df = (
            warehouse.read(SEEN_ERRORS)
            .groupBy("step_end", "component", grain)
            .agg(count("*").alias("errors"), (count("*") > threshold).alias("alert"))
        )
        overwrite_partitions(warehouse, ERROR_COUNTS, counts_df, grain, partitions)
        alerts_df = (
            filter_partitions(warehouse.read(ERROR_COUNTS), grain, partitions)
            .filter("alert")
            .drop("alert", grain)
        )
        insert_if_absent(warehouse, ERROR_ALERTS, alerts_df, ["step_end", "component"])

    window_end = step_end("event_time", step)
    errors_df = select_logs(entries, [ERROR_MATCHER]).select(
        "entry_id",
        "component",
        window_end.alias("step_end"),
        time_partition_column(window_end, grain),
    )
    return start_merge_stream(errors_df, warehouse, ERROR_COUNTS, merge_batch, pace)


def stream_hanging_requests(
    entries: DataFrame,
    warehouse: Warehouse,
    slow_after: timedelta = SLOW_REQUEST_THRESHOLD,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Track slow or unfinished API requests in ``hanging_requests``.

    Streaming state holds every request's start and finish, so events that arrive out of order or
    days late still update or delete the request's row.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        is_resolved = col("state").isNull()
        # A request's start time can only move earlier, so its existing row is never in an older partition.
        is_later_date = col("date") > batch_df.agg(F.min("date")).scalar()
        upsert_rows(
            warehouse,
            HANGING_REQUESTS,
            batch_df,
            ["request_id"],
            "date",
            is_resolved,
            is_later_date,
        )

    started_df = classify_requests(entries, slow_after).filter(
        col("started_at").isNotNull()
    )
    requests_df = started_df.withColumn("date", utc_date("started_at"))
    return start_merge_stream(
        requests_df, warehouse, HANGING_REQUESTS, merge_batch, pace
    )
