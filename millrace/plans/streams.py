"""Plans that run the streaming jobs on a replay of a stored table, with a restart halfway through.

A replay batch spans weeks of data, so its log tables are partitioned by date rather than by hour.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import timestamp_literal
from millrace.jobs.upkeep import DAILY, LIVE_LOGS
from millrace.logs.selection import APPLICATION_MATCHER, select_logs
from millrace.operators.cleaning import ORIGINAL_COLUMNS
from millrace.sinks.warehouse import Warehouse
from millrace.sources.replay import replay_as_stream
from millrace.sources.tables import read_table
from millrace.streaming import logs, records
from millrace.streaming.runtime import AVAILABLE_NOW, Pace

RESTART_TIME = datetime(2024, 3, 11, tzinfo=UTC)
FOLLOWED_SERVICES = ("api", "scheduler")

# Arrival timestamp column for each table.
ARRIVAL_TIME_COLUMNS = {
    "raw_workflow_data": "loaded_at",
    "scraped_lines": "read_at",
    "log_entries": "received_at",
}


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    start_query: Callable[..., StreamingQuery],
    **options
) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark, "stream")
    stream_config = Pace(None, spark.sparkContext.defaultParallelism)
    replay_as_stream(
        read_table(spark, data_dir, table, spread=True),
        ARRIVAL_TIME_COLUMNS[table],
        [RESTART_TIME],
        lambda stream_df: start_query(
            stream_df, warehouse, pace=stream_config, **options
        ),
    )
    return warehouse


def scheduled_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two scheduled incremental loads, each cleaning and appending only new records."""
    warehouse = _replay_stream(
        spark, data_dir, "raw_workflow_data", records.stream_records
    )
    return warehouse.read(records.CLEANED).drop(*ORIGINAL_COLUMNS, "batch_id")


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summary as newer record versions supersede older ones."""
    warehouse = _replay_stream(
        spark, data_dir, "raw_workflow_data", records.stream_daily_summary
    )
    return warehouse.read(records.LIVE_SUMMARY)


def log_shipping_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, parse and store container, system and application log lines exactly once."""
    logs_df = _replay_stream(
        spark, data_dir, "scraped_lines", logs.stream_logs, grain=DAILY
    ).read(LIVE_LOGS)
    return logs_df.withColumnRenamed("entry_id", "line_id").drop("received_at", "date")


def follow_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail two services' logs: the last 100 stored lines of each, then new lines as they arrive."""
    entries_df = read_table(spark, data_dir, "log_entries")
    warehouse = Warehouse.in_scratch(spark, "follow")

    def start_query(stream_df: DataFrame) -> StreamingQuery:
        return logs.follow_logs(
            stream_df,
            entries_df,
            warehouse,
            RESTART_TIME,
            FOLLOWED_SERVICES,
            pace=AVAILABLE_NOW,
        )

    new_entries_df = entries_df.filter(
        col("received_at") >= timestamp_literal(RESTART_TIME)
    )
    replay_as_stream(new_entries_df, "received_at", [], start_query)
    return warehouse.read(logs.FOLLOWED_LINES).drop("batch_id")


def stream_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute counts and rates for the application logs."""

    def start_query(
        entries_df: DataFrame, warehouse: Warehouse, **options: object
    ) -> StreamingQuery:
        return logs.stream_log_metrics(
            select_logs(entries_df, [APPLICATION_MATCHER]), warehouse, **options
        )

    return (
        _replay_stream(spark, data_dir, "log_entries", start_query, grain=DAILY)
        .read(logs.LOG_SERIES)
        .drop("date", "batch_id")
    )


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per hour and component, and raise one alert for each count above 100."""
    warehouse = _replay_stream(
        spark, data_dir, "log_entries", logs.stream_error_alerts, grain=DAILY
    )
    return warehouse.read(logs.ERROR_COUNTS).drop("date")


def stream_unfinished_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track slow or unfinished API requests."""
    warehouse = _replay_stream(
        spark, data_dir, "log_entries", logs.stream_hanging_requests
    )
    return warehouse.read(logs.HANGING_REQUESTS).drop("date")
