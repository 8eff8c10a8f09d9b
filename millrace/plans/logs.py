"""Log parsing, filtering and dashboard queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.jobs import dashboards
from millrace.jobs.dashboards import APPLICATION_DASHBOARD, CLI_DASHBOARD, LogDashboard
from millrace.logs import parsing, selection
from millrace.logs.selection import (
    APPLICATION_MATCHER,
    ERROR_OR_WARNING_MATCHER,
    TimeRange,
)
from millrace.operators.rows import union_all
from millrace.sinks.warehouse import Warehouse
from millrace.sources.tables import read_table

PANEL_RANGE = TimeRange(end=datetime(2024, 3, 13, 15, tzinfo=UTC))
SEARCH_PHRASE = "refused the connection"


def _read_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_entries")


def _parse_application_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    scraped = read_table(spark, data_dir, "scraped_lines", spread=True)
    return parsing.parse_logs(
        scraped.filter(col("scrape_job") == parsing.APPLICATION_SCRAPE)
    )


def parse_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse application log lines into fields and event times, keeping non-JSON lines."""
    fields = ("is_json", "level", "component", "logger", "severity", "message")
    timestamped = parsing.assign_event_time(_parse_application_lines(spark, data_dir))
    return timestamped.select(
        "line_id", *fields, "event_time", "time_source"
    ).distinct()


def enrich_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return application events at INFO or above, enriched with normalized severity and component."""
    events = parsing.enrich_events(
        _parse_application_lines(spark, data_dir).filter("is_json")
    )
    filtered = parsing.filter_min_level(events)
    return filtered.select(
        "line_id", "level", "logger", "severity", "component"
    ).distinct()


def union_log_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored log entries with lines not yet shipped, keeping duplicates."""
    stored = _read_log_entries(spark, data_dir).select(
        lit("stored"), "entry_id", "received_at", "host", "line"
    )
    pending = read_table(spark, data_dir, "scraped_lines").select(
        lit("pending"), "line_id", "read_at", "host", "line"
    )
    return union_all([stored, pending]).toDF(
        "origin", "source_id", "arrived_at", "host", "line"
    )


def select_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select application errors and warnings within a one-hour time range."""
    selected = selection.select_logs(
        _read_log_entries(spark, data_dir),
        [APPLICATION_MATCHER, ERROR_OR_WARNING_MATCHER],
        PANEL_RANGE,
    )
    return selected.select(
        "entry_id", "event_time", "host", "level", "component", "logger", "line"
    )


def latest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 lines for each of the four dashboard log panels."""
    panels = APPLICATION_DASHBOARD.line_matchers() | CLI_DASHBOARD.line_matchers()
    return selection.get_latest_logs(_read_log_entries(spark, data_dir), panels)


def tail_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 100 log lines per service."""
    return selection.tail_logs(_read_log_entries(spark, data_dir))


def search_logs_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that report a refused connection, with the previous and next line from the same source."""
    return selection.search_with_context(
        _read_log_entries(spark, data_dir), SEARCH_PHRASE
    )


def application_log_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return hourly rates by level and component, top components and loggers, and error counts."""
    return _refresh_and_read_series(spark, data_dir, APPLICATION_DASHBOARD)


def cli_log_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return hourly rates by level and the top five loggers for the CLI component."""
    return _refresh_and_read_series(spark, data_dir, CLI_DASHBOARD)


def last_point_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest point of each top-N and error series for the application dashboard's stat panels."""
    entries = selection.select_logs(
        _read_log_entries(spark, data_dir), [APPLICATION_DASHBOARD.scope]
    )
    series = dashboards.panel_series(entries, APPLICATION_DASHBOARD.counting_panels())
    return dashboards.latest_points(series)


def _refresh_and_read_series(
    spark: SparkSession, data_dir: str, dashboard: LogDashboard
) -> DataFrame:
    warehouse = Warehouse.in_scratch(spark, "log_dashboard")
    dashboards.refresh_log_dashboard(
        warehouse, _read_log_entries(spark, data_dir), dashboard
    )
    return warehouse.read(f"{dashboard.name}_series")
