"""Log analytics: API traffic, incidents, anomaly detection and message patterns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.logs import classifier, incidents, messages, metrics, requests
from millrace.logs.selection import APPLICATION_MATCHER, select_logs
from millrace.sources.tables import read_table

BASELINE_CUTOFF_DATE = date(2024, 3, 11)


def _read_log_entries(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "log_entries", spread)


def api_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per API request from its start and finish log lines."""
    return requests.build_request_log(_read_log_entries(spark, data_dir, spread=True))


def endpoint_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request counts, error counts and latency per API endpoint."""
    return requests.compute_endpoint_health(api_request_log(spark, data_dir))


def endpoint_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per API endpoint."""
    return requests.estimate_latency_percentiles(api_request_log(spark, data_dir))


def daily_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct API client counts per day and over a rolling 7-day window."""
    return requests.estimate_distinct_clients(
        _read_log_entries(spark, data_dir, spread=True)
    )


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each trace's entries, hosts, errors and time span across all services."""
    return incidents.summarize_traces(_read_log_entries(spark, data_dir))


def exception_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group structured tracebacks by exception type and innermost stack frame."""
    return incidents.group_exceptions(_read_log_entries(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's errors into bursts using a five-minute inactivity gap."""
    return incidents.detect_error_bursts(_read_log_entries(spark, data_dir))


def host_errors_during_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the errors logged on each finished run's host between its start and end times."""
    runs = read_table(spark, data_dir, "workflow_runs")
    return incidents.count_errors_during_runs(runs, _read_log_entries(spark, data_dir))


def latest_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines of each workflow's latest run, numbered in event-time order."""
    runs = read_table(spark, data_dir, "workflow_runs")
    return incidents.get_latest_run_logs(runs, _read_log_entries(spark, data_dir))


def frequent_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that each account for at least 1% of the application log."""
    return messages.find_frequent_messages(
        select_logs(
            _read_log_entries(spark, data_dir, spread=True), [APPLICATION_MATCHER]
        )
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log message templates with their variable parts, counts and first occurrence."""
    return messages.mine_templates(_read_log_entries(spark, data_dir, spread=True))


def log_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and duplicate log deliveries per host, to assess the reliability of the live panels."""
    return metrics.compute_delivery_lag(_read_log_entries(spark, data_dir))


def log_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each component's baseline log volume by hour of day and flag anomalies in later hours."""
    entries = select_logs(_read_log_entries(spark, data_dir), [APPLICATION_MATCHER])
    return metrics.detect_volume_anomalies(entries, "component", BASELINE_CUTOFF_DATE)


def log_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labeled messages and predict log levels for unlabeled plain-text lines."""
    return classifier.classify_plain_lines(
        _read_log_entries(spark, data_dir, spread=True)
    )
