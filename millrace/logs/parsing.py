"""Parse raw log lines into labeled, timestamped entries. All steps are shuffle-free and support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, substr, when

from millrace.functions.json_values import string_member, with_json_object
from millrace.functions.log_text import (
    derive_component,
    map_severity,
    severities_at_or_above,
)
from millrace.functions.times import rfc3339_instant

APPLICATION_SCRAPE = "cli_logs"
CONTAINER_SCRAPE = "containers"
CONTAINER_LABELS = ("container", "service", "project")

# Maps each scrape job to its job label.
JOB_LABELS = {APPLICATION_SCRAPE: "app", "system": "varlogs"}

# Maps each output column to its source JSON field.
LINE_FIELDS = {
    "level": "level",
    "component": "component",
    "logger": "logger",
    "severity": "severity",
    "message": "event",
    "timestamp": "timestamp",
}


def parse_logs(lines: DataFrame, only: Column | None = None) -> DataFrame:
    """Add ``is_json`` and the string fields in :data:`LINE_FIELDS` without dropping any rows.

    The fields are null for lines that are not strict JSON objects or do not satisfy ``only``.
    """
    text = col("line") if only is None else when(only, col("line"))
    fields = {
        column: string_member("_line", name) for column, name in LINE_FIELDS.items()
    }
    parsed = with_json_object(lines, "_line", text)
    return parsed.withColumns({"is_json": col("_line").isNotNull(), **fields}).drop(
        "_line"
    )


def with_message(entries: DataFrame) -> DataFrame:
    """Add ``message`` from the JSON ``event`` field, leaving the stored labels unchanged."""
    parsed = with_json_object(entries, "_line", col("line"))
    return parsed.withColumn("message", string_member("_line", "event")).drop("_line")


def assign_event_time(parsed: DataFrame, fallback_col: str = "read_at") -> DataFrame:
    """Replace the ``timestamp`` string with ``event_time`` and ``time_source``.

    ``time_source`` is ``line`` for a valid RFC 3339 timestamp and ``read`` when the fallback is used.
    """
    line_timestamp = col("timestamp")
    return (
        parsed.withColumn("timestamp", rfc3339_instant(line_timestamp))
        .withColumn("event_time", coalesce(line_timestamp, fallback_col))
        .withColumn(
            "time_source", when(line_timestamp.isNull(), "read").otherwise("line")
        )
        .drop("timestamp")
    )


def enrich_events(parsed: DataFrame, package: str = "app") -> DataFrame:
    """Set ``severity`` from the level, and fill a missing ``component`` from the logger name."""
    return parsed.withColumns(
        {
            "severity": map_severity(col("level")),
            "component": derive_component(col("component"), col("logger"), package),
        }
    )


def filter_min_level(events: DataFrame, min_severity: str | None = None) -> DataFrame:
    """Keep enriched events at or above ``min_severity`` (INFO by default)."""
    return events.filter(col("severity").isin(severities_at_or_above(min_severity)))


def relabel_logs(scraped: DataFrame) -> DataFrame:
    """Derive the job, container, service and project labels from scrape metadata."""
    scrape_job = col("scrape_job")
    meta = when(scrape_job == CONTAINER_SCRAPE, col("container_meta"))
    return scraped.withColumns(
        {
            "job": coalesce(
                *[when(scrape_job == name, label) for name, label in JOB_LABELS.items()]
            ),
            "container": when(
                meta["name"].startswith("/"), substr(meta["name"], lit(2))
            ),
            "service": meta["service"],
            "project": meta["project"],
        }
    )


def to_log_entries(scraped: DataFrame) -> DataFrame:
    """Convert scraped lines to the log store schema. Only application logs are parsed."""
    parsed = parse_logs(
        relabel_logs(scraped), only=col("scrape_job") == APPLICATION_SCRAPE
    )
    return assign_event_time(parsed).select(
        col("line_id").alias("entry_id"),
        "event_time",
        "host",
        "job",
        *CONTAINER_LABELS,
        "level",
        "component",
        "logger",
        "line",
        col("read_at").alias("received_at"),
    )
