"""DuckDB reference queries for log parsing, filtering and dashboards."""

from millrace.plans import common_sql as common

_NEWEST_FIRST = "ORDER BY event_time DESC, entry_id DESC"
_RFC_3339_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"


def _hourly_series_sql(panel: str, label: str, predicate: str, per: int = 1) -> str:
    return f"""
    SELECT '{panel}' AS panel, {common.step_end("event_time", 3600)} AS step_end, {label} AS label,
           count(*) / {per} AS value
    FROM log_entries WHERE {predicate} GROUP BY ALL"""


def _top_five_sql(panel: str, label: str, predicate: str) -> str:
    return f"""
    SELECT * FROM ({_hourly_series_sql(panel, label, predicate)})
    QUALIFY row_number() OVER (PARTITION BY step_end ORDER BY value DESC, label NULLS LAST) <= 5"""


PARSED_APPLICATION_LINES = f"""
    SELECT line_id, json IS NOT NULL AS is_json,
           {common.string_at("json", "level")} AS level,
           {common.string_at("json", "component")} AS component,
           {common.string_at("json", "logger")} AS logger,
           {common.string_at("json", "severity")} AS severity,
           {common.string_at("json", "event")} AS message,
           coalesce(written, read_at) AS event_time, if(written IS NULL, 'read', 'line') AS time_source
    FROM (SELECT DISTINCT line_id, read_at, {common.json_object("line")} AS json,
                 if(regexp_full_match(json ->> 'timestamp', '{_RFC_3339_PATTERN}'),
                    try_cast((json ->> 'timestamp') AS TIMESTAMPTZ), NULL) AS written
          FROM scraped_lines WHERE scrape_job = 'cli_logs')"""

ENRICHED_EVENTS = f"""
    SELECT line_id, level, logger,
           CASE WHEN lower(level) IN ('warn', 'warning') THEN 'WARNING'
                WHEN lower(level) IN ('error', 'exception') THEN 'ERROR'
                WHEN lower(level) IN ('critical', 'fatal') THEN 'CRITICAL'
                ELSE 'INFO' END AS severity,
           coalesce(component, if(logger LIKE 'app.%', split_part(logger, '.', 2), NULL)) AS component
    FROM ({PARSED_APPLICATION_LINES})
    WHERE is_json AND (lower(level) IN ('trace', 'debug')) IS NOT TRUE"""

ALL_LINES = """
    SELECT 'stored' AS origin, entry_id AS source_id, received_at AS arrived_at, host, line
    FROM log_entries
    UNION ALL SELECT 'pending', line_id, read_at, host, line FROM scraped_lines"""

ONE_HOUR_ERRORS_AND_WARNINGS = """
    SELECT entry_id, event_time, host, level, component, logger, line FROM log_entries
    WHERE job = 'app' AND regexp_full_match(level, 'error|warning')
      AND event_time > TIMESTAMPTZ '2024-03-13 14:00:00+00'
      AND event_time <= TIMESTAMPTZ '2024-03-13 15:00:00+00'"""

LATEST_PANEL_LINES = f"""
    SELECT panel, row_number() OVER (PARTITION BY panel {_NEWEST_FIRST})::INT AS position,
           entry_id, event_time, line
    FROM (SELECT 'all' AS panel, * FROM log_entries WHERE job = 'app'
          UNION ALL
          SELECT 'problems', * FROM log_entries WHERE job = 'app' AND level IN ('error', 'warning')
          UNION ALL SELECT 'cli', * FROM log_entries WHERE component = 'cli'
          UNION ALL SELECT 'cli_errors', * FROM log_entries WHERE component = 'cli' AND level = 'error')
    QUALIFY position <= 1000"""

SERVICE_TAILS = f"""
    SELECT service, row_number() OVER (PARTITION BY service {_NEWEST_FIRST})::INT AS position,
           entry_id, event_time, host, line
    FROM log_entries WHERE service IS NOT NULL QUALIFY position <= 100"""

SEARCH_HITS_WITH_CONTEXT = """
    SELECT entry_id, host, event_time, line,
           lag(line) OVER source AS line_before, lead(line) OVER source AS line_after
    FROM (SELECT DISTINCT * FROM log_entries)
    WINDOW source AS (PARTITION BY host, job, service ORDER BY event_time, entry_id)
    QUALIFY contains(lower(line), 'refused the connection')"""

APPLICATION_SERIES = " UNION ALL ".join(
    [
        _hourly_series_sql("rate_by_level", "level", "job = 'app'", per=3600),
        _hourly_series_sql("rate_by_component", "component", "job = 'app'", per=3600),
        _top_five_sql("top_components", "component", "job = 'app'"),
        _top_five_sql("top_loggers", "logger", "job = 'app'"),
        _hourly_series_sql("errors", "NULL", "job = 'app' AND level = 'error'"),
    ]
)

CLI_SERIES = " UNION ALL ".join(
    [
        _hourly_series_sql("rate_by_level", "level", "component = 'cli'", per=3600),
        _top_five_sql("top_loggers", "logger", "component = 'cli'"),
    ]
)

LATEST_POINTS = f"""
    SELECT panel, label, step_end, value::BIGINT AS entries FROM ({APPLICATION_SERIES})
    WHERE panel NOT LIKE 'rate%' QUALIFY step_end = max(step_end) OVER (PARTITION BY panel, label)"""
