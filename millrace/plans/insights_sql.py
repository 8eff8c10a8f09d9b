"""DuckDB reference queries for log analytics, including exact values for the approximate aggregates."""

from millrace.plans import common_sql as common

_DEDUPLICATED_ENTRIES = (
    f"SELECT DISTINCT *, {common.json_object('line')} AS json FROM log_entries"
)

API_REQUESTS = common.API_REQUESTS

HOURLY_ENDPOINT_HEALTH = f"""
    SELECT date_trunc('hour', finished_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
           method, path, count(*) AS requests,
           count(*) FILTER (status_code // 100 = 4) AS client_errors,
           count(*) FILTER (status_code // 100 = 5) AS server_errors,
           sum(duration_ms)::DOUBLE / count(duration_ms) AS mean_ms, max(duration_ms) AS max_ms
    FROM ({API_REQUESTS}) WHERE finished_at IS NOT NULL GROUP BY ALL"""

SORTED_ENDPOINT_DURATIONS = f"""
    SELECT method, path, list(duration_ms ORDER BY duration_ms) AS durations
    FROM ({API_REQUESTS}) WHERE duration_ms IS NOT NULL GROUP BY ALL"""

EXACT_DAILY_CLIENTS = f"""
    WITH visits AS (
        SELECT {common.utc_date("event_time")} AS date,
               {common.string_at(common.json_object("line"), "client_host")} AS client
        FROM log_entries WHERE service = 'api' AND client <> 'unknown')
    SELECT date, count(*) AS entries, count(DISTINCT client) AS clients,
           (SELECT count(DISTINCT client) FROM visits week
            WHERE week.date BETWEEN visits.date - 6 AND visits.date) AS clients_7d
    FROM visits GROUP BY date"""

TRACES = r"""
    SELECT regexp_extract(line, 'trace_id=(\w+)', 1) AS trace_id, count(*) AS entries,
           count(DISTINCT host) AS hosts, count(*) FILTER (level = 'error') AS error_entries,
           min(event_time) AS first_time, max(event_time) AS last_time
    FROM (SELECT DISTINCT * FROM log_entries) WHERE trace_id <> '' GROUP BY trace_id"""

EXCEPTION_GROUPS = f"""
    SELECT {common.string_at("json", "exception[0].exc_type")} AS exc_type,
           {common.string_at("json", "exception[0].frames[#-1].filename")} AS filename,
           {common.string_at("json", "exception[0].frames[#-1].name")} AS frame_name,
           count(*) AS occurrences, count(DISTINCT host) AS hosts,
           min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM ({_DEDUPLICATED_ENTRIES}) WHERE json_array_length(json, '$.exception') > 0 GROUP BY ALL"""

ERROR_BURSTS = """
    WITH marked AS (
        SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY host ORDER BY event_time)
                           + INTERVAL 5 MINUTE, true) AS opens
        FROM (SELECT DISTINCT * FROM log_entries WHERE level = 'error'))
    SELECT host, first_time, max(event_time) AS last_time, count(*) AS errors,
           count(DISTINCT component) AS components
    FROM (SELECT *, max(event_time) FILTER (opens) OVER (PARTITION BY host ORDER BY event_time)
                        AS first_time FROM marked)
    GROUP BY host, first_time"""

ERRORS_DURING_RUNS = """
    SELECT run_id, status, count(DISTINCT entry_id) AS errors,
           min(event_time) AS first_error_at, max(event_time) AS last_error_at
    FROM workflow_runs run LEFT JOIN (FROM log_entries WHERE level = 'error') entry
      ON entry.host = run.host AND event_time BETWEEN start_time AND end_time
    WHERE run.host IS NOT NULL AND end_time >= start_time GROUP BY ALL"""

LATEST_RUN_ENTRIES = f"""
    SELECT workflow_id, row_number() OVER (PARTITION BY run_id ORDER BY event_time, entry_id) AS position,
           run_id, entry_id, event_time, level, line
    FROM (FROM workflow_runs QUALIFY row_number() OVER (
              PARTITION BY workflow_id ORDER BY start_time DESC, run_id DESC) = 1)
    JOIN ({_DEDUPLICATED_ENTRIES}) ON run_name = {common.string_at("json", "run")}"""

EXACT_MESSAGE_COUNTS = f"""
    SELECT {common.string_at(common.json_object("line"), "event")} AS message, count(*) AS occurrences
    FROM log_entries WHERE job = 'app' AND message IS NOT NULL GROUP BY message"""

DELIVERY_LAG_PER_HOST = """
    SELECT host, count(*) AS entries, count(*) FILTER (copies > 1) AS redelivered,
           count(*) FILTER (seconds > 3600) AS late_entries,
           avg(seconds) AS mean_lag_seconds, max(seconds) AS max_lag_seconds
    FROM (SELECT entry_id, host, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS seconds,
                 count(*) AS copies
          FROM log_entries GROUP BY ALL)
    GROUP BY host"""

HOURLY_VOLUME_ANOMALIES = """
    WITH counts AS (
        SELECT component, date_trunc('hour', event_time AT TIME ZONE 'UTC') AS start, count(*) AS n
        FROM log_entries WHERE job = 'app' AND component IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT component, day + to_hours(unnest(range(24))) AS start
        FROM (SELECT component, unnest((SELECT list(DISTINCT start::DATE) FROM counts)) AS day
              FROM (SELECT DISTINCT component FROM counts))),
    hours AS (SELECT *, coalesce(n, 0) AS entries FROM grid LEFT JOIN counts USING (component, start)),
    usual AS (
        SELECT component, hour(start) AS hour_of_day, avg(entries) AS expected,
               greatest(stddev_pop(entries), 1) AS spread
        FROM hours WHERE start < '2024-03-11' GROUP BY ALL)
    SELECT hours.component, start AT TIME ZONE 'UTC' AS hour_start, entries, expected, spread,
           abs(entries - expected) > 3 * spread + 1e-9 AS anomaly
    FROM hours JOIN usual ON hours.component = usual.component AND hour(start) = hour_of_day
    WHERE start >= '2024-03-11'"""

KNOWN_SHAPE_LEVELS = rf"""
    WITH entries AS ({_DEDUPLICATED_ENTRIES}),
    familiar AS (
        SELECT regexp_replace({common.string_at("json", "event")}, '\d+', '0', 'g') AS shape,
               level AS usual_level
        FROM entries WHERE level IN ('debug', 'info', 'warning', 'error') GROUP BY shape, level
        WINDOW same_shape AS (PARTITION BY shape)
        QUALIFY sum(count(*)) OVER same_shape >= 20 AND count(*) >= 0.8 * sum(count(*)) OVER same_shape)
    SELECT entry_id, usual_level
    FROM entries LEFT JOIN familiar ON shape = regexp_replace(line, '\d+', '0', 'g')
    WHERE level IS NULL AND NOT starts_with(line, '{{')"""
