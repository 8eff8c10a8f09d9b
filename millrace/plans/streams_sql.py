"""DuckDB SQL for the final state of the streaming jobs, excluding wall-clock timestamps."""

from millrace.plans import common_sql as common
from millrace.plans.logs_sql import PARSED_APPLICATION_LINES

LOADED_RECORDS = f"""
    SELECT row_id, run_id, id, type, name, timestamp, date, hour, value, was_capped, value_category
    FROM ({common.CLEANED_RECORDS})"""

SUMMARY_OF_CURRENT_VERSIONS = f"""
    SELECT timestamp::DATE AS date, {common.SUMMARY_AGGREGATES}
    FROM (FROM ({common.STAGED_ROWS}) WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, row_id DESC) = 1)
    GROUP BY 1"""

SHIPPED_LINES = f"""
    SELECT line_id, coalesce(event_time, read_at) AS event_time, host,
           CASE scrape_job WHEN 'cli_logs' THEN 'app' WHEN 'system' THEN 'varlogs' END AS job,
           if(meta.name LIKE '/%', meta.name[2:], NULL) AS container, meta.service AS service,
           meta.project AS project, level, component, logger, line
    FROM (SELECT DISTINCT *, if(scrape_job = 'containers', container_meta, NULL) AS meta
          FROM scraped_lines)
    LEFT JOIN ({PARSED_APPLICATION_LINES}) USING (line_id)"""

FOLLOWED_LINES = """
    SELECT if(received_at < TIMESTAMPTZ '2024-03-11 00:00:00+00', 'tail', 'follow') AS phase,
           service, entry_id, event_time, line
    FROM log_entries WHERE service IN ('api', 'scheduler')
    QUALIFY phase = 'follow' OR row_number() OVER (
        PARTITION BY phase, service ORDER BY event_time DESC, entry_id DESC) <= 100"""

MINUTE_SERIES = f"""
    SELECT {common.step_end("event_time", 60)} AS step_end, level, component,
           count(*) AS entries, count(*) / 60 AS rate
    FROM log_entries WHERE job = 'app' GROUP BY ALL"""

HOURLY_ERRORS = f"""
    SELECT {common.step_end("event_time", 3600)} AS step_end, component,
           count(DISTINCT entry_id) AS errors, errors > 100 AS alert
    FROM log_entries WHERE level = 'error' GROUP BY 1, 2"""

SLOW_OR_UNFINISHED_REQUESTS = f"""
    SELECT request_id, if(finished_at IS NULL, 'unfinished', 'slow') AS state, path, started_at,
           finished_at
    FROM ({common.API_REQUESTS})
    WHERE started_at IS NOT NULL
      AND (finished_at IS NULL OR finished_at > started_at + INTERVAL 30 SECOND)"""
