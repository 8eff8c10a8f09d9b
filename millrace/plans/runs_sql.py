"""DuckDB SQL for the run history reports."""

from millrace.plans import common_sql as common


def _lineage_edges_sql(runs_table: str) -> str:
    return f"""
    SELECT DISTINCT upstream_run_id AS maker, run_id AS reader FROM run_inputs
    WHERE run_id IN (SELECT run_id FROM {runs_table}) AND upstream_run_id IN (SELECT run_id FROM {runs_table})"""


def _backfill_waves_sql(runs_table: str) -> str:
    return f"""
    WITH RECURSIVE links AS ({_lineage_edges_sql(runs_table)}),
    placed (run_id, wave) USING KEY (run_id) AS (
        SELECT run_id, 0 FROM {runs_table} WHERE run_id NOT IN (SELECT reader FROM links)
        UNION ALL
        SELECT reader, max(done.wave) + 1
        FROM links LEFT JOIN recurring.placed done ON done.run_id = maker
        WHERE reader IN (SELECT reader FROM placed JOIN links ON run_id = maker)
        GROUP BY reader HAVING count(done.wave) = count(*))
    SELECT run_id, wave, wave IS NULL AS blocked FROM {runs_table} LEFT JOIN placed USING (run_id)"""


LOADED_PER_RUN = f"""
    SELECT run_id, count(row_id) AS total_count,
           count(*) FILTER (type = 'type1') AS type1_count,
           count(*) FILTER (type = 'type2') AS type2_count,
           total_count - type1_count - type2_count AS other_count
    FROM workflow_runs LEFT JOIN (FROM ({common.VALIDATED_ROWS}) WHERE verdict = 'valid') USING (run_id)
    GROUP BY run_id"""

ERRORS_PER_RUN = f"""
    SELECT run_id, count(*) FILTER (verdict <> 'valid') AS errors,
           coalesce(error_threshold, 100) AS threshold, errors > threshold AS alert,
           fail_on_error IS TRUE AND errors > 0 AS must_fail
    FROM workflow_runs LEFT JOIN workflows USING (workflow_id)
    LEFT JOIN ({common.VALIDATED_ROWS}) USING (run_id)
    GROUP BY run_id, error_threshold, fail_on_error"""

RELIABILITY = """
    SELECT workflow_id,
           count(*) FILTER (started_by = 'schedule' AND status IN ('success', 'failed')) AS scheduled_runs,
           count(*) FILTER (started_by = 'schedule' AND status = 'success') AS successes,
           successes / nullif(scheduled_runs, 0) AS success_rate, success_rate > 0.99 AS meets_goal,
           last(run_id ORDER BY start_time, run_id) AS latest_run_id,
           last(status ORDER BY start_time, run_id) AS latest_status
    FROM workflows LEFT JOIN workflow_runs USING (workflow_id) GROUP BY workflow_id"""

FRESHNESS = r"""
    SELECT workflow_id,
           CASE WHEN regexp_full_match(cron, '\d+( \*){4}') THEN 1
                WHEN regexp_full_match(cron, '\d+ \d+( \*){3}') THEN 24 END AS period_hours,
           max(loaded_at) FILTER (loaded_at <= TIMESTAMPTZ '2024-03-18 00:00:00+00') AS last_loaded_at,
           (epoch_us(TIMESTAMP '2024-03-18') - epoch_us(last_loaded_at)) / 3.6e9 AS silent_hours,
           coalesce(silent_hours, 'inf') > 2 * period_hours AS overdue
    FROM workflows LEFT JOIN workflow_runs USING (workflow_id) LEFT JOIN raw_workflow_data USING (run_id)
    GROUP BY workflow_id, cron"""

EXPECTED_DURATIONS = """
    WITH timed AS (
        SELECT run_id, workflow_id, count(row_id) AS landed_rows,
               (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS seconds
        FROM workflow_runs LEFT JOIN raw_workflow_data USING (run_id)
        WHERE status = 'success' AND end_time > start_time GROUP BY ALL),
    lines AS (
        SELECT workflow_id, count(DISTINCT landed_rows) = 1 AS flat,
               if(flat, 0, regr_slope(seconds, landed_rows)) AS slope,
               if(flat, avg(seconds), regr_intercept(seconds, landed_rows)) AS intercept
        FROM timed GROUP BY workflow_id)
    SELECT timed.*, intercept + slope * landed_rows AS expected_seconds,
           seconds > 2 * expected_seconds AS slow
    FROM timed JOIN lines USING (workflow_id)"""

STALE_RUNS = f"""
    WITH RECURSIVE links AS ({_lineage_edges_sql("workflow_runs")}),
    reached (run_id, hops, cause_run_id) USING KEY (run_id) AS (
        SELECT run_id, 0, run_id FROM workflow_runs WHERE status = 'failed'
        UNION ALL
        SELECT reader, min(hops) + 1, min(cause_run_id) FROM reached JOIN links ON run_id = maker
        WHERE reader NOT IN (SELECT run_id FROM recurring.reached) GROUP BY reader)
    FROM reached"""

BACKFILL_WAVES = _backfill_waves_sql("workflow_runs")

RERUN_PLAN = f"""
    WITH stale AS ({STALE_RUNS})
    SELECT run_id, cause_run_id, wave, blocked FROM stale JOIN ({_backfill_waves_sql("stale")}) USING (run_id)"""

RETRY_CHAINS = """
    WITH RECURSIVE chains AS (
        SELECT run_id AS first_run_id, status AS first_status, run_id, status, start_time
        FROM workflow_runs
        WHERE retry_of IS NULL OR retry_of NOT IN (SELECT run_id FROM workflow_runs)
        UNION ALL
        SELECT first_run_id, first_status, retry.run_id, retry.status, retry.start_time
        FROM chains JOIN workflow_runs retry ON retry.retry_of = chains.run_id)
    SELECT first_run_id, count(*) AS tries, last(run_id ORDER BY start_time, run_id) AS last_run_id,
           last(status ORDER BY start_time, run_id) AS final_status,
           first_status = 'failed' AND final_status = 'success' AS recovered
    FROM chains GROUP BY first_run_id, first_status"""
