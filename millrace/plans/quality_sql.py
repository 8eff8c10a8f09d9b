"""DuckDB reference queries for the data quality reports."""

from millrace.plans import common_sql as common

MISSING_VALUES = f"""
    WITH staged AS ({common.STAGED_ROWS})
    SELECT row_id, 'timestamp' AS column_name, raw_timestamp AS raw_text
    FROM staged WHERE timestamp IS NULL
    UNION ALL SELECT row_id, 'id', NULL FROM staged WHERE id IS NULL"""

DUPLICATE_IDS = """
    SELECT id, count(*) AS occurrences, count(DISTINCT (timestamp, value, type)) AS versions
    FROM raw_workflow_data WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

UNACCEPTED_TYPES = """
    SELECT type, count(*) AS occurrences
    FROM raw_workflow_data WHERE type NOT IN ('type1', 'type2') GROUP BY type"""

ORPHANED_ROWS = """
    SELECT * FROM (
        SELECT 'raw_workflow_data' AS child_table, 'run_id' AS child_column, row_id AS child_id,
               run_id AS missing_key FROM raw_workflow_data
        UNION ALL SELECT 'api_responses', 'run_id', response_id, run_id FROM api_responses
        UNION ALL SELECT 'workflow_runs', 'retry_of', run_id, retry_of FROM workflow_runs)
    WHERE missing_key IS NOT NULL AND missing_key NOT IN (SELECT run_id FROM workflow_runs)
    UNION ALL
    SELECT 'workflow_runs', 'workflow_id', run_id, workflow_id FROM workflow_runs
    WHERE workflow_id NOT IN (SELECT workflow_id FROM workflows)"""

DAILY_DEFECTS = f"""
    SELECT load_date, count(*) AS records,
           count(*) FILTER (no_id) AS missing_id, count(*) FILTER (no_time) AS bad_time,
           count(*) FILTER (no_value) AS bad_value, count(*) FILTER (no_type) AS bad_type,
           count(*) FILTER (no_id OR no_time OR no_value OR no_type) AS defective,
           defective / records AS error_rate, 100 * defective < records AS meets_goal
    FROM (SELECT {common.utc_date("loaded_at")} AS load_date, id IS NULL AS no_id,
                 date IS NULL AS no_time, isfinite(value) IS NOT TRUE AS no_value,
                 (type IN ('type1', 'type2')) IS NOT TRUE AS no_type
          FROM ({common.CLEANED_RECORDS}))
    GROUP BY load_date"""

FIELD_TYPES = f"""
    WITH objects AS (FROM ({common.RAW_RECORDS}) WHERE record IS NOT NULL)
    SELECT m.key AS member,
           CASE WHEN m.type = 'VARCHAR' THEN 'string'
                WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(m.type) END AS kind,
           count(*) AS records, count(*) / (SELECT count(*) FROM objects) AS share,
           min(loaded_at) AS first_seen, max(loaded_at) AS last_seen
    FROM objects, json_each(record) m GROUP BY 1, 2"""

VERSION_HISTORY = """
    SELECT id, row_id, timestamp, value, type,
           CASE WHEN row_number() OVER landings = 1 THEN 'new'
                WHEN lag([timestamp, value, type]) OVER landings IS NOT DISTINCT FROM [timestamp, value, type]
                THEN 'repeat' ELSE 'update' END AS change,
           loaded_at AS valid_from, lead(loaded_at) OVER landings AS valid_to
    FROM raw_workflow_data WHERE id IS NOT NULL
    WINDOW landings AS (PARTITION BY id ORDER BY loaded_at, row_id)"""

LATE_ARRIVAL_DATES = f"""
    SELECT date, count(*) AS records, count(*) FILTER (delay > 1) AS late_records,
           max(delay)::INT AS max_delay_days, max(loaded_at) AS last_loaded_at
    FROM (SELECT timestamp::DATE AS date, loaded_at, {common.utc_date("loaded_at")} - date AS delay
          FROM ({common.STAGED_ROWS}))
    GROUP BY date HAVING late_records > 0"""

EXACT_COLUMN_PROFILE = """
    SELECT column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
           min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
           count(DISTINCT text) AS distinct_values
    FROM (SELECT id::VARCHAR AS id, timestamp, value, type, raw_json FROM raw_workflow_data)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (id, timestamp, value, type, raw_json))
    GROUP BY column_name"""
