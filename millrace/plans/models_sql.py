"""DuckDB reference queries for the materialized models and data tests, excluding current-time columns."""

from millrace.plans import common_sql as common

_FIRST_BUILD_TIME = "TIMESTAMPTZ '2024-03-11 00:00:00+00'"

DAILY_SUMMARY = common.DAILY_SUMMARY

TEST_RESULTS = f"""
    WITH staged AS ({common.STAGED_ROWS}), summary AS ({common.DAILY_SUMMARY})
    SELECT *, failures = 0 AS passed FROM (VALUES
        ('raw_workflow_data', 'id', 'unique',
         (SELECT count(id) FROM (SELECT id FROM raw_workflow_data GROUP BY id HAVING count(*) > 1))),
        ('raw_workflow_data', 'id', 'not_null', (SELECT count(*) - count(id) FROM raw_workflow_data)),
        ('staged_data', 'id', 'unique',
         (SELECT count(id) FROM (SELECT id FROM staged GROUP BY id HAVING count(*) > 1))),
        ('staged_data', 'id', 'not_null', (SELECT count(*) - count(id) FROM staged)),
        ('staged_data', 'timestamp', 'not_null', (SELECT count(*) - count(timestamp) FROM staged)),
        ('staged_data', 'type', 'accepted_values',
         (SELECT count(DISTINCT type) FROM staged WHERE type NOT IN ('type1', 'type2'))),
        ('staged_data', 'processed_at', 'not_null', 0),
        ('summary_table', 'date', 'unique', (SELECT count(date) - count(DISTINCT date) FROM summary)),
        ('summary_table', 'date', 'not_null', (SELECT count(*) - count(date) FROM summary)),
        ('summary_table', 'record_count', 'not_null',
         (SELECT count(*) - count(record_count) FROM summary))
    ) results (table_name, column_name, test, failures)"""

POSITIVE_RECORDS = f"""
    SELECT row_id, id, {common.string_at(common.json_object("raw_json"), "name")} AS name, value,
           loaded_at AS processed_at
    FROM ({common.STAGED_ROWS}) WHERE value > 0"""

SUMMARY_AFTER_RERUN = f"""
    SELECT timestamp::DATE AS date, {common.SUMMARY_AGGREGATES} FROM ({common.STAGED_ROWS})
    WHERE loaded_at < {_FIRST_BUILD_TIME} OR date BETWEEN '2024-03-08' AND '2024-03-12'
    GROUP BY 1"""

INCREMENTAL_SUMMARY = f"""
    SELECT timestamp::DATE AS date, {common.SUMMARY_AGGREGATES},
           count(*) FILTER (loaded_at >= {_FIRST_BUILD_TIME}) AS new_records, new_records > 0 AS refreshed
    FROM ({common.STAGED_ROWS}) GROUP BY 1"""
