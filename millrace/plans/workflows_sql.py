"""DuckDB SQL for the expected workflow outputs, excluding wall-clock timestamps."""

from millrace.plans import common_sql as common

_TEMPLATE_TIMESTAMP = "TIMESTAMPTZ '2023-01-01 00:00:00+00'"
_VALID_API_RECORDS = (
    f"FROM ({common.RESPONSE_RECORDS}) WHERE {common.verdict('record')} = 'valid'"
)

LOADED_API_RECORDS = f"""
    SELECT response_id, position, id, type, name, timestamp, date, hour, value, was_capped,
           value_category
    FROM ({common.select_normalized(_VALID_API_RECORDS)})"""

TIMESTAMPED_ORDERS = f"SELECT *, {_TEMPLATE_TIMESTAMP} AS processed_at FROM shop_orders"

RECORDS_BY_OUTPUT_TABLE = f"""
    SELECT row_id, 'output_table_' || type[5] AS output_table, id, timestamp, value, type,
           {_TEMPLATE_TIMESTAMP} AS processed_at
    FROM raw_workflow_data WHERE type IN ('type1', 'type2')"""

RECORDS_AFTER_STAGES = """
    WITH settings AS (
        SELECT workflow_id,
               coalesce(list_bool_or([s.name = 'cleaning' AND s.remove_duplicates FOR s IN stages]),
                        false) AS deduplicate,
               coalesce(list_bool_or([s.name = 'enrichment' AND s.add_timestamps FOR s IN stages]),
                        false) AS stamped,
               coalesce(list_aggregate([s.name FOR s IN stages], 'string_agg', ','), '') AS stage_names
        FROM workflows)
    SELECT row_id, run_id, workflow_id, id, stamped, stage_names
    FROM raw_workflow_data JOIN workflow_runs USING (run_id) JOIN settings USING (workflow_id)
    QUALIFY NOT deduplicate
         OR row_id = min(row_id) OVER (PARTITION BY run_id, id, timestamp, value, type, raw_json)"""
