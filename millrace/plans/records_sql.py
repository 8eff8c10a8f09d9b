"""DuckDB reference queries for record transformations, excluding current-time columns and reserialized JSON."""

from millrace.plans import common_sql as common

_NORMALIZED_OBJECTS = common.select_normalized(
    f"FROM ({common.RAW_RECORDS}) WHERE record IS NOT NULL"
)

UNWRAPPED_RECORDS = f"""
    SELECT response_id, position, envelope, {common.integer_at("record", "id")} AS id
    FROM ({common.RESPONSE_RECORDS})"""

RECORD_VALIDATION_RESULTS = f"SELECT row_id, verdict FROM ({common.VALIDATED_ROWS})"

NORMALIZED_TIMESTAMPS = (
    f"SELECT row_id, timestamp, date, hour FROM ({_NORMALIZED_OBJECTS})"
)

NORMALIZED_VALUES = f"""
    SELECT row_id, value, was_capped, value_category, value_raw FROM ({_NORMALIZED_OBJECTS})"""

CLEANED_RECORDS = f"""
    SELECT row_id, id, type, name, timestamp, date, hour, value, was_capped, value_category
    FROM ({common.CLEANED_RECORDS})"""

STAGED_RECORDS = f"""
    SELECT row_id, id, timestamp, value, type,
           CASE type WHEN 'type1' THEN 'Category A' WHEN 'type2' THEN 'Category B'
                     ELSE 'Other' END AS category
    FROM ({common.STAGED_ROWS})"""

DISTINCT_RECORDS = """
    SELECT min(row_id) AS row_id, id, timestamp, value, type, raw_json, count(*) AS copies
    FROM raw_workflow_data GROUP BY ALL"""

NUMBERED_AND_FILLED_BATCHES = f"""
    SELECT row_id, run_id, position, known AS value, given IS NULL AND known IS NOT NULL AS filled
    FROM (SELECT row_id, run_id, value AS given, row_number() OVER batch AS position,
                 last_value(value IGNORE NULLS) OVER batch AS known
          FROM ({common.STAGED_ROWS}) WHERE run_id IS NOT NULL
          WINDOW batch AS (PARTITION BY run_id ORDER BY row_id))"""
