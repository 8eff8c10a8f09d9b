"""DuckDB SQL for the expected results of SQL statements, table mutations and transfers."""

from millrace.plans import common_sql as common

RECORDS_PER_TEAM = """
    SELECT owner_team, count(*) AS records, count(DISTINCT run_id) AS runs,
           count(DISTINCT id) AS distinct_ids, max(loaded_at) AS last_loaded_at
    FROM raw_workflow_data JOIN workflow_runs USING (run_id) JOIN workflows USING (workflow_id)
    WHERE type = 'type1' AND status = 'success' GROUP BY owner_team"""

LARGEST_ORDER = """
    SELECT * FROM shop_orders WHERE category = 'Maps & Charts'
    ORDER BY sales DESC NULLS LAST, order_datetime NULLS LAST, order_id LIMIT 1"""

LEDGER = """
    SELECT *, if(sales < 0, 'refund', 'sale') AS kind FROM shop_orders WHERE sales IS NOT NULL
    UNION ALL SELECT -1, NULL, 'Owner''s adjustment', 0.00, 'manual'"""

REPAIRED_TYPES = """
    SELECT row_id, id, timestamp, value,
           if(misspelled, repaired, written) AS type, if(misspelled, written, NULL) AS previous_type
    FROM (SELECT *, type AS written, lower(trim(type, ' ')) AS repaired,
                 repaired IN ('type1', 'type2') AND repaired <> type AS misspelled
          FROM raw_workflow_data)"""

REMAINING_ORDERS = "SELECT * FROM shop_orders WHERE sales > 0 OR sales IS NULL"

CURRENT_RECORDS = """
    SELECT id, row_id, timestamp, value, type, run_id, loaded_at
    FROM raw_workflow_data WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, row_id DESC) = 1"""

WRITE_MODE_RESULTS = """
    SELECT 'append' AS if_exists, false AS refused, count(*) AS row_count,
           sum(sales)::DECIMAL(28, 2) AS sales_total FROM shop_orders
    UNION ALL
    SELECT 'replace', false, count(*), sum(sales)::DECIMAL(28, 2) FROM shop_orders
    WHERE order_datetime >= '2021-01-01' OR order_datetime IS NULL
    UNION ALL
    SELECT 'fail', true, count(*), sum(sales)::DECIMAL(28, 2) FROM shop_orders
    WHERE order_datetime < '2021-01-01'"""

EXPORTED_ROWS = (
    f"SELECT *, {common.utc_date('loaded_at')} AS load_date FROM raw_workflow_data"
)

ENTRIES_BY_STORAGE_TIER = f"""
    SELECT if(event_time < TIMESTAMPTZ '2024-03-04 00:00:00+00', 'archive', 'live') AS place,
           {common.utc_date("event_time")} AS date, count(*) AS entries,
           sum(strlen(line))::BIGINT AS line_bytes
    FROM log_entries GROUP BY ALL"""

CORRECTED_ORDERS = """
    SELECT * REPLACE (coalesce(sales, 0) AS sales)
    FROM (SELECT * REPLACE (if(category IN ('tin toys', 'TIN TOYS'), 'Tin Toys', category) AS category)
          FROM shop_orders)
    WHERE (category = 'Tin Toys' AND sales < 0 OR category = 'x'' OR ''1''=''1') IS NOT TRUE"""

MIGRATED_RECORDS = f"""
    SELECT landed.* RENAME (value AS value_raw), {common.utc_date("landed.loaded_at")} AS load_date, staged.value
    FROM raw_workflow_data landed JOIN ({common.STAGED_ROWS}) staged ON landed.row_id = staged.row_id"""

STORED_OBJECTS = r"""
    SELECT bucket_name, object_name, coalesce(content_type, 'application/octet-stream') AS content_type,
           octet_length(content) AS size_bytes, sha256(content) AS sha256
    FROM object_uploads
    WHERE content IS NOT NULL
      AND NOT regexp_matches(bucket_name, '^$|^/|(^|/)\.\.(/|$)')
      AND NOT regexp_matches(object_name, '^$|^/|(^|/)\.\.(/|$)')
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, object_name ORDER BY uploaded_at DESC, upload_id DESC) = 1"""

INCOMING_OBJECTS = f"""
    SELECT object_name, size_bytes FROM ({STORED_OBJECTS})
    WHERE bucket_name = 'landing' AND starts_with(object_name, 'incoming')"""
