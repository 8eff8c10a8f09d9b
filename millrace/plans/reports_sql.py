"""DuckDB reference queries for the dashboard metrics."""

from millrace.plans import common_sql as common

_NEWEST_FIRST = "row_number() OVER (ORDER BY date DESC NULLS LAST)"
_LARGEST_FIRST = "ORDER BY sales_usd DESC NULLS LAST, month, category"

WORKFLOW_KPIS = f"""
    SELECT coalesce(sum(record_count), 0)::BIGINT AS total_records,
           coalesce(sum(type1_count), 0)::BIGINT AS type1_records,
           coalesce(sum(type2_count), 0)::BIGINT AS type2_records,
           avg(average_value) AS average_value
    FROM ({common.DAILY_SUMMARY})"""

TYPE_BREAKDOWN = f"""
    SELECT date, type1_count, type2_count, type1_count + type2_count AS total_count,
           if(total_count > 0, type1_count / total_count * 100, NULL) AS type1_percent,
           if(total_count > 0, type2_count / total_count * 100, NULL) AS type2_percent,
           {_NEWEST_FIRST} AS position
    FROM ({common.DAILY_SUMMARY})"""

SUMMARY_PAGES = f"""
    SELECT * EXCLUDE (min_value, max_value), {_NEWEST_FIRST} AS position, (position + 4) // 5 AS page
    FROM ({common.DAILY_SUMMARY})"""

DAILY_SUCCESS = f"""
    SELECT {common.utc_date("loaded_at")} AS date, count(*) AS records_processed,
           count(*) FILTER (verdict = 'valid') AS successful_records,
           count(*) FILTER (verdict <> 'valid') AS failed_records,
           ((successful_records * 10000 // records_processed + 5) // 10 * 0.1)::DECIMAL(4, 1)
               AS success_rate
    FROM ({common.VALIDATED_ROWS}) GROUP BY 1"""

SUCCESS_KPIS = f"""
    WITH daily AS ({DAILY_SUCCESS})
    SELECT 'all' AS scope, count(*) AS days,
           coalesce(sum(records_processed), 0)::BIGINT AS total_records,
           sum(success_rate)::DOUBLE / count(*) AS mean_success_rate
    FROM daily
    UNION ALL
    SELECT 'last_5_days', count(*), coalesce(sum(records_processed), 0)::BIGINT,
           sum(success_rate)::DOUBLE / count(*)
    FROM (FROM daily ORDER BY date DESC LIMIT 5)"""

HOURLY_VALUE_CATEGORIES = f"""
    SELECT date, hour, value_category, count(*) AS records, count(was_capped) AS capped,
           count(*) / sum(count(*)) OVER (PARTITION BY date, hour) AS share
    FROM ({common.CLEANED_RECORDS}) WHERE date IS NOT NULL GROUP BY date, hour, value_category"""

ORDER_CATEGORIES = "SELECT DISTINCT category FROM shop_orders"

MONTHLY_SALES = f"""
    SELECT *, row_number() OVER ({_LARGEST_FIRST}) AS position
    FROM (SELECT date_trunc('month', order_datetime)::DATE AS month, category,
                 sum(sales)::DECIMAL(28, 2) AS sales_usd
          FROM shop_orders WHERE category IS NOT NULL AND order_datetime IS NOT NULL GROUP BY ALL)"""

FILTERED_MONTHLY_SALES = f"""
    SELECT selection, month, category, sales_usd,
           row_number() OVER (PARTITION BY selection {_LARGEST_FIRST}) AS position
    FROM ({MONTHLY_SALES})
    JOIN (VALUES (1, '%', '2021'), (2, '%Toys', '%'), (3, 'Garden%', '202_'))
         selections (selection, categories, years)
      ON category LIKE categories AND year(month)::VARCHAR LIKE years"""
