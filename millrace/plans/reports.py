"""Queries for the workflow, performance and sales dashboards."""

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import dashboards
from millrace.jobs.models import SUMMARY
from millrace.operators import cleaning, reports
from millrace.operators.models import build_daily_summary, stage_records
from millrace.operators.rows import distinct_values
from millrace.operators.sales import Selection, monthly_sales
from millrace.sinks.warehouse import Warehouse
from millrace.sources.tables import read_table

SALES_FILTERS = (
    Selection("%", "2021"),
    Selection("%Toys", "%"),
    Selection("Garden%", "202_"),
)


def _read_raw(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "raw_workflow_data", spread)


def _build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_daily_summary(stage_records(_read_raw(spark, data_dir)))


def workflow_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the workflow dashboard from the materialized summary and return its four KPIs."""
    warehouse = Warehouse.in_scratch(spark, "workflow_dashboard")
    warehouse.write(SUMMARY, _build_summary(spark, data_dir))
    dashboards.refresh_workflow_dashboard(warehouse)
    return warehouse.read("workflow_kpis")


def type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts and percentages for the two record types."""
    return reports.compute_type_breakdown(_build_summary(spark, data_dir))


def recent_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the daily summaries, newest first, with five rows per page."""
    return reports.paginate_summaries(_build_summary(spark, data_dir))


def success_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the performance dashboard and return daily processed, successful and failed record counts."""
    warehouse = Warehouse.in_scratch(spark, "success_dashboard")
    dashboards.refresh_success_dashboard(
        warehouse, _read_raw(spark, data_dir, spread=True)
    )
    return warehouse.read("success_metrics")


def success_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total records and mean success rate, overall and for the last five days."""
    validated = cleaning.validate_rows(_read_raw(spark, data_dir, spread=True))
    return reports.success_kpis(reports.compute_daily_success_rate(validated))


def hourly_value_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned records by date, hour and value category."""
    cleaned = cleaning.clean_records(
        cleaning.parse_records(_read_raw(spark, data_dir, spread=True))
    )
    return reports.count_hourly_value_categories(cleaned)


def sales_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales dashboard and return sales by month and category, ranked highest first."""
    warehouse = Warehouse.in_scratch(spark, "sales_dashboard")
    dashboards.refresh_sales_dashboard(
        warehouse, read_table(spark, data_dir, "shop_orders")
    )
    return warehouse.read("monthly_sales")


def order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct order categories that fill the sales page's selector."""
    return distinct_values(read_table(spark, data_dir, "shop_orders"), "category")


def filtered_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales for each pair of category and year patterns in ``SALES_FILTERS``."""
    return monthly_sales(read_table(spark, data_dir, "shop_orders"), SALES_FILTERS)
