"""Build, test and refresh the materialized models."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.times import timestamp_literal
from millrace.jobs import models
from millrace.jobs.models import INCREMENTAL_SUMMARY, SOURCE, SUMMARY, Model, Project
from millrace.operators.models import SUMMARY_COLUMNS, filter_positive, stage_records
from millrace.sinks.warehouse import Warehouse
from millrace.sources.tables import read_table, register_tables

FIRST_BUILD_TIME = datetime(2024, 3, 11, tzinfo=UTC)
RERUN_DATES = (date(2024, 3, 8), date(2024, 3, 12))


def _build_project(spark: SparkSession, data_dir: str) -> Project:
    register_tables(spark, data_dir, SOURCE, spread=True)
    project = models.summary_project(Warehouse.in_scratch(spark, "models"))
    project.build()
    return project


def _filter_before_first_build(raw: DataFrame) -> DataFrame:
    return raw.filter(col("loaded_at") < timestamp_literal(FIRST_BUILD_TIME))


def daily_summary_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from the landing table, then aggregate it into the daily summary."""
    return (
        _build_project(spark, data_dir)
        .read(SUMMARY)
        .select(*SUMMARY_COLUMNS, "processed_at")
    )


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data tests on the source and both models, returning one result per test."""
    return _build_project(spark, data_dir).test().results


def positive_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a user-defined model of positive-value records in the workflow's schema."""
    register_tables(spark, data_dir, SOURCE, spread=True)
    model = Model("positive_records", [SOURCE], filter_positive)
    project = Project(Warehouse.in_scratch(spark, "own_workflow"), [model])
    project.build()
    return project.read(model.name)


def summary_date_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary, then backfill five date partitions, leaving the others unchanged."""
    raw = read_table(spark, data_dir, SOURCE)
    warehouse = Warehouse.in_scratch(spark, "rerun")
    initial_summary = models.summary_model(
        stage_records(_filter_before_first_build(raw))
    )
    warehouse.write(SUMMARY, initial_summary, partition_by="date")
    models.rerun_summary_dates(warehouse, raw, *RERUN_DATES)
    return warehouse.read(SUMMARY).select(*SUMMARY_COLUMNS)


def incremental_summary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary, then incrementally refresh only the dates with newly loaded rows."""
    raw = read_table(spark, data_dir, SOURCE)
    warehouse = Warehouse.in_scratch(spark, "incremental")
    for snapshot in (_filter_before_first_build(raw), raw):
        models.update_incremental_summary(warehouse, snapshot)
    return warehouse.read(INCREMENTAL_SUMMARY).select(
        *SUMMARY_COLUMNS, "new_records", "refreshed"
    )
