"""Workflow run analytics: load counts, errors, reliability, durations and lineage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.jobs.intake import flag_runs
from millrace.operators import lineage, runs
from millrace.operators.cleaning import validate_rows
from millrace.sinks.warehouse import Warehouse
from millrace.sources.tables import read_table

FRESHNESS_CHECK_TIME = datetime(2024, 3, 18, tzinfo=UTC)


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workflow_runs")


def load_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records loaded by each run, in total and by type."""
    raw = read_table(spark, data_dir, "raw_workflow_data", spread=True)
    return runs.count_loaded_per_run(validate_rows(raw), _read_runs(spark, data_dir))


def run_error_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's invalid records against its workflow's thresholds; write flagged runs to ``run_alerts``."""
    workflows = read_table(spark, data_dir, "workflows")
    raw = read_table(spark, data_dir, "raw_workflow_data", spread=True)
    return flag_runs(
        Warehouse.in_scratch(spark, "run_errors"),
        raw,
        _read_runs(spark, data_dir),
        workflows,
    )


def workflow_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workflow's latest status and whether its success rate exceeds the 99% target."""
    return runs.compute_reliability(
        read_table(spark, data_dir, "workflows"), _read_runs(spark, data_dir)
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stale sources by comparing each workflow's latest load time with its schedule."""
    workflows = read_table(spark, data_dir, "workflows")
    raw = read_table(spark, data_dir, "raw_workflow_data")
    return runs.check_freshness(
        workflows, _read_runs(spark, data_dir), raw, FRESHNESS_CHECK_TIME
    )


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit run duration against record count for each workflow and flag slow outliers."""
    return runs.fit_duration_model(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "raw_workflow_data")
    )


def stale_downstream_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failed runs and all runs that depend on their assets, directly or transitively."""
    inputs = read_table(spark, data_dir, "run_inputs")
    return lineage.find_downstream_runs(
        _read_runs(spark, data_dir), inputs, col("status") == "failed"
    )


def backfill_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort all runs into backfill waves, so each reruns after its upstream dependencies."""
    return lineage.assign_backfill_waves(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "run_inputs")
    )


def stale_rerun_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dependency-ordered rerun waves to only the runs made stale by failures."""
    inputs = read_table(spark, data_dir, "run_inputs")
    return lineage.build_rerun_plan(
        _read_runs(spark, data_dir), inputs, col("status") == "failed"
    )


def retry_chain_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count and final status of each retry chain."""
    return lineage.summarize_retry_chains(_read_runs(spark, data_dir))
