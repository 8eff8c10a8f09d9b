"""Data quality checks for the landing table and the run history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from millrace.operators import checks, cleaning, profiling
from millrace.operators.models import RECORD_COLUMNS, RECORD_TYPES, stage_records
from millrace.operators.rows import union_all
from millrace.session import run_concurrently
from millrace.sources.tables import read_table

# (child table, foreign key column, parent table, parent key column)
FOREIGN_KEYS = (
    ("raw_workflow_data", "run_id", "workflow_runs", "run_id"),
    ("api_responses", "run_id", "workflow_runs", "run_id"),
    ("workflow_runs", "retry_of", "workflow_runs", "run_id"),
    ("workflow_runs", "workflow_id", "workflows", "workflow_id"),
)


def _read_raw(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "raw_workflow_data", spread)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with a null id or timestamp, including the raw text for null timestamps."""
    raw = _read_raw(spark, data_dir).withColumn("raw_text", col("timestamp"))
    violations = checks.check_not_null(
        stage_records(raw, keep=["row_id", "raw_text"]), ["id", "timestamp"]
    )
    raw_text = when(col("column_name") == "timestamp", col("raw_text"))
    return violations.select("row_id", "column_name", raw_text.alias("raw_text"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate record ids, distinguishing exact duplicates from conflicting versions."""
    return checks.check_unique(
        _read_raw(spark, data_dir), "id", content=["timestamp", "value", "type"]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each record type that is not an accepted value."""
    return checks.check_accepted_values(
        _read_raw(spark, data_dir), "type", RECORD_TYPES
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows whose foreign key references a missing run or workflow."""

    def find_orphans(
        child_table: str, child_column: str, parent_table: str, parent_key: str
    ) -> DataFrame:
        child = read_table(spark, data_dir, child_table)
        orphans = checks.check_relationships(
            child, child_column, read_table(spark, data_dir, parent_table), parent_key
        )
        return orphans.select(
            lit(child_table).alias("child_table"),
            lit(child_column).alias("child_column"),
            col(child.columns[0]).alias("child_id"),
            col(child_column).alias("missing_key"),
        )

    return union_all(
        run_concurrently(
            spark,
            *[partial(find_orphans, *foreign_key) for foreign_key in FOREIGN_KEYS]
        )
    )


def post_validation_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily post-validation defect rate and check that it is below the 1% target."""
    cleaned = cleaning.clean_records(
        cleaning.parse_records(_read_raw(spark, data_dir, spread=True))
    )
    return profiling.compute_defect_rate(cleaned)


def record_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: each raw record field's JSON types and when they were first and last seen."""
    return profiling.profile_schema_drift(
        cleaning.parse_records(_read_raw(spark, data_dir, spread=True))
    )


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's version history with validity intervals, to audit what a merge overwrote and when."""
    return profiling.build_version_history(_read_raw(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dates with late-arriving records and their maximum delay, to identify what to backfill."""
    return profiling.find_late_arrival_dates(_read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landing table's columns: null counts, lengths and approximate distinct counts."""
    return profiling.profile_columns(_read_raw(spark, data_dir), RECORD_COLUMNS)
