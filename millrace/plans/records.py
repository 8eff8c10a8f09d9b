"""Record-level transformations of the API responses and the landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.jobs.intake import quarantine_invalid, explode_responses
from millrace.operators import cleaning, models
from millrace.operators.batches import NUMBER_AND_FORWARD_FILL, transform_batches
from millrace.operators.rows import drop_duplicate_rows
from millrace.sinks.warehouse import Warehouse
from millrace.sources.tables import read_table


def _read_raw(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "raw_workflow_data", spread)


def _read_json_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_records(_read_raw(spark, data_dir, spread=True)).filter(
        col("record").isNotNull()
    )


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode API responses into one row per record, writing invalid documents to ``bad_documents``."""
    responses = read_table(spark, data_dir, "api_responses", spread=True)
    return explode_responses(Warehouse.in_scratch(spark, "envelopes"), responses)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's validation result and quarantine the invalid records."""
    raw = _read_raw(spark, data_dir, spread=True)
    validated = quarantine_invalid(Warehouse.in_scratch(spark, "validation"), raw)
    return validated.select("row_id", "verdict")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's timestamp to ISO 8601 and extract its wall-clock date and hour."""
    records = cleaning.normalize_timestamp(_read_json_objects(spark, data_dir))
    return records.select("row_id", "timestamp", "date", "hour")


def normalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's value to a number, cap it at 100 and assign a category."""
    records = cleaning.normalize_value(_read_json_objects(spark, data_dir))
    return records.select(
        "row_id", "value", "was_capped", "value_category", "value_raw"
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records with normalized timestamps and values, passing other fields through."""
    cleaned = cleaning.clean_records(_read_json_objects(spark, data_dir))
    return cleaned.select("row_id", *cleaning.CLEANED_COLUMNS, "other_json")


def rescue_mistyped_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned records, then read back the rescued values that did not match their column types."""
    warehouse = Warehouse.in_scratch(spark, "rescue")
    warehouse.write(
        "cleaned_records",
        cleaning.clean_records(
            _read_json_objects(spark, data_dir).select("row_id", "record")
        ),
    )
    return cleaning.explode_rescued_fields(warehouse.read("cleaned_records"), "row_id")


def stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the landing table's columns to their staging types and add each record's category."""
    return models.stage_records(_read_raw(spark, data_dir))


def drop_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records across all runs and count the occurrences of each."""
    records = _read_raw(spark, data_dir).select("row_id", *models.RECORD_COLUMNS)
    return drop_duplicate_rows(records, models.RECORD_COLUMNS, "row_id")


def custom_batch_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a user-defined batch transform that numbers records and forward-fills nulls within each run."""
    staged = models.stage_records(_read_raw(spark, data_dir), keep=["row_id", "run_id"])
    batches = staged.select("row_id", "run_id", "value")
    return transform_batches(batches, "run_id", "row_id", NUMBER_AND_FORWARD_FILL)
