"""Warehouse models: staged records and the daily summary built from them."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from millrace.functions.json_values import string_member
from millrace.functions.numbers import finite, finite_decimal
from millrace.functions.times import parse_timestamp_ntz
from millrace.operators.cleaning import parse_records, stamp_processed_at

# Maps each known record type to its category.
TYPE_CATEGORIES = {"type1": "Category A", "type2": "Category B"}
OTHER_CATEGORY = "Other"
RECORD_TYPES = tuple(TYPE_CATEGORIES)

# Payload columns of the landing table, excluding ingestion metadata.
RECORD_COLUMNS = ("id", "timestamp", "value", "type", "raw_json")

# Among rows with the same id, the most recently loaded is the latest version.
RECORD_VERSION_COLUMNS = ("loaded_at", "row_id")

SUMMARY_COLUMNS = (
    "date",
    "record_count",
    "type1_count",
    "type2_count",
    "average_value",
    "min_value",
    "max_value",
)


def map_category(
    record_type: Column,
    categories: Mapping[str, str] = TYPE_CATEGORIES,
    default: str = OTHER_CATEGORY,
) -> Column:
    """Map a record type to its category, using ``default`` for unknown and null types."""
    cases = [
        when(record_type == name, category) for name, category in categories.items()
    ]
    return coalesce(*cases, lit(default))


def stage_records(
    raw: DataFrame, at: datetime | None = None, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Parse the landing table's string columns into typed columns and add the category.

    Unparseable timestamps and values become null. No rows are dropped, capped or deduplicated.
    ``keep`` lists additional columns to pass through.
    """
    typed = raw.select(
        *keep,
        "id",
        parse_timestamp_ntz(col("timestamp")).alias("timestamp"),
        finite_decimal(col("value")).alias("value"),
        "type",
    )
    return _categorize(typed, at)


def stage_cleaned_records(cleaned: DataFrame, at: datetime | None = None) -> DataFrame:
    """Stage cleaned records, whose values are already numeric. See :func:`stage_records`."""
    typed = cleaned.select(
        "id",
        when(col("date").isNotNull(), parse_timestamp_ntz(col("timestamp"))).alias(
            "timestamp"
        ),
        finite(col("value")).alias("value"),
        "type",
    )
    return _categorize(typed, at)


def _categorize(typed: DataFrame, at: datetime | None) -> DataFrame:
    return stamp_processed_at(
        typed.withColumn("category", map_category(col("type"))), at
    )


def type_counts(types: Sequence[str] = RECORD_TYPES) -> list[Column]:
    """Return a ``<type>_count`` aggregate per type, counting rows whose ``type`` matches exactly."""
    return [count_if(col("type") == name).alias(f"{name}_count") for name in types]


def build_daily_summary(
    staged: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, value statistics and any ``extra_aggs``, grouped by date and the ``by`` columns.

    Records with a null timestamp are grouped under a null date.
    """
    return staged.groupBy(*by, col("timestamp").cast("date").alias("date")).agg(
        count("*").alias("record_count"),
        *type_counts(),
        avg("value").alias("average_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *extra_aggs,
    )


def build_partial_summary(staged: DataFrame, group_column: str) -> DataFrame:
    """Build partial daily aggregates per ``group_column`` that :func:`merge_partial_summaries` can merge."""
    totals = (F.sum("value").alias("value_sum"), count("value").alias("value_count"))
    return build_daily_summary(staged, *totals, by=[group_column]).drop("average_value")


def merge_partial_summaries(partial_summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into the overall daily summary."""
    return partial_summaries.groupBy("date").agg(
        *[
            F.sum(f"{name}_count").alias(f"{name}_count")
            for name in ("record", *RECORD_TYPES)
        ],
        try_divide(F.sum("value_sum"), F.sum("value_count")).alias("average_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def count_by_type(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``total_count``, a count per known type and ``other_count``, overall or per group."""
    known_count = count_if(col("type").isin(*RECORD_TYPES))
    return records.groupBy(*by).agg(
        count("*").alias("total_count"),
        *type_counts(),
        (count("*") - known_count).alias("other_count"),
    )


def split_by_type(
    records: DataFrame, types: Sequence[str] = RECORD_TYPES
) -> dict[str, DataFrame]:
    """Return one DataFrame per type, excluding records with an unlisted or null type."""
    return {name: records.filter(col("type") == name) for name in types}


def filter_positive(raw: DataFrame) -> DataFrame:
    """Return raw records with a positive value, along with their name and load time."""
    positive = raw.withColumn("value", finite_decimal(col("value"))).filter(
        col("value") > 0
    )
    return parse_records(positive).select(
        "row_id",
        "id",
        string_member("record", "name").alias("name"),
        "value",
        col("loaded_at").alias("processed_at"),
    )
