"""Streaming jobs that clean and summarize ingested records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs.upkeep import ID_RANGE, IdRangePartitioner
from millrace.operators import cleaning
from millrace.operators.models import (
    RECORD_VERSION_COLUMNS,
    merge_partial_summaries,
    build_partial_summary,
    stage_records,
)
from millrace.session import run_concurrently
from millrace.sinks.files import Footprint
from millrace.sinks.mutations import overwrite_partitions, upsert
from millrace.sinks.warehouse import PartitionOverwrite, Warehouse
from millrace.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    append_batch,
    start_merge_stream,
    start_stream,
)

CLEANED = "cleaned_records"
SKIPPED = "skipped_records"
VERSIONS = "current_versions"
SUMMARY_PARTS = "live_summary_parts"
LIVE_SUMMARY = "live_summary"


def stream_records(
    raw: DataFrame, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Clean the records that arrived since the last run and append them to ``cleaned_records``.

    Invalid records are listed in ``skipped_records`` with their validation result.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = cleaning.parse_records(batch_df).select(
            "row_id", "run_id", "record"
        )
        validated_df = parsed_df.withColumn("verdict", cleaning.verdict()).drop(
            "record"
        )
        skipped_df = validated_df.filter(col("verdict") != cleaning.VALID)
        run_concurrently(
            warehouse.spark,
            lambda: append_batch(
                warehouse, CLEANED, cleaning.clean_records(parsed_df), batch_id
            ),
            lambda: append_batch(warehouse, SKIPPED, skipped_df, batch_id),
        )

    return start_stream(raw, warehouse, CLEANED, write_batch, pace)


def stream_daily_summary(
    raw: DataFrame,
    warehouse: Warehouse,
    pace: Pace = Pace(),
    ranges: IdRangePartitioner = IdRangePartitioner(),
) -> StreamingQuery:
    """Incrementally maintain ``live_summary``, the daily summary of the latest version of each id.

    ``current_versions`` is partitioned by id range, and ``live_summary_parts`` holds partial aggregates
    per range and date. Each micro-batch upserts into the affected partitions, recomputes their aggregates
    and merges all partial aggregates, so it never scans the rest of the history. Each step is idempotent.
    """

    def merge_batch(batch_df: DataFrame) -> None:
        upsert(warehouse, VERSIONS, batch_df, ["id"], RECORD_VERSION_COLUMNS, ID_RANGE)
        partial_summary_df = build_partial_summary(warehouse.read(VERSIONS), ID_RANGE)
        if warehouse.exists(SUMMARY_PARTS):
            overwrite_partitions(
                warehouse,
                SUMMARY_PARTS,
                partial_summary_df,
                ID_RANGE,
                Footprint.of(batch_df, ID_RANGE).partitions,
            )
        else:
            warehouse.write(SUMMARY_PARTS, partial_summary_df)
        summary_df = merge_partial_summaries(warehouse.read(SUMMARY_PARTS))
        if warehouse.exists(LIVE_SUMMARY):
            warehouse.overwrite(PartitionOverwrite(LIVE_SUMMARY, summary_df))
        else:
            warehouse.write(LIVE_SUMMARY, summary_df)

    staged_df = stage_records(
        raw.filter(col("id").isNotNull()), keep=RECORD_VERSION_COLUMNS
    )
    versions_df = staged_df.select(
        "id", *RECORD_VERSION_COLUMNS, "timestamp", "type", "value", ranges.of("id")
    )
    return start_merge_stream(versions_df, warehouse, LIVE_SUMMARY, merge_batch, pace)
