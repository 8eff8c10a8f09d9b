"""Maintenance jobs for long-lived tables: current record state and the log store."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    format_string,
    lit,
    pmod,
    unix_seconds,
)

from millrace.functions.times import timestamp_literal, utc_date
from millrace.logs.parsing import CONTAINER_LABELS
from millrace.operators.models import RECORD_VERSION_COLUMNS
from millrace.session import run_concurrently
from millrace.sinks.mutations import insert_if_absent, move_rows, upsert
from millrace.sinks.warehouse import Warehouse

CURRENT_RECORDS = "current_records"
RECORDS_WITHOUT_ID = "records_without_id"
LIVE_LOGS = "live_logs"
ARCHIVED_LOGS = "archived_logs"

# Partition column names.
ID_RANGE = "id_range"
HOURLY = "hour"
DAILY = "date"

RETENTION = timedelta(days=14)


@dataclass(frozen=True)
class IdRangePartitioner:
    """Partition an id-keyed table into ranges of ``width`` ids, so each load touches few partitions.

    Partition numbers wrap around after ``count`` ranges, which caps the partition count even for
    sparse ids. These settings must not change after the table is created.
    """

    width: int = 2**20
    count: int = 4096

    def of(self, column: str) -> Column:
        return pmod(expr(f"{column} div {self.width}"), self.count).alias(ID_RANGE)


def merge_records(
    warehouse: Warehouse,
    batch_df: DataFrame,
    ranges: IdRangePartitioner = IdRangePartitioner(),
) -> int:
    """Upsert a batch into ``current_records`` by id and return the number of ids that changed.

    The latest version is kept regardless of load order. Rows with a null id are written to
    ``records_without_id``, deduplicated by ``row_id``.
    """
    keyed_df = batch_df.filter(col("id").isNotNull()).select("*", ranges.of("id"))
    null_id_df = batch_df.filter(col("id").isNull()).select("*", ranges.of("row_id"))
    changed_count, _ = run_concurrently(
        warehouse.spark,
        lambda: upsert(
            warehouse,
            CURRENT_RECORDS,
            keyed_df,
            ["id"],
            RECORD_VERSION_COLUMNS,
            ID_RANGE,
        ),
        lambda: insert_if_absent(
            warehouse, RECORDS_WITHOUT_ID, null_id_df, ["row_id"], ID_RANGE
        ),
    )
    return changed_count


def time_partition_column(timestamp: Column, grain: str) -> Column:
    """Return a timestamp's UTC ``hour`` or ``date`` as a partition column named after the grain.

    Hourly partitions keep small batches cheap. Daily partitions suit loads that span weeks of data.
    """
    if grain not in (HOURLY, DAILY):
        raise ValueError(
            f"Log tables are divided by {HOURLY!r} or {DAILY!r}, not by {grain!r}"
        )
    hour = pmod(floor(unix_seconds(timestamp) / 3600), 24)
    return (
        utc_date(timestamp)
        if grain == DAILY
        else format_string("%s_%02d", utc_date(timestamp).cast("string"), hour)
    ).alias(grain)


def get_partition_grain(warehouse: Warehouse, table: str, default: str) -> str:
    """Return the partition grain the table was created with, or ``default`` if it does not exist."""
    return warehouse.partition_column(table) if warehouse.exists(table) else default


def store_logs(warehouse: Warehouse, entries: DataFrame, grain: str = HOURLY) -> int:
    """Append entries to ``live_logs``, which log shipping also writes to, and return the number written."""
    grain = get_partition_grain(warehouse, LIVE_LOGS, grain)
    missing_labels = {
        name: lit(None).cast("string")
        for name in CONTAINER_LABELS
        if name not in entries.columns
    }
    df = entries.withColumns(missing_labels).select(
        "*", time_partition_column(col("event_time"), grain)
    )
    return warehouse.write(LIVE_LOGS, df, "append", grain)


def archive_expired_logs(
    warehouse: Warehouse, now: datetime, retention: timedelta = RETENTION
) -> int:
    """Move entries older than the retention period to ``archived_logs`` and return the number moved."""
    cutoff = timestamp_literal(now - retention)
    grain = get_partition_grain(warehouse, LIVE_LOGS, HOURLY)
    # The partition predicate is logically redundant, but lets Spark prune newer partitions.
    is_expired = (col("event_time") < cutoff) & (
        col(grain) <= time_partition_column(cutoff, grain)
    )
    return move_rows(warehouse, LIVE_LOGS, ARCHIVED_LOGS, is_expired)
