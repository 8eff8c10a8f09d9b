"""Helpers for starting streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from millrace.scratch import staged
from millrace.session import session_settings
from millrace.sinks.mutations import overwrite_partitions
from millrace.sinks.warehouse import Warehouse

# RocksDB keeps state on executor disks rather than the heap; changelog checkpointing uploads only changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and state partitioning settings for a streaming query.

    ``interval`` is the trigger interval; with None the query processes all available input and stops,
    as for a scheduled run. ``state_partitions`` is fixed at the first start and defaults to the
    session's shuffle partition count, since few cores may be available at that point.
    """

    interval: str | None = "10 seconds"
    state_partitions: int | None = None


AVAILABLE_NOW = Pace(interval=None)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    pace: Pace,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new or updated rows and batch id.

    The last batch is replayed after a failure, so ``write_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    n_partitions = pace.state_partitions or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    with session_settings(
        spark, {**_STATE_STORE_CONF, "spark.sql.shuffle.partitions": str(n_partitions)}
    ):
        return (
            stream_df.writeStream.outputMode("update")
            .queryName(f"{warehouse.schema}.{name}")
            .option("checkpointLocation", f"{warehouse.folder}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )


def start_merge_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    merge: Callable[[DataFrame], object],
    pace: Pace,
) -> StreamingQuery:
    """Like :func:`start_stream`, but materialize each batch so ``merge`` can reread it without recomputation."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df, warehouse.spark) as staged_df:
            merge(staged_df)

    return start_stream(stream_df, warehouse, name, write_batch, pace)


def append_batch(
    warehouse: Warehouse, table: str, rows: DataFrame, batch_id: int
) -> None:
    """Append a micro-batch as its own ``batch_id`` partition, which is overwritten if the batch is replayed."""
    batch_df = rows.withColumn("batch_id", lit(batch_id).cast("long"))
    overwrite_partitions(warehouse, table, batch_df, "batch_id", [batch_id])
