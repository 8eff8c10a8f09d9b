"""Helpers for writing Parquet directories."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, struct

from millrace.folders import Location
from millrace.sinks.rules import SAVE_MODES, TableExistsError, validate_if_exists

# A partition value as a string, or None for the null partition.
Partition = str | None


@dataclass(frozen=True)
class Footprint:
    """The row count and distinct partition values of a DataFrame."""

    rows: int
    partitions: list[Partition]

    @staticmethod
    def aggregates(partition_by: str | None) -> list[Column]:
        row_count = count("*").alias("rows")
        if partition_by is None:
            return [row_count]
        # collect_set drops nulls, so wrap the value in a struct to preserve the null partition.
        return [
            row_count,
            collect_set(struct(col(partition_by).cast("string"))).alias("partitions"),
        ]

    @classmethod
    def of(cls, rows: DataFrame, partition_by: str | None) -> "Footprint":
        return cls.from_aggregates(
            rows.agg(*cls.aggregates(partition_by)).first().asDict()
        )

    @classmethod
    def from_aggregates(cls, metrics: dict) -> "Footprint":
        return cls(
            metrics["rows"], [value[0] for value in metrics.get("partitions", ())]
        )


def rebalance_partitions(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance rows before a partitioned write to produce fewer, well-sized files.

    A small partition goes to a single task, while a skewed one is split across many. Data already
    clustered by the partition column, such as raw records and logs by date, does not need this shuffle.
    """
    return rows.hint("rebalance", partition_by) if partition_by else rows


def write_parquet(
    rows: DataFrame, path: str, if_exists: str = "fail", partition_by: str | None = None
) -> Footprint:
    """Write Parquet, optionally partitioned by one column, and return the row count and partitions written.

    Overwrites are staged in a sibling directory first, so a staging failure leaves the target unchanged
    and ``rows`` may read from the target. If the final copy fails, the data remains in ``<path>.new-<id>``.
    """
    validate_if_exists(if_exists)
    if not path:
        raise ValueError("A file destination needs a path")
    spark = rows.sparkSession
    target = Location(rows.sparkSession, path)
    if if_exists == "append" or not target.exists():
        return write_in_place(rows, path, "append", partition_by)
    if if_exists == "fail":
        raise TableExistsError(path)
    staging = Location(spark, f"{target.qualified()}.new-{uuid.uuid4().hex}")
    try:
        rows.write.parquet(staging.qualified())
    except Exception:
        staging.file_system.delete(staging.path, True)
        raise
    write_stats = write_in_place(
        spark.read.schema(rows.schema).parquet(staging.qualified()),
        path,
        "replace",
        partition_by,
    )
    staging.file_system.delete(staging.path, True)
    return write_stats


def write_in_place(
    rows: DataFrame,
    path: str,
    if_exists: str,
    partition_by: str | None = None,
    keep_other_partitions: bool = False,
) -> Footprint:
    """Write directly to a directory without staging, for callers that can retry on failure.

    ``keep_other_partitions`` enables dynamic partition overwrite: only partitions present in ``rows`` are replaced.
    """
    observation = Observation()
    writer = rows.observe(observation, *Footprint.aggregates(partition_by)).write
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_other_partitions else "static"
    )
    writer.parquet(path, SAVE_MODES[if_exists], partition_by)
    return Footprint.from_aggregates(observation.get)
