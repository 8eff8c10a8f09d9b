"""Scratch storage for intermediate results that must survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from millrace.folders import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors; it must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="millrace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch subdirectory that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, purpose)
    location = Location(spark, temp_dir)
    location.make_folder()
    location.file_system.deleteOnExit(location.path)
    return temp_dir


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    scratch_root = Location(
        rows.sparkSession, get_scratch_root(rows.sparkSession)
    ).qualified()
    if not (sc.getCheckpointDir() or "").startswith(scratch_root):
        sc.setCheckpointDir(scratch_root)
    return rows.checkpoint()


def checkpoint_and_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Run :func:`checkpoint_rows` and count the rows matching a condition in the same pass."""
    return checkpoint_and_aggregate(rows, count_if(condition))


def checkpoint_and_aggregate(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Run :func:`checkpoint_rows` and compute an aggregate over the rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_rows(
        rows.observe(observation, aggregate.alias("measure"))
    )
    return checkpointed_df, observation.get["measure"]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet files that are deleted when the application exits.

    Unlike :func:`checkpoint_rows`, this allows downstream column pruning and gives Spark accurate
    size statistics for choosing between a broadcast join and a shuffle join.
    """
    return _write_and_read(
        rows, rows.sparkSession, create_temp_dir(rows.sparkSession, "rows")
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but scoped to a ``with`` block; ``spark`` is used to read the data back."""
    spark = spark or rows.sparkSession
    staging_dir = new_scratch_path(spark, "staged")
    try:
        yield _write_and_read(rows, spark, staging_dir)
    finally:
        location = Location(spark, staging_dir)
        location.file_system.delete(location.path, True)


def _write_and_read(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    rows.write.parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)
