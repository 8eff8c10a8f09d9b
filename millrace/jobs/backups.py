"""Back up all warehouse tables to a folder and restore them from it.

Each backup writes its tables to a new subfolder and writes the manifest last. A backup without a
manifest is therefore incomplete, and a failed backup leaves the previous one usable.
"""

import json
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.folders import Location
from millrace.session import run_concurrently
from millrace.sinks.files import rebalance_partitions, write_parquet
from millrace.sinks.warehouse import Warehouse, read_marker

_MANIFEST = "manifest.json"


def back_up(warehouse: Warehouse, folder: str) -> dict[str, int]:
    """Back up every table with its schema and partition column, and return row counts by table."""
    spark = warehouse.spark
    backup_id = uuid.uuid4().hex
    tables = {table: warehouse.read_for_change(table) for table in warehouse.tables()}

    def back_up_table(table: str) -> dict:
        path = f"{backup_id}/{table}"
        row_count = write_parquet(tables[table], f"{folder}/{path}").rows
        return {"path": path, "rows": row_count, **warehouse.definition(table)}

    manifest = dict(
        zip(
            tables,
            run_concurrently(
                spark, *[partial(back_up_table, table) for table in tables]
            ),
        )
    )
    Location(spark, f"{folder}/{_MANIFEST}").write_text(
        json.dumps({"tables": manifest})
    )
    return {table: entry["rows"] for table, entry in manifest.items()}


def restore(warehouse: Warehouse, folder: str) -> dict[str, int]:
    """Create or replace every table in the backup and return row counts by table.

    Other tables are left unchanged. If the backup is missing, is incomplete or has a row count
    mismatch, ``FileNotFoundError`` is raised before any table is modified.
    """
    spark = warehouse.spark
    manifest = read_marker(Location(spark, f"{folder}/{_MANIFEST}")).get("tables")
    if manifest is None:
        raise FileNotFoundError(f"There is no finished backup in {folder}")

    def read_and_validate(table: str) -> DataFrame:
        entry = manifest[table]
        path = f"{folder}/{manifest[table]['path']}"
        if Location(spark, path).exists():
            df = spark.read.schema(StructType.fromJson(entry["schema"])).parquet(path)
            if df.count() == entry["rows"]:
                return df
        raise FileNotFoundError(f"The backup in {folder} has lost rows of {table}")

    def restore_table(table: str, df: DataFrame) -> int:
        partition_column = manifest[table]["partition_by"]
        return warehouse.write(
            table,
            rebalance_partitions(df, partition_column),
            "replace",
            partition_column,
        )

    backup_dfs = run_concurrently(
        spark, *[partial(read_and_validate, table) for table in manifest]
    )
    return dict(
        zip(
            manifest,
            run_concurrently(
                spark,
                *[partial(restore_table, *pair) for pair in zip(manifest, backup_dfs)],
            ),
        )
    )
