"""Fault injection helpers for testing recovery from interrupted writes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from millrace.sinks.warehouse import PartitionOverwrite, Warehouse


@contextmanager
def interrupted_while_replacing(table: str) -> Iterator[None]:
    """Inject and expect a failure after an overwrite clears the table's partitions but before it rewrites them."""
    original_overwrite = Warehouse.overwrite

    def clear_and_fail(warehouse: Warehouse, change: PartitionOverwrite) -> None:
        if change.table != table:
            return original_overwrite(warehouse, change)
        original_overwrite(
            warehouse,
            PartitionOverwrite(table, change.rows.limit(0), change.partitions),
        )
        raise OSError("power cut")

    with mock.patch.object(Warehouse, "overwrite", clear_and_fail):
        with pytest.raises(Exception, match="power cut"):
            yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Drop the catalog entries and reopen the warehouse to simulate a new session without a metastore."""
    for table in warehouse.tables():
        warehouse.spark.sql(f"DROP TABLE {warehouse.sql_name(table)}")
    return Warehouse(warehouse.spark, warehouse.folder)


def reopen_in_new_schema(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory under a new schema with no registered tables."""
    return Warehouse(warehouse.spark, warehouse.folder, f"later_{uuid.uuid4().hex}")


def list_data_files(warehouse: Warehouse, subdir: str) -> set[str]:
    """Return the Parquet file names in a table or partition directory."""
    files = {
        file.name
        for file in Path(warehouse.folder.removeprefix("file:"), subdir).rglob(
            "*.parquet"
        )
    }
    assert files, f"{subdir} holds no data"
    return files
