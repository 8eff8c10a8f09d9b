"""A catalog schema of Parquet tables stored in one folder.

The tables are regular catalog tables that Spark SQL can query. Their definitions are also
persisted in the folder, so a session without a metastore can discover them. Each table supports
only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millrace.folders import Location
from millrace.scratch import new_scratch_path
from millrace.session import run_concurrently
from millrace.sinks.files import Footprint, Partition, write_in_place
from millrace.sinks.rules import TableExistsError, validate_if_exists
from millrace.statements import Parameters, sql_query

_IDENTIFIER_PATTERN = re.compile("[A-Za-z0-9][A-Za-z0-9_]*")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class PartitionOverwrite:
    """Replacement data for specific partitions, or for an entire unpartitioned table.

    A listed partition with no replacement rows is truncated.
    """

    table: str
    rows: DataFrame
    partitions: Collection[Partition] = ()


class Warehouse:
    """Manages one schema's tables. The schema is created if missing and named after its folder by default."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | None = None):
        self.spark = spark
        self.folder = Location(spark, folder).qualified()
        name_parts = re.findall("[A-Za-z0-9]+", self.folder.rpartition("/")[2])
        self.schema = _normalize_identifier(schema or "_".join(name_parts))
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION {_sql_literal(self.folder)}"
        )
        registered_path = dict(spark.sql(f"DESCRIBE SCHEMA `{self.schema}`").collect())[
            "Location"
        ]
        if Location(spark, registered_path).qualified() != self.folder:
            raise ValueError(
                f"The schema {self.schema} lies in {registered_path}; choose another name"
            )

    @classmethod
    def in_scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    def sql_name(self, table: str) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        return f"`{self.schema}`.`{_normalize_identifier(table)}`"

    def exists(self, table: str) -> bool:
        """Return whether the table exists, registering it in the catalog if an earlier session wrote it."""
        if self.spark.catalog.tableExists(self.sql_name(table)):
            return True
        definition = read_marker(self._definition_file(table))
        if definition:
            self._attach(table, **definition)
            if definition["partition_by"]:
                self.spark.catalog.recoverPartitions(self.sql_name(table))
        return bool(definition)

    def tables(self) -> list[str]:
        """List all table names, ensuring each table is registered in the catalog."""
        folders = Location(self.spark, self.folder).subfolders()
        return [
            name
            for name in folders
            if _IDENTIFIER_PATTERN.fullmatch(name) and self.exists(name)
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table. The partition column, if any, comes last."""
        if not self.exists(table):
            raise LookupError(f"There is no table {table} in {self.folder}")
        return self.spark.table(self.sql_name(table))

    def read_for_change(self, table: str) -> DataFrame:
        """Read a table for modification, completing any interrupted commit first."""
        self.finish_changes(table)
        return self.read(table)

    def partition_column(self, table: str) -> str | None:
        """Return the table's partition column, or None if it is unpartitioned."""
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE {self.sql_name(table)}"
        ).collect()
        names = [row["col_name"] for row in describe_rows]
        return names[-1] if "# Partition Information" in names else None

    def definition(self, table: str) -> dict:
        """Return the metadata needed to recreate the table: ``schema`` as JSON and ``partition_by``."""
        return {
            "schema": self.read(table).schema.jsonValue(),
            "partition_by": self.partition_column(table),
        }

    def execute(self, statement: str, parameters: Parameters = None) -> DataFrame:
        """Run SQL and persist any Parquet table creations, alterations or drops for later sessions."""
        previous_definitions = {
            table: self.definition(table) for table in self.tables()
        }
        result_df = sql_query(self.spark, statement, parameters)
        folders = filter(
            _IDENTIFIER_PATTERN.fullmatch,
            Location(self.spark, self.folder).subfolders(),
        )
        for table in {*previous_definitions, *folders}:
            definition = (
                self.definition(table)
                if self.spark.catalog.tableExists(self.sql_name(table))
                else None
            )
            if definition != previous_definitions.get(table):
                self._definition_file(table).write_text(
                    json.dumps(definition) if definition else ""
                )
        return result_df

    def drop(self, table: str) -> None:
        """Permanently drop a table from the catalog and truncate its data."""
        empty_df = self.spark.createDataFrame(
            [], self.read_for_change(table).schema
        ).limit(0)
        self._definition_file(table).write_text("")
        self.spark.sql(f"DROP TABLE {self.sql_name(table)}")
        write_in_place(empty_df, self._path(table), "replace")

    def write(
        self,
        table: str,
        df: DataFrame,
        if_exists: str = "replace",
        partition_by: str | None = None,
    ) -> int:
        """Create a table or, if it exists, ``append``, ``replace`` or ``fail`` according to ``if_exists``.

        Returns the number of rows written. Appends resolve columns by name. Replacing has the same
        guarantees as :meth:`apply`: the old table is kept until the new data is fully staged.
        """
        validate_if_exists(if_exists)
        self.finish_changes(table)
        definition = {"schema": df.schema.jsonValue(), "partition_by": partition_by}
        if not self.exists(table):
            self._claim(table)
            return self._create(table, df, definition)
        if if_exists == "fail":
            raise TableExistsError(self.sql_name(table))
        if if_exists == "append":
            return self._write_into(table, df, "append").rows
        return self._stage_and_publish({table: df}, {table: {"definition": definition}})

    def replace_together(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Create or replace tables all-or-nothing, keeping each one's partitioning if the column still exists."""
        manifest = {}
        for table, df in dfs_by_table.items():
            self.finish_changes(table)
            if not self.exists(table):
                self._claim(table)
            partition_col = self.partition_column(table) if self.exists(table) else None
            definition = {
                "schema": df.schema.jsonValue(),
                "partition_by": partition_col if partition_col in df.columns else None,
            }
            manifest[table] = {"definition": definition}
        self._stage_and_publish(dict(dfs_by_table), manifest)

    def register_partitions(
        self, table: str, partition_col: str | None, partitions: Iterable[Partition]
    ) -> None:
        """Add any missing partitions to the catalog and refresh the table's file listing."""
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            specs = " ".join(
                f"PARTITION (`{partition_col}` = {_sql_literal(value)})"
                for value in batch
            )
            self.spark.sql(
                f"ALTER TABLE {self.sql_name(table)} ADD IF NOT EXISTS {specs}"
            )
        self.spark.catalog.refreshTable(self.sql_name(table))

    def overwrite(self, change: PartitionOverwrite) -> int:
        """Apply an overwrite without staging. Use for data that can be recomputed from other tables."""
        written = self._write_into(change.table, change.rows, "replace")
        path = self._path(change.table)
        if partitions_to_truncate := set(change.partitions) - set(written.partitions):
            empty_df = change.rows.drop(self.partition_column(change.table)).limit(0)
            truncate_tasks = [
                partial(write_in_place, empty_df, f"{path}/{folder}", "replace")
                for folder in Location(self.spark, path).subfolders()
                if "=" in folder
                and _parse_partition_value(folder) in partitions_to_truncate
            ]
            run_concurrently(self.spark, *truncate_tasks)
            self.spark.catalog.refreshTable(self.sql_name(change.table))
        return written.rows

    def apply(self, *changes: PartitionOverwrite) -> None:
        """Apply overwrites that read from their own target tables as one all-or-nothing commit.

        The new data is staged first, so a failure during staging leaves the tables unchanged.
        A manifest then records the target tables and partitions. If publishing is interrupted, the
        next writer to any of those tables finds the manifest and completes the commit.
        """
        self._stage_and_publish(
            {change.table: change.rows for change in changes},
            {
                change.table: {"partitions": list(change.partitions)}
                for change in changes
            },
        )

    def finish_changes(self, table: str) -> None:
        """Complete any interrupted commit that involves the table."""
        for change_id in Location(self.spark, f"{self.folder}/_changes").subfolders():
            staging_dir = f"{self.folder}/_changes/{change_id}"
            affects_table = Location(
                self.spark, f"{staging_dir}/{_normalize_identifier(table)}"
            ).exists()
            if affects_table and (manifest := read_marker(self._note(staging_dir))):
                self._publish(staging_dir, manifest)

    def _stage_and_publish(
        self, dfs_by_table: dict[str, DataFrame], manifest: dict[str, dict]
    ) -> int:
        staging_dir = f"{self.folder}/_changes/{uuid.uuid4().hex}"
        staging_location = Location(self.spark, staging_dir)
        staging_tasks = [
            partial(df.write.parquet, f"{staging_dir}/{_normalize_identifier(table)}")
            for table, df in dfs_by_table.items()
        ]
        try:
            run_concurrently(self.spark, *staging_tasks)
        except Exception:
            staging_location.file_system.delete(staging_location.path, True)
            raise
        self._note(staging_dir).write_text(json.dumps(manifest))
        row_count = self._publish(staging_dir, manifest)
        staging_location.file_system.delete(staging_location.path, True)
        return row_count

    def _publish(self, staging_dir: str, manifest: dict[str, dict]) -> int:
        def publish_table(
            table: str, partitions: Collection = (), definition: dict | None = None
        ) -> int:
            schema = (
                StructType.fromJson(definition["schema"])
                if definition
                else self.read(table).schema
            )
            staged_df = self.spark.read.schema(schema).parquet(
                f"{staging_dir}/{_normalize_identifier(table)}"
            )
            if definition is None:
                return self.overwrite(PartitionOverwrite(table, staged_df, partitions))
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table)}")
            return self._create(table, staged_df, definition)

        row_counts = run_concurrently(
            self.spark,
            *[
                partial(publish_table, table, **options)
                for table, options in manifest.items()
            ],
        )
        self._note(staging_dir).write_text("")
        return sum(row_counts)

    def _create(self, table: str, df: DataFrame, definition: dict) -> int:
        written = write_in_place(
            df, self._path(table), "replace", definition["partition_by"]
        )
        self._definition_file(table).write_text(json.dumps(definition))
        self._attach(table, **definition)
        self.register_partitions(table, definition["partition_by"], written.partitions)
        return written.rows

    def _write_into(self, table: str, df: DataFrame, if_exists: str) -> Footprint:
        schema = self.read(table).schema
        partition_col = self.partition_column(table)
        if sorted(df.columns) != sorted(schema.names):
            raise ValueError(
                f"{table} has the columns {schema.names}, not {df.columns}"
            )
        written = write_in_place(
            df.to(schema),
            self._path(table),
            if_exists,
            partition_col,
            keep_other_partitions=True,
        )
        self.register_partitions(table, partition_col, written.partitions)
        return written

    def _claim(self, table: str) -> None:
        """Mark a new table's folder as owned by this warehouse; fail if it exists and is not."""
        definition_file = self._definition_file(table)
        if not definition_file.exists():
            if Location(self.spark, self._path(table)).exists():
                raise TableExistsError(
                    f"{self._path(table)} exists but is no table of this warehouse"
                )
            definition_file.write_text("")

    def _attach(self, table: str, schema: dict, partition_by: str | None) -> None:
        columns_ddl = StructType.fromJson(schema).toNullable().toDDL()
        partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({columns_ddl}) "
            f"USING parquet {partition_clause} LOCATION {_sql_literal(self._path(table))}"
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{_normalize_identifier(table)}"

    def _definition_file(self, table: str) -> Location:
        return Location(
            self.spark, f"{self.folder}/_tables/{_normalize_identifier(table)}.json"
        )

    def _note(self, staging_dir: str) -> Location:
        return Location(self.spark, f"{staging_dir}/note.json")


def is_in_partitions(partition_col: str, partitions: Collection[Partition]) -> Column:
    """Build a predicate that matches rows in the given partitions."""
    matches_value = (
        col(partition_col)
        .cast("string")
        .isin([value for value in partitions if value is not None])
    )
    return (
        matches_value | col(partition_col).isNull()
        if None in partitions
        else matches_value
    )


def filter_partitions(
    df: DataFrame, partition_col: str | None, partitions: Collection[Partition]
) -> DataFrame:
    """Filter to the given partitions, or return all rows if there is no partition column."""
    return (
        df
        if partition_col is None
        else df.filter(is_in_partitions(partition_col, partitions))
    )


def read_marker(marker_file: Location) -> dict:
    """Read a JSON marker file, returning an empty dict if it is missing, blank or partially written."""
    try:
        return json.loads(marker_file.read_text()) if marker_file.exists() else {}
    except json.JSONDecodeError:
        return {}


def _parse_partition_value(folder: str) -> Partition:
    value = unquote(folder.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def _normalize_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"Names are letters, digits and inner underscores, unlike {name!r}"
        )
    return name.lower()


def _sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
