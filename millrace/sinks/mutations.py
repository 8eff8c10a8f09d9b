"""Update, delete, merge and move operations on warehouse tables.

Parquet files are immutable, so each operation finds the affected partitions and rewrites only
those. A failed or interrupted operation can be retried without losing or duplicating rows.
Key comparisons are null-safe.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from millrace.operators.rows import get_latest_per_key, semi_join, anti_join
from millrace.scratch import staged
from millrace.sinks.files import Footprint, Partition, rebalance_partitions
from millrace.sinks.warehouse import (
    PartitionOverwrite,
    Warehouse,
    filter_partitions,
    is_in_partitions,
)
from millrace.sources.tasks import count_files
from millrace.statements import Parameters, bind_expressions

# Compact a partition once it has more than MAX_SMALL_FILES files smaller than SMALL_FILE_BYTES.
MAX_SMALL_FILES, SMALL_FILE_BYTES = 16, 8 * 2**20


def update_rows(
    warehouse: Warehouse,
    table: str,
    condition: Column | str,
    assignments: Mapping[str, Column | str],
    parameters: Parameters = None,
) -> int:
    """Update the rows matching the condition and return the matched row count.

    The condition and assignments are evaluated against the original row. Both accept parameterized
    SQL; as in an ``UPDATE`` statement, positional parameters bind to the assignments first.
    """
    target_df = warehouse.read_for_change(table)
    partition_col = warehouse.partition_column(table)
    if invalid_cols := [
        name
        for name in assignments
        if name == partition_col or name not in target_df.columns
    ]:
        raise ValueError(
            f"Cannot assign to {invalid_cols}: unknown, or the partition column of {table}"
        )
    bound_df, (*values, condition) = _bind_parameters(
        target_df, [*assignments.values(), condition], parameters
    )
    new_values = {
        name: when(condition, value.cast(target_df.schema[name].dataType)).otherwise(
            col(name)
        )
        for name, value in zip(assignments, values)
    }
    matched = Footprint.of(bound_df.filter(condition), partition_col)
    if matched.rows:
        updated_df = filter_partitions(
            bound_df, partition_col, matched.partitions
        ).withColumns(new_values)
        warehouse.apply(
            PartitionOverwrite(
                table, updated_df.select(*target_df.columns), matched.partitions
            )
        )
    return matched.rows


def delete_rows(
    warehouse: Warehouse,
    table: str,
    condition: Column | str,
    parameters: Parameters = None,
) -> int:
    """Delete the rows matching the condition and return the deleted row count.

    Rows where the condition is null are kept. The condition may be parameterized SQL.
    """
    target_df = warehouse.read_for_change(table)
    partition_col = warehouse.partition_column(table)
    bound_df, (condition,) = _bind_parameters(target_df, [condition], parameters)
    matched = Footprint.of(bound_df.filter(condition), partition_col)
    if matched.rows:
        remaining_df = filter_partitions(
            bound_df, partition_col, matched.partitions
        ).filter(_is_not_true(condition))
        warehouse.apply(
            PartitionOverwrite(
                table, remaining_df.select(*target_df.columns), matched.partitions
            )
        )
    return matched.rows


def move_rows(warehouse: Warehouse, source: str, target: str, condition: Column) -> int:
    """Move matching rows to a table with the same layout, created if missing, and return their count."""
    source_df = warehouse.read_for_change(source)
    partition_col = warehouse.partition_column(source)
    if not warehouse.exists(target):
        warehouse.write(target, source_df.limit(0), "fail", partition_col)
    matched = Footprint.of(source_df.filter(condition), partition_col)
    if matched.rows:
        affected_df = filter_partitions(source_df, partition_col, matched.partitions)
        target_df = filter_partitions(
            _read_for_update(warehouse, target, partition_col),
            partition_col,
            matched.partitions,
        )
        warehouse.apply(
            PartitionOverwrite(
                target,
                target_df.unionByName(affected_df.filter(condition)),
                matched.partitions,
            ),
            PartitionOverwrite(
                source, affected_df.filter(_is_not_true(condition)), matched.partitions
            ),
        )
    return matched.rows


def upsert(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    partition_by: str,
) -> int:
    """Upsert rows by key and version, and return the number of keys inserted or updated.

    The highest ``version`` per key is kept across the input and the table, so replays and late
    loads are safe. The key must determine the partition column. Only the input keys' partitions
    are read, only changed partitions are rewritten, and their files are sorted by key.
    """

    def rebalance_and_sort(df: DataFrame) -> DataFrame:
        return rebalance_partitions(df, partition_by).sortWithinPartitions(
            partition_by, *key
        )

    latest_df = get_latest_per_key(rows, key, version)
    if not warehouse.exists(table):
        return warehouse.write(
            table, rebalance_and_sort(latest_df), "fail", partition_by
        )

    target_df = _read_for_update(warehouse, table, partition_by)
    existing_df = filter_partitions(
        target_df, partition_by, Footprint.of(rows, partition_by).partitions
    )
    versions_df = existing_df.select(
        struct(*key).alias("_key"), struct(*version).alias("_version")
    )
    is_stale = (struct(*key) == col("_key")) & (struct(*version) <= col("_version"))
    with staged(latest_df.join(versions_df, is_stale, "left_anti")) as changes_df:
        affected = Footprint.of(changes_df, partition_by)
        if affected.rows:
            unchanged_df = anti_join(
                filter_partitions(target_df, partition_by, affected.partitions),
                changes_df,
                key,
            )
            warehouse.apply(
                PartitionOverwrite(
                    table,
                    rebalance_and_sort(unchanged_df.unionByName(changes_df)),
                    affected.partitions,
                )
            )
    return affected.rows


def upsert_rows(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    key: Sequence[str],
    partition_by: str,
    delete_if: Column | None = None,
    moved_from: Column | None = None,
) -> None:
    """Upsert rows by key, treating input rows that match ``delete_if`` as deletes.

    Each key is looked up in its input row's partition and in any partitions matching ``moved_from``.
    """
    upserts_df = rows if delete_if is None else rows.filter(_is_not_true(delete_if))
    if not warehouse.exists(table):
        _create(warehouse, table, upserts_df, partition_by)
        return
    target_df = _read_for_update(warehouse, table, partition_by)
    partitions_df = rows.select(partition_by)
    if moved_from is not None:
        partitions_df = partitions_df.union(
            semi_join(target_df.filter(moved_from), rows, key).select(partition_by)
        )
    if affected_partitions := Footprint.of(partitions_df, partition_by).partitions:
        unchanged_df = anti_join(
            filter_partitions(target_df, partition_by, affected_partitions), rows, key
        )
        warehouse.apply(
            PartitionOverwrite(
                table,
                rebalance_partitions(
                    unchanged_df.unionByName(upserts_df), partition_by
                ),
                affected_partitions,
            )
        )


def insert_if_absent(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    key: Sequence[str],
    partition_by: str | None = None,
) -> int:
    """Deduplicate the input, append rows with new keys, and return the inserted row count.

    Rows sharing a key must be exact duplicates. Only the key columns of the affected partitions are
    read. Partitions that earlier appends left with many small files are compacted first.
    """
    if not warehouse.exists(table):
        return _create(warehouse, table, rows.distinct(), partition_by)
    incoming = Footprint.of(rows, partition_by)
    if not incoming.rows:
        return 0
    # An interrupted append may have left rows in partitions that are not registered in the catalog.
    warehouse.register_partitions(table, partition_by, incoming.partitions)
    _read_for_update(warehouse, table, partition_by)
    compact_partitions(warehouse, table, incoming.partitions)
    existing_df = filter_partitions(
        warehouse.read(table), partition_by, incoming.partitions
    )
    new_df = anti_join(rows.distinct(), semi_join(existing_df, rows, key), key)
    return warehouse.write(table, rebalance_partitions(new_df, partition_by), "append")


def compact_partitions(
    warehouse: Warehouse, table: str, partitions: Collection[Partition] = ()
) -> None:
    """Compact any of the given partitions that have too many small files.

    An unpartitioned table is treated as a single partition. The data is unchanged.
    """
    partition_col = warehouse.partition_column(table)
    candidates_df = filter_partitions(
        warehouse.read_for_change(table), partition_col, partitions
    )
    if count_files(candidates_df) <= MAX_SMALL_FILES:
        return
    partition_expr = lit(None) if partition_col is None else col(partition_col)
    small_files_df = candidates_df.filter(col("_metadata.file_size") < SMALL_FILE_BYTES)
    file_counts_df = small_files_df.groupBy(partition_expr.alias("place")).agg(
        count_distinct("_metadata.file_path").alias("files")
    )
    if fragmented_partitions := Footprint.of(
        file_counts_df.filter(col("files") > MAX_SMALL_FILES), "place"
    ).partitions:
        df = filter_partitions(candidates_df, partition_col, fragmented_partitions)
        warehouse.apply(
            PartitionOverwrite(
                table,
                df.hint("rebalance", *filter(None, [partition_col])),
                fragmented_partitions if partition_col else (),
            )
        )


def overwrite_partitions(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    partition_by: str,
    values: Collection[object],
) -> None:
    """Overwrite the given partitions with the matching ``rows``, leaving other partitions unchanged.

    A listed partition with no input rows is truncated. A small table stored unpartitioned is
    rewritten in full with the same result.
    """
    partitions = [None if value is None else str(value) for value in values]
    in_target_partitions = is_in_partitions(partition_by, partitions)
    if not warehouse.exists(table):
        warehouse.write(table, rows.filter(in_target_partitions), "fail", partition_by)
    elif warehouse.partition_column(table) is None:
        unchanged_df = warehouse.read_for_change(table).filter(
            _is_not_true(in_target_partitions)
        )
        warehouse.apply(
            PartitionOverwrite(
                table, unchanged_df.unionByName(rows.filter(in_target_partitions))
            )
        )
    else:
        _read_for_update(warehouse, table, partition_by)
        warehouse.overwrite(
            PartitionOverwrite(table, rows.filter(in_target_partitions), partitions)
        )


def _bind_parameters(
    rows: DataFrame, expressions: Sequence[Column | str], parameters: Parameters
) -> tuple[DataFrame, list[Column]]:
    parsed_exprs, literal_cols = bind_expressions(
        [expr for expr in expressions if isinstance(expr, str)], parameters
    )
    return rows.withColumns(literal_cols), [
        parsed_exprs.pop(0) if isinstance(expr, str) else expr for expr in expressions
    ]


def _create(
    warehouse: Warehouse, table: str, rows: DataFrame, partition_by: str | None
) -> int:
    return warehouse.write(
        table, rebalance_partitions(rows, partition_by), "fail", partition_by
    )


def _read_for_update(
    warehouse: Warehouse, table: str, partition_by: str | None
) -> DataFrame:
    if (actual := warehouse.partition_column(table)) != partition_by:
        raise ValueError(f"{table} is partitioned by {actual}, not by {partition_by}")
    return warehouse.read_for_change(table)


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
