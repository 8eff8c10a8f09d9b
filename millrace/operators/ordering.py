"""Window functions for groups that are too large for one task.

``Window.partitionBy(group)`` sends a whole group to one task. This module instead range-partitions
the rows into evenly sized, contiguous slices, so a skewed group can span multiple tasks. Each slice
is evaluated independently and then combined with aggregates from the group's other slices.

``order`` must be unique within a group. Null group keys are treated like any other key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from millrace.scratch import checkpoint_and_aggregate

Order = Sequence[Column | str]

_SLICE_COLUMN = "_slice"


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


# Maps each kind to its aggregate function and a null-safe function for merging two partial results.
_AGGREGATE_FUNCTIONS: dict[str, tuple[Callable[..., Column], Callable[..., Column]]] = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A cumulative ``sum``, ``min`` or ``max`` within a group, including the current row.

    ``from_end`` accumulates in reverse order and requires the sort keys to be column names.
    """

    kind: str
    value: Column
    from_end: bool = False


@dataclass(frozen=True, eq=False)
class _SlicedWindow:
    """A window function split into a slice-local window, slice aggregate, cross-slice window and combiner."""

    within: Column
    summary: Column
    across: Column
    combine: Callable[[Column, Column], Column]


def add_running_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates within each group."""
    windows = {}
    for name, spec in aggregates.items():
        agg_fn, combine_fn = _AGGREGATE_FUNCTIONS[spec.kind]
        local_window = _cumulative_window(
            [*group, _SLICE_COLUMN], order, spec.from_end, Window.currentRow
        )
        cross_slice_window = _cumulative_window(
            group, [_SLICE_COLUMN], spec.from_end, -1
        )
        agg_expr = agg_fn(spec.value)
        carry_expr = agg_fn(name).over(cross_slice_window)
        windows[name] = _SlicedWindow(
            agg_expr.over(local_window), agg_expr, carry_expr, combine_fn
        )
    return _evaluate_sliced_windows(rows, group, order, windows)


def add_row_numbers(rows: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    """Add ``position``, a 1-based row number per group, or across all rows if ``group`` is empty."""
    return add_running_aggregates(
        rows, group, order, {"position": RunningAggregate("sum", lit(1))}
    )


def with_neighbors(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Add ``before`` (lag) and ``after`` (lead) for the ``value`` column, which must not contain nulls."""
    local_window = Window.partitionBy(*group, _SLICE_COLUMN).orderBy(*order)
    cross_slice_window = Window.partitionBy(*group).orderBy(_SLICE_COLUMN)
    windows = {
        name: _SlicedWindow(
            offset_fn(value).over(local_window),
            boundary_fn(value, struct(*order)),
            offset_fn(name).over(cross_slice_window),
            coalesce,
        )
        for name, offset_fn, boundary_fn in (
            ("before", lag, max_by),
            ("after", lead, min_by),
        )
    }
    return _evaluate_sliced_windows(rows, group, order, windows)


def _cumulative_window(
    partition_by: Sequence[str], order: Order, from_end: bool, frame_end: int
) -> WindowSpec:
    sort_keys = [desc(name) for name in order] if from_end else order
    window = Window.partitionBy(*partition_by).orderBy(*sort_keys)
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _evaluate_sliced_windows(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    windows: Mapping[str, _SlicedWindow],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint the slices to keep them consistent across both reads.
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        _SLICE_COLUMN, spark_partition_id()
    )
    sliced, max_slice_id = checkpoint_and_aggregate(partitioned, F.max(_SLICE_COLUMN))
    join_key = struct(*group, _SLICE_COLUMN)
    carry_values = (
        sliced.groupBy(*group, _SLICE_COLUMN)
        .agg(*[window.summary.alias(name) for name, window in windows.items()])
        .select(
            join_key.alias("_part"),
            struct(*[w.across.alias(name) for name, w in windows.items()]).alias(
                "_carried"
            ),
            count("*").over(Window.partitionBy(*group)).alias("_slices"),
        )
        .filter(col("_slices") > 1)
    )
    combined = {
        name: w.combine(col(name), col("_carried")[name]) for name, w in windows.items()
    }
    return (
        # Use one task per slice; hash partitioning could send several slices of a skewed group to one task.
        sliced.repartitionById((max_slice_id or 0) + 1, _SLICE_COLUMN)
        .withColumns({name: window.within for name, window in windows.items()})
        # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
        .join(broadcast(carry_values), join_key == col("_part"), "left")
        .withColumns(combined)
        .drop(_SLICE_COLUMN, *carry_values.columns)
    )
