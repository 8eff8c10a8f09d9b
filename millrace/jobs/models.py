"""Build and test models: named tables derived from a source or an upstream model."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.functions.times import DAY, HOUR, may_fall_between, floor_to_step
from millrace.operators.checks import Check, parse_checks, run_checks
from millrace.operators.cleaning import stamp_processed_at
from millrace.operators.models import (
    RECORD_TYPES,
    SUMMARY_COLUMNS,
    merge_partial_summaries,
    build_daily_summary,
    build_partial_summary,
    split_by_type,
    stage_records,
)
from millrace.scratch import staged
from millrace.sinks.files import Footprint
from millrace.sinks.mutations import overwrite_partitions
from millrace.sinks.warehouse import PartitionOverwrite, Warehouse
from millrace.sources.tables import scan_table

log = logging.getLogger(__name__)

SOURCE = "raw_workflow_data"
STAGED = "staged_data"
SUMMARY = "summary_table"
INCREMENTAL_SUMMARY = "incremental_summary"
INCREMENTAL_PARTS = "incremental_summary_parts"
TEST_RESULTS = "test_results"
_LOAD_HOUR = "load_hour"

SOURCE_TESTS = {SOURCE: {"id": ["unique", "not_null"]}}
MODEL_TESTS = {
    STAGED: {
        "id": ["unique", "not_null"],
        "timestamp": ["not_null"],
        "type": [{"accepted_values": {"values": RECORD_TYPES}}],
        "processed_at": ["not_null"],
    },
    SUMMARY: {"date": ["unique", "not_null"], "record_count": ["not_null"]},
}


@dataclass(frozen=True)
class Model:
    """A table computed by calling ``build`` with the tables listed in ``reads``, in order."""

    name: str
    reads: Sequence[str]
    build: Callable[..., DataFrame]
    partition_by: str | None = None


@dataclass(frozen=True)
class DataTestReport:
    """Stored test results, one row per test, and whether all tests passed."""

    results: DataFrame
    passed: bool


@dataclass(frozen=True)
class Project:
    """Models in build order, their data tests, and the target warehouse.

    Any name that is not a model resolves to a source table or view in the Spark session.
    """

    warehouse: Warehouse
    models: Sequence[Model]
    checks: Sequence[Check] = ()

    def read(self, name: str) -> DataFrame:
        if any(model.name == name for model in self.models):
            return self.warehouse.read(name)
        return scan_table(self.warehouse.spark, name)

    def materialize_model(self, model: Model) -> int:
        """Build one model, overwrite its table, and return the row count."""
        df = model.build(*map(self.read, model.reads))
        return self.warehouse.write(model.name, df, "replace", model.partition_by)

    def build(self, select: str | None = None) -> dict[str, int]:
        """Build all models, or the selected one from its stored inputs, and return row counts by model."""
        selected_models = [
            model for model in self.models if select in (None, model.name)
        ]
        if not selected_models:
            raise LookupError(f"There is no model {select!r}")
        row_counts = {
            model.name: self.materialize_model(model) for model in selected_models
        }
        log.info("Built %s", row_counts)
        return row_counts

    def test(self, select: str | None = None) -> DataTestReport:
        """Run all tests, or only those for the selected table, and store the results."""
        selected_checks = [
            check for check in self.checks if select in (None, check.table)
        ]
        self.warehouse.write(TEST_RESULTS, run_checks(self.read, selected_checks))
        results = self.warehouse.read(TEST_RESULTS)
        failed_count = results.filter(~col("passed")).count()
        log.log(
            logging.WARNING if failed_count else logging.INFO,
            "%d of %d tests failed",
            failed_count,
            len(selected_checks),
        )
        return DataTestReport(results, passed=not failed_count)


def summary_model(staged_rows: DataFrame) -> DataFrame:
    """Build the daily summary with a ``processed_at`` timestamp."""
    return stamp_processed_at(build_daily_summary(staged_rows))


def summary_project(
    warehouse: Warehouse,
    source: str = SOURCE,
    stage_fn: Callable[[DataFrame], DataFrame] = stage_records,
    tests: Mapping[str, Mapping[str, Sequence]] = SOURCE_TESTS | MODEL_TESTS,
) -> Project:
    """Create a project with the staging model and the daily summary built from it."""
    models = [
        Model(STAGED, [source], stage_fn),
        Model(SUMMARY, [STAGED], summary_model),
    ]
    return Project(warehouse, models, parse_checks(tests))


def asset_project(
    warehouse: Warehouse, source: str = SOURCE, at: datetime | None = None
) -> Project:
    """Create a project with a source snapshot, a timestamped copy, and one output table per record type."""

    def filter_by_type(name: str, records: DataFrame) -> DataFrame:
        return split_by_type(records)[name]

    output_models = [
        Model(
            f"output_table_{number}",
            ["transformed_data"],
            partial(filter_by_type, name),
        )
        for number, name in enumerate(RECORD_TYPES, start=1)
    ]
    snapshot_model = Model("raw_data", [source], lambda df: df)
    transformed_model = Model(
        "transformed_data", ["raw_data"], partial(stamp_processed_at, at=at)
    )
    return Project(warehouse, [snapshot_model, transformed_model, *output_models])


def rerun_summary_dates(
    warehouse: Warehouse, raw_df: DataFrame, first: date, last: date | None = None
) -> None:
    """Backfill the summary table for one date or an inclusive date range.

    Other dates are left unchanged. A requested date that no longer has source rows is deleted.
    """
    last = last or first
    if last < first:
        raise ValueError(f"The range from {first} to {last} is empty")
    candidates = raw_df.filter(may_fall_between(col("timestamp"), first, last))
    dates = [first + DAY * offset for offset in range((last - first).days + 1)]
    overwrite_partitions(
        warehouse, SUMMARY, summary_model(stage_records(candidates)), "date", dates
    )


def update_incremental_summary(warehouse: Warehouse, raw_df: DataFrame) -> int:
    """Merge rows loaded since the last build into the summary and return the number of dates updated.

    ``incremental_summary_parts`` holds partial aggregates by date and load hour, and is updated
    atomically with the summary. A scan of only ``loaded_at`` finds the hours whose row counts grew, and
    only those are read and reaggregated. Late-arriving rows are therefore counted however old their
    ``loaded_at`` is, and rows stay counted after old hours are purged from the source.
    ``new_records`` is the number of records added to a date in its latest refresh. The initial build
    does not count as a refresh.
    """
    raw_df = raw_df.withColumn(_LOAD_HOUR, floor_to_step("loaded_at", HOUR))
    if not warehouse.exists(INCREMENTAL_SUMMARY):
        warehouse.write(INCREMENTAL_PARTS, _build_hourly_partials(raw_df))
        initial_summary = _with_refresh_columns(
            merge_partial_summaries(warehouse.read(INCREMENTAL_PARTS)),
            lit(0).cast("long"),
        )
        return warehouse.write(
            INCREMENTAL_SUMMARY, initial_summary, partition_by="date"
        )

    partials = warehouse.read_for_change(INCREMENTAL_PARTS)
    hourly_deltas = _compute_count_deltas(
        raw_df.groupBy(_LOAD_HOUR).count(), partials.select(_LOAD_HOUR, "record_count")
    )
    with staged(hourly_deltas.filter("gain > 0")) as hours, staged(
        _build_hourly_partials(_filter_by_load_hours(raw_df, hours))
    ) as new_partials:
        stale_partials, unchanged_partials = (
            partials.join(hours, _LOAD_HOUR, how) for how in ("left_semi", "left_anti")
        )
        daily_deltas = _compute_count_deltas(
            new_partials.select("date", "record_count"),
            stale_partials.select("date", "record_count"),
        )
        changed_dates = Footprint.of(daily_deltas, "date").partitions
        if changed_dates:
            all_partials = unchanged_partials.unionByName(new_partials)
            changed_df = merge_partial_summaries(all_partials).join(
                daily_deltas.toDF("day", "gain"), col("date").eqNullSafe(col("day"))
            )
            summary = _with_refresh_columns(changed_df, col("gain"))
            warehouse.apply(
                PartitionOverwrite(INCREMENTAL_PARTS, all_partials),
                PartitionOverwrite(INCREMENTAL_SUMMARY, summary, changed_dates),
            )
    return len(changed_dates)


def _build_hourly_partials(raw_df: DataFrame) -> DataFrame:
    return build_partial_summary(stage_records(raw_df, keep=[_LOAD_HOUR]), _LOAD_HOUR)


def _filter_by_load_hours(raw_df: DataFrame, hours: DataFrame) -> DataFrame:
    recent_df = raw_df.filter(col("loaded_at") >= hours.agg(F.min(_LOAD_HOUR)).scalar())
    return recent_df.join(hours, _LOAD_HOUR, "left_semi")


def _compute_count_deltas(now: DataFrame, before: DataFrame) -> DataFrame:
    """Compare two (key, count) DataFrames and return each key's nonzero change in total as ``gain``."""
    key = now.columns[0]
    signed_counts = now.toDF(key, "gain").union(
        before.toDF(key, "gain").withColumn("gain", -col("gain"))
    )
    return (
        signed_counts.groupBy(key).agg(F.sum("gain").alias("gain")).filter("gain <> 0")
    )


def _with_refresh_columns(summary: DataFrame, count_delta: Column) -> DataFrame:
    return summary.select(
        *SUMMARY_COLUMNS,
        count_delta.alias("new_records"),
        (count_delta > 0).alias("refreshed"),
    )
