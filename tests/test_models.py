"""Tests for materialized models, model reruns and table maintenance jobs."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.jobs import dashboards, models, upkeep
from millrace.jobs.models import INCREMENTAL_SUMMARY, STAGED, SUMMARY
from millrace.operators.models import (
    SUMMARY_COLUMNS,
    build_daily_summary,
    stage_records,
)
from tests.support.build import timestamp_at, table
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.faults import list_data_files, interrupted_while_replacing


def landed(spark, *rows):
    """Build raw records from (day of March or None, value) pairs, all with the same load timestamp."""
    records = [
        {"timestamp": day and f"2024-03-{day:02}", "value": value}
        for day, value in rows
    ]
    return table(spark, "raw_workflow_data", records)


def get_daily_counts(warehouse):
    return dict(
        collect_tuples(warehouse.read(SUMMARY).select(F.day("date"), "record_count"))
    )


@pytest.fixture
def project(spark, warehouse):
    landed(spark, (1, "1"), (2, "2"), (3, "3"), (None, "4")).createOrReplaceTempView(
        models.SOURCE
    )
    summary_project = models.summary_project(warehouse)
    assert summary_project.build() == {STAGED: 4, SUMMARY: 4}
    return summary_project


def test_selected_model_builds_from_materialized_upstream(spark, project):
    landed(spark, (9, "1")).createOrReplaceTempView(models.SOURCE)
    assert project.build(SUMMARY) == {SUMMARY: 4}
    assert project.build() == {STAGED: 1, SUMMARY: 1}
    assert get_daily_counts(project.warehouse) == {9: 1}
    assert project.test(SUMMARY).passed and not project.test().passed
    with pytest.raises(LookupError):
        project.build("missing")


@pytest.mark.parametrize("partition_by", [None, "date"])
def test_rerun_overwrites_and_deletes_only_requested_dates(
    spark, project, partition_by
):
    project.materialize_model(
        models.Model(SUMMARY, [STAGED], models.summary_model, partition_by)
    )
    warehouse = project.warehouse
    updated_df = landed(spark, (1, "1"), (1, "1"), (2, "2"), (2, "2"), (5, "5"))

    def snapshot_first_day():
        files = (
            list_data_files(warehouse, f"{SUMMARY}/date=2024-03-01")
            if partition_by
            else None
        )
        return files, collect_tuples(
            warehouse.read(SUMMARY).filter("date = '2024-03-01'")
        )

    original_snapshot = snapshot_first_day()
    for _ in range(2):
        models.rerun_summary_dates(
            warehouse, updated_df, date(2024, 3, 2), date(2024, 3, 4)
        )
        assert get_daily_counts(warehouse) == {1: 1, 2: 2, None: 1}
    models.rerun_summary_dates(warehouse, updated_df, date(2024, 3, 5))
    assert get_daily_counts(warehouse) == {1: 1, 2: 2, 5: 1, None: 1}
    assert snapshot_first_day() == original_snapshot


def test_workflow_dashboard_reads_materialized_summary(project):
    warehouse = project.warehouse
    dashboards.refresh_workflow_dashboard(warehouse)
    assert collect_tuples(warehouse.read("workflow_kpis")) == [(4, 0, 0, 2.5)]
    for table_name in ("workflow_trend", "workflow_types"):
        days_df = warehouse.read(table_name).orderBy("position").select(F.day("date"))
        assert collect_tuples(days_df) == [(3,), (2,), (1,), (None,)]


def test_incremental_builds_count_each_row_exactly_once(spark, warehouse):
    raw_df = landed(
        spark,
        (1, "1"),
        (2, "x"),
        (None, "4"),
        (2, "8"),
        (None, "6"),
        (3, "3"),
        (2, "2"),
    )
    models.update_incremental_summary(warehouse, raw_df.filter("row_id <= 3"))
    original_files = list_data_files(
        warehouse, f"{INCREMENTAL_SUMMARY}/date=2024-03-01"
    )
    with interrupted_while_replacing(INCREMENTAL_SUMMARY):
        models.update_incremental_summary(warehouse, raw_df.filter("row_id <= 5"))
    assert [models.update_incremental_summary(warehouse, raw_df) for _ in range(2)] == [
        2,
        0,
    ]
    summary_df = warehouse.read(INCREMENTAL_SUMMARY).select(*SUMMARY_COLUMNS)
    assert_rows_equal(summary_df, build_daily_summary(stage_records(raw_df)))
    assert (
        list_data_files(warehouse, f"{INCREMENTAL_SUMMARY}/date=2024-03-01")
        == original_files
    )


def test_incremental_summary_includes_late_arriving_rows(spark, warehouse):
    rows = [
        {
            "timestamp": "20240301",
            "value": str(hours),
            "loaded_at": timestamp_at(hours=hours),
        }
        for hours in (0, 50, 0, 20)
    ]
    raw_df = table(spark, "raw_workflow_data", rows)
    for snapshot_df in (raw_df.filter("row_id <= 2"), raw_df):
        models.update_incremental_summary(warehouse, snapshot_df)
    summary_df = warehouse.read(INCREMENTAL_SUMMARY).select(
        "record_count", "average_value", "new_records"
    )
    assert collect_tuples(summary_df) == [(4, 17.5, 2)]
    assert (
        models.update_incremental_summary(warehouse, raw_df.filter("row_id = 2")) == 0
    )


def test_records_without_id_are_quarantined_once(spark, warehouse):
    batch_df = table(
        spark, "raw_workflow_data", [{"id": 1, "value": "old"}, {"id": 1}, {}]
    )
    assert [upkeep.merge_records(warehouse, batch_df) for _ in range(2)] == [1, 0]
    assert collect_tuples(
        warehouse.read(upkeep.CURRENT_RECORDS).select("row_id", "value")
    ) == [(2, None)]
    assert collect_tuples(
        warehouse.read(upkeep.RECORDS_WITHOUT_ID).select("row_id")
    ) == [(3,)]


def test_retention_handles_intraday_cutoff_and_late_entries(spark, warehouse):
    logs_df = table(
        spark,
        "log_entries",
        [{"event_time": timestamp_at(hours=hours)} for hours in (-30, 11, 12, 30)],
    )
    for _ in range(2):
        upkeep.store_logs(warehouse, logs_df)
        assert (
            upkeep.archive_expired_logs(
                warehouse, timestamp_at(hours=36), timedelta(days=1)
            )
            == 2
        )
    assert (
        upkeep.archive_expired_logs(
            warehouse, timestamp_at(hours=36), timedelta(days=1)
        )
        == 0
    )
    assert_rows_equal(
        warehouse.read(upkeep.ARCHIVED_LOGS).select("entry_id"), [(1,), (2,)] * 2
    )
    assert_rows_equal(
        warehouse.read(upkeep.LIVE_LOGS).select("entry_id"), [(3,), (4,)] * 2
    )
