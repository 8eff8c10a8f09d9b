"""Tests that the I/O of a small batch does not grow with the amount of historical data."""

from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from millrace.jobs import upkeep
from millrace.streaming import logs, records, runtime
from tests.support.build import timestamp_at, table

ID_RANGES = upkeep.IdRangePartitioner(width=4)


def as_batch_job(job):
    """Wrap a streaming job to process one micro-batch per call, avoiding stream startup overhead."""

    def run_batch(df, warehouse, batch_id):
        def fake_start_stream(changes, warehouse, name, write_batch, pace):
            write_batch(changes, batch_id)

        with mock.patch.object(
            runtime, "start_stream", fake_start_stream
        ), mock.patch.object(logs, "start_stream", fake_start_stream):
            job(df, warehouse)

    return run_batch


def record(number):
    return {
        "row_id": number,
        "id": number,
        "timestamp": "20240310",
        "value": str(number),
    }


def entry(number):
    return {
        "entry_id": number,
        "level": "error",
        "event_time": timestamp_at(minutes=15 * number + 1),
    }


def line(number):
    return {"line_id": number, "read_at": timestamp_at(minutes=15 * number + 1)}


JOBS = {
    "merge": (
        lambda df, warehouse, _: upkeep.merge_records(warehouse, df, ID_RANGES),
        "raw_workflow_data",
        record,
    ),
    "summary": (
        as_batch_job(partial(records.stream_daily_summary, ranges=ID_RANGES)),
        "raw_workflow_data",
        record,
    ),
    "shipping": (as_batch_job(logs.stream_logs), "scraped_lines", line),
    "metrics": (as_batch_job(logs.stream_log_metrics), "log_entries", entry),
    "alerts": (as_batch_job(logs.stream_error_alerts), "log_entries", entry),
}


@pytest.mark.parametrize("name", JOBS)
def test_batch_does_not_read_or_rewrite_older_partitions(spark, warehouse, name):
    job, source_table, make_row = JOBS[name]
    warehouse_dir = Path(warehouse.folder.removeprefix("file:"))
    job(table(spark, source_table, map(make_row, range(50))), warehouse, 0)

    # Each partition holds four rows. Corrupt all but the latest so the batch fails if it reads an older one.
    latest_partitions = {
        "id_range=12",
        "hour=2024-03-10_13" if name == "alerts" else "hour=2024-03-10_12",
    }
    old_files = [
        file
        for file in warehouse_dir.glob("*/*=*/*.parquet")
        if file.parent.name not in latest_partitions
    ]
    for file in old_files:
        file.write_bytes(b"made unreadable for the test")
    job(table(spark, source_table, map(make_row, range(50, 54))), warehouse, 1)

    assert len(old_files) >= 12 and all(file.exists() for file in old_files)
    recent_files = set(warehouse_dir.glob("*/*=*/*.parquet")) - set(old_files)
    assert 0 < sum(pq.read_metadata(file).num_rows for file in recent_files) <= 8
