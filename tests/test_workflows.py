"""Tests for config-driven workflow execution. Records and secrets are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from millrace.jobs import registered
from millrace.jobs.intake import quarantine_invalid
from tests.support.build import table
from tests.support.compare import assert_rows_equal, collect_tuples


def test_registered_workflow_can_be_run_by_name(spark, warehouse):
    workflow_configs = [
        {"workflow_name": "feed"},
        {"workflow_name": "drop", "source_type": "file"},
    ]
    input_dfs = (
        table(spark, "workflows", workflow_configs),
        table(spark, "workflow_runs", [{"workflow_id": 1}, {"workflow_id": 2}]),
        table(
            spark,
            "api_responses",
            [{"run_id": run_id, "body": '[{"id": 7}, 0]'} for run_id in (1, 2)],
        ),
        table(
            spark,
            "object_uploads",
            [{"run_id": run_id, "content": b'{"id": 8}'} for run_id in (1, 2)],
        ),
    )
    report_df = registered.run_registered_workflows(warehouse, *input_dfs, name="feed")
    assert collect_tuples(report_df) == [(1, "api", "ran", 1, 0, 2, 1, 1)]
    registered.run_registered_workflows(warehouse, *input_dfs, name="drop")
    assert_rows_equal(
        warehouse.read("workflow_records").select("workflow_id", "id"), [(1, 7), (2, 8)]
    )
    with pytest.raises(LookupError):
        registered.run_registered_workflows(warehouse, *input_dfs, name="Feed")


def test_metadata_is_written_for_each_transformed_batch(spark, warehouse):
    stages = [{"name": "cleaning", "remove_duplicates": True}, {"name": "polish"}]
    registered.run_configured_stages(
        warehouse,
        table(
            spark,
            "raw_workflow_data",
            [{"run_id": run_id} for run_id in (1, 1, 2, 2, 3)],
        ),
        table(spark, "workflow_runs", [{"workflow_id": 1}, {"workflow_id": 2}]),
        table(spark, "workflows", [{"stages": stages}, {"source_type": "file"}]),
    )
    expected = [(1, 1, "api", "cleaning,polish", 1), (2, 2, "file", "", 2)]
    assert_rows_equal(warehouse.read("batch_metadata"), expected)


def test_valid_rows_pass_unchanged_and_invalid_rows_are_quarantined(spark, warehouse):
    payloads = ['{"is_valid": false, "is_valid": "0"}', '{"is_valid": 0e3}', "[{}]"]
    raw_df = table(
        spark, "raw_workflow_data", [{"raw_json": payload} for payload in payloads]
    )
    quarantine_invalid(warehouse, raw_df)
    assert_rows_equal(
        warehouse.read("valid_records"), raw_df.filter(col("row_id") == 1)
    )
    quarantined_df = warehouse.read("quarantined_records").select("row_id", "verdict")
    assert_rows_equal(quarantined_df, [(2, "invalid"), (3, "malformed")])
