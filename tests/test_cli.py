"""Tests for the CLI, including the example configs."""

import json
from pathlib import Path

import pytest

from millrace.cli import main
from millrace.jobs.upkeep import DAILY, store_logs
from millrace.plans.common_sql import step_end
from millrace.plans.streams_sql import FOLLOWED_LINES
from millrace.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows_equal

EXAMPLES = Path(__file__).parents[1] / "examples"


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return invoke_cli


def test_list_shows_query_descriptions(run):
    assert "order_categories: The distinct order categories" in run("list")


def test_query_writes_output_and_refuses_to_overwrite(spark, run, small_dir, tmp_path):
    command = (
        "query",
        "raw_column_profile",
        "--data",
        small_dir,
        "--output",
        tmp_path / "profile",
    )
    run(*command)
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 5
    assert "TableExistsError" in run(*command, status=1)


@pytest.mark.parametrize(("override", "count"), [((), 20), (("--mock", 300), 300)])
def test_mock_example_runs(run, warehouse, override, count):
    config_path = EXAMPLES / "mock_records.yaml"
    report = json.loads(
        run("run", config_path, "--warehouse", warehouse.folder, *override)
    )
    assert report["extracted"] == count
    assert (
        warehouse.read("mock_records").count()
        == report["loaded"]
        == count - report["rejected"]
    )


def test_csv_example_runs(run, warehouse, tmp_path, monkeypatch):
    lines = [
        "id;timestamp;value;type;is_valid",
        *["1;20240310;1_20;type1;true"] * 2,
        "2;;5;type1;false",
    ]
    (tmp_path / "day.csv").write_text("\n".join(lines))
    monkeypatch.setenv("READINGS_FOLDER", str(tmp_path / "day.csv"))
    monkeypatch.setenv("BACKUP_FOLDER", str(tmp_path / "backup"))
    run("run", EXAMPLES / "meter_readings.yaml", "--warehouse", warehouse.folder)
    loaded_df = warehouse.read("readings").select(
        "id", "timestamp", "value", "was_capped"
    )
    assert_rows_equal(loaded_df, [(1, "2024-03-10T00:00:00", 100.0, True)])


def test_models_are_built_tested_and_queried(spark, run, small_dir, warehouse):
    path_args = ("--data", small_dir, "--warehouse", warehouse.folder)
    raw_count = read_table(spark, small_dir, "raw_workflow_data").count()
    assert json.loads(run("build", *path_args))["staged_data"] == raw_count
    assert "test_results" in run("test", *path_args, status=1)
    run("rerun", "2024-03-08", *path_args)
    assert json.loads(run("update", *path_args))["dates"] > 0
    statement = f"SELECT concat(:label, sum(record_count)) FROM {warehouse.schema}.summary_table"
    assert f"rows={raw_count}" in run(
        "sql", statement, "--param", "label=rows=", *path_args
    )


def test_dashboards_apply_filter_options(run, small_dir, warehouse):
    path_args = ("--data", small_dir, "--warehouse", warehouse.folder)
    run("dashboard", "sales", "--year", "2020", *path_args)
    run("dashboard", "success", *path_args)
    run(
        "dashboard",
        "cli",
        "--until",
        "2024-03-10",
        "--hours",
        "48",
        "--step-minutes",
        "1440",
        *path_args,
    )
    assert_rows_equal(
        warehouse.read("monthly_sales").selectExpr("year(month)").distinct(), [(2020,)]
    )
    expected_sql = f"""
        SELECT DISTINCT {step_end("event_time", 86_400)} AS step_end FROM log_entries
        WHERE component = 'cli' AND event_time > '2024-03-08' AND event_time <= '2024-03-10'"""
    assert_matches_sql(
        warehouse.read("cli_series").select("step_end").distinct(),
        small_dir,
        expected_sql,
    )
    assert {"category_choices", "success_kpis", "cli_latest", "cli_lines"} <= set(
        warehouse.tables()
    )


def test_merge_is_idempotent(run, small_dir, warehouse):
    command = ("merge", "--data", small_dir, "--warehouse", warehouse.folder)
    assert (
        json.loads(run(*command))["changed"] > 0 == json.loads(run(*command))["changed"]
    )


def test_uploaded_objects_are_listed(run, small_dir, warehouse, tmp_path):
    counts = json.loads(
        run(
            "upload",
            tmp_path / "s",
            "--data",
            small_dir,
            "--warehouse",
            warehouse.folder,
        )
    )
    assert warehouse.read("refused_uploads").count() == counts["refused"]
    assert "|incoming/" in run("objects", tmp_path / "s", "landing", "incoming/")


def test_logs_are_filtered_and_tailed(run, small_dir):
    output = run("logs", "level=~error|warning", "component=cli", "--data", small_dir)
    assert "|error " in output and "|info" not in output
    assert run("tail", "api", "--lines", "3", "--data", small_dir).count("|api ") == 3


def test_shipped_logs_are_added_to_stored_logs_and_can_be_archived(
    spark, run, small_dir, warehouse, tmp_path
):
    stored_count = store_logs(
        warehouse, read_table(spark, small_dir, "log_entries"), DAILY
    )
    scraped_df = read_table(spark, small_dir, "scraped_lines")
    scraped_df.write.parquet(str(tmp_path / "inbox"))
    run(
        "stream",
        "shipping",
        "--once",
        "--inbox",
        tmp_path / "inbox",
        "--warehouse",
        warehouse.folder,
    )
    assert "|depot-api" in run(
        "logs", "container=~depot-api.*", "--warehouse", warehouse.folder
    )
    archive_report = json.loads(
        run("archive", "--now", "2030-01-01", "--warehouse", warehouse.folder)
    )
    assert archive_report == {"moved": stored_count + scraped_df.distinct().count()}


def test_plain_text_log_files_are_shipped(run, warehouse, tmp_path):
    (tmp_path / "rotated").mkdir()
    (tmp_path / "rotated" / "boot.log").write_text("up\n")
    path_args = ("--inbox", tmp_path / "rotated", "--warehouse", warehouse.folder)
    run("ship", "--host", "a.test", "--kind", "system", "--once", *path_args)
    assert_rows_equal(
        warehouse.read("live_logs").select("host", "job", "line"),
        [("a.test", "varlogs", "up")],
    )


def test_follow_streams_service_logs(spark, run, small_dir, warehouse, tmp_path):
    read_table(spark, small_dir, "log_entries").write.parquet(str(tmp_path / "inbox"))
    path_args = ("--inbox", tmp_path / "inbox", "--warehouse", warehouse.folder)
    run("follow", "api", "scheduler", "--since", "2024-03-11", "--once", *path_args)
    assert_matches_sql(
        warehouse.read("followed_lines"), small_dir, FOLLOWED_LINES, skip=["batch_id"]
    )


def test_table_is_modified_migrated_and_restored(spark, run, warehouse, tmp_path):
    warehouse.write("items", spark.range(4))
    warehouse_args = ("--warehouse", warehouse.folder)
    migrations_dir = tmp_path / "migrations"
    migrations_dir.mkdir()
    (migrations_dir / "001_add_label.sql").write_text(
        "SELECT *, concat('no. ', id) AS label FROM previous"
    )
    run("backup", tmp_path / "backup", *warehouse_args)
    update_command = (
        "update-rows",
        "items",
        "--set",
        "id = id + :step",
        "--where",
        "id >= 2",
        "--param",
        "step=10",
    )
    assert json.loads(run(*update_command, *warehouse_args)) == {"updated": 2}
    assert json.loads(
        run("delete-rows", "items", "--where", "id % 2 = 0", *warehouse_args)
    ) == {"deleted": 2}
    assert json.loads(run("migrate", "items", migrations_dir, *warehouse_args)) == {
        "applied": [1]
    }
    assert_rows_equal(warehouse.read("items"), [(1, "no. 1"), (13, "no. 13")])
    assert json.loads(run("restore", tmp_path / "backup", *warehouse_args)) == {
        "items": 4
    }
