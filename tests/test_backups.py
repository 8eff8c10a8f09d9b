"""Tests that backups and migrations do not lose data, even on failure."""

import pytest
from pyspark.sql.functions import col

from millrace.jobs import backups
from millrace.jobs.migrations import Migration, migrate
from millrace.sinks.warehouse import Warehouse
from tests.support.build import timestamp_at, create_df
from tests.support.compare import assert_rows_equal
from tests.support.faults import reopen_in_new_schema

SCHEMA = "id int, at timestamp, tags array<struct<name: string>>, shelf string"
ROWS = [
    (1, timestamp_at(microseconds=1), [{"name": ""}, None], "a"),
    *[(2, None, None, None)] * 2,
]


@pytest.fixture
def filled(spark, warehouse):
    warehouse.write("items", create_df(spark, SCHEMA, ROWS), partition_by="shelf")
    warehouse.write(
        "nothing", create_df(spark, "id int, shelf string", []), partition_by="shelf"
    )
    return warehouse


def test_backup_restores_corrupted_or_empty_warehouse(spark, filled, tmp_path):
    backup_dir = str(tmp_path / "backup")
    assert backups.back_up(filled, backup_dir) == {"items": 3, "nothing": 0}
    filled.drop("nothing")
    filled.write("items", spark.range(1))
    assert reopen_in_new_schema(filled).tables() == ["items"]
    for target in (filled, Warehouse.in_scratch(spark, "elsewhere")):
        assert backups.restore(target, backup_dir) == {"items": 3, "nothing": 0}
        assert_rows_equal(target.read("items"), ROWS)
        assert target.partition_column("items") == "shelf" and target.read(
            "nothing"
        ).columns == ["id", "shelf"]


def test_restore_from_missing_or_corrupted_backup_leaves_tables_unchanged(
    spark, filled, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no finished backup"):
        backups.restore(filled, str(tmp_path / "backup"))
    backups.back_up(filled, str(tmp_path / "backup"))
    filled.write("nothing", spark.range(1))
    next((tmp_path / "backup").glob("*/items/*.parquet")).unlink()
    with pytest.raises(FileNotFoundError, match="lost rows of items"):
        backups.restore(filled, str(tmp_path / "backup"))
    assert filled.read("nothing").count() == 1


def test_migrations_apply_once_and_stop_on_failure(filled):
    double_ids = Migration.of_sql(
        1, "double", "SELECT id * 2 AS id, shelf FROM previous WHERE '{' < '}';"
    )
    failing_migration = Migration(
        2, "broken", lambda df: df.withColumn("share", 1 / (col("id") - 4))
    )
    rename_column = Migration(
        3, "rename", lambda df: df.withColumnRenamed("shelf", "place")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        migrate(filled, "items", [rename_column, failing_migration, double_ids])
    assert_rows_equal(filled.read("items"), [(2, "a"), (4, None), (4, None)])

    fixed_migration = Migration(
        2, "mended", lambda df: df.withColumn("share", 1 / col("id"))
    )
    reopened = reopen_in_new_schema(filled)
    assert [
        migrate(reopened, "items", [double_ids, fixed_migration, rename_column])
        for _ in range(2)
    ] == [[2, 3], []]
    assert_rows_equal(
        reopened.read("items").select("id", "share", "place"),
        [(2, 0.5, "a"), *[(4, 0.25, None)] * 2],
    )
    with pytest.raises(ValueError, match="too late"):
        migrate(reopened, "items", [Migration(0, "forgotten", lambda df: df)])
