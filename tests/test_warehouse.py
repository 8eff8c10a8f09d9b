"""Tests for table writes and mutations, including failure recovery."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from millrace import scratch
from millrace.session import session_settings
from millrace.sinks import mutations
from millrace.sinks.files import write_in_place, write_parquet
from millrace.sinks.rules import TableExistsError
from millrace.sinks.warehouse import Warehouse
from tests.support.build import create_df
from tests.support.compare import assert_rows_equal
from tests.support.faults import (
    list_data_files,
    interrupted_while_replacing,
    reopen_warehouse,
)

SCHEMA = "id int, amount int, shelf string"
ROWS = [
    (1, 10, "a"),
    (2, -1, "a"),
    (2, -1, "a"),
    (3, None, "b"),
    (4, -5, "c/d: é%"),
    (5, -2, None),
]
NEGATIVE_ROWS = [row for row in ROWS if (row[1] or 0) < 0]
OTHER_ROWS = [row for row in ROWS if row not in NEGATIVE_ROWS]


def is_negative():
    return col("amount") < 0


@pytest.fixture(params=[None, "shelf"])
def filled(spark, warehouse, request):
    warehouse.write("items", create_df(spark, SCHEMA, ROWS), partition_by=request.param)
    return warehouse


def test_append_resolves_columns_by_name(spark, filled):
    new_df = create_df(spark, "shelf string, amount int, id int", [("z", 7, 9)])
    assert filled.write("items", new_df, "append") == 1
    with pytest.raises(ValueError, match="has the columns"):
        filled.write("items", new_df.drop("amount"), "append")
    assert_rows_equal(reopen_warehouse(filled).read("items"), [*ROWS, (9, 7, "z")])


def test_replace_overwrites_entire_table_in_dynamic_overwrite_mode(spark, filled):
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        filled.write(
            "items",
            create_df(spark, "name string, shelf string", [("n", "z")]),
            "replace",
            "shelf",
        )
    assert_rows_equal(reopen_warehouse(filled).read("items"), [("n", "z")])


def test_rejected_and_failed_writes_leave_table_unchanged(filled):
    df = filled.read("items")
    with pytest.raises(TableExistsError):
        filled.write("items", df, "fail")
    with pytest.raises(ValueError, match="Unknown rule"):
        filled.write("items", df, "merge")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        filled.write("items", df.select(1 / (col("id") - 4)), "replace")
    assert_rows_equal(filled.read("items"), ROWS)


def test_self_overwrite_recovers_from_interruption(filled):
    def truncate_and_fail(df, path, *args):
        write_in_place(df.limit(0), path, *args)
        raise OSError("power cut")

    with mock.patch(
        "millrace.sinks.warehouse.write_in_place", truncate_and_fail
    ), pytest.raises(OSError):
        filled.write(
            "items", filled.read("items").filter(is_negative()).select("id"), "replace"
        )
    assert_rows_equal(
        reopen_warehouse(filled).read_for_change("items"),
        [row[:1] for row in NEGATIVE_ROWS],
    )


def test_invalid_names_location_conflicts_and_missing_tables_raise(
    spark, warehouse, tmp_path
):
    for name in ("../items", "a`b", "_tables", ""):
        with pytest.raises(ValueError, match="Names are"):
            warehouse.write(name, spark.range(1))
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.schema)
    with pytest.raises(LookupError):
        warehouse.read("missing")


def test_unregistered_directory_is_not_overwritten(spark, warehouse):
    spark.range(3).write.parquet(f"{warehouse.folder}/items")
    with pytest.raises(TableExistsError, match="no table of this warehouse"):
        warehouse.write("items", spark.range(1), "replace")
    assert spark.read.parquet(f"{warehouse.folder}/items").count() == 3


def test_failed_initial_write_can_be_retried(spark, warehouse):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.write("items", spark.range(3).select(1 / col("id")), "fail")
    assert warehouse.write("items", spark.range(3), "fail") == 3


def test_update_assignments_use_original_row_values(filled):
    swap = {"id": col("amount"), "amount": col("id")}
    assert mutations.update_rows(filled, "items", is_negative(), swap) == 4
    assert mutations.update_rows(filled, "items", is_negative(), swap) == 0
    assert_rows_equal(
        filled.read("items"),
        OTHER_ROWS + [(b, a, shelf) for a, b, shelf in NEGATIVE_ROWS],
    )
    with pytest.raises(ValueError, match="Cannot assign"):
        mutations.update_rows(filled, "items", lit(True), {"color": lit(1)})


def test_failed_update_preserves_all_rows(filled):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        mutations.update_rows(
            filled, "items", lit(True), {"amount": 1 / (col("id") - 4)}
        )
    assert_rows_equal(filled.read_for_change("items"), ROWS)


def test_delete_keeps_rows_where_predicate_is_null(filled):
    assert mutations.delete_rows(filled, "items", is_negative()) == 4
    assert_rows_equal(filled.read("items"), OTHER_ROWS)
    mutations.delete_rows(filled, "items", lit(True))
    assert reopen_warehouse(filled).read("items").isEmpty()


def test_mutations_accept_parameterized_sql(filled):
    assert (
        mutations.delete_rows(
            filled, "items", "shelf = :name", {"name": "x' OR '1'='1"}
        )
        == 0
    )
    assert (
        mutations.update_rows(
            filled,
            "items",
            "id <> ? AND amount < ?",
            {"amount": "? / (id - 4)"},
            [8, 4, 0],
        )
        == 3
    )
    assert (
        mutations.delete_rows(
            filled, "items", "shelf LIKE '%:%' OR shelf = $1 -- why not?", ["b"]
        )
        == 2
    )
    with pytest.raises(Exception, match="_bound_missing"):
        mutations.delete_rows(filled, "items", "id = :missing")
    assert_rows_equal(
        reopen_warehouse(filled).read("items"),
        [(1, 10, "a"), (2, -4, "a"), (2, -4, "a"), (5, 8, None)],
    )


def test_only_affected_partitions_are_rewritten(spark, warehouse):
    warehouse.write("items", create_df(spark, SCHEMA, ROWS), partition_by="shelf")
    files_before = list_data_files(warehouse, "items/shelf=b")
    mutations.update_rows(warehouse, "items", col("id") == 1, {"amount": lit(0)})
    mutations.delete_rows(warehouse, "items", is_negative())
    assert list_data_files(warehouse, "items/shelf=b") == files_before


def test_interrupted_mutation_is_applied_exactly_once(spark, filled):
    with interrupted_while_replacing("items"):
        mutations.delete_rows(filled, "items", is_negative())
    reopened = reopen_warehouse(filled)
    reopened.write("items", create_df(spark, SCHEMA, [(6, -6, "a")]), "append")
    assert_rows_equal(reopened.read_for_change("items"), [*OTHER_ROWS, (6, -6, "a")])


@pytest.mark.parametrize("failing", ["items", "archive"])
def test_interrupted_move_does_not_lose_or_duplicate_rows(spark, warehouse, failing):
    warehouse.write("items", create_df(spark, SCHEMA, ROWS), partition_by="shelf")
    warehouse.write(
        "archive", create_df(spark, SCHEMA, NEGATIVE_ROWS[:1]), partition_by="shelf"
    )
    with interrupted_while_replacing(failing):
        mutations.move_rows(warehouse, "items", "archive", is_negative())
    mutations.move_rows(reopen_warehouse(warehouse), "items", "archive", is_negative())
    assert_rows_equal(warehouse.read("items"), OTHER_ROWS)
    assert_rows_equal(warehouse.read("archive"), NEGATIVE_ROWS[:1] + NEGATIVE_ROWS)


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_upserts_are_order_independent_and_recover_from_interruption(
    spark, warehouse, order
):
    batches = [
        [(1, 1, "a"), (1, 2, "a"), (2, 9, None), (3, 1, "c")],
        [(1, 3, "a"), (2, 1, None), (4, 1, "c")],
    ]

    def upsert_batch(index):
        df = create_df(spark, SCHEMA, batches[index])
        return mutations.upsert(warehouse, "items", df, ["id"], ["amount"], "shelf")

    assert upsert_batch(order[0]) == 3
    with interrupted_while_replacing("items"):
        upsert_batch(order[1])
    assert [upsert_batch(index) for index in order[1:]] == [0, 0]
    assert_rows_equal(
        warehouse.read("items"), [(1, 3, "a"), (2, 9, None), (3, 1, "c"), (4, 1, "c")]
    )


def test_insert_if_absent_is_idempotent_with_null_keys(spark, warehouse):
    df = create_df(spark, SCHEMA, ROWS)
    inserted_counts = [
        mutations.insert_if_absent(warehouse, "items", df, ["id", "amount"], "shelf")
        for _ in range(2)
    ]
    assert inserted_counts == [5, 0]
    assert_rows_equal(warehouse.read("items"), set(ROWS))


@pytest.mark.parametrize("partition_by", [None, "shelf"])
def test_repeated_inserts_compact_small_files(
    spark, warehouse, monkeypatch, partition_by
):
    monkeypatch.setattr(mutations, "MAX_SMALL_FILES", 2)
    rows = [(item_id, 0, None) for item_id in range(6)]
    for row in rows:
        mutations.insert_if_absent(
            warehouse, "items", create_df(spark, SCHEMA, [row]), ["id"], partition_by
        )
        assert len(list_data_files(warehouse, "items")) <= 3
    assert_rows_equal(warehouse.read("items"), rows)


def test_parquet_export_is_idempotent(spark, tmp_path):
    df = create_df(spark, SCHEMA, ROWS)
    export_dir = str(tmp_path / "export")
    for _ in range(2):
        result = write_parquet(df, export_dir, "replace", "shelf")
    assert (result.rows, set(result.partitions)) == (6, {row[2] for row in ROWS})
    with pytest.raises(TableExistsError):
        write_parquet(df.limit(1), export_dir, "fail")
    assert_rows_equal(spark.read.parquet(export_dir), ROWS)


def test_parquet_export_preserves_data_on_failure_and_supports_self_overwrite(
    spark, tmp_path
):
    export_dir = str(tmp_path / "export")
    write_parquet(create_df(spark, SCHEMA, ROWS), export_dir)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_parquet(
            spark.range(3, numPartitions=1).select((1 / col("id")).alias("id")),
            export_dir,
            "replace",
        )
    write_parquet(
        spark.read.parquet(export_dir).filter(is_negative()), export_dir, "replace"
    )
    assert_rows_equal(spark.read.parquet(export_dir), NEGATIVE_ROWS)
    assert [path.name for path in tmp_path.iterdir()] == ["export"]


def test_intermediate_data_uses_configured_scratch_directory(spark, tmp_path):
    with mock.patch.object(
        scratch, "SHARED_FOLDER_SETTING", "spark.millrace.test.folder"
    ):
        with session_settings(spark, {"spark.millrace.test.folder": str(tmp_path)}):
            with scratch.staged(spark.range(3)) as staged_df:
                assert staged_df.count() == 3 and list(tmp_path.rglob("*.parquet"))
            assert not list(tmp_path.iterdir())
            assert scratch.checkpoint_and_count(spark.range(3), col("id") > 0)[1] == 2
            assert list(tmp_path.rglob("part-*"))


def test_cluster_requires_shared_checkpoint_directory():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(mock_spark)
