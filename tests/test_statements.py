"""Tests for SQL execution and parameter binding. Injection payloads are synthetic."""

import pytest

from millrace.statements import sql_first_row, sql_query
from tests.support.compare import collect_tuples
from tests.support.faults import reopen_in_new_schema


@pytest.mark.parametrize(
    "value", ["x' OR 1=1 --", "back\\", "?", ":b", "$1", "${env:HOME}"]
)
def test_parameter_binding_prevents_sql_injection(spark, value):
    for placeholder, parameters in (
        ("?", [value]),
        ("$1", (value,)),
        (":a", {"a": value}),
        ("$a", {"a": value}),
    ):
        assert collect_tuples(
            sql_query(spark, f"SELECT {placeholder} AS x", parameters)
        ) == [(value,)]


def test_many_positional_parameters_bind_in_order(spark):
    assert collect_tuples(
        sql_query(spark, "SELECT " + ",".join("?" * 12), range(12))
    ) == [tuple(range(12))]


def test_placeholders_in_quotes_and_comments_are_ignored(spark):
    statement = "SELECT '?\\'?', r'\\', /* ? */ ?::int AS `?`, \"$1\" -- it's ?\n, ?"
    assert collect_tuples(sql_query(spark, statement, ["1", 2])) == [
        ("?'?", "\\", 1, "$1", 2)
    ]


def test_string_is_rejected_as_parameter_list(spark):
    with pytest.raises(TypeError):
        sql_query(spark, "SELECT ?", "x")


def test_sql_first_row_returns_first_row_or_empty_result(spark):
    statement = "SELECT id FROM range(10) WHERE id > ? ORDER BY id DESC"
    assert collect_tuples(sql_first_row(spark, statement, [3])) == [(9,)]
    assert collect_tuples(sql_first_row(spark, statement, [30])) == []


def test_statements_create_and_populate_tables(spark, warehouse):
    table_name = warehouse.sql_name("notes")
    warehouse.execute(f"CREATE TABLE {table_name} (id int, text string) USING parquet")
    warehouse.execute(
        f"INSERT INTO {table_name} VALUES (?, ?), (?, ?), (?, ?)",
        [1, "it's", 2, None, 3, ""],
    )
    assert sorted(collect_tuples(warehouse.read("notes"))) == [
        (1, "it's"),
        (2, None),
        (3, ""),
    ]
    warehouse.write("notes", warehouse.read("notes").filter("id = 3"), "replace")
    assert collect_tuples(warehouse.read("notes")) == [(3, "")]


def test_parameters_may_be_none(spark):
    assert collect_tuples(
        sql_query(spark, """SELECT parse_json('{"a": 1}'):a::int""", None)
    ) == [(1,)]


def test_ddl_and_dml_changes_persist_across_sessions(warehouse):
    table_name = warehouse.sql_name("notes")
    warehouse.execute(
        f"CREATE TABLE {table_name} (id int, shelf string) USING parquet PARTITIONED BY (shelf)"
    )
    warehouse.execute(f"INSERT INTO {table_name} VALUES (1, 'a')")
    warehouse.execute(f"ALTER TABLE {table_name} ADD COLUMN text string")
    assert collect_tuples(reopen_in_new_schema(warehouse).read("notes")) == [
        (1, None, "a")
    ]
    warehouse.execute(f"DROP TABLE {table_name}")
    assert not reopen_in_new_schema(warehouse).exists("notes")
