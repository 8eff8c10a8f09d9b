"""Test the skew-safe ordering operators against standard window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_last,
    lag,
    lead,
    lit,
    spark_partition_id,
)

from millrace.operators.ordering import (
    RunningAggregate,
    add_running_aggregates,
    add_row_numbers,
    with_neighbors,
)
from millrace.operators.rows import get_latest_per_key, get_top_n_per_group
from tests.support.build import create_df
from tests.support.compare import assert_rows_equal, collect_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rows(spark):
    rng = random.Random(2)
    groups = ["hot"] * 12 + [None] * 5 + list("abcdefg")
    values = [None] * 20 + list(range(10))
    data = [
        (rng.choice(groups), step, rng.choice(values))
        for step in rng.sample(range(900), 900)
    ]
    return create_df(spark, "name string, step long, value long", data).repartition(5)


def test_running_aggregates_match_window_aggregates(rows):
    aggregates, expected = {}, {}
    for agg_name in ("sum", "min", "max"):
        for descending in (False, True):
            window = Window.partitionBy("name").orderBy(
                desc("step") if descending else "step"
            )
            aggregates[f"{agg_name}_{descending}"] = RunningAggregate(
                agg_name, col("value"), descending
            )
            expected[f"{agg_name}_{descending}"] = getattr(F, agg_name)("value").over(
                window
            )
    assert_rows_equal(
        add_running_aggregates(rows, ["name"], ["step"], aggregates),
        rows.withColumns(expected),
    )


def test_neighbors_match_lag_and_lead(rows):
    window = Window.partitionBy("name").orderBy("step")
    expected = {"before": lag("step").over(window), "after": lead("step").over(window)}
    assert_rows_equal(
        with_neighbors(rows, ["name"], ["step"], "step"), rows.withColumns(expected)
    )


def test_global_row_numbers_support_custom_sort_order(rows):
    order_by = [desc_nulls_last("value"), "step"]
    row_number = F.row_number().over(Window.orderBy(*order_by))
    assert_rows_equal(
        add_row_numbers(rows, [], order_by), rows.withColumn("position", row_number)
    )
    assert add_row_numbers(rows.limit(0), [], order_by).isEmpty()


def test_skewed_group_is_distributed_across_partitions(spark):
    skewed_df = spark.range(20_000).withColumn("name", lit("hot"))
    numbered_df = add_row_numbers(skewed_df, ["name"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = collect_tuples(
        numbered_df.groupBy("task").agg(count_if(col("position") == col("id") + 1))
    )
    assert sum(size for _, size in partition_sizes) == 20_000
    assert max(size for _, size in partition_sizes) < 10_000


def test_top_n_per_group_preserves_and_numbers_duplicates(rows):
    duplicated_df = rows.union(rows)
    order_by = [desc("step")]
    row_number = F.row_number().over(Window.partitionBy("name").orderBy(*order_by))
    expected_df = duplicated_df.withColumn("position", row_number).filter(
        "position <= 7"
    )
    assert_rows_equal(
        get_top_n_per_group(duplicated_df, ["name"], order_by, 7), expected_df
    )
    assert get_top_n_per_group(duplicated_df, ["name"], order_by, 0).isEmpty()


def test_latest_per_key_returns_entire_row(rows):
    latest_by_key = {
        name: (name, step, value)
        for name, step, value in collect_tuples(rows.orderBy("step"))
    }
    assert_rows_equal(
        get_latest_per_key(rows, ["name"], ["step"]), latest_by_key.values()
    )
