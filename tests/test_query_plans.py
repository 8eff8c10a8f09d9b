"""Tests for physical plan properties that determine query performance at scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col

from millrace.jobs import models
from millrace.operators import checks
from millrace.operators.rows import semi_join
from millrace.operators.sales import Selection, filter_like
from millrace.plans import insights, logs, quality, records, reports, storage
from millrace.scratch import materialize
from millrace.session import session_settings
from millrace.sinks.warehouse import filter_partitions
from millrace.sources.tables import read_table


def get_query_plan(df):
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


def count_required_shuffles(plan):
    return plan.count("ENSURE_REQUIREMENTS")


def get_pushed_filters(plan):
    return re.search(r"PushedFilters: (.*), ReadSchema", plan)[1]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (records.clean_records, 0),
        (records.normalize_values, 0),
        (quality.post_validation_error_rate, 1),
        (reports.hourly_value_categories, 2),
        (logs.enrich_log_events, 1),
        (insights.api_request_log, 1),
        (insights.endpoint_health_hourly, 2),
        (insights.frequent_log_messages, 2),
    ],
)
def test_json_is_parsed_once_in_jvm(spark, small_dir, query, shuffles):
    plan = get_query_plan(query(spark, small_dir))
    # parseJson appears in both the flat and sealed branches, but each row evaluates only one.
    assert plan.count("parseJson") == 2
    assert "Python" not in plan and "Arrow" not in plan
    assert count_required_shuffles(plan) <= shuffles


def test_label_and_time_filters_are_pushed_down(spark, small_dir):
    pushed_filters = get_pushed_filters(
        get_query_plan(logs.select_logs(spark, small_dir))
    )
    for predicate in (
        "EqualTo(job,app)",
        "In(level",
        "GreaterThan(event_time",
        "LessThanOrEqual(event_time",
    ):
        assert predicate in pushed_filters


def test_year_and_category_filters_are_pushed_down(spark, small_dir):
    orders_df = filter_like(
        read_table(spark, small_dir, "shop_orders"), [Selection("Garden%", "2021")]
    )
    pushed_filters = get_pushed_filters(get_query_plan(orders_df))
    assert (
        "StringStartsWith(category" in pushed_filters
        and "GreaterThanOrEqual(order_datetime" in pushed_filters
    )


def test_reports_prune_unused_columns(spark, small_dir):
    plan = get_query_plan(reports.type_breakdown(spark, small_dir))
    assert "ReadSchema: struct<timestamp:string,type:string>" in plan
    assert "line:string" not in get_query_plan(insights.error_bursts(spark, small_dir))


@pytest.mark.parametrize("query", [logs.latest_logs, logs.tail_service_logs])
def test_latest_logs_skip_old_files_and_limit_before_each_shuffle(
    spark, small_dir, query
):
    plan = get_query_plan(query(spark, small_dir))
    main_plan, _, cutoff_plan = plan.partition("+- Subquery")
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", main_plan))
        == count_required_shuffles(main_plan)
        == 2
    )
    assert "line:string" not in re.search("ReadSchema: .*", cutoff_plan)[0]
    assert "GreaterThanOrEqual(event_time,ScalarSubquery" in plan


def test_semi_join_broadcasts_small_input_and_pushes_down_key_range(spark, warehouse):
    items_df = spark.range(1000).withColumn("shelf", col("id") % 4)
    warehouse.write("items", items_df, partition_by="shelf")
    plan = get_query_plan(
        semi_join(warehouse.read("items"), materialize(spark.range(5)), ["id"])
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    table_scan = re.search(r"FileScan parquet \S+\.items.*", plan)[0]
    assert "LessThanOrEqual(id,ScalarSubquery" in get_pushed_filters(table_scan)


def test_filter_partitions_uses_partition_pruning(spark, warehouse):
    warehouse.write(
        "items", spark.range(8).withColumn("shelf", col("id") % 4), partition_by="shelf"
    )
    plan = get_query_plan(
        filter_partitions(warehouse.read("items"), "shelf", ["1", None])
    )
    assert re.search(r"DataFilters: \[\].*PartitionFilters: \[[^]]*shelf", plan)


def test_reruns_and_incremental_loads_push_filters_to_landing_table(
    spark, small_dir, warehouse
):
    raw_df = read_table(spark, small_dir, "raw_workflow_data")
    models.update_incremental_summary(warehouse, raw_df)
    plans = []
    original_stage_records = models.stage_records

    def capture_plan(df, **kwargs):
        plans.append(get_query_plan(df))
        return original_stage_records(df, **kwargs)

    with mock.patch.object(models, "stage_records", capture_plan):
        models.update_incremental_summary(warehouse, raw_df)
        models.rerun_summary_dates(warehouse, raw_df, date(2024, 3, 8))
    incremental, rerun = (
        get_pushed_filters(re.search("FileScan.*raw_workflow_data.*", plan)[0])
        for plan in plans
    )
    assert "GreaterThanOrEqual(loaded_at" in incremental
    assert "GreaterThanOrEqual(timestamp,2024-03-08)" in rerun


def test_sql_first_row_avoids_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        storage.sql_first_row(spark, small_dir)
    )
