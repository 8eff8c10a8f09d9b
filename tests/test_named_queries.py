"""Test every named query against a DuckDB or Python reference, using input tables with added edge-case rows."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from millrace.plans import (
    insights,
    insights_sql,
    logs,
    logs_sql,
    models,
    models_sql,
    quality,
    quality_sql,
    records,
    records_sql,
    reports,
    reports_sql,
    runs,
    runs_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    workflows,
    workflows_sql,
)
from tests.support import plain
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_dicts,
    run_duckdb_query,
    collect_tuples,
)

REFERENCE_SQL = {
    workflows.database_workflow_load: workflows_sql.TIMESTAMPED_ORDERS,
    workflows.asset_split_by_type: workflows_sql.RECORDS_BY_OUTPUT_TABLE,
    records.validate_records: records_sql.RECORD_VALIDATION_RESULTS,
    records.normalize_timestamps: records_sql.NORMALIZED_TIMESTAMPS,
    records.normalize_values: records_sql.NORMALIZED_VALUES,
    records.drop_duplicate_records: records_sql.DISTINCT_RECORDS,
    records.custom_batch_transform: records_sql.NUMBERED_AND_FILLED_BATCHES,
    models.model_test_suite: models_sql.TEST_RESULTS,
    models.positive_value_model: models_sql.POSITIVE_RECORDS,
    models.summary_date_rerun: models_sql.SUMMARY_AFTER_RERUN,
    models.incremental_summary_model: models_sql.INCREMENTAL_SUMMARY,
    reports.workflow_dashboard_refresh: reports_sql.WORKFLOW_KPIS,
    reports.type_breakdown: reports_sql.TYPE_BREAKDOWN,
    reports.recent_summaries: reports_sql.SUMMARY_PAGES,
    reports.success_dashboard_refresh: reports_sql.DAILY_SUCCESS,
    reports.success_kpis: reports_sql.SUCCESS_KPIS,
    reports.hourly_value_categories: reports_sql.HOURLY_VALUE_CATEGORIES,
    reports.sales_dashboard_refresh: reports_sql.MONTHLY_SALES,
    reports.order_categories: reports_sql.ORDER_CATEGORIES,
    reports.filtered_monthly_sales: reports_sql.FILTERED_MONTHLY_SALES,
    quality.check_not_null: quality_sql.MISSING_VALUES,
    quality.check_unique: quality_sql.DUPLICATE_IDS,
    quality.check_accepted_values: quality_sql.UNACCEPTED_TYPES,
    quality.check_relationships: quality_sql.ORPHANED_ROWS,
    quality.post_validation_error_rate: quality_sql.DAILY_DEFECTS,
    quality.record_schema_drift: quality_sql.FIELD_TYPES,
    quality.record_version_history: quality_sql.VERSION_HISTORY,
    quality.late_record_report: quality_sql.LATE_ARRIVAL_DATES,
    storage.parameterized_sql_query: storage_sql.RECORDS_PER_TEAM,
    storage.sql_first_row: storage_sql.LARGEST_ORDER,
    storage.sql_create_insert: storage_sql.LEDGER,
    storage.update_rows: storage_sql.REPAIRED_TYPES,
    storage.delete_rows: storage_sql.REMAINING_ORDERS,
    storage.sql_update_delete: storage_sql.CORRECTED_ORDERS,
    storage.warehouse_schema_migration: storage_sql.MIGRATED_RECORDS,
    storage.record_upsert: storage_sql.CURRENT_RECORDS,
    storage.table_write_modes: storage_sql.WRITE_MODE_RESULTS,
    storage.parquet_export_reload: storage_sql.EXPORTED_ROWS,
    storage.log_store_retention: storage_sql.ENTRIES_BY_STORAGE_TIER,
    storage.object_store_transfer: storage_sql.STORED_OBJECTS,
    storage.list_objects: storage_sql.INCOMING_OBJECTS,
    runs.load_type_counts: runs_sql.LOADED_PER_RUN,
    runs.run_error_threshold: runs_sql.ERRORS_PER_RUN,
    runs.workflow_reliability: runs_sql.RELIABILITY,
    runs.source_freshness: runs_sql.FRESHNESS,
    runs.run_duration_model: runs_sql.EXPECTED_DURATIONS,
    runs.stale_downstream_runs: runs_sql.STALE_RUNS,
    runs.backfill_waves: runs_sql.BACKFILL_WAVES,
    runs.stale_rerun_plan: runs_sql.RERUN_PLAN,
    runs.retry_chain_outcomes: runs_sql.RETRY_CHAINS,
    logs.parse_app_logs: logs_sql.PARSED_APPLICATION_LINES,
    logs.enrich_log_events: logs_sql.ENRICHED_EVENTS,
    logs.union_log_sources: logs_sql.ALL_LINES,
    logs.select_logs: logs_sql.ONE_HOUR_ERRORS_AND_WARNINGS,
    logs.latest_logs: logs_sql.LATEST_PANEL_LINES,
    logs.tail_service_logs: logs_sql.SERVICE_TAILS,
    logs.search_logs_with_context: logs_sql.SEARCH_HITS_WITH_CONTEXT,
    logs.application_log_dashboard: logs_sql.APPLICATION_SERIES,
    logs.cli_log_dashboard: logs_sql.CLI_SERIES,
    logs.last_point_per_series: logs_sql.LATEST_POINTS,
    insights.api_request_log: insights_sql.API_REQUESTS,
    insights.endpoint_health_hourly: insights_sql.HOURLY_ENDPOINT_HEALTH,
    insights.trace_summary: insights_sql.TRACES,
    insights.exception_groups: insights_sql.EXCEPTION_GROUPS,
    insights.error_bursts: insights_sql.ERROR_BURSTS,
    insights.host_errors_during_runs: insights_sql.ERRORS_DURING_RUNS,
    insights.latest_run_logs: insights_sql.LATEST_RUN_ENTRIES,
    insights.log_delivery_lag: insights_sql.DELIVERY_LAG_PER_HOST,
    insights.log_volume_anomalies: insights_sql.HOURLY_VOLUME_ANOMALIES,
    streams.stream_daily_summary: streams_sql.SUMMARY_OF_CURRENT_VERSIONS,
    streams.log_shipping_stream: streams_sql.SHIPPED_LINES,
    streams.follow_service_logs: streams_sql.FOLLOWED_LINES,
    streams.stream_log_metrics: streams_sql.MINUTE_SERIES,
    streams.stream_error_alerts: streams_sql.HOURLY_ERRORS,
    streams.stream_unfinished_requests: streams_sql.SLOW_OR_UNFINISHED_REQUESTS,
}

TIME_DEPENDENT_REFERENCE_SQL = {
    workflows.api_workflow_etl: workflows_sql.LOADED_API_RECORDS,
    workflows.configured_stages_run: workflows_sql.RECORDS_AFTER_STAGES,
    records.clean_records: records_sql.CLEANED_RECORDS,
    records.stage_records: records_sql.STAGED_RECORDS,
    models.daily_summary_build: models_sql.DAILY_SUMMARY,
}


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", TIME_DEPENDENT_REFERENCE_SQL, ids=name_of)
def test_matches_sql_with_single_processing_timestamp(spark, data_dir, query):
    result_df = query(spark, data_dir)
    sql = TIME_DEPENDENT_REFERENCE_SQL[query]
    assert_matches_sql(result_df, data_dir, sql, skip=["processed_at", "other_json"])
    rows = collect_dicts(result_df)
    assert len({row["processed_at"] for row in rows} - {None}) == 1
    assert all(
        (row["processed_at"] is not None) == row.get("stamped", True) for row in rows
    )


def test_scheduled_load_sets_processed_at_on_every_row(spark, data_dir):
    result_df = streams.scheduled_incremental_load(spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, streams_sql.LOADED_RECORDS, skip=["processed_at"]
    )
    assert result_df.filter("processed_at IS NULL").isEmpty()


def test_unwrap_envelopes_preserves_record_values(spark, data_dir):
    result_df = records.unwrap_envelopes(spark, data_dir)
    assert_matches_sql(
        result_df, data_dir, records_sql.UNWRAPPED_RECORDS, skip=["record_json"]
    )
    responses = plain.read_rows(data_dir, "api_responses")
    expected = {
        row["response_id"]: plain.parse_json_records(row["body"]) for row in responses
    }
    for row in collect_dicts(result_df):
        assert (
            plain.parse_strict_json(row["record_json"])
            == expected[row["response_id"]][row["position"]]
        )


def extract_cleaned_records(documents):
    return [
        (key, position, *plain.cleaned(record))
        for key, text in documents
        for position, record in enumerate(plain.parse_json_records(text) or ())
        if plain.verdict(record) == "valid"
    ]


def api_documents(data_dir, key):
    responses = [
        row
        for row in plain.read_rows(data_dir, "api_responses")
        if row["status_code"] is not None
    ]
    return [(row[key], row["body"]) for row in responses if row["status_code"] < 400]


def file_documents(data_dir, key):
    return [
        (row[key], text)
        for row, text in plain.read_landed_files(data_dir, "application/json")
    ]


def test_json_file_load_matches_python(spark, data_dir):
    result_df = workflows.json_file_workflow_etl(spark, data_dir).drop("processed_at")
    assert_rows_equal(
        result_df, extract_cleaned_records(file_documents(data_dir, "upload_id"))
    )


def test_csv_file_load_matches_python(spark, data_dir):
    files = plain.read_landed_files(data_dir, "text/csv")
    readable_files = {
        upload["upload_id"]: text for upload, text in files if text is not None
    }
    expected = [
        (upload_id, *fields, workflows.TEMPLATE_TIMESTAMP)
        for upload_id, text in readable_files.items()
        for fields in plain.parse_csv_records(text)
        if len(fields) == 6
    ]
    loaded_rows = collect_tuples(workflows.csv_workflow_load(spark, data_dir))
    assert_rows_equal(
        [row for row in loaded_rows if row[0] in readable_files], expected
    )


def test_csv_cleaning_matches_python(spark, data_dir):
    expected = []
    for upload, text in plain.read_landed_files(data_dir, "text/csv"):
        for fields in plain.parse_csv_records(text or ""):
            record = {
                name: field
                for name, field in zip(workflows.CSV_FIELDS, fields)
                if field
            }
            valid_flag = record.get("is_valid", "").strip(" ")
            id_text = record.get("id")
            if (
                len(fields) == 6
                and valid_flag.lower() != "false"
                and plain.number(valid_flag) != 0
            ):
                parsed_id = (
                    int(id_text) if re.fullmatch("[+-]?[0-9]+", id_text or "") else None
                )
                record_id, *other_fields = plain.cleaned(record | {"id": parsed_id})
                expected.append(
                    (upload["upload_id"], record_id, id_text, *other_fields)
                )
    assert_rows_equal(
        workflows.csv_clean_workflow_etl(spark, data_dir).drop("processed_at"), expected
    )


def test_rescued_members_match_python_type_mismatches(spark, data_dir):
    expected = {}
    for row in plain.read_rows(data_dir, "raw_workflow_data"):
        if plain.verdict(record := plain.parse_strict_json(row["raw_json"])) == "valid":
            record_id, record_type, name, _, _, _, value, _, _ = plain.cleaned(record)
            typed = {"id": record_id, "type": record_type, "name": name, "value": value}
            typed["timestamp"] = isinstance(record.get("timestamp"), str) or None
            mistyped_members = [
                member
                for member in typed
                if typed[member] is None and record.get(member) is not None
            ]
            expected |= {
                (row["row_id"], member): record[member] for member in mistyped_members
            }
    actual = collect_dicts(records.rescue_mistyped_members(spark, data_dir))
    assert (
        {
            (row["row_id"], row["member"]): plain.parse_strict_json(
                row["original_json"]
            )
            for row in actual
        }
        == expected
        != {}
    )


def test_end_to_end_pipeline_summarizes_both_sources(spark, data_dir):
    documents = api_documents(data_dir, "response_id") + file_documents(
        data_dir, "upload_id"
    )
    types_by_day = defaultdict(list)
    values_by_day = defaultdict(list)
    for _, _, _, record_type, _, _, day, _, value, _, _ in extract_cleaned_records(
        documents
    ):
        types_by_day[day].append(record_type)
        if value is not None and math.isfinite(value):
            values_by_day[day].append(value)
    expected = [
        (
            day,
            len(record_types),
            record_types.count("type1"),
            record_types.count("type2"),
        )
        + tuple(
            agg_fn(values_by_day[day]) if values_by_day[day] else None
            for agg_fn in (fmean, min, max)
        )
        for day, record_types in types_by_day.items()
    ]
    assert_rows_equal(workflows.extract_load_model_run(spark, data_dir), expected)


def test_configured_workflow_counts_reconcile_with_sources(spark, data_dir):
    workflow_by_run = {
        run["run_id"]: run["workflow_id"]
        for run in plain.read_rows(data_dir, "workflow_runs")
    }
    sources = {
        "api": api_documents(data_dir, "run_id"),
        "file": file_documents(data_dir, "run_id"),
    }
    sources[None] = sources["api"]
    expected = []
    for workflow in plain.read_rows(data_dir, "workflows"):
        workflow_id, source_type = workflow["workflow_id"], workflow["source_type"]
        parsed_docs = [
            plain.parse_json_records(text)
            for run_id, text in sources.get(source_type, ())
            if workflow_by_run.get(run_id) == workflow_id
        ]
        validation_counts = Counter(
            plain.verdict(record) for doc in parsed_docs for record in doc or ()
        )
        extracted = validation_counts.total()
        loaded = validation_counts["valid"]
        status = "ran" if source_type in sources else "skipped"
        expected.append(
            (
                workflow_id,
                status,
                len(parsed_docs),
                parsed_docs.count(None),
                extracted,
                loaded,
                extracted - loaded,
            )
        )
    assert_rows_equal(workflows.run_configured_workflows(spark, data_dir), expected)


def test_loss_report_reconciles_with_sources(spark, data_dir):
    report = collect_dicts(workflows.source_loss_report(spark, data_dir))
    for source, read_documents in (("api", api_documents), ("json", file_documents)):
        parsed_docs = [
            plain.parse_json_records(text)
            for _, text in read_documents(data_dir, "run_id")
        ]
        validation_counts = Counter(
            plain.verdict(record) for doc in parsed_docs for record in doc or ()
        )
        source_rows = [row for row in report if row["source"] == source]
        assert {
            row["problem"] or "valid": row["extracted"]
            for row in source_rows
            if row["extracted"]
        } == validation_counts
        fetched_rows = [
            row
            for row in source_rows
            if not str(row["problem"]).startswith(("status", "no response"))
        ]
        assert sum(row["unreadable"] for row in fetched_rows) == parsed_docs.count(None)
    assert {row["problem"] for row in report if row["source"] == "csv"} == {
        None,
        "wrong number of fields",
    }


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    exact = sorted(
        collect_tuples(run_duckdb_query(data_dir, quality_sql.EXACT_COLUMN_PROFILE))
    )
    profile = sorted(collect_tuples(quality.raw_column_profile(spark, data_dir)))
    assert [row[:-1] for row in profile] == [row[:-1] for row in exact]
    assert all(
        is_within_tolerance(actual[-1], expected[-1])
        for actual, expected in zip(profile, exact)
    )


def test_distinct_client_estimates_are_within_tolerance(spark, data_dir):
    exact = sorted(
        collect_tuples(run_duckdb_query(data_dir, insights_sql.EXACT_DAILY_CLIENTS))
    )
    estimated = sorted(collect_tuples(insights.daily_distinct_clients(spark, data_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for actual, expected in zip(estimated, exact):
        assert is_within_tolerance(actual[2], expected[2]) and is_within_tolerance(
            actual[3], expected[3]
        )


def test_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_tuples(
            run_duckdb_query(data_dir, insights_sql.SORTED_ENDPOINT_DURATIONS)
        )
    }
    estimated = collect_tuples(insights.endpoint_latency_percentiles(spark, data_dir))
    assert {row[:2] for row in estimated} == set(exact)
    for method, path, request_count, *estimates in estimated:
        durations = exact[method, path]
        tolerance = 1 + 0.005 * request_count
        assert request_count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * request_count
                <= max_rank + tolerance
            )


def test_frequent_messages_are_found_and_counted(spark, data_dir):
    exact = Counter(
        dict(
            collect_tuples(
                run_duckdb_query(data_dir, insights_sql.EXACT_MESSAGE_COUNTS)
            )
        )
    )
    actual = collect_tuples(insights.frequent_log_messages(spark, data_dir))
    total = exact.total()
    assert {row[0] for row in actual} >= {
        text for text, count in exact.items() if count >= total / 100
    }
    for message, occurrences, reported_total in actual:
        assert reported_total == total
        assert exact[message] >= total / 200 >= abs(occurrences - exact[message])


def test_classifier_predicts_expected_level_for_known_patterns(spark, data_dir):
    expected_levels = dict(
        collect_tuples(run_duckdb_query(data_dir, insights_sql.KNOWN_SHAPE_LEVELS))
    )
    predicted = collect_tuples(insights.log_level_classifier(spark, data_dir))
    assert sorted(row[0] for row in predicted) == sorted(expected_levels) and any(
        expected_levels.values()
    )
    for entry_id, level, confidence in predicted:
        assert expected_levels[entry_id] in (None, level) and 0 <= confidence <= 1


def test_small_template_set_covers_all_entries(spark, data_dir):
    templates = collect_dicts(insights.log_template_mining(spark, data_dir))
    entry_count = len(plain.read_rows(data_dir, "log_entries"))
    assert sum(template["entries"] for template in templates) == entry_count
    assert len(templates) < entry_count / 100
