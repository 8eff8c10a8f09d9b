"""Tests for lineage and run metrics against brute-force reference implementations."""

import random
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from millrace.operators import lineage, runs
from tests.support.build import timestamp_at, table
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples

RUN_IDS = range(1, 61)


@pytest.fixture(params=[1, 2])
def history(spark, request):
    """Build a lineage graph of mostly forward edges, plus cycles, self-loops and edges to unknown runs."""
    rng = random.Random(request.param)
    failed_ids = set(rng.sample(RUN_IDS, 4))
    edges = [sorted(rng.sample(range(63), 2)) for _ in range(80)] + [
        [50, 50],
        [45, 40],
        [40, 45],
    ]
    run_rows = [
        {"status": "failed" if run_id in failed_ids else "success"}
        for run_id in RUN_IDS
    ]
    input_rows = [{"upstream_run_id": src, "run_id": dst} for src, dst in edges * 2]
    upstreams = {
        run_id: {src for src, dst in edges if dst == run_id and src in RUN_IDS}
        for run_id in RUN_IDS
    }
    return (
        table(spark, "workflow_runs", run_rows),
        table(spark, "run_inputs", input_rows),
        upstreams,
        failed_ids,
    )


def test_downstream_runs_report_nearest_failed_run(history):
    runs_df, inputs_df, upstreams, failed_ids = history
    visited = {run_id: (0, run_id) for run_id in failed_ids}
    for hops in count(1):
        frontier = {
            run_id: (
                hops,
                min(
                    visited[upstream_id][1]
                    for upstream_id in upstreams[run_id] & visited.keys()
                ),
            )
            for run_id in RUN_IDS
            if run_id not in visited and upstreams[run_id] & visited.keys()
        }
        if not frontier:
            break
        visited |= frontier
    actual_df = lineage.find_downstream_runs(
        runs_df, inputs_df, col("status") == "failed"
    )
    assert_rows_equal(
        actual_df,
        [(run_id, *nearest_failure) for run_id, nearest_failure in visited.items()],
    )


def test_backfill_waves_respect_dependencies_and_block_on_cycles(history):
    runs_df, inputs_df, upstreams, _ = history
    waves = {}
    for wave in range(len(RUN_IDS)):
        waves |= {
            run_id: wave
            for run_id in RUN_IDS
            if run_id not in waves and upstreams[run_id] <= waves.keys()
        }
    expected = [(run_id, waves.get(run_id), run_id not in waves) for run_id in RUN_IDS]
    assert_rows_equal(lineage.assign_backfill_waves(runs_df, inputs_df), expected)


def test_long_retry_chains_are_followed_and_cycles_ignored(spark):
    chain = [{"status": "failed", "retry_of": 9999}]
    chain += [
        {"retry_of": run_id - 1, "start_time": timestamp_at(seconds=run_id)}
        for run_id in range(2, 701)
    ]
    cycles = [{"retry_of": run_id} for run_id in (701, 703, 702, 705, 706, 704, 706)]
    branches = [
        {"status": "canceled"},
        {"retry_of": 708},
        {"retry_of": 708, "status": "failed"},
    ]
    outcomes_df = lineage.summarize_retry_chains(
        table(spark, "workflow_runs", chain + cycles + branches)
    )
    assert_rows_equal(
        outcomes_df, [(1, 700, 700, "success", True), (708, 3, 710, "failed", False)]
    )


def test_exactly_99_percent_success_misses_reliability_target(spark):
    run_rows = [{"started_by": "schedule"}] * 99 + [
        {"started_by": "schedule", "status": "failed"}
    ]
    run_rows += [{"started_by": "retry", "status": "started"}]
    report_df = runs.compute_reliability(
        table(spark, "workflows", [{}, {}]), table(spark, "workflow_runs", run_rows)
    )
    assert_rows_equal(
        report_df,
        [(1, 100, 99, 0.99, False, 101, "started"), (2, 0, 0, None, None, None, None)],
    )


def test_single_error_can_fail_run_without_alert(spark):
    workflows_df = table(
        spark, "workflows", [{"error_threshold": 1, "fail_on_error": True}]
    )
    runs_df = table(spark, "workflow_runs", [{}, {}, {}, {"workflow_id": 9}])
    raw_df = table(
        spark, "raw_workflow_data", [{"run_id": run_id} for run_id in (1, 2, 2, 4)]
    )
    report_df = runs.count_errors_per_run(
        raw_df.withColumn("verdict", lit("invalid")), runs_df, workflows_df
    )
    assert sorted(collect_tuples(report_df)) == [
        (1, 1, 1, False, True),
        (2, 2, 1, True, True),
        (3, 0, 1, False, False),
        (4, 1, 100, False, False),
    ]


def test_duration_model_matches_least_squares_fit(spark):
    row_counts = [0, 1, 2, 3, 4, 5, 2]
    durations = [10, 12, 14, 16, 18, 20, 90]
    run_rows = [{"end_time": timestamp_at(seconds=duration)} for duration in durations]
    run_rows += [
        {"workflow_id": 2, "end_time": timestamp_at(seconds=duration)}
        for duration in (1, 2, 0)
    ]
    raw_rows = [
        {"run_id": run_id}
        for run_id, row_count in enumerate(row_counts, 1)
        for _ in range(row_count)
    ]
    model_df = runs.fit_duration_model(
        table(spark, "workflow_runs", run_rows),
        table(spark, "raw_workflow_data", raw_rows),
    )
    rows = collect_dicts(model_df.orderBy("run_id"))
    fitted_durations = np.polyval(np.polyfit(row_counts, durations, 1), row_counts)
    assert [row["expected_seconds"] for row in rows] == pytest.approx(
        [*fitted_durations, 1.5, 1.5]
    )
    assert [row["run_id"] for row in rows if row["slow"]] == [7]
