"""Workflow run metrics: load volume, reliability, freshness and duration."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    regr_slope,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from millrace.functions.times import HOUR, timestamp_literal, to_micros
from millrace.operators.checks import check_error_threshold
from millrace.operators.cleaning import VALID
from millrace.operators.models import count_by_type
from millrace.scratch import checkpoint_rows

RELIABILITY_TARGET_PERCENT = 99

# Runs are ordered by start time, with the run id as a tiebreaker.
RUN_ORDER = ("start_time", "run_id")

# Maps a regex for each recognized cron schedule to its interval in hours.
CRON_INTERVAL_HOURS = {r"\A\d+ \* \* \* \*\z": 1, r"\A\d+ \d+ \* \* \*\z": 24}


def count_loaded_per_run(validated: DataFrame, runs: DataFrame) -> DataFrame:
    """Count valid records per run, in total and by type. Runs with no valid records get zeros."""
    counts = count_by_type(validated.filter(col("verdict") == VALID), by=["run_id"])
    return runs.select("run_id").join(counts, "run_id", "left").fillna(0)


def count_errors_per_run(
    validated: DataFrame, runs: DataFrame, workflows: DataFrame
) -> DataFrame:
    """Count validation failures per run and check them against the workflow's error threshold."""
    error_counts = validated.groupBy("run_id").agg(
        count_if(col("verdict") != VALID).alias("errors")
    )
    return (
        runs.join(error_counts, "run_id", "left")
        .join(workflows, "workflow_id", "left")
        .fillna(0, "errors")
        .transform(check_error_threshold)
        .select("run_id", "errors", "threshold", "alert", "must_fail")
    )


def compute_reliability(
    workflows: DataFrame,
    runs: DataFrame,
    target_percent: int = RELIABILITY_TARGET_PERCENT,
) -> DataFrame:
    """Return each workflow's success rate over finished scheduled runs, along with its latest run."""
    is_scheduled = col("started_by") == "schedule"
    status = col("status")
    run_stats = runs.groupBy("workflow_id").agg(
        count_if(is_scheduled & status.isin("success", "failed")).alias(
            "scheduled_runs"
        ),
        count_if(is_scheduled & (status == "success")).alias("successes"),
        F.max(struct(*RUN_ORDER, "status")).alias("latest"),
    )
    finished_count = col("scheduled_runs")
    success_count = col("successes")
    return workflows.join(run_stats, "workflow_id", "left").select(
        "workflow_id",
        zeroifnull(finished_count).alias("scheduled_runs"),
        zeroifnull(success_count).alias("successes"),
        try_divide(success_count, finished_count).alias("success_rate"),
        when(
            finished_count > 0, success_count * 100 > finished_count * target_percent
        ).alias("meets_goal"),
        col("latest.run_id").alias("latest_run_id"),
        col("latest.status").alias("latest_status"),
    )


def check_freshness(
    workflows: DataFrame,
    runs: DataFrame,
    raw: DataFrame,
    now: datetime,
    grace_periods: int = 2,
) -> DataFrame:
    """Check each workflow's latest load time as of ``now`` against its hourly or daily schedule.

    A workflow is ``overdue`` if it has loaded nothing for more than ``grace_periods`` intervals or has
    never loaded a record, even if all its runs succeeded. ``overdue`` is null without such a schedule.
    """
    loaded = raw.filter(col("loaded_at") <= timestamp_literal(now))
    last_loaded_at = F.max("loaded_at").alias("loaded_at")
    per_run = loaded.groupBy("run_id").agg(last_loaded_at)
    per_workflow = (
        per_run.join(runs, "run_id").groupBy("workflow_id").agg(last_loaded_at)
    )
    period_hours = coalesce(
        *[
            when(col("cron").rlike(pattern), hours)
            for pattern, hours in CRON_INTERVAL_HOURS.items()
        ]
    )
    lag_hours = (
        unix_micros(timestamp_literal(now)) - unix_micros("loaded_at")
    ) / to_micros(HOUR)
    return workflows.join(per_workflow, "workflow_id", "left").select(
        "workflow_id",
        period_hours.alias("period_hours"),
        col("loaded_at").alias("last_loaded_at"),
        lag_hours.alias("silent_hours"),
        when(
            period_hours.isNotNull(),
            lag_hours.isNull() | (lag_hours > period_hours * grace_periods),
        ).alias("overdue"),
    )


def fit_duration_model(
    runs: DataFrame, raw: DataFrame, slow_factor: float = 2.0
) -> DataFrame:
    """Regress duration on loaded row count per workflow and flag successful runs much slower than predicted.

    The least-squares fit uses mergeable aggregates, so a workflow with many runs is fitted in parallel.
    """
    duration_seconds = (unix_micros("end_time") - unix_micros("start_time")) / 1e6
    row_counts = raw.groupBy("run_id").agg(count("*").alias("landed_rows"))
    durations = checkpoint_rows(
        runs.filter(
            (col("status") == "success") & (col("end_time") > col("start_time"))
        )
        .join(row_counts, "run_id", "left")
        .select(
            "run_id",
            "workflow_id",
            zeroifnull("landed_rows").alias("landed_rows"),
            duration_seconds.alias("seconds"),
        )
    )
    row_counts_vary = F.min("landed_rows") < F.max("landed_rows")
    # Checkpointing makes the coefficients a plain join input, so Spark can split a skewed workflow's partition.
    coefficients = checkpoint_rows(
        durations.groupBy("workflow_id").agg(
            avg("landed_rows").alias("mean_rows"),
            avg("seconds").alias("mean_seconds"),
            when(row_counts_vary, regr_slope("seconds", "landed_rows"))
            .otherwise(0)
            .alias("slope"),
        )
    )
    expected_seconds = col("mean_seconds") + col("slope") * (
        col("landed_rows") - col("mean_rows")
    )
    return durations.join(coefficients, "workflow_id").select(
        *durations.columns,
        expected_seconds.alias("expected_seconds"),
        (col("seconds") > slow_factor * expected_seconds).alias("slow"),
    )
