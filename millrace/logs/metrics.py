"""Time series metrics over log entries: counts, rates, top-k labels and volume anomalies.

A series has one row per ``step_end`` and label set. Steps are start-exclusive and end-inclusive,
and empty steps are omitted.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from millrace.functions.times import HOUR, to_micros, step_end, utc_date
from millrace.scratch import checkpoint_rows

TOP_LABELS = 5


def count_over_time(
    entries: DataFrame, by: Sequence[str], step: timedelta
) -> DataFrame:
    """Count ``entries`` per step and label set. Supports batch and streaming input."""
    grouped = entries.groupBy(step_end("event_time", step).alias("step_end"), *by)
    return grouped.agg(count("*").alias("entries"))


def sum_by(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the counts per step, grouped by the given labels."""
    return counts.groupBy("step_end", *by).agg(F.sum("entries").alias("entries"))


def add_log_rate(counts: DataFrame, step: timedelta) -> DataFrame:
    """Add a ``rate`` column (entries per second) to per-step counts."""
    return counts.withColumn("rate", col("entries") / step.total_seconds())


def topk_per_step(counts: DataFrame, label: str, k: int = TOP_LABELS) -> DataFrame:
    """Return the top ``k`` labels by count per step, breaking ties by label (ascending, nulls last)."""
    rank_window = Window.partitionBy("step_end").orderBy(
        desc("entries"), asc_nulls_last(label)
    )
    ranked = counts.withColumn("_rank", row_number().over(rank_window))
    return ranked.filter(col("_rank") <= k).drop("_rank")


def get_last_non_null(
    series: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return the latest non-null point of each series."""
    grouped = series.filter(col(value_col).isNotNull()).groupBy(*by)
    return grouped.agg(
        F.max("step_end").alias("step_end"),
        max_by(value_col, "step_end").alias(value_col),
    )


def compute_delivery_lag(
    entries: DataFrame, late_threshold: timedelta = HOUR
) -> DataFrame:
    """Compute redelivery counts and ingestion lag per host.

    ``late_entries`` counts entries whose lag exceeds ``late_threshold``. A live panel covering that
    time range would never have shown them.
    """
    lag = unix_micros("received_at") - unix_micros("event_time")
    deliveries = entries.groupBy("host", "entry_id", lag.alias("lag")).agg(
        count("*").alias("copies")
    )
    return deliveries.groupBy("host").agg(
        count("*").alias("entries"),
        count_if(col("copies") > 1).alias("redelivered"),
        count_if(col("lag") > to_micros(late_threshold)).alias("late_entries"),
        (avg("lag") / 1e6).alias("mean_lag_seconds"),
        (F.max("lag") / 1e6).alias("max_lag_seconds"),
    )


def detect_volume_anomalies(
    entries: DataFrame, label: str, baseline_end: date, z_threshold: int = 3
) -> DataFrame:
    """Compare each label's hourly volume with its baseline for that hour of the day.

    Only days with at least one labeled entry are considered. Days before ``baseline_end`` provide
    ``expected`` (the mean) and ``spread`` (the standard deviation, floored at 1). Every hour of the
    remaining days is scored, including empty hours, and is flagged as an ``anomaly`` if its absolute
    z-score exceeds ``z_threshold``.
    """
    hour = pmod(floor(unix_seconds("event_time") / 3600), lit(24)).cast("int")
    counts = checkpoint_rows(
        entries.filter(col(label).isNotNull())
        .groupBy(label, utc_date("event_time").alias("day"), hour.alias("hour"))
        .agg(count("*").alias("entries"))
    )
    is_baseline = col("day") < baseline_end
    days = counts.select("day").distinct()
    calendar = days.agg(
        struct(
            count_if(is_baseline).alias("learned"),
            collect_list(when(~is_baseline, col("day"))).alias("judged"),
        )
    )

    # Integer sums avoid rounding errors for an hour that falls exactly on the threshold.
    decimal_count = zeroifnull("entries").cast("decimal(18,0)")
    baseline = (
        counts.filter(is_baseline)
        .groupBy(label, "hour")
        .agg(
            F.sum(decimal_count).alias("total"),
            F.sum(decimal_count * decimal_count).alias("squares"),
        )
    )
    n = col("calendar.learned")
    total = zeroifnull("total")
    sum_squares = zeroifnull("squares")
    scaled_variance = greatest(n * sum_squares - total * total, n * n)
    scaled_deviation = n * decimal_count - total
    return (
        counts.select(label)
        .distinct()
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(baseline, [label, "hour"], "left")
        .withColumn("calendar", calendar.scalar())
        .withColumn("day", explode(when(n > 0, col("calendar.judged"))))
        .join(counts, [label, "day", "hour"], "left")
        .select(
            label,
            timestamp_seconds(
                (unix_date("day").cast("long") * 24 + col("hour")) * 3600
            ).alias("hour_start"),
            zeroifnull("entries").alias("entries"),
            (total.cast("double") / n).alias("expected"),
            (sqrt(scaled_variance) / n).alias("spread"),
            (
                scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2
            ).alias("anomaly"),
        )
    )
