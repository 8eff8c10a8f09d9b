"""KPIs and time series for the workflow dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    ceil,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from millrace.functions.times import utc_date
from millrace.operators.cleaning import VALID

PAGE_SIZE = 5
RECENT_DAYS = 5


def rank_by_date_desc(daily: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to a DataFrame with one row per date, newest first and nulls last.

    The row count is bounded by the number of dates, not data volume, so an unpartitioned window is safe.
    """
    window = Window.orderBy(desc_nulls_last("date"))
    return daily.withColumn("position", row_number().over(window).cast("long"))


def compute_summary_kpis(summary: DataFrame) -> DataFrame:
    """Return a single row of KPIs. ``average_value`` is the unweighted mean of the daily means."""
    return summary.agg(
        zeroifnull(F.sum("record_count")).alias("total_records"),
        zeroifnull(F.sum("type1_count")).alias("type1_records"),
        zeroifnull(F.sum("type2_count")).alias("type2_records"),
        avg("average_value").alias("average_value"),
    )


def compute_type_breakdown(summary: DataFrame) -> DataFrame:
    """Compute the daily breakdown of the two known types, excluding other types from the total."""
    total = col("type1_count") + col("type2_count")
    breakdown = summary.select(
        "date",
        "type1_count",
        "type2_count",
        total.alias("total_count"),
        (try_divide("type1_count", total) * 100).alias("type1_percent"),
        (try_divide("type2_count", total) * 100).alias("type2_percent"),
    )
    return rank_by_date_desc(breakdown)


def paginate_summaries(
    summary: DataFrame, page_size: int = PAGE_SIZE, page: int | None = None
) -> DataFrame:
    """Add ``position`` and ``page`` to daily summaries, newest first, optionally filtering to one page."""
    if page_size < 1:
        raise ValueError(f"A page holds at least one row, not {page_size}")
    projected = summary.select(
        "date", "record_count", "type1_count", "type2_count", "average_value"
    )
    paginated = rank_by_date_desc(projected).withColumn(
        "page", ceil(col("position") / page_size)
    )
    return paginated if page is None else paginated.filter(col("page") == page)


def compute_daily_success_rate(validated: DataFrame) -> DataFrame:
    """Compute processed, successful and failed record counts and the success rate per UTC load date."""
    processed_count = count("*")
    success_count = count_if(col("verdict") == VALID)
    # Use integer arithmetic for exact half-up rounding; a double can fall just below the midpoint.
    per_mille = call_function(
        "div", success_count * 2000 + processed_count, processed_count * 2
    )
    return validated.groupBy(utc_date("loaded_at").alias("date")).agg(
        processed_count.alias("records_processed"),
        success_count.alias("successful_records"),
        (processed_count - success_count).alias("failed_records"),
        (per_mille.cast("decimal(4,0)") / 10)
        .cast("decimal(4,1)")
        .alias("success_rate"),
    )


def success_kpis(daily: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """Compute total records and the unweighted mean daily success rate, overall and for the latest dates."""
    scopes = {
        "all": lit(True),
        f"last_{recent_days}_days": col("position") <= recent_days,
    }
    kpis = [
        struct(
            lit(scope).alias("scope"),
            count_if(in_scope).alias("days"),
            zeroifnull(F.sum(when(in_scope, col("records_processed")))).alias(
                "total_records"
            ),
            try_divide(
                F.sum(when(in_scope, col("success_rate"))).cast("double"),
                count_if(in_scope),
            ).alias("mean_success_rate"),
        )
        for scope, in_scope in scopes.items()
    ]
    return (
        rank_by_date_desc(daily)
        .agg(array(*kpis).alias("scopes"))
        .select(inline("scopes"))
    )


def count_hourly_value_categories(cleaned: DataFrame) -> DataFrame:
    """Count cleaned records by local date, hour and value category, with their share of the hourly total."""
    counts = cleaned.groupBy("date", "hour", "value_category").agg(
        count("date").alias("records"), count("was_capped").alias("capped")
    )
    hourly_total = F.sum("records").over(Window.partitionBy("date", "hour"))
    # Drop null dates by filtering on the count; filtering on the date would parse each timestamp twice.
    return counts.filter(col("records") > 0).withColumn(
        "share", col("records") / hourly_total
    )
