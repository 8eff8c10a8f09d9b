"""Data profiling for the landing table: column statistics, schema drift, defects and late arrivals."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    octet_length,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from millrace.functions.json_values import as_members, json_kind
from millrace.functions.numbers import finite
from millrace.functions.sketches import distinct_sketch
from millrace.functions.times import utc_date, parse_timestamp_ntz
from millrace.operators.models import RECORD_TYPES, RECORD_VERSION_COLUMNS
from millrace.operators.ordering import with_neighbors
from millrace.scratch import checkpoint_rows

DEFECT_TARGET_PERCENT = 1


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute completeness, string lengths and an approximate distinct count per column in one scan."""
    profiles = []
    for name in columns:
        text = col(name).cast("string")
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(col(name).isNull()).alias("null_count"),
                F.min(length(text)).alias("min_length"),
                F.max(length(text)).alias("max_length"),
                hll_sketch_estimate(distinct_sketch(text)).alias("distinct_values"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def profile_schema_drift(records: DataFrame) -> DataFrame:
    """Report the frequency and first and last load times of each top-level field and JSON type pair."""
    fields = records.filter(col("record").isNotNull()).select(
        "loaded_at",
        posexplode_outer(as_members("record")).alias("index", "member", "content"),
    )
    # Every record, even an empty one, explodes to exactly one first row. Counting those avoids a second scan.
    is_first_row = zeroifnull("index") == 0
    counts = checkpoint_rows(
        fields.groupBy("member", json_kind("content").alias("kind")).agg(
            count("*").alias("records"),
            count_if(is_first_row).alias("first_rows"),
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
        )
    )
    share = col("records") / counts.agg(F.sum("first_rows")).scalar()
    return counts.dropna(subset="member").select(
        "member", "kind", "records", share.alias("share"), "first_seen", "last_seen"
    )


def compute_defect_rate(
    cleaned: DataFrame, target_percent: int = DEFECT_TARGET_PERCENT
) -> DataFrame:
    """Compute the rate of cleaned records lacking a valid id, timestamp, value or type per UTC load date."""
    defect_checks = {
        "missing_id": col("id").isNull(),
        "bad_time": col("date").isNull(),
        "bad_value": finite(col("value")).isNull(),
        "bad_type": ~col("type").isin(*RECORD_TYPES).eqNullSafe(True),
    }
    record_count = count("*")
    defective_count = count_if(reduce(or_, defect_checks.values()))
    return cleaned.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        record_count.alias("records"),
        *[count_if(condition).alias(name) for name, condition in defect_checks.items()],
        defective_count.alias("defective"),
        (defective_count / record_count).alias("error_rate"),
        (defective_count * 100 < record_count * target_percent).alias("meets_goal"),
    )


def find_late_arrival_dates(raw: DataFrame, grace_days: int = 1) -> DataFrame:
    """Return the event dates with records that arrived more than ``grace_days`` days later."""
    dated = raw.select(
        parse_timestamp_ntz(col("timestamp")).cast("date").alias("date"), "loaded_at"
    )
    delay_days = datediff(utc_date("loaded_at"), "date")
    daily_stats = dated.groupBy("date").agg(
        count("*").alias("records"),
        count_if(delay_days > grace_days).alias("late_records"),
        F.max(delay_days).alias("max_delay_days"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return daily_stats.filter(col("late_records") > 0)


def build_version_history(raw: DataFrame) -> DataFrame:
    """Return every loaded version of each record id with its validity interval.

    ``change`` is ``new`` for an id's first version, ``repeat`` if timestamp, value and type match the
    previous version, and ``update`` otherwise. ``valid_to`` is null for the current version.
    """
    payload = struct("timestamp", "value", "type")
    versions = raw.filter(col("id").isNotNull()).select(
        "id",
        *RECORD_VERSION_COLUMNS,
        struct("loaded_at", payload.alias("content")).alias("landing"),
    )
    change_type = (
        when(col("before").isNull(), "new")
        .when(col("before.content") == col("landing.content"), "repeat")
        .otherwise("update")
    )
    return with_neighbors(versions, ["id"], RECORD_VERSION_COLUMNS, "landing").select(
        "id",
        "row_id",
        "landing.content.*",
        change_type.alias("change"),
        col("loaded_at").alias("valid_from"),
        col("after.loaded_at").alias("valid_to"),
    )


def compute_column_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact row, null and string byte counts per column to reconcile two copies of a table."""

    def build_totals(position: int, name: str, dtype: str) -> Column:
        column = col(f"`{name}`")
        text_bytes = (
            zeroifnull(F.sum(octet_length(column)))
            if dtype == "string"
            else lit(None).cast("bigint")
        )
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("null_count"),
            text_bytes.alias("text_bytes"),
        )

    column_totals = array(
        *[
            build_totals(position, *field)
            for position, field in enumerate(df.dtypes, start=1)
        ]
    )
    return df.agg(column_totals.alias("columns")).select(inline("columns"))
