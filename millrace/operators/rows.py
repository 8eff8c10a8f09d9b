"""Row selection helpers: deduplication, latest version per key, top N per group, and semi/anti joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

TOP_MERGE_TASKS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates. Column names come from the first."""
    return reduce(lambda left, right: left.union(right), dfs)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def drop_duplicate_rows(
    df: DataFrame, subset: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Deduplicate on ``subset``, keeping the row with the lowest ``tiebreaker`` and adding a ``copies`` count."""
    other_columns = [name for name in df.columns if name not in (*subset, tiebreaker)]
    deduplicated = df.groupBy(*subset).agg(
        F.min(tiebreaker).alias(tiebreaker),
        *[min_by(name, tiebreaker).alias(name) for name in other_columns],
        count("*").alias("copies"),
    )
    return deduplicated.select(*df.columns, "copies")


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_columns``.

    Uses an aggregate instead of a window so that keys with many versions are reduced before the shuffle.
    """
    payload = struct(*[name for name in df.columns if name not in key_columns])
    latest = df.groupBy(*key_columns).agg(
        max_by(payload, struct(*version_columns)).alias("_latest")
    )
    return latest.select(*key_columns, "_latest.*").select(*df.columns)


def get_top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``position``.

    Each input task keeps its local top rows, up to :data:`TOP_MERGE_TASKS` tasks merge those, and
    only the merged candidates reach the final ranking. No task ever holds an entire large group.
    """
    if limit < 0:
        raise ValueError(f"The number of rows cannot be negative: {limit}")

    def take_top_n(candidates: DataFrame, *keys: str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn("position", position).filter(
            col("position") <= limit
        )

    salted = df.withColumn("_salt", spark_partition_id() % TOP_MERGE_TASKS)
    return take_top_n(
        take_top_n(salted, *group, "_salt").drop("_salt", "position"), *group
    )


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with a matching key in ``right``, using null-safe equality.

    A range filter on the first key column prunes row groups, and Spark broadcasts the keys if they
    are small enough, so looking up a small batch never shuffles a large table.
    """
    leading_key = col(join_keys[0])
    # Sort and limit, because Spark would merge min and max into one subquery whose fields it cannot push down.
    sort_orders = (leading_key.asc_nulls_last(), leading_key.desc_nulls_last())
    min_key, max_key = (
        right.select(leading_key).orderBy(order).limit(1).scalar()
        for order in sort_orders
    )
    right_keys = right.select(struct(*join_keys).alias("_key")).distinct()
    in_range = left.filter(leading_key.isNull() | leading_key.between(min_key, max_key))
    return in_range.join(right_keys, struct(*join_keys) == col("_key"), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``, using null-safe equality."""
    right_keys = right.select(struct(*join_keys).alias("_key"))
    return left.join(right_keys, struct(*join_keys) == col("_key"), "left_anti")
