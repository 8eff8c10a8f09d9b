"""Helpers for reading training corpus tables and materializing intermediate results."""

from collections.abc import Callable
from contextlib import ExitStack
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, struct, xxhash64

from millrace.scratch import materialize, staged
from millrace.session import session_settings
from millrace.sources.tables import table_path
from millrace.sources.tasks import estimate_size_bytes, repartition_for_parallelism

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MIN_REPARTITION_BYTES = 2 * 2**20

_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are no longer needed once the intermediate table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("open_steps", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``, repartitioning as needed to use the available cores."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return (
        repartition_for_parallelism(df, path)
        if estimate_size_bytes(df) > _MIN_REPARTITION_BYTES
        else df
    )


def store(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage, so it survives executor loss, and read it back."""
    with session_settings(df.sparkSession, _STORE_SETTINGS):
        cleanup_stack = _CLEANUP_STACK.get()
        return (
            materialize(df)
            if cleanup_stack is None
            else cleanup_stack.enter_context(staged(df))
        )


def store_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it stored."""
    with ExitStack() as cleanup_stack:
        token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            result = compute()
        finally:
            _CLEANUP_STACK.reset(token)
        return store(result)


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ID and deduplicate by ID, keeping the row with the greatest ``content_col``.

    Only the IDs are shuffled unless duplicates exist.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    dedup_window = Window.partitionBy(f"row.{id_col}").orderBy(
        desc(f"row.{content_col}"), col("row").cast("string")
    )
    ranked = df.select(struct("*").alias("row")).withColumn(
        "rank", row_number().over(dedup_window)
    )
    return ranked.filter("rank = 1").select("row.*")


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by ID."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    )


def sample_rows(df: DataFrame, id_col: str, limit: int, seed: int) -> DataFrame:
    """Deterministically sample at most ``limit`` rows for model fitting by hashing their unique ID."""
    id_hash = xxhash64(id_col, lit(seed))
    # Prefilter so that only about twice the limit is sorted, regardless of the number of tasks.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    candidates = df.select(id_hash.alias("luck")).filter(
        col("luck") <= min(int(fraction * 2**64) - 2**63, 2**63 - 1)
    )
    return df.filter(
        id_hash
        <= lit(candidates.orderBy("luck").limit(limit).agg(F.max("luck")).first()[0])
    )
