"""Replay recorded data to rerun a job on its historical input.

Stored rows are replayed as a stream, and stored uploads as files.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from millrace.blobs import write_files
from millrace.folders import Location
from millrace.functions.encodings import DEFAULT_ENCODING, encoding_name
from millrace.functions.times import timestamp_literal
from millrace.scratch import create_temp_dir
from millrace.sources.files import stream_parquet

LANDING_BUCKET = "landing"


def replay_as_stream(
    df: DataFrame,
    arrival_col: str,
    restart_times: Sequence[datetime],
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Write rows to a folder in batches ordered by ``arrival_col``, running a query after each batch.

    ``start_query`` must start a query that terminates after processing all available data. The query
    is restarted at each of the ``restart_times`` and resumes from its checkpoint.
    """
    input_dir = create_temp_dir(df.sparkSession, "inbox")
    for start_time, end_time in pairwise([None, *sorted(restart_times), None]):
        batch_df = (
            df
            if start_time is None
            else df.filter(col(arrival_col) >= timestamp_literal(start_time))
        )
        batch_df = (
            batch_df
            if end_time is None
            else batch_df.filter(col(arrival_col) < timestamp_literal(end_time))
        )
        batch_df.write.parquet(input_dir, mode="append")
        start_query(
            stream_parquet(df.sparkSession, input_dir, df.schema)
        ).awaitTermination()


def filter_landed_uploads(uploads_df: DataFrame, content_type: str) -> DataFrame:
    """Return uploads in the landing bucket with the given content type and non-null content."""
    return uploads_df.filter(
        (col("bucket_name") == LANDING_BUCKET)
        & (col("content_type") == content_type)
        & col("content").isNotNull()
    )


def replay_as_files(uploads_df: DataFrame, folder: str, extension: str) -> None:
    """Write each upload's bytes to ``<folder>/<encoding>/<upload_id>.<extension>``."""
    Location(uploads_df.sparkSession, f"{folder}/{DEFAULT_ENCODING}").make_folder()
    encoding = coalesce(encoding_name(col("text_encoding")), lit("unknown"))
    path = format_string(f"%s/%d.{extension}", encoding, "upload_id")
    write_files(uploads_df.withColumn("path", path), folder)


def extract_upload_id(file_path: Column | str) -> Column:
    """Extract the upload ID from the path of a file written by :func:`replay_as_files`."""
    return regexp_extract(file_path, r"/(-?\d+)\.\w+\z", 1).cast("long")
