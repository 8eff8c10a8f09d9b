"""File sources. Malformed files and records are reported in a ``problem`` column and never fail the read."""

from collections.abc import Iterator
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim, xxhash64
from pyspark.sql.types import StructType

from millrace.blobs import Tree, read_files
from millrace.folders import Location
from millrace.functions.encodings import DEFAULT_ENCODING
from millrace.operators.envelopes import file_documents, unwrap_envelope
from millrace.sources.listing import find_files, require_path

BYTES_PER_MICRO_BATCH = 64 * 2**30
LINES_PER_BATCH = 4096


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or folder. An explicit schema skips schema inference from the file footers."""
    require_path(spark, path)
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, processing any backlog in bounded micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", BYTES_PER_MICRO_BATCH
    )
    return reader.parquet(folder)


def stream_log_files(
    spark: SparkSession, folder: str, host: str, scrape_job: str
) -> DataFrame:
    """Stream lines from closed log files arriving in a folder, using the ``scraped_lines`` schema.

    ``line_id`` is a hash of the host, file path and line number, so it is stable across reads.
    Spark only discovers the files; tasks read them incrementally, so there is no file size limit.
    """
    root = Location(spark, folder).qualified()

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree(root)
        for batch in batches:
            for row_index, file_name in enumerate(batch["file_name"].to_pylist()):
                with tree.stream(unquote(file_name)) as file:
                    lines = (
                        (
                            line[:-2]
                            if line.endswith(b"\r\n")
                            else line.removesuffix(b"\n")
                        )
                        for line in file
                    )
                    for chunk in batched(enumerate(lines), LINES_PER_BATCH):
                        file_metadata = batch.select(["file_path", "read_at"]).take(
                            [row_index] * len(chunk)
                        )
                        line_numbers, line_values = map(pa.array, zip(*chunk))
                        yield file_metadata.append_column(
                            "number", line_numbers
                        ).append_column("line", line_values)

    reader = spark.readStream.format("binaryFile").option(
        "maxBytesPerTrigger", BYTES_PER_MICRO_BATCH
    )
    source_df = reader.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(folder)
    files_df = source_df.selectExpr(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_modification_time AS read_at",
    )
    lines_df = files_df.mapInArrow(
        read_lines, "file_path string, read_at timestamp_ltz, number long, line binary"
    )
    return lines_df.select(
        xxhash64(lit(host), "file_path", col("number").cast("int")).alias("line_id"),
        "read_at",
        lit(host).alias("host"),
        lit(scrape_job).alias("scrape_job"),
        "file_path",
        lit(None)
        .cast("struct<name:string,service:string,project:string>")
        .alias("container_meta"),
        col("line").cast("string"),
    )


def read_json(
    spark: SparkSession, path: str, encoding: str | Column = DEFAULT_ENCODING
) -> DataFrame:
    """Read files containing one JSON document each and extract their records with ``unwrap_envelope``.

    ``encoding`` may be an expression over a file's ``path``. Empty files are reported as malformed.
    """
    listing = find_files(spark, path)
    files_df = read_files(listing.files, listing.root, {"content": col("path")})
    return unwrap_envelope(
        file_documents(files_df, lit(encoding)).drop("path", "size_bytes")
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 JSON Lines files, which are splittable at any size. Output matches :func:`read_json`."""
    require_path(spark, path)
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        trim("value") != ""
    )
    return unwrap_envelope(
        lines_df.select(
            col("_metadata.file_path").alias("file"), col("value").alias("body")
        )
    )
