"""Bulk upload, listing and download for an object store backed by a directory on any file system.

Each object is stored at ``<shard>/<bucket>/<key>@data``. A ``<key>@meta`` sidecar file holds its bucket,
key, content type and version. The shard is a hash of bucket and key, so listing is balanced across tasks
even when objects are skewed toward one bucket or directory. Names are URL-encoded, which frees four
characters as markers: ``@`` starts the suffix, ``~`` escapes a segment that a file system would drop or
resolve, ``=`` continues an overlong segment in a subdirectory, and ``!`` starts the digest that replaces
the end of an overlong path.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    get,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substring_index,
    to_json,
    try_url_decode,
    unix_micros,
    url_encode,
    when,
    xxhash64,
)

from millrace.blobs import list_files, read_files, write_files
from millrace.operators.rows import get_latest_per_key

DEFAULT_CONTENT_TYPE = "application/octet-stream"

# Both values are part of the storage layout: a store must be read with the values it was written with.
NUM_SHARDS = 1024
_MAX_PATH_CHARS = 700

_DATA, _META = "@data", "@meta"
_KEY_COLUMNS = ("bucket_name", "object_name")
_META_SCHEMA = (
    "bucket_name string, object_name string, content_type string, version array<bigint>"
)


def upload_rejection_reason() -> Column:
    """Return the reason an upload is rejected, or null if it is valid."""
    reason = when(col("content").isNull(), "no content")
    for column in _KEY_COLUMNS:
        name = col(column)
        reason = (
            reason.when(name.isNull() | (name == ""), f"empty {column}")
            .when(name.startswith("/"), f"absolute {column}")
            .when(array_contains(split(name, "/"), ".."), f"parent segment in {column}")
        )
    return reason


def refused_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads that :func:`write_objects` rejects, each with its ``reason``."""
    return uploads.select(
        "upload_id", *_KEY_COLUMNS, upload_rejection_reason().alias("reason")
    ).dropna(subset="reason")


def write_objects(uploads: DataFrame, store: str) -> int:
    """Upsert the latest valid upload for each key, creating buckets as needed.

    Returns the number of objects written. An existing object is overwritten unless its version is
    newer, so calls can be made in any order.
    """
    latest = get_latest_per_key(
        uploads.filter(upload_rejection_reason().isNull()),
        _KEY_COLUMNS,
        ["uploaded_at", "upload_id"],
    )
    path = _path(
        pmod(xxhash64(*_KEY_COLUMNS), lit(NUM_SHARDS)),
        col("bucket_name"),
        col("object_name"),
    )
    versioned = latest.withColumns(
        {
            "stem": _truncate_path(path, concat(lit("/!"), sha2(path, 256))),
            "content_type": coalesce("content_type", lit(DEFAULT_CONTENT_TYPE)),
            "version": array(unix_micros("uploaded_at"), "upload_id"),
        }
    )
    with_stored_meta = read_files(
        versioned, store, {"meta": concat("stem", lit(_META))}, missing_ok=True
    )
    upserts = with_stored_meta.filter(
        col("meta").isNull() | (col("version") >= _parse_metadata()["version"])
    )
    # Write the data file last so that every listed object already has its metadata.
    meta = to_json(struct(*_KEY_COLUMNS, "content_type", "version")).cast("binary")
    files = explode(create_map(lit(_META), meta, lit(_DATA), "content")).alias(
        "suffix", "content"
    )
    return (
        write_files(
            upserts.select("stem", files).withColumn("path", concat("stem", "suffix")),
            store,
        )
        // 2
    )


def list_objects(
    spark: SparkSession, store: str, bucket: str, prefix: str | None = None
) -> DataFrame:
    """List ``object_name`` and ``size_bytes`` for a bucket's objects, optionally filtered by key prefix."""
    if not bucket:
        raise ValueError("A bucket name is required")
    return _scan_objects(spark, store, bucket, prefix or "").select(
        "object_name", "size_bytes"
    )


def read_objects(
    spark: SparkSession,
    store: str,
    bucket: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Download objects with their ``content_type`` and ``content``. Reads the whole store by default."""
    if bucket == "":
        raise ValueError("A bucket name cannot be empty")
    paths = {"meta": concat("stem", lit(_META)), "content": concat("stem", lit(_DATA))}
    objects = read_files(
        _scan_objects(spark, store, bucket, prefix or ""), store, paths
    )
    return objects.select(
        *_KEY_COLUMNS,
        _parse_metadata()["content_type"].alias("content_type"),
        "content",
    )


def _scan_objects(
    spark: SparkSession, store: str, bucket: str | None, prefix: str
) -> DataFrame:
    shard = col("id")
    prefix_dir, sep, _ = prefix.rpartition("/")
    if bucket is None:
        scan_root = shard.cast("string")
    else:
        scan_root = _truncate_path(
            _path(shard, lit(bucket), lit(prefix_dir if sep else None).cast("string")),
            lit(""),
        )
    num_partitions = min(NUM_SHARDS, spark.sparkContext.defaultParallelism)
    files = list_files(
        spark.range(NUM_SHARDS, numPartitions=num_partitions).select(
            scan_root.alias("folder")
        ),
        store,
    )
    stems = files.filter(col("path").endswith(_DATA)).withColumn(
        "stem", substring_index("path", "@", 1)
    )

    # Only truncated paths need a metadata read to recover the bucket and key.
    meta_path = when(col("stem").contains("!"), concat("stem", lit(_META)))
    path_parts = split(regexp_replace("stem", "=/|~", ""), "/", 3)
    key_cols = {
        name: coalesce(_parse_metadata()[name], try_url_decode(get(path_parts, index)))
        for index, name in enumerate(_KEY_COLUMNS, 1)
    }
    objects = (
        read_files(stems, store, {"meta": meta_path})
        .withColumns(key_cols)
        .select(*_KEY_COLUMNS, "size_bytes", "stem")
    )
    in_bucket = lit(True) if bucket is None else col("bucket_name") == bucket
    return objects.filter(in_bucket & col("object_name").startswith(prefix))


def _parse_metadata() -> Column:
    return from_json(col("meta").cast("string"), _META_SCHEMA)


def _path(shard: Column, bucket: Column, key: Column) -> Column:
    encoded_key = replace(url_encode(key), lit("%2F"), lit("/"))
    path = concat_ws("/", shard.cast("string"), url_encode(bucket), encoded_key)
    escaped = regexp_replace(path, r"/(?=\.{0,2}(?:/|\z))", "/~")
    return regexp_replace(escaped, "([^/]{200})", "$1=/~")


def _truncate_path(path: Column, suffix: Column) -> Column:
    """Fit an overlong path to file system limits by keeping its leading directories and appending ``suffix``."""
    leading_dirs = regexp_replace(path.substr(1, _MAX_PATH_CHARS + 1), r"/[^/]*\z", "")
    return when(length(path) > _MAX_PATH_CHARS, concat(leading_dirs, suffix)).otherwise(
        path
    )
