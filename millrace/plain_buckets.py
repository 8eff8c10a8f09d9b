"""List and download buckets written by external tools as plain files at ``<bucket>/<key>``.

Names are treated literally, with no decoding or glob expansion. Hidden and empty files are included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from millrace.blobs import copy_files, list_files, one_folder
from millrace.folders import Location


def list_plain_objects(
    spark: SparkSession,
    store: str,
    bucket: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """List the objects whose key starts with ``prefix``, in one bucket or across all buckets.

    Returns ``bucket_name``, ``object_name``, ``size_bytes`` and the ``path`` relative to the store.
    """
    if bucket == "":
        raise ValueError("A bucket name cannot be empty")
    prefix = prefix or ""

    def may_match(path: str) -> bool:
        bucket_name, _, key = path.partition("/")
        return bucket in (None, bucket_name) and (
            not key or key.startswith(prefix) or prefix.startswith(f"{key}/")
        )

    path_parts = split("path", "/", 2)
    objects = list_files(one_folder(spark), store, may_match).select(
        get(path_parts, 0).alias("bucket_name"),
        get(path_parts, 1).alias("object_name"),
        "size_bytes",
        "path",
    )
    return objects.filter(col("object_name").startswith(prefix))


def download_plain_objects(
    spark: SparkSession,
    store: str,
    target: str,
    bucket: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Copy matching objects to the same paths under ``target`` and return the :func:`list_plain_objects` listing."""
    source_uri, target_uri = (
        Location(spark, directory).qualified() + "/" for directory in (store, target)
    )
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ValueError(
            "The store and the target folder must lie apart, or the download would change the store"
        )
    objects = list_plain_objects(spark, store, bucket, prefix)
    copy_files(objects, store, target)
    return objects
