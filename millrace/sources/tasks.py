"""Tune scan parallelism when the file layout would produce a poor task count."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from millrace.folders import Location


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition a Parquet table if it has too few row groups to use the available cores.

    Row groups are not splittable, so the shuffle pays off before expensive work such as JSON
    parsing. At most a few footers are read, and large tables are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if _has_min_row_groups(df.sparkSession, path, min(num_cores // 2, 32)):
        return df
    return df.repartition(num_cores)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of a scan's files from plan statistics, without reading them."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def count_files(df: DataFrame) -> int:
    """Count the files in a single-table scan after partition pruning, without running a job."""
    leaf = df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    return (
        leaf.selectedPartitions().totalNumberOfFiles()
        if leaf.nodeName().startswith("Scan parquet")
        else 0
    )


def _has_min_row_groups(spark: SparkSession, path: str, min_row_groups: int) -> bool:
    location = Location(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    if not location.exists():
        return True
    entries = location.file_system.listStatusIterator(location.path)
    row_group_count = 0
    while row_group_count < min_row_groups and entries.hasNext():
        entry = entries.next()
        if entry.isDirectory():
            return True
        if not entry.getPath().getName().startswith(("_", ".")):
            file = parquet.util.HadoopInputFile.fromStatus(
                entry, location.file_system.getConf()
            )
            with closing(parquet.ParquetFileReader.open(file)) as reader:
                row_group_count += reader.getRowGroups().size()
    return row_group_count >= min_row_groups
