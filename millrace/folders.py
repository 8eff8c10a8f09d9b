"""Path utilities backed by the Hadoop FileSystem API, using Spark's Hadoop configuration."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self.file_system.makeQualified(self.path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_folder(self) -> bool:
        return self.exists() and self.file_system.getFileStatus(self.path).isDirectory()

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob pattern, matches at least one file or directory."""
        return bool(self.file_system.globStatus(self.path))

    def subfolders(self) -> list[str]:
        """Return the sorted names of immediate subdirectories; intended for directories with few entries."""
        if not self.exists():
            return []
        statuses = self.file_system.listStatus(self.path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.path)

    def read_text(self) -> str:
        stream = self.file_system.open(self.path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self.file_system.create(self.path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
