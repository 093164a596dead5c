"""File utilities for any file system that Spark can read and write."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import RECOMMENDED_SETTINGS, default_settings

# Vector elements rarely repeat, so disable Parquet dictionary encoding for them.
PARQUET_OPTIONS = {"parquet.enable.dictionary#features.list.element": "false"}
# Readers decode thousands of rows from a row group at once, so use small row groups for paginated, unbounded lists.
PAGED_LIST_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.block.row.count.limit": "500",
    "parquet.page.size.row.check.min": "10",
}


class Folder:
    """A directory on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._path_class(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._path_class(self / name)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._entry(name))

    def names_in(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def bytes_in(self, name: str) -> int:
        return self._files.getContentSummary(self._entry(name)).getLength()

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint built from the file count, total size and modification time.

        It changes when a file is rewritten, or when a subdirectory is rewritten by Spark or gains or loses files.
        """
        summary = self._files.getContentSummary(self._entry(name))
        tracked_files = [
            entry for entry in (name, f"{name}/_SUCCESS") if self.has_file(entry)
        ]
        mtimes = [
            self._files.getFileStatus(self._entry(entry)).getModificationTime()
            for entry in tracked_files
        ]
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, written at {mtimes}"

    def write_rows(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a DataFrame as Parquet to a new subdirectory; fail if the path already exists."""
        options = PARQUET_OPTIONS | (
            PAGED_LIST_OPTIONS if "first_pos" in df.columns else {}
        )
        with default_settings(df.sparkSession, RECOMMENDED_SETTINGS):
            df.write.options(**options).parquet(
                self / name, partitionBy=list(partition_by) or None
            )

    def create_folder(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if the path already exists."""
        temp_path = self._entry(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(self / name)

    def remove(self, name: str) -> None:
        self._files.delete(self._entry(name), True)

    def remove_on_exit(self, name: str) -> None:
        self._files.deleteOnExit(self._entry(name))
