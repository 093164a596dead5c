"""Versioned Parquet tables with atomic commits.

Overwriting a directory in place exposes partial data to readers and loses the table if the job
fails. Instead, each write goes to a new directory under ``data/`` and is then committed by a manifest
under ``versions/`` that lists the table's data directories. Concurrent writers are not supported.
"""

import json
import time
from collections import deque
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, isnull, lit
from pyspark.sql.types import StructType

from reelrank.sources.folder import Folder

# Compact the newest data directories once a table has more than this many.
MAX_FOLDERS = 12
# How long a writer retains its own superseded files so that in-flight reads can finish.
READER_GRACE_SECONDS = 3600


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically within each feed."""

    feed: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data directories and their sizes, oldest first, and each feed's last committed batch."""

    number: int
    schema: dict
    key: list[str]
    newest: list[str]
    folders: dict[str, int] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def holds(self, batch_id: BatchId | None) -> bool:
        return batch_id is not None and batch_id.number <= self.batches.get(
            batch_id.feed, -1
        )


class Table:
    """A table that supports overwrite, append and, if it has a key, upsert.

    Duplicate keys resolve to the row with the highest values in the ``newest`` columns (nulls rank
    lowest), with ties broken by the latest write. Deduplication happens at read time (merge-on-read),
    so write cost depends on the rows written, not on the table size.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._own_files: set[str] = set()
        self._superseded: deque[tuple[float, str]] = deque()

    def version(self) -> TableVersion | None:
        """Return the current version, or None if nothing has been committed."""
        name = self._folder.last_match("versions/*.json")
        return (
            TableVersion(**json.loads(self._folder.read_text(f"versions/{name}")))
            if name
            else None
        )

    def exists(self) -> bool:
        return self.version() is not None

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether the batch is already committed, either as the table's origin or by a later write."""
        version = self.version()
        return version is not None and version.holds(batch_id)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the given version (default: current). Later writes do not affect the result."""
        version = version or self._current()
        df = self._resolve(version, list(version.folders))
        if version.key:
            df = df.filter(isnull("_deleted"))
        return df.select(StructType.fromJson(version.schema).names)

    def replace(
        self,
        df: DataFrame,
        key: Sequence[str] = (),
        order_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        origin: BatchId | None = None,
    ) -> "Table":
        """Overwrite the table with ``df``, recording ``origin`` as its source batch.

        Partitioned tables support only overwrites, not appends or upserts.
        """
        previous = self.version()
        next_number = previous.number + 1 if previous else 0
        folders = self._write(df, partition_by)
        batches = dict([origin] if origin else [])
        self._commit(
            TableVersion(
                next_number,
                df.schema.jsonValue(),
                list(key),
                list(order_by),
                folders,
                batches,
            )
        )
        return self

    def create(
        self,
        df_or_schema: DataFrame | str,
        key: Sequence[str] = (),
        order_by: Sequence[str] = (),
    ) -> "Table":
        """Create the table from a DataFrame, or an empty table from a DDL schema, unless it already exists."""
        if self.exists():
            return self
        if isinstance(df_or_schema, DataFrame):
            return self.replace(df_or_schema, key, order_by)
        self._commit(
            TableVersion(
                0,
                StructType.fromDDL(df_or_schema).jsonValue(),
                list(key),
                list(order_by),
            )
        )
        return self

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a batch exactly once."""
        self._add(df, batch_id)

    def upsert(
        self,
        df: DataFrame,
        batch_id: BatchId | None = None,
        delete_keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, which must have at most one row per key, and delete the rows matching ``delete_keys``."""
        if delete_keys is not None:
            df = df.unionByName(
                delete_keys.withColumn("_deleted", lit(True)), allowMissingColumns=True
            )
        self._add(df, batch_id)

    def unused_files(self) -> list[str]:
        """List unreferenced paths left by earlier or failed runs, for cleanup by an external retention policy."""
        all_paths = {
            f"{subdir}/{name}"
            for subdir in ("data", "versions")
            for name in self._folder.names_in(subdir)
        }
        return sorted(
            self._folder / name
            for name in all_paths - _get_referenced_paths(self._current())
        )

    def _current(self) -> TableVersion:
        version = self.version()
        if version is None:
            raise FileNotFoundError(
                f"no table has been published at {self._folder.path}"
            )
        return version

    def _add(self, df: DataFrame, batch_id: BatchId | None) -> None:
        version = self._current()
        if version.holds(batch_id):
            return
        next_number = version.number + 1
        if version.key:
            df = df.withColumn(
                "_written", lit(next_number).cast("long")
            ).sortWithinPartitions(*version.key)
        folders = version.folders | self._write(df)
        if len(folders) > MAX_FOLDERS:
            folders = self._compact(version, folders)
        batches = version.batches | (
            {batch_id.feed: batch_id.number} if batch_id else {}
        )
        self._commit(
            replace(version, number=next_number, folders=folders, batches=batches)
        )

    def _compact(
        self, version: TableVersion, folders: dict[str, int]
    ) -> dict[str, int]:
        """Compact the newest directories into one, skipping leading ones larger than all newer ones combined."""
        names = list(folders)
        sizes = list(folders.values())
        n_skipped = 0
        while n_skipped < len(names) - 2 and sizes[n_skipped] > sum(
            sizes[n_skipped + 1 :]
        ):
            n_skipped += 1
        df = self._resolve(version, names[n_skipped:])
        df = (
            df.sortWithinPartitions(*version.key)
            if version.key
            else df.hint("rebalance")
        )
        return {name: folders[name] for name in names[:n_skipped]} | self._write(df)

    def _resolve(self, version: TableVersion, folder_names: list[str]) -> DataFrame:
        """Read the given data directories, keeping the latest row per key if the table has a key."""
        schema = (
            StructType.fromJson(version.schema)
            .add("_written", "long")
            .add("_deleted", "boolean")
        )
        if not folder_names:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self._spark.range(1).select(null_columns).limit(0)
        df = self._spark.read.schema(schema).parquet(
            *(self._folder / name for name in folder_names)
        )
        if not version.key or len(folder_names) == 1:
            return df
        order_by = [desc_nulls_last(column) for column in (*version.newest, "_written")]
        row_number = F.row_number().over(
            Window.partitionBy(*version.key).orderBy(*order_by)
        )
        return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")

    def _write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> dict[str, int]:
        name = f"data/{uuid4().hex}"
        self._folder.write_rows(name, df, partition_by)
        self._own_files.add(name)
        return {name: self._folder.bytes_in(name)}

    def _commit(self, version: TableVersion) -> None:
        self._folder.create_text(
            _get_version_path(version), json.dumps(asdict(version))
        )
        self._own_files.add(_get_version_path(version))
        self._clear_own_superseded_files(_get_referenced_paths(version))

    def _clear_own_superseded_files(self, referenced_paths: set[str]) -> None:
        """Delete this writer's superseded files once the grace period has expired.

        This prevents long-running streams from accumulating files. Files from other runs are never deleted.
        """
        now = time.monotonic()
        self._superseded.extend(
            (now, name) for name in self._own_files - referenced_paths
        )
        self._own_files &= referenced_paths
        while self._superseded and now - self._superseded[0][0] >= READER_GRACE_SECONDS:
            self._folder.remove(self._superseded.popleft()[1])


def _get_version_path(version: TableVersion) -> str:
    return f"versions/{version.number:012d}.json"


def _get_referenced_paths(version: TableVersion) -> set[str]:
    return {_get_version_path(version), *version.folders}


def cluster_for_lookup(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows so that filters on the first column can skip most Parquet pages.

    Additional columns allow a skewed key's rows to be spread across multiple files.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)
