"""Scratch tables stored in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import default_settings
from reelrank.sources.folder import Folder

# Shuffle files are not needed once the table is written. By default, Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table that is deleted when the application exits.

    Unlike caching, this truncates the lineage, survives executor loss and gives the optimizer size statistics.
    """
    folder = get_checkpoint_folder(rows.sparkSession)
    name = f"scratch-{uuid4().hex}"
    materialized_df = _write_and_reload(rows, folder, name)
    folder.remove_on_exit(name)
    return materialized_df


class ScratchTables(AbstractContextManager):
    """Like ``materialize``, but deletes its tables on context exit so loops and streams do not accumulate files."""

    def __init__(self, spark: SparkSession):
        self._folder = get_checkpoint_folder(spark)
        self._root = f"scratch-{uuid4().hex}"
        self._names: dict[DataFrame, str] = {}

    def add(self, rows: DataFrame) -> DataFrame:
        name = f"{self._root}/{uuid4().hex}"
        materialized_df = _write_and_reload(rows, self._folder, name)
        self._names[materialized_df] = name
        return materialized_df

    def release(self, df: DataFrame) -> None:
        """Delete a scratch table before the context exits. No-op for DataFrames not returned by ``add``."""
        if df in self._names:
            self._folder.remove(self._names.pop(df))

    def __exit__(self, *exc_info) -> None:
        self._folder.remove(self._root)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame as a scratch table that is deleted on context exit."""
    with ScratchTables(rows.sparkSession) as scratch:
        yield scratch.add(rows)


def _write_and_reload(rows: DataFrame, folder: Folder, name: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        folder.write_rows(name, rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder / name)
