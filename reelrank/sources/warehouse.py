"""A directory of named tables used as a job's input or output."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.dates import register_year_month
from reelrank.sources.folder import Folder
from reelrank.sources.schemas import Dataset
from reelrank.sources.scratch import get_checkpoint_folder
from reelrank.sources.table import BatchId, Table


class Warehouse:
    """Stores published tables under ``NAME/`` and plain Parquet datasets as ``NAME.parquet``.

    Both are read through the same interface, so one job's output can be the next job's source. If no
    path is given, the warehouse uses a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, path or get_checkpoint_folder(spark) / f"output-{uuid4().hex}"
        )
        self._checked: set[str] = set()

    @property
    def path(self) -> str:
        return self.folder.path

    def table(self, name: str) -> Table:
        return Table(self.spark, self.folder / name)

    def files_of(self, dataset: Dataset) -> str:
        return self.folder / f"{dataset.name}.parquet"

    def read(self, dataset: Dataset) -> DataFrame:
        """Read a dataset with its declared schema. A published table takes precedence over plain Parquet files."""
        table = self.table(dataset.name)
        if version := table.version():
            df = table.read(version)
            dataset.require_columns(df.columns)
            exprs = {
                name: name if name in df.columns else "NULL" for name in dataset.columns
            }
            return df.selectExpr(
                [
                    f"{exprs[name]}::{dtype} AS {name}"
                    for name, dtype in dataset.columns.items()
                ]
            )
        path = self.files_of(dataset)
        if path not in self._checked:
            dataset.require_columns(self.spark.read.parquet(path).columns)
            self._checked.add(path)
        return self.spark.read.schema(dataset.schema).parquet(path)

    def edition(self, name: str) -> BatchId:
        """Return an ID for the dataset's current snapshot, based on its published version or file fingerprint."""
        if version := self.table(name).version():
            return BatchId(f"{name} in {' '.join(version.folders)}")
        return BatchId(
            f"{self.folder / name}: {self.folder.fingerprint(f'{name}.parquet')}"
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the data read back from storage."""
        return self.table(name).replace(df, partition_by=partition_by).read()

    def tables(self) -> dict[str, Table]:
        """Return the published tables, keyed by name."""
        return {
            name: table
            for name in self.folder.names_in("")
            if (table := self.table(name)).exists()
        }

    def register_views(self) -> None:
        """Register a temporary view for every table, along with the ``year_month`` SQL function."""
        register_year_month(self.spark)
        for name in self.folder.names_in(""):
            if name.endswith(".parquet"):
                self.spark.read.parquet(self.folder / name).createOrReplaceTempView(
                    name.removesuffix(".parquet")
                )
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
