"""Sink for writing streaming job output to an external store for downstream consumers."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ExternalSink:
    """A sink backed by any Spark data source, given its format, optional path and ``KEY=VALUE`` options.

    Rows are appended with an increasing ``revision``. Stores that upsert by key keep the latest row
    automatically; with other stores, readers select the highest revision per key. This makes it safe
    to redeliver a batch after a failure.
    """

    sink_format: str | None = None
    sink_path: str | None = None
    sink_options: tuple[str, ...] = ()

    def deliver(self, df: DataFrame, revision: int) -> None:
        versioned_df = df.withColumn("revision", lit(revision).cast("bigint"))
        versioned_df.write.save(
            self.sink_path,
            self.sink_format,
            "append",
            **parse_key_values(self.sink_options)
        )

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all rows in the sink, including the ``revision`` column."""
        sink_schema = StructType(list(schema)).add("revision", "long")
        return spark.read.load(
            self.sink_path,
            self.sink_format,
            sink_schema,
            **parse_key_values(self.sink_options)
        )


def parse_key_values(settings: Iterable[str]) -> dict[str, str]:
    return dict(setting.split("=", 1) for setting in settings)
