"""Parquet and Kafka sources and sinks for the application log and the rating stream.

Kafka requires Spark's ``spark-sql-kafka`` connector on the classpath.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr
from pyspark.sql.streaming import DataStreamWriter

from reelrank.sources.schemas import Dataset
from reelrank.sources.warehouse import Warehouse

# Kafka offsets are per partition; this multiplier interleaves them into a single topic-wide offset.
MAX_TOPIC_PARTITIONS = 2**16
# Kafka header that holds a forwarded message's original log offset.
OFFSET_HEADER = "log_offset"
# Messages redelivered within this interval are deduplicated by log offset.
DEDUP_WATERMARK_DELAY = "1 day"


def read_file_stream(
    source: Warehouse, dataset: Dataset, max_files: int, options: Mapping[str, str]
) -> DataFrame:
    """Stream rows from ``NAME.parquet``, which may be a directory of incoming files or a single file."""
    name = f"{dataset.name}.parquet"
    reader = (
        source.spark.readStream.schema(dataset.schema)
        .option("maxFilesPerTrigger", max_files)
        .options(**options)
    )
    # Spark can stream a single file only with partition discovery disabled.
    return reader.option("recursiveFileLookup", source.folder.has_file(name)).parquet(
        source.folder / name
    )


def file_sink(df: DataFrame, output: Warehouse, dataset: Dataset) -> DataStreamWriter:
    """Return a writer that appends to ``NAME.parquet`` exactly once, for ``read_file_stream`` to consume."""
    return df.writeStream.format("parquet").option("path", output.files_of(dataset))


def read_kafka_stream(
    spark: SparkSession, options: Mapping[str, str], dataset: Dataset
) -> DataFrame:
    """Stream records from the topic specified in the Kafka source options."""
    return from_kafka_records(
        spark.readStream.load(format="kafka", includeHeaders=True, **options), dataset
    )


def read_kafka_batch(
    spark: SparkSession, options: Mapping[str, str], dataset: Dataset
) -> DataFrame:
    """Read the records currently in the topic as a batch."""
    return from_kafka_records(
        spark.read.load(format="kafka", includeHeaders=True, **options), dataset
    )


def kafka_sink(messages: DataFrame, options: Mapping[str, str]) -> DataStreamWriter:
    """Return an at-least-once Kafka writer for rating messages. A batch may be resent after a failure."""
    return to_kafka_records(messages).writeStream.format("kafka").options(**options)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate batch or streaming rating messages by ``msg_offset``."""
    if not messages.isStreaming:
        return messages.dropDuplicates(["msg_offset"])
    # Watermark on processing time so that messages are never dropped as late data.
    watermarked = messages.withColumn("read_at", current_timestamp()).withWatermark(
        "read_at", DEDUP_WATERMARK_DELAY
    )
    return watermarked.dropDuplicatesWithinWatermark(["msg_offset"]).drop("read_at")


def from_kafka_records(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Convert Kafka records to the dataset's schema. For log records, the Kafka key is the host.

    The offset comes from the record's header if present, and otherwise from its Kafka offset and partition.
    """
    log_offset = f"try_cast(string(get(filter(headers, header -> header.key = '{OFFSET_HEADER}'), 0).value) AS bigint)"
    offset = expr(
        f"coalesce({log_offset}, offset * {MAX_TOPIC_PARTITIONS} + partition)"
    )
    fields = {
        "received_at": col("timestamp"),
        "host": col("key"),
        "payload": col("value"),
    }
    return records.select(
        [
            fields.get(name, offset).cast(dtype).alias(name)
            for name, dtype in dataset.columns.items()
        ]
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert rating messages to Kafka records, keyed by user to keep each user's messages ordered in one partition."""
    headers = f"array(struct('{OFFSET_HEADER}' AS key, binary(string(msg_offset)) AS value)) AS headers"
    return messages.selectExpr(
        "substring_index(payload, '|', 1) AS key", "payload AS value", headers
    )
