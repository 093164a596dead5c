"""Shared options, sources and micro-batch handling for streaming jobs."""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.operators.records import RATING_MESSAGE
from reelrank.session import (
    RECOMMENDED_SETTINGS,
    cached,
    default_settings,
    run_concurrently,
)
from reelrank.sources import streams
from reelrank.sources.outlet import parse_key_values
from reelrank.sources.schemas import APP_LOG, RATING_MESSAGES, Dataset
from reelrank.sources.table import BatchId, Table
from reelrank.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, BatchId], None]

EARLIEST = "earliest"


@dataclass(frozen=True)
class StreamOptions:
    """Runtime configuration for a streaming job.

    ``progress`` is the checkpoint location, which defaults to a path in the output directory. With
    ``catch_up``, the job processes all available data and stops instead of triggering every ``interval``.
    ``max_files`` limits the files per micro-batch. If ``kafka`` bootstrap servers are set, topics replace files.

    ``start`` is the starting position when there is no checkpoint: ``earliest``, an offset for file sources,
    or any Kafka ``startingOffsets`` value. It defaults to ``earliest``, or to ``latest`` for Kafka
    without ``catch_up``. ``consumer`` holds additional source options as ``KEY=VALUE`` strings.
    """

    progress: str | None = None
    interval: str = "2 seconds"
    catch_up: bool = False
    max_files: int = 1000
    kafka: str | None = None
    log_topic: str = "log"
    rating_topic: str = "ratings"
    start: str | None = None
    consumer: tuple[str, ...] = ()

    def kafka_options(self, **overrides: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.kafka,
            **parse_key_values(self.consumer),
            **overrides,
        }


CATCH_UP = StreamOptions(catch_up=True)


class StreamJob:
    """Holds a streaming job's source, output and options, and runs its queries."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None,
        options: StreamOptions,
    ):
        self.spark = spark
        self.source = Warehouse(spark, source)
        self.output = Warehouse(spark, output)
        self.options = options

    def holder(self, dataset: Dataset) -> Warehouse:
        """Return the output warehouse if the dataset is published there, otherwise the source warehouse."""
        return self.output if self.output.table(dataset.name).exists() else self.source

    def log(self) -> DataFrame:
        return self._read(
            self.source, APP_LOG, self.options.log_topic, self.options.start
        )

    def messages(self) -> DataFrame:
        return self._read(
            self.source, RATING_MESSAGES, self.options.rating_topic, self.options.start
        )

    def forward(self, query_name: str, messages: DataFrame) -> StreamingQuery:
        """Start writing rating messages to the sink that ``forwarded`` reads."""
        if self.options.kafka:
            sink = streams.kafka_sink(
                messages, self.options.kafka_options(topic=self.options.rating_topic)
            )
        else:
            sink = streams.file_sink(messages, self.output, RATING_MESSAGES)
        return self._start(query_name, sink)

    def forwarded(self) -> DataFrame:
        """Stream all messages written by ``forward``, starting from the earliest offset."""
        return self._read(
            self.output, RATING_MESSAGES, self.options.rating_topic, EARLIEST
        )

    def forwarded_so_far(self) -> DataFrame:
        """Read the messages written by ``forward`` so far as a batch DataFrame."""
        if self.options.kafka:
            options = self.options.kafka_options(
                subscribe=self.options.rating_topic, startingOffsets=EARLIEST
            )
            return streams.deduplicate_messages(
                streams.read_kafka_batch(self.spark, options, RATING_MESSAGES)
            )
        return self.spark.read.schema(RATING_MESSAGES.schema).parquet(
            self.output.files_of(RATING_MESSAGES)
        )

    def on_batches(
        self, query_name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``handler``. Aggregations emit only updated groups.

        After a restart, the last micro-batch may be replayed with the same ``BatchId``.
        """

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with default_settings(self.spark, RECOMMENDED_SETTINGS):
                handler(batch_df, BatchId(f"{query_name} {query_id}", batch_number))

        return self._start(
            query_name,
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def on_events(
        self, query_name: str, messages: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Like ``on_batches``, but pass parsed rating events to ``handler`` and quarantine malformed messages."""
        quarantine = self.quarantine(query_name)

        def parse_and_route(batch_df: DataFrame, batch_id: BatchId) -> None:
            with cached(RATING_MESSAGE.parse(batch_df)) as parsed_df:
                run_concurrently(
                    self.spark,
                    lambda: handler(RATING_MESSAGE.accepted(parsed_df), batch_id),
                    lambda: quarantine.append(
                        RATING_MESSAGE.rejected(parsed_df), batch_id
                    ),
                )

        return self.on_batches(query_name, messages, parse_and_route)

    def run_chain(self, *query_starters: Callable[[], StreamingQuery]) -> None:
        """Run a chain of queries in which each reads the previous query's output.

        In catch-up mode, they run sequentially. Otherwise they run concurrently until one terminates.
        Query failures propagate to the caller.
        """
        with ExitStack() as stack:
            queries = []
            for start_query in query_starters:
                queries.append(start_query())
                stack.callback(queries[-1].stop)
                if self.options.catch_up:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(timeout=1) for query in queries):
                pass

    def quarantine(self, query_name: str) -> Table:
        """Return the query's quarantine table for malformed messages, creating it if needed."""
        return self.output.table(f"{query_name}_rejected").create(
            f"{RATING_MESSAGES.schema}, reason string"
        )

    def _read(
        self, warehouse: Warehouse, dataset: Dataset, topic: str, start: str | None
    ) -> DataFrame:
        if self.options.kafka:
            start = start or (EARLIEST if self.options.catch_up else "latest")
            options = self.options.kafka_options(subscribe=topic, startingOffsets=start)
            kafka_df = streams.read_kafka_stream(self.spark, options, dataset)
            return (
                streams.deduplicate_messages(kafka_df)
                if dataset is RATING_MESSAGES
                else kafka_df
            )
        file_df = streams.read_file_stream(
            warehouse,
            dataset,
            self.options.max_files,
            parse_key_values(self.options.consumer),
        )
        return (
            file_df
            if start in (None, EARLIEST)
            else file_df.filter(file_df[0] >= int(start))
        )

    def _start(self, query_name: str, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint_dir = self.options.progress or self.output.folder / "progress"
        trigger = (
            {"availableNow": True}
            if self.options.catch_up
            else {"processingTime": self.options.interval}
        )
        with default_settings(self.spark, RECOMMENDED_SETTINGS):
            return (
                writer.option("checkpointLocation", f"{checkpoint_dir}/{query_name}")
                .trigger(**trigger)
                .start()
            )
