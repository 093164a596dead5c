"""Kafka tests that need no broker: topics are mocked by Parquet directories with the connector's schema."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from reelrank.session import create_local_df
from reelrank.sources.schemas import APP_LOG, RATING_MESSAGES
from reelrank.sources.streams import from_kafka_records, to_kafka_records
from reelrank.streaming.runner import StreamJob, StreamOptions
from tests.support import rows

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, headers array<struct<key: string, value: binary>>, partition int, offset bigint,"
    " timestamp timestamp"
)


def make_topic_records(spark, offsets: list[int]) -> DataFrame:
    """Build the Kafka records produced by forwarding messages with the given log offsets."""
    messages = create_local_df(
        spark,
        [(n, f"{n % 2}|5|4.0|{n}") for n in offsets],
        "msg_offset bigint, payload string",
    )
    return to_kafka_records(messages).selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "headers",
        "int(key) AS partition",
        "bigint(right(value, 1)) div 2 AS offset",
        "timestamp_seconds(0) AS timestamp",
    )


@pytest.fixture
def requests(monkeypatch, tmp_path) -> list[dict]:
    """Record the options of each Kafka read and redirect it to a directory named after the topic."""
    recorded_options = []

    def fake_load(reader, format, **options):
        assert format == "kafka" and options.pop("includeHeaders")
        recorded_options.append(options)
        Path(tmp_path, options["subscribe"]).mkdir(exist_ok=True)
        return reader.schema(KAFKA_RECORD_SCHEMA).parquet(
            str(tmp_path / options["subscribe"])
        )

    for reader_cls in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(reader_cls, "load", fake_load)
    return recorded_options


def test_forwarded_message_preserves_log_offset(spark):
    received = from_kafka_records(make_topic_records(spark, [70, -3]), RATING_MESSAGES)
    assert rows(received.drop("received_at")) == [
        (-3, "1|5|4.0|-3"),
        (70, "0|5|4.0|70"),
    ]


def test_records_without_headers_get_unique_offsets_preserving_partition_order(spark):
    records = make_topic_records(spark, [0, 1, 2, 3]).selectExpr(
        "* EXCEPT (headers)", "if(false, headers, NULL) AS headers"
    )
    received = from_kafka_records(records, RATING_MESSAGES)
    assert [row[2] for row in rows(received)] == [
        "0|5|4.0|0",
        "1|5|4.0|1",
        "0|5|4.0|2",
        "1|5|4.0|3",
    ]
    assert received.select("msg_offset").distinct().count() == 4
    assert dict(from_kafka_records(records, APP_LOG).dtypes) == APP_LOG.columns


@pytest.mark.parametrize(
    ("chosen", "start"),
    [
        ({}, "latest"),
        ({"catch_up": True}, "earliest"),
        ({"start": '{"log":{"0":7}}'}, '{"log":{"0":7}}'),
    ],
)
def test_applies_consumer_options_and_reads_forwarded_topic_from_earliest(
    spark, tmp_path, requests, chosen, start
):
    options = StreamOptions(
        kafka="broker:9092", consumer=("kafka.group.id=a=b",), **chosen
    )
    job = StreamJob(spark, str(tmp_path), None, options)
    job.log()
    job.forwarded()
    common_options = {"kafka.bootstrap.servers": "broker:9092", "kafka.group.id": "a=b"}
    assert requests == [
        common_options | {"subscribe": "log", "startingOffsets": start},
        common_options | {"subscribe": "ratings", "startingOffsets": "earliest"},
    ]
