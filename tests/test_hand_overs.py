"""Tests that each job's published output reaches its downstream consumers."""

import json
import math
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest
from reelrank.sources.outlet import ExternalSink
from reelrank.sources.schemas import MOVIES
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming import serving
from reelrank.streaming import statistics as live_statistics
from reelrank.streaming.runner import StreamOptions
from tests.stream_jobs import StreamFeeder
from tests.support import assert_same_rows, make_movie_row, rows, write_tables

NOW = datetime(2025, 2, 1, tzinfo=UTC)
ONE_FILE_PER_BATCH = StreamOptions(catch_up=True, max_files=1)


@pytest.fixture
def reads(monkeypatch) -> list[str]:
    """Record the dataset name of every subsequent `Warehouse.read` call."""
    names, read = [], Warehouse.read
    monkeypatch.setattr(
        Warehouse,
        "read",
        lambda self, dataset: names.append(dataset.name) or read(self, dataset),
    )
    return names


@pytest.fixture
def small_site(tmp_path) -> str:
    """Write source tables in which user 1 rates movie 2 and then movie 50.

    Movie 50's neighbor, 60, is similar to movie 2 and to movie 3 from the stored recent ratings.
    """
    messages = ["1|2|5|0", "oops", "1|50|1|0"]
    return write_tables(
        tmp_path / "source",
        rating_messages=[
            (offset, NOW, payload) for offset, payload in enumerate(messages)
        ],
        app_log=[
            (offset, NOW, None, f"MOVIE_RATING_PREFIX:{payload}".encode())
            for offset, payload in enumerate(messages)
        ],
        stored_neighbors=[(50, [(60, 0.61)]), (60, [(2, 0.8), (3, 0.9)])],
        recent_lists=[("uid:1", ["3:2.0"])],
        ratings=[(1, 3, 2.0, 0)],
    )


def test_genre_stream_reads_catalog_once_and_daily_stream_uses_rocksdb(
    spark, awkward, tmp_path, reads
):
    feeder = StreamFeeder(awkward, tmp_path)
    feeder.deliver(0, 1)
    live_statistics.stream_genre_top_movies(
        spark, feeder.source, feeder.output, options=ONE_FILE_PER_BATCH
    )
    assert reads.count(MOVIES.name) == 1
    live_statistics.stream_daily_top_movies(spark, feeder.source, feeder.output)
    assert (
        "RocksDB"
        in Path(
            feeder.output, "progress", live_statistics.DAILY_CHARTS, "offsets", "0"
        ).read_text()
    )


def test_scorer_waits_for_keeper_role_and_writes_plain_json(
    spark, small_site, tmp_path
):
    def run_role(role: str) -> list[tuple]:
        sink = ExternalSink("json", str(tmp_path / "store"))
        return rows(
            serving.live_serving_job(
                spark, small_site, str(tmp_path), roles=[role], outlet=sink
            )
        )

    assert run_role("scorer") == run_role("keeper") == []
    assert_same_rows(run_role("scorer"), [(1, 2, 3, 1, 60, 2.9)])
    document = json.loads(
        "".join(file.read_text() for file in (tmp_path / "store").glob("*.json"))
    )
    assert (document["uid"], document["recs"]) == (
        1,
        [{"mid": 60, "score": pytest.approx(2.9)}],
    )
    assert rows(
        Warehouse(spark, str(tmp_path))
        .table("keeper_rejected")
        .read()
        .select("payload")
    ) == [("oops",)]


def test_job_starts_from_configured_offset(spark, small_site):
    result = serving.live_serving_job(
        spark, small_site, options=StreamOptions(catch_up=True, start="2")
    )
    assert_same_rows(result, [(1, 2, 2, 1, 60, 1.8)])
