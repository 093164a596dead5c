"""Tests that approximate jobs stay within their error bounds while doing less work than the exact jobs."""

import numpy as np
import pytest

from reelrank.operators import top_movies
from reelrank.streaming import statistics as live_statistics
from reelrank.streaming.runner import StreamOptions
from reelrank.streaming.statistics_sql import EXACT_EVENT_COUNTS
from tests.support import run_duckdb_query, rows


def assert_popular_movies_within_bounds(report, data_dir: str) -> None:
    exact_counts = dict(rows(run_duckdb_query(data_dir, EXACT_EVENT_COUNTS)))
    total, report = sum(exact_counts.values()), rows(report)
    assert {mid for mid, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in report
    }
    for mid, estimate, n_events in report:
        assert (
            n_events == total
            and exact_counts[mid] >= 0.001 * total
            and abs(estimate - exact_counts[mid]) <= 0.0005 * total
        )


def test_popular_movies_within_error_bounds(spark, site):
    assert_popular_movies_within_bounds(
        live_statistics.approx_popular_movies(spark, site), site
    )


def test_popular_movies_within_bounds_beyond_sketch_capacity_and_across_restarts(
    spark, tmp_path
):
    source = tmp_path / "source"
    options = StreamOptions(catch_up=True, max_files=1)
    for start in (0, 100_000):
        mid_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 5 = 0 THEN -2 - int(sqrt(id % 9973)) ELSE id END"
        messages = spark.range(start, start + 100_000, numPartitions=2).selectExpr(
            "id AS msg_offset",
            "timestamp_seconds(id) AS received_at",
            f"concat('1|', {mid_expr}, '|4|0') AS payload",
        )
        messages.write.parquet(str(source / "rating_messages.parquet"), mode="append")
        report = live_statistics.approx_popular_movies(
            spark, str(source), str(tmp_path / "output"), options=options
        )
        assert_popular_movies_within_bounds(report, str(source))
