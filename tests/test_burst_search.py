"""Tests that burst detection prunes periods with few ratings to limit shuffle volume."""

from reelrank.operators import audits
from reelrank.sources.scratch import materialize
from tests.support import rows, get_shuffle_write_bytes


def test_sparse_hours_are_pruned_before_per_second_analysis(spark):
    sparse_ratings = spark.range(50_000).selectExpr(
        "id % 100 AS uid", "id AS mid", "1000 + id * 7200 AS ts"
    )
    burst_ratings = spark.range(5).selectExpr(
        "777L AS uid", "id AS mid", "3598 + id AS ts"
    )
    ratings = materialize(sparse_ratings.union(burst_ratings))
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert rows(audits.detect_rating_bursts(ratings, min_movies=5)) == [
        (777, 5, 1, 5, 5)
    ]
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 45 * 50_000
