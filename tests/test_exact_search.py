"""Tests that exact top-k search limits double-precision scoring without dropping any results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from reelrank.functions.vectors import round_scores, to_lists, normalize_rows
from reelrank.operators import dense_similarity, top_movies
from reelrank.sources.models import FactorModel
from tests.support import get_final_plan, rows, settings

EMPTY_ARRAY = np.empty(0, np.int64)


def test_only_a_few_movies_per_user_are_scored_in_double_precision():
    users, movies = np.split(
        np.random.default_rng(1).standard_normal((50_100, 50)), [100]
    )
    candidate_batches = top_movies._ApproximateScorer(movies, 20).contenders(
        users, EMPTY_ARRAY, EMPTY_ARRAY
    )
    assert (
        20 * len(users)
        <= sum(len(columns) for _, columns in candidate_batches)
        < 25 * len(users)
    )


@pytest.mark.parametrize(
    "kind",
    ["plain", "alike in single precision", "one huge", "tiny", "negative", "zeros"],
)
def test_prefiltered_search_matches_brute_force(kind):
    rng = np.random.default_rng(2)
    users = rng.standard_normal((300, 8))
    movies = rng.standard_normal((3001, 8))
    if kind == "alike in single precision":
        movies = movies[0] + movies * 1e-8
    elif kind == "one huge":
        movies[5] *= 1e45
    elif kind == "tiny":
        users *= 1e-9
    elif kind == "negative":
        users = np.abs(users)
        movies = 0.3 - np.abs(movies)
    elif kind == "zeros":
        users[::2], movies[::2] = 0, 0
    scores = np.vecdot(users[:, None], movies)
    ranking = np.argsort(-round_scores(scores), axis=1, kind="stable")
    tile = (
        pa.table(
            {
                "uid": range(len(users)),
                "features": to_lists(users),
                "seen": to_lists(ranking[:, :3]),
            }
        ),
        pa.table({"mid": range(len(movies)), "features": to_lists(movies)}),
    )
    user_recs = top_movies._search_tile(*tile, 5).to_pylist()
    expected = [
        (uid, mid)
        for uid, mids in enumerate(ranking[:, 3:8])
        for mid in mids
        if round_scores(scores[uid, mid]) > 0
    ]
    assert [
        (row["uid"], entry["mid"]) for row in user_recs for entry in row["recs"]
    ] == expected


def test_partition_size_stays_bounded_as_score_count_grows(spark, monkeypatch):
    monkeypatch.setattr(top_movies, "TILE_SCORES", 100 * 50, raising=False)
    users = spark.range(3200).selectExpr("id AS uid", "array(1D) AS features")
    movies = spark.range(50).selectExpr("id AS mid", "array(id + 1D) AS features")
    user_recs = top_movies.recommend_top_movies(FactorModel(users, movies))
    partition_sizes = [
        size for _, size in rows(user_recs.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) < 150


def test_neighbor_search_bounds_tile_size_and_applies_threshold_per_tile(
    spark, monkeypatch
):
    vectors = np.random.default_rng(3).standard_normal((200, 8))
    movies = spark.createDataFrame(
        pa.table({"mid": range(len(vectors)), "features": to_lists(vectors)})
    )
    best_per_tile = top_movies.best_per_tile
    block_sizes = []
    min_scores = []

    def best_per_tile_spy(*args):
        tile_recs = best_per_tile(*args)
        block_sizes.extend(
            size for df in args[:2] for _, size in rows(df.groupBy("tile").count())
        )
        min_scores.append(tile_recs.selectExpr("min(array_min(recs.score))").first()[0])
        return tile_recs

    monkeypatch.setattr(dense_similarity, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(top_movies, "best_per_tile", best_per_tile_spy)
    actual = rows(
        dense_similarity.find_top_k_neighbors(movies, 0.6, 5).select(
            "mid", col("recs.mid").alias("others")
        )
    )
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    top_neighbors = [
        [neighbor for neighbor in np.argsort(-row)[1:6] if row[neighbor] > 0.6]
        for row in cosines
    ]
    assert actual == [
        (mid, tuple(neighbors))
        for mid, neighbors in enumerate(top_neighbors)
        if neighbors
    ]
    assert max(block_sizes) < 75 and min(min_scores) > 0.6


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_merges_tile_results_across_batches_without_aggregation(spark, batch_rows):
    scores = np.random.default_rng(4).integers(-1, 5, (20, 12)).astype(float)
    scores[3] = 0
    recs_by_user = {
        uid or None: list(enumerate(row)) for uid, row in enumerate(scores.tolist())
    }
    tile_rows = [
        {"uid": uid, "recs": recs[tile::3]}
        for tile in range(3)
        for uid, recs in recs_by_user.items()
    ]
    tile_recs = spark.createDataFrame(
        pa.Table.from_pylist(tile_rows, top_movies.USER_RECS_SCHEMA)
    )
    expected = {
        uid: sorted((e for e in recs if e[1] > 0), key=lambda e: -e[1])[:5]
        for uid, recs in recs_by_user.items()
    }
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        merged = top_movies.merge_tile_lists(tile_recs, 5)
        assert rows(merged) == rows(
            (uid, recs) for uid, recs in expected.items() if recs
        )
        assert "Aggregate" not in get_final_plan(merged)
