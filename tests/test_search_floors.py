"""Tests that score thresholds prune most pairs in a large top-k search without changing the results."""

import numpy as np
import pyarrow as pa
import pytest
from reelrank.functions.vectors import round_scores, to_lists
from reelrank.operators import top_movies
from reelrank.operators.ranking import flatten
from reelrank.sources.models import FactorModel
from tests.support import rows


@pytest.fixture
def early_floors(monkeypatch):
    for name, value in {
        "SAMPLE_USERS": 512,
        "FAVORITES": 512,
        "FLOOR_FACTOR": 1,
        "HALVINGS": 4,
    }.items():
        monkeypatch.setattr(top_movies, name, value, raising=False)


@pytest.fixture
def searches(monkeypatch) -> list[tuple]:
    """Record the tiled users, tiled movies and result of each `best_per_tile` call."""
    best_per_tile = top_movies.best_per_tile
    calls = []

    def best_per_tile_spy(users, movies, *args):
        calls.append((users, movies, best_per_tile(users, movies, *args)))
        return calls[-1][-1]

    monkeypatch.setattr(top_movies, "best_per_tile", best_per_tile_spy)
    return calls


def generate_factors(n_users: int, n_movies: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate 12-dimensional factors where users vary mainly in two dimensions and movies vary in all."""
    rng = np.random.default_rng(4)
    users = (
        rng.standard_normal((n_users, 12)) * np.r_[0.5, 0.5, [0.05] * 10]
        + np.eye(12)[2]
    )
    return users, rng.standard_normal((n_movies, 12))


def make_factor_model(spark, users: np.ndarray, movies: np.ndarray) -> FactorModel:
    keyed_factors = {"uid": users, "mid": movies}.items()
    tables = (
        pa.table({key: range(len(vectors)), "features": to_lists(vectors)})
        for key, vectors in keyed_factors
    )
    return FactorModel(*map(spark.createDataFrame, tables))


def test_tiles_emit_close_to_k_candidates_per_user(spark, early_floors, searches):
    seen = spark.range(4000).selectExpr("id % 1000 AS uid", "id AS mid")
    top_movies.recommend_top_movies(
        make_factor_model(spark, *generate_factors(1000, 8000)), 5, seen, tile_side=1000
    )
    assert (
        5 * 1000 <= searches[-1][-1].selectExpr("sum(size(recs))").first()[0] < 7 * 1000
    )


@pytest.mark.parametrize(
    "kind",
    [
        "plain",
        "no main axes",
        "alike in single precision",
        "copies",
        "one huge",
        "tiny",
        "negative",
        "zeros",
    ],
)
def test_threshold_pruning_matches_brute_force_on_unseen_movies(
    spark, early_floors, kind
):
    users, movies = generate_factors(700, 1501)
    if kind == "no main axes":
        users = np.random.default_rng(5).standard_normal(users.shape)
    elif kind == "alike in single precision":
        movies = np.abs(movies[0]) + movies * 1e-8
    elif kind == "copies":
        users[::2], movies[::2] = users[0], 3 * np.eye(12)[2]
    elif kind == "one huge":
        movies[5] *= 1e45
    elif kind == "tiny":
        users *= 1e-9
    elif kind == "negative":
        users = np.abs(users)
        movies = 0.3 - np.abs(movies)
    elif kind == "zeros":
        users[::2], movies[::2] = 0, 0
    scores = round_scores(np.vecdot(users[:, None], movies))
    ranking = np.argsort(-scores, axis=1, kind="stable")
    seen = pa.table(
        {"uid": np.arange(len(users)).repeat(3), "mid": ranking[:, :3].ravel()}
    )
    user_recs = top_movies.recommend_top_movies(
        make_factor_model(spark, users, movies), 5, spark.createDataFrame(seen)
    )
    entries = [
        (uid, pos, mid)
        for uid, mids in enumerate(ranking[:, 3:8])
        for pos, mid in enumerate(mids, 1)
    ]
    assert rows(flatten(user_recs).drop("score")) == [
        (uid, pos, mid) for uid, pos, mid in entries if scores[uid, mid] > 0
    ]


def test_tiles_group_similar_users_without_skew_from_identical_vectors(
    spark, early_floors, searches, monkeypatch
):
    monkeypatch.setattr(top_movies, "core_count", lambda spark: 8)
    users, movies = generate_factors(4000, 600)
    users[::2] = users[0]
    top_movies.recommend_top_movies(make_factor_model(spark, users, movies), 5)
    tiled_users = searches[-1][0].toArrow()
    tiles = tiled_users["tile"].to_numpy()
    uids = tiled_users["uid"].to_numpy()
    user_blocks = [users[uids[tiles == tile]] for tile in range(8)]
    assert max(map(len, user_blocks)) < 1.5 * len(users) / 8
    assert (
        sum(len(block) * block.var(axis=0).sum() for block in user_blocks)
        < 0.75 * len(users) * users.var(axis=0).sum()
    )


def test_prefilter_prunes_most_candidates_without_fetching_full_vectors():
    rng, fetch_sizes = np.random.default_rng(6), []
    users = (
        rng.standard_normal((128, 50)) * np.r_[[0.3] * 3, [0.03] * 47] + np.eye(50)[3]
    )
    movies = rng.standard_normal((20_000, 50))
    scores = users @ movies.T
    thresholds = np.sort(scores, axis=1)[:, -5]

    class ArraySpy(np.ndarray):
        def take(self, indices, axis):
            fetch_sizes.append(indices.size)
            return np.asarray(self).take(indices, axis)

    prefilter = top_movies._ThresholdPrefilter(movies, users)
    prefilter._movies = prefilter._movies.view(ArraySpy)
    points = prefilter.outline.points(users, thresholds)
    assert set(zip(*prefilter.reaching(users, thresholds, points))) >= set(
        zip(*np.nonzero(scores >= thresholds[:, None]))
    )
    assert 0 < sum(fetch_sizes) < len(prefilter.outline.in_reach(points)) / 2
