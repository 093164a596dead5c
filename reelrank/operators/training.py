"""Train and tune the latent-factor model with explicit-feedback alternating least squares (ALS).

Each vector minimizes the squared error of its n ratings plus ``reg * n`` times its squared norm.
There are no bias terms. An iteration fits all users and then all movies.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import concat, expr, transform

from reelrank.functions.numbers import deterministic_uniform
from reelrank.operators.least_squares import RatingMatrix, Setting
from reelrank.operators.prediction import with_predictions
from reelrank.operators.ratings import split_duplicate_counts, filter_finite_scores
from reelrank.session import run_concurrently
from reelrank.sources.models import FactorModel
from reelrank.sources.scratch import ScratchTables, materialize

RANK = 50
REG = 0.01
ITERATIONS = 5
SEED = 1

TUNING_RANKS = (20, 50, 100)
TUNING_REGS = (0.1, 0.01, 0.001)
# Maximum number of fits a parameter grid is split into. Each reshuffles the ratings, but shuffles fewer vectors.
MAX_PARALLEL_FITS = 3

# With random initialization, single precision is as good as double and halves the shuffle size.
_RANDOM_INIT_DTYPE = np.float32


class TuningResult(NamedTuple):
    """Test set metrics for one hyperparameter setting."""

    factor_rank: int
    reg: float
    n_rows: int
    n_test: int
    n_scored: int
    rmse: float | None
    is_best: bool = False


class IterationMetrics(NamedTuple):
    """The training error after one iteration."""

    round_no: int
    rmse: float
    objective: float
    converged: bool


def train(
    ratings: DataFrame, setting: Setting, iterations: int, seed: int
) -> FactorModel:
    """Fit a model to the ratings with a finite score, using seeded random initialization."""
    matrix = RatingMatrix(_select_training_rows(ratings), [setting], _RANDOM_INIT_DTYPE)
    model = _run_als(matrix, _init_movie_vectors(matrix, seed), iterations)
    return model._replace(movies=model.movies.select("mid", "n_ratings", "features"))


def retrain(
    ratings: DataFrame, movies: DataFrame, setting: Setting, iterations: int
) -> FactorModel:
    """Warm-start a model from the given movie vectors, ignoring ratings of other movies.

    Each movie also gets the ``mean_prediction`` of its ratings.
    """
    model = _run_als(*_prepare_warm_start(ratings, movies, setting), iterations)
    mean_prediction = "predicted[0] / n_ratings AS mean_prediction"
    return model._replace(
        movies=model.movies.selectExpr("mid", "n_ratings", mean_prediction, "features")
    )


def fold_in(ratings: DataFrame, model: FactorModel, setting: Setting) -> DataFrame:
    """Return ``(uid, n_ratings, features)`` for users missing from the model, fitted against its movie vectors."""
    new_user_ratings = materialize(
        ratings.select("uid", "mid", "score").join(model.users, "uid", "left_anti")
    )
    matrix, movies = _prepare_warm_start(new_user_ratings, model.movies, setting)
    return _fit_sides(matrix, ["uid"], movies, materialize, packed=False).select(
        "uid", "n_ratings", "features"
    )


def measure_convergence(
    ratings: DataFrame,
    movies: DataFrame,
    setting: Setting,
    max_iterations: int,
    tolerance: float,
) -> list[IterationMetrics]:
    """Return per-iteration metrics from a warm start, stopping once the relative RMSE improvement is at most ``tolerance``."""
    matrix, movies = _prepare_warm_start(ratings, movies, setting)
    noise = matrix.noise()
    history: list[IterationMetrics] = []
    with ScratchTables(ratings.sparkSession) as scratch:
        while (
            noise is not None
            and len(history) < max_iterations
            and not (history and history[-1].converged)
        ):
            movies = _run_iteration(matrix, movies, scratch)
            n_ratings, error, penalty = movies.selectExpr(
                "sum(n_ratings)", "sum(error[0])", "sum(penalty[0])"
            ).first()
            error = max(error + noise, 0.0)
            rmse = math.sqrt(error / n_ratings)
            converged = bool(history) and rmse >= (1 - tolerance) * history[-1].rmse
            history.append(
                IterationMetrics(len(history) + 1, rmse, error + penalty, converged)
            )
    return history


def tune(
    ratings: DataFrame, settings: Sequence[Setting], iterations: int, seed: int
) -> list[TuningResult]:
    """Fit and evaluate every setting on the same random 80/20 train/test split."""
    split_counts = materialize(
        split_duplicate_counts(filter_finite_scores(ratings), seed)
    )
    train_ratings = split_counts.filter("n_train > 0").withColumnRenamed(
        "n_train", "copies"
    )
    n_rows, n_test = split_counts.selectExpr(
        "ifnull(sum(n_train + n_test), 0)", "ifnull(sum(n_test), 0)"
    ).first()
    # Round-robin assignment by descending rank roughly balances the groups and puts the highest rank in the first.
    by_rank = sorted(settings, key=lambda setting: -setting.rank)
    groups = [
        by_rank[offset::MAX_PARALLEL_FITS]
        for offset in range(min(MAX_PARALLEL_FITS, len(settings)))
    ]
    matrix = RatingMatrix(
        train_ratings, groups[0], _RANDOM_INIT_DTYPE, lanes=len(groups)
    )

    def evaluate_group(group: list[Setting]) -> list[TuningResult]:
        n_scored, *rmses = _compute_test_errors(
            matrix.for_settings(group),
            split_counts.filter("n_test > 0"),
            iterations,
            seed,
        )
        return [
            TuningResult(s.rank, s.reg, n_rows, n_test, n_scored, rmse)
            for s, rmse in zip(group, rmses)
        ]

    fits = [partial(evaluate_group, group) for group in groups]
    group_results = (
        run_concurrently(ratings.sparkSession, *fits)
        if matrix.lanes > 1
        else [fit() for fit in fits]
    )
    results_by_setting = dict(zip(chain(*groups), chain(*group_results)))
    trials = [results_by_setting[setting] for setting in settings]
    best_index = trials.index(
        min(trials, key=lambda trial: (trial.rmse or 0, trial.factor_rank, trial.reg))
    )
    return [
        trial._replace(is_best=index == best_index)
        for index, trial in enumerate(trials)
    ]


def _compute_test_errors(
    matrix: RatingMatrix, test_ratings: DataFrame, iterations: int, seed: int
) -> Row:
    """Fit the matrix and return the number of test ratings scored, followed by each setting's RMSE on them."""
    ranks = [setting.rank for setting in matrix.settings]
    sse_exprs = [
        f"sum(n_test * pow(score - predictions[{i}], 2))" for i in range(len(ranks))
    ]
    rmse_exprs = [
        f"sqrt({sse} / sum(n_test)) AS rmse_{i}" for i, sse in enumerate(sse_exprs)
    ]
    with ScratchTables(test_ratings.sparkSession) as scratch:
        model = _run_als(
            matrix,
            _init_movie_vectors(matrix, seed),
            iterations,
            packed=True,
            store=scratch.add,
        )
        scored = with_predictions(
            test_ratings, model, ranks=ranks, number=_RANDOM_INIT_DTYPE
        )
        # Materializing the single result row releases the upstream shuffle data for the vectors.
        return scratch.add(
            scored.selectExpr("ifnull(sum(n_test), 0) AS n_scored", *rmse_exprs)
        ).first()


def _select_training_rows(ratings: DataFrame) -> DataFrame:
    return filter_finite_scores(ratings).selectExpr(
        "uid", "mid", "score", "1L AS copies"
    )


def _prepare_warm_start(
    ratings: DataFrame, movies: DataFrame, setting: Setting
) -> tuple[RatingMatrix, DataFrame]:
    """Return the rating matrix restricted to ``movies``, and their vectors prepared for the first ALS step."""
    matrix = RatingMatrix(_select_training_rows(ratings), [setting], np.float64, movies)
    return matrix, matrix.owners("mid").join(movies, "mid")


def _init_movie_vectors(matrix: RatingMatrix, seed: int) -> DataFrame:
    """Return the matrix's movies with an initial vector for each of its settings."""
    vectors_by_rank = {
        rank: _random_initial_vector(rank, seed)
        for rank in {setting.rank for setting in matrix.settings}
    }
    initial_features = concat(
        *(vectors_by_rank[setting.rank] for setting in matrix.settings)
    ).cast("array<float>")
    return matrix.owners("mid").withColumn("features", initial_features)


def _random_initial_vector(rank: int, seed: int) -> Column:
    """Build a vector of roughly unit norm from equal parts shared direction and per-movie noise.

    The shared direction lets the model represent the mean score from the first step.
    """

    def build_component(index: Column) -> Column:
        noise = (deterministic_uniform(seed, "mid", index) - 0.5) * math.sqrt(12)
        return (1 + noise) / math.sqrt(2 * rank)

    return transform(expr(f"sequence(1, {rank})"), build_component)


def _run_als(
    matrix: RatingMatrix,
    movies: DataFrame,
    iterations: int,
    packed: bool = False,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> FactorModel:
    if iterations < 1:
        raise ValueError("training needs at least one iteration")
    with ScratchTables(movies.sparkSession) as scratch:
        for _ in range(iterations - 1):
            movies = _run_iteration(matrix, movies, scratch)
        users = _fit_sides(matrix, ["uid"], movies, store, packed)
    movies = _fit_sides(matrix, ["mid"], users, store, packed)
    return FactorModel(
        users.select("uid", "n_ratings", "features"), movies.drop("blocks")
    )


def _run_iteration(
    matrix: RatingMatrix, movies: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Run one ALS iteration and return the updated movie vectors.

    Only those vectors stay on disk, so losing an executor costs at most one iteration.
    """
    updated_movies = _fit_sides(matrix, ["uid", "mid"], movies, scratch.add)
    scratch.release(movies)
    return updated_movies


def _fit_sides(
    matrix: RatingMatrix,
    sides: list[str],
    vectors: DataFrame,
    store: Callable[[DataFrame], DataFrame],
    packed: bool = True,
) -> DataFrame:
    """Fit each side against the previous side's vectors and persist the final result with ``store``."""
    with ScratchTables(vectors.sparkSession) as scratch:
        for side in sides:
            is_reused = side != sides[-1] and matrix.in_waves(sides[-1])
            vectors = matrix.fit(side, vectors, scratch, packed, stored=is_reused)
        return store(vectors)
