"""Prediction and evaluation for latent-factor models."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    element_at,
    expr,
    least,
    lit,
    var_pop,
    zip_with,
)

from reelrank.functions.vectors import dot_products, norm
from reelrank.operators import skew
from reelrank.operators.ranking import flatten
from reelrank.operators.ratings import filter_finite_scores
from reelrank.session import get_task_count
from reelrank.sources.models import FactorModel
from reelrank.sources.scratch import materialize

# Scores above this threshold count as likes.
LIKE_THRESHOLD = 3.0
# Approximate maximum number of predictions per task.
BLOCK_PREDICTIONS = 500_000
# Number of user-movie pairs whose vectors a task gathers in one batch.
PAIRS_PER_BATCH = 4096


def with_predictions(
    pairs: DataFrame,
    model: FactorModel,
    keep_cold: bool = False,
    ranks: Sequence[int] = (),
    number: type = np.float64,
) -> DataFrame:
    """Add ``predictions``, the ``dot_products`` of the vectors for each row's ``uid`` and ``mid``.

    Rows are partitioned by user into blocks of bounded size, and each block receives one copy of the
    vectors it needs. ``pairs`` is read several times, so it should be materialized first.
    """
    n_pairs = pairs.count()
    n_tasks = min(get_task_count(pairs.sparkSession), n_pairs // skew.SLICE_ROWS + 1)
    n_blocks = max(math.ceil(n_pairs * max(len(ranks), 1) / BLOCK_PREDICTIONS), n_tasks)
    salted_pairs = skew.assign_salted_blocks(pairs, "uid", n_blocks)
    users, movies = (
        salted_pairs.select("_block", key)
        .distinct()
        .join(factors.select(key, "features"), key)
        for key, factors in zip(("uid", "mid"), model)
    )

    def predict_block(block_pairs: pa.Table, vectors: pa.Table) -> pa.Table:
        joined = pa.table(
            {
                "row": np.arange(len(block_pairs)),
                "uid": block_pairs["uid"],
                "mid": block_pairs["mid"],
            }
        )
        for key in ("uid", "mid"):
            vector_index = pa.table(
                {key: vectors[key], f"{key}_at": np.arange(len(vectors))}
            ).drop_null()
            joined = joined.join(
                vector_index,
                key,
                join_type="left outer" if keep_cold else "inner",
                use_threads=False,
            )
        features = vectors["features"].combine_chunks()
        predictions = [
            dot_products(
                features.take(batch["uid_at"]),
                features.take(batch["mid_at"]),
                ranks,
                number,
            )
            for batch in joined.to_batches(PAIRS_PER_BATCH)
        ]
        block_pairs = block_pairs.drop_columns("_block").take(joined["row"])
        return block_pairs.append_column(
            "predictions", pa.chunked_array(predictions, pa.list_(pa.float64()))
        )

    grouped_pairs, grouped_vectors = (
        df.repartitionById(n_blocks, "_block").groupBy("_block")
        for df in (
            salted_pairs,
            users.unionByName(movies, allowMissingColumns=True).toDF(
                *users.columns, "mid"
            ),
        )
    )
    schema = pairs.withColumn("predictions", lit(None).cast("array<double>")).schema
    return grouped_pairs.cogroup(grouped_vectors).applyInArrow(predict_block, schema)


def predict(pairs: DataFrame, model: FactorModel, keep_cold: bool = False) -> DataFrame:
    """Add an unclipped ``prediction`` column.

    Cold-start rows (unknown user or movie) are dropped, or get a null prediction if ``keep_cold`` is set.
    """
    predicted = with_predictions(materialize(pairs), model, keep_cold)
    return predicted.select(*pairs.columns, col("predictions")[0].alias("prediction"))


def compute_prediction_errors(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row with the RMSE of the model and of a per-movie mean baseline, on the same ratings.

    A group's squared error around any value can be derived from its count, mean and variance, so the
    ratings are read once and aggregated to one row per user and movie before joining the vectors.
    """
    pair_stats = (
        filter_finite_scores(ratings)
        .groupBy("uid", "mid")
        .agg(
            count("*").alias("n"),
            avg("score").alias("mean"),
            var_pop("score").alias("variance"),
        )
    )
    scored_filter = "FILTER (WHERE prediction IS NOT NULL)"
    movie_stats = (
        predict(pair_stats, model, keep_cold=True)
        .groupBy("mid")
        .agg(
            expr("sum(n) AS n"),
            expr("sum(n * mean) / sum(n) AS average"),
            expr(f"sum(n) {scored_filter} AS n_scored"),
            expr(f"sum(n * mean) {scored_filter} AS total"),
            expr(f"sum(n * (variance + mean * mean)) {scored_filter} AS squares"),
            expr("sum(n * (variance + pow(mean - prediction, 2))) AS error"),
        )
    )
    baseline_error = "abs(squares - 2 * average * total + n_scored * average * average)"
    return movie_stats.selectExpr(
        "ifnull(sum(n_scored), 0) AS n_scored",
        "ifnull(sum(n - ifnull(n_scored, 0)), 0) AS n_cold",
        "sqrt(sum(error) / sum(n_scored)) AS rmse",
        f"sqrt(sum({baseline_error}) / sum(n_scored)) AS baseline_rmse",
    )


def compute_vector_drift(start: DataFrame, retrained: DataFrame) -> DataFrame:
    """Return each retrained movie's vector norm, mean prediction and distance from its initial vector."""
    return retrained.join(start.selectExpr("mid", "features AS old"), "mid").select(
        "mid",
        "n_ratings",
        norm("features").alias("vector_length"),
        "mean_prediction",
        norm(zip_with("features", "old", lambda new, old: new - old)).alias("drift"),
    )


def compute_list_churn(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return both list lengths, their overlap and whether the top movie matches, for each user in either input."""
    old = old.selectExpr("uid", "recs.mid AS old")
    new = new.selectExpr("uid", "recs.mid AS new")
    return old.join(new, "uid", "full").selectExpr(
        "uid",
        "ifnull(array_size(old), 0) AS n_old",
        "ifnull(array_size(new), 0) AS n_new",
        "ifnull(array_size(array_intersect(old, new)), 0) AS n_kept",
        "old[0] <=> new[0] AS same_first",
    )


def get_liked_movies(events: DataFrame) -> DataFrame:
    """Return the distinct ``(uid, mid)`` pairs with at least one score above ``LIKE_THRESHOLD``."""
    return events.filter(col("score") > LIKE_THRESHOLD).select("uid", "mid").distinct()


def compute_ranking_metrics(
    recommendations: DataFrame, liked_movies: DataFrame, length: int
) -> DataFrame:
    """Compute recall and NDCG for each user in ``liked_movies``, given lists of up to ``length`` movies."""
    ideal_dcg_by_length = lit(
        list(accumulate(1 / math.log2(pos + 1) for pos in range(1, length + 1)))
    )
    ideal_dcg = element_at(
        ideal_dcg_by_length, least("n_liked", lit(length)).cast("int")
    )
    user_stats = (
        liked_movies.join(flatten(recommendations), ["uid", "mid"], "left")
        .groupBy("uid")
        .agg(
            count("*").alias("n_liked"),
            count("pos").alias("n_hits"),
            expr("ifnull(sum(1 / log2(pos + 1)), 0) AS gain"),
        )
    )
    metrics = {"recall": expr("n_hits / n_liked"), "ndcg": col("gain") / ideal_dcg}
    return user_stats.withColumns(metrics).drop("gain")


def compute_exposure(
    recommendations: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return each movie's recommendation count, top-position count, average position and rating count."""
    exposure = (
        flatten(recommendations)
        .groupBy("mid")
        .agg(
            count("*").alias("n_lists"),
            expr("count_if(pos = 1) AS n_first"),
            avg("pos").alias("avg_pos"),
        )
    )
    rating_counts = ratings.groupBy("mid").agg(count("*").alias("n_ratings"))
    joined = (
        movies.select("mid")
        .join(exposure, "mid", "left")
        .join(rating_counts, "mid", "left")
    )
    return joined.fillna(0, ["n_lists", "n_first", "n_ratings"])
