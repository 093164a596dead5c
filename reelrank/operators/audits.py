"""Data quality checks to run on stored data before computing statistics or training a model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lag,
    lead,
    when,
)

from reelrank.functions.dates import is_valid_time
from reelrank.operators.ratings import RATING_COLUMNS
from reelrank.operators.skew import skew_join

# Valid range of rating scores.
LOWEST_SCORE, HIGHEST_SCORE = 0.5, 5.0

# Sliding window length for burst detection. Each user's history is partitioned into one-hour blocks.
BURST_SECONDS = 60
BLOCK_SECONDS = 3600

# SQL expressions for each check's (failed rows, checked rows), evaluated on per-movie counts.
CHECKS = {
    "ratings_unknown_movie": ("if(movie_rows = 0, rating_rows, 0)", "rating_rows"),
    "tags_unknown_movie": ("if(movie_rows = 0, tag_rows, 0)", "tag_rows"),
    "ratings_bad_score": ("rating_rows - good_scores", "rating_rows"),
    "ratings_bad_ts": ("rating_rows - good_times", "rating_rows"),
    "ratings_repeated_row": ("rating_rows - distinct_rows", "rating_rows"),
    "ratings_repeated_pair": ("rating_rows - raters", "rating_rows"),
    "movies_repeated_mid": ("greatest(movie_rows - 1, 0)", "movie_rows"),
    "movies_no_genres": ("without_genres", "movie_rows"),
    "movies_unrated": ("if(rating_rows = 0, movie_rows, 0)", "movie_rows"),
}


def run_quality_checks(
    movies: DataFrame, ratings: DataFrame, tags: DataFrame
) -> DataFrame:
    """Return ``(check_name, n_bad, n_rows)`` for each check in ``CHECKS``, scanning each table once."""
    row_count = col("count")
    rating_counts = (
        ratings.groupBy(*RATING_COLUMNS)
        .count()
        .groupBy("mid")
        .agg(
            F.sum(row_count).alias("rating_rows"),
            F.sum(
                when(col("score").between(LOWEST_SCORE, HIGHEST_SCORE), row_count)
            ).alias("good_scores"),
            F.sum(when(is_valid_time("ts"), row_count)).alias("good_times"),
            count("*").alias("distinct_rows"),
            count_distinct("uid").alias("raters"),
        )
    )
    movie_counts = movies.groupBy("mid").agg(
        count("*").alias("movie_rows"),
        expr("count_if(coalesce(genres, '') = '') AS without_genres"),
    )
    tag_counts = tags.groupBy("mid").agg(count("*").alias("tag_rows"))
    per_movie = (
        rating_counts.join(movie_counts, "mid", "full")
        .join(tag_counts, "mid", "full")
        .fillna(0)
    )
    check_exprs = [
        f"struct('{name}' AS check_name, ifnull(sum({bad_expr}), 0) AS n_bad, ifnull(sum({total_expr}), 0) AS n_rows)"
        for name, (bad_expr, total_expr) in CHECKS.items()
    ]
    return per_movie.agg(expr(f"array({', '.join(check_exprs)}) AS checks")).select(
        inline("checks")
    )


def profile_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row with the user-movie matrix's size, density and maximum ratings per key, using a single scan."""
    pair_counts = ratings.groupBy("uid", "mid").agg(count("*").alias("n"))
    unpivot_expr = "inline(array(struct(true AS is_user, uid AS id), struct(false AS is_user, mid AS id)))"
    key_counts = (
        pair_counts.selectExpr(unpivot_expr, "n")
        .groupBy("is_user", "id")
        .agg(F.sum("n").alias("n"), count("*").alias("partners"))
    )
    return key_counts.selectExpr(
        "ifnull(sum(n) FILTER (WHERE is_user), 0) AS n_ratings",
        "count_if(is_user) AS n_users",
        "count_if(NOT is_user) AS n_movies",
        "ifnull(sum(partners) FILTER (WHERE is_user), 0) AS n_pairs",
        "try_divide(avg(partners) FILTER (WHERE is_user), count_if(NOT is_user)) AS density",
        "ifnull(max(n) FILTER (WHERE is_user), 0) AS max_user_ratings",
        "ifnull(max(n) FILTER (WHERE NOT is_user), 0) AS max_movie_ratings",
    )


def detect_rating_bursts(ratings: DataFrame, min_movies: int) -> DataFrame:
    """Return the users who rated at least ``min_movies`` distinct movies within any 60-second window.

    ``burst_ratings`` counts the ratings in those windows, and ``n_bursts`` counts the sessions they
    form, separated by gaps of a minute or more. Ratings without a valid timestamp fall in no window;
    a timestamp of 0 is treated as missing.
    """
    by_block = Window.partitionBy("uid", "block").orderBy("ts")
    counts = _compute_distinct_movie_deltas(ratings, min_movies).withColumn(
        "n_movies", F.sum("change").over(by_block)
    )
    # A rating falls in the windows that end at its own timestamp or in the following 59 seconds.
    peaks = counts.withColumn(
        "peak", F.max("n_movies").over(by_block.rangeBetween(0, BURST_SECONDS - 1))
    )
    burst_events = peaks.filter(f"n > 0 AND peak >= {min_movies}").withColumn(
        "before", lag("ts").over(by_block)
    )
    burst_stats = (
        burst_events.filter(f"ts div {BLOCK_SECONDS} = block")
        .groupBy("uid")
        .agg(
            expr(
                f"count_if(before IS NULL OR ts - before >= {BURST_SECONDS}) AS n_bursts"
            ),
            expr("sum(n) AS burst_ratings"),
            expr("max(n_movies) AS peak_movies"),
        )
    )
    return (
        ratings.groupBy("uid")
        .agg(count("*").alias("n_ratings"))
        .join(burst_stats, "uid")
    )


def _compute_distinct_movie_deltas(ratings: DataFrame, min_movies: int) -> DataFrame:
    """Return ``(uid, block, ts, n, change)``: ratings per second and the delta in the last minute's distinct movies.

    Blocks overlap to cover the windows they depend on, so a bot's ratings can be partitioned by time and movie.
    Blocks with fewer than ``min_movies`` ratings cannot contain a burst and are skipped.
    """
    blocks = f"sequence((ts - {BURST_SECONDS}) div {BLOCK_SECONDS}, (ts + {2 * BURST_SECONDS}) div {BLOCK_SECONDS})"
    binned = ratings.filter(is_valid_time("ts") & (col("ts") > 0)).withColumn(
        "block", explode(expr(blocks))
    )
    candidate_blocks = (
        binned.groupBy("uid", "block").count().filter(col("count") >= min_movies)
    )
    binned = skew_join(binned, candidate_blocks, ["uid", "block"], "left_semi")
    by_movie = Window.partitionBy("uid", "block", "mid").orderBy("ts")
    events = (
        binned.groupBy("uid", "block", "mid", "ts")
        .count()
        .withColumn("next", lead("ts").over(by_movie))
    )
    delta_expr = f"stack(2, ts, count, 1, least(ts + {BURST_SECONDS}, next), 0L, -1) AS (ts, n, change)"
    deltas = events.selectExpr("uid", "block", delta_expr)
    return deltas.groupBy("uid", "block", "ts").agg(
        F.sum("n").alias("n"), F.sum("change").alias("change")
    )
