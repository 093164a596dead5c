"""Popularity and quality statistics for movies and genres."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    lower,
    posexplode,
    struct,
    try_divide,
    when,
)

from reelrank.functions.dates import is_valid_time, previous_month, year_month
from reelrank.functions.numbers import finite_or_null
from reelrank.operators.ranking import score_desc_order, collect_recs, rank_top_n
from reelrank.operators.skew import skew_join

# Genres that have their own top-movies list, spelled as in the published output.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "Foreign",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science",
    "Tv",
    "Thriller",
    "War",
    "Western",
)
TOP_MOVIES = 10

# Sentinel month for an invalid timestamp or an all-time total.
NO_MONTH = 0

# Counts and sums, unlike averages, are additive across months, deliveries and batches.
TOTALS = ("n_ratings", "n_scores", "score_sum")

# 2 ** 14 registers give a standard error of 0.8%.
AUDIENCE_SKETCH_BITS = 14


def compute_totals(ratings: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the rating count, and the count and sum of finite scores, for each group."""
    score = finite_or_null("score")
    return ratings.groupBy(*keys).agg(
        count("*").alias("n_ratings"),
        count(score).alias("n_scores"),
        F.sum(score).alias("score_sum"),
    )


def compute_monthly_totals(ratings: DataFrame) -> DataFrame:
    """Compute totals per movie and month, from which all published statistics are derived."""
    return compute_totals(
        ratings, "mid", coalesce(year_month("ts"), lit(NO_MONTH)).alias("yearmonth")
    )


def roll_up_totals(
    subtotals: DataFrame, keys: Sequence[str], columns: Sequence[str] = TOTALS
) -> DataFrame:
    """Roll up subtotals to the coarser grain given by ``keys``."""
    return subtotals.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in columns)
    )


def increment_totals(
    current: DataFrame, increments: DataFrame, keys: list[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``; ``n_added`` is the running count of added ratings."""
    affected = current.join(increments, keys, "left_semi")
    subtotals = affected.unionByName(
        increments.withColumn("n_added", col("n_ratings")), allowMissingColumns=True
    )
    return roll_up_totals(subtotals, keys, (*TOTALS, "n_added"))


def mean_score() -> Column:
    """Return the mean score from a row of totals, or null if there are no finite scores."""
    return try_divide("score_sum", "n_scores")


def get_rating_counts(movie_totals: DataFrame) -> DataFrame:
    return movie_totals.select("mid", "n_ratings")


def get_monthly_counts(monthly_totals: DataFrame) -> DataFrame:
    return monthly_totals.filter(f"yearmonth != {NO_MONTH}").select(
        "yearmonth", "mid", "n_ratings"
    )


def compute_average_scores(movie_totals: DataFrame) -> DataFrame:
    return movie_totals.filter("n_scores > 0").select(
        "mid", mean_score().alias("avg_score"), "n_scores"
    )


def compute_bayesian_averages(movie_totals: DataFrame, prior_weight: int) -> DataFrame:
    """Return ``(mid, avg_score)``, smoothed by adding ``prior_weight`` ratings at the global mean to each movie."""
    global_mean = movie_totals.selectExpr(
        "try_divide(sum(score_sum), sum(n_scores))"
    ).scalar()
    smoothed_mean = (col("score_sum") + prior_weight * global_mean) / (
        col("n_scores") + prior_weight
    )
    return movie_totals.filter("n_scores > 0").select(
        "mid", smoothed_mean.alias("avg_score")
    )


def extract_movie_genres(
    movies: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return the distinct ``(mid, genre)`` pairs where any of the movie's rows contains the genre name.

    This is a case-insensitive substring match, so "Musical" counts as "Music".
    """
    genre_names = lit(list(genres))
    matched_genres = F.filter(
        genre_names, lambda name: contains(lower("genres"), lower(name))
    )
    return movies.select("mid", explode(matched_genres).alias("genre")).distinct()


def build_genre_lists(
    movie_genres: DataFrame, averages: DataFrame, top_n: int = TOP_MOVIES
) -> DataFrame:
    """Return ``(genre, recs)`` with the top movies by average score, for each genre that has a rated movie."""
    scored = movie_genres.join(averages.selectExpr("mid", "avg_score AS score"), "mid")
    return collect_recs(
        rank_top_n(scored, ["genre"], score_desc_order(), top_n), ["genre"]
    )


def compute_genre_trends(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the rating count, distinct rater count and average score per genre and month.

    Each movie's genres are encoded as a bitmask and exploded only after aggregation, which avoids
    shuffling each rating once per genre.
    """
    genre_names = lit(list(GENRES))
    genre_bit = F.pow(2, array_position(genre_names, col("genre")) - 1).cast("bigint")
    genre_masks = (
        extract_movie_genres(movies).groupBy("mid").agg(bit_or(genre_bit).alias("mask"))
    )
    joined = skew_join(
        ratings.filter(is_valid_time("ts")).withColumn("yearmonth", year_month("ts")),
        genre_masks,
        "mid",
    )

    mask_totals = compute_totals(joined, "yearmonth", "mask")
    raters = joined.groupBy("yearmonth", "uid").agg(
        bit_or("mask").alias("mask"), lit(1).alias("n_raters")
    )
    subtotals = mask_totals.unionByName(raters, allowMissingColumns=True).select(
        "*", posexplode(genre_names).alias("bit", "genre")
    )
    totals = roll_up_totals(
        subtotals.filter("getbit(mask, bit) = 1"),
        ["genre", "yearmonth"],
        (*TOTALS, "n_raters"),
    )
    return totals.select(
        "genre", "yearmonth", "n_ratings", "n_raters", mean_score().alias("avg_score")
    )


def build_scorecards(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Summarize the average score, rating and rater counts, and latest activity of each catalog movie with a score."""
    latest_month = F.max(
        when(col("yearmonth") != NO_MONTH, struct("yearmonth", "n_ratings"))
    )
    sums = [F.sum(column).alias(column) for column in TOTALS]
    activity = (
        compute_monthly_totals(ratings)
        .groupBy("mid")
        .agg(*sums, latest_month.alias("last"))
        .filter("n_scores > 0")
    )
    rater_counts = ratings.groupBy("mid").agg(count_distinct("uid").alias("n_raters"))
    return (
        catalog.join(activity, "mid")
        .join(rater_counts, "mid")
        .select(
            "mid",
            "name",
            "genres",
            mean_score().alias("avg_score"),
            "n_ratings",
            "n_raters",
            expr("last.yearmonth AS last_month"),
            expr("coalesce(last.n_ratings, 0) AS last_month_ratings"),
        )
    )


def rank_monthly_movies(
    monthly_counts: DataFrame, top_n: int = TOP_MOVIES
) -> DataFrame:
    """Return each month's most-rated movies, with their rating count and rank in the previous month.

    The previous rank is computed by counting higher-ranked movies, which allows partial aggregation
    in each task. Ranking a full month with a window would put all of its rows in one task.
    """
    top_movies = rank_top_n(
        monthly_counts, ["yearmonth"], [desc("n_ratings"), "mid"], top_n
    )
    prev_counts = monthly_counts.selectExpr(
        "yearmonth AS prev_month", "mid", "n_ratings AS prev_ratings"
    )
    top_movies = top_movies.withColumn("prev_month", previous_month("yearmonth"))
    matched_prev_counts = prev_counts.join(
        top_movies, ["prev_month", "mid"], "left_semi"
    )
    competitors = monthly_counts.selectExpr(
        "yearmonth AS prev_month", "mid AS rival", "n_ratings AS rival_ratings"
    )
    ranks_at_or_above = "rival_ratings > prev_ratings OR (rival_ratings = prev_ratings AND rival <= mid)"
    prev_ranks = (
        skew_join(competitors, matched_prev_counts, "prev_month")
        .filter(ranks_at_or_above)
        .groupBy("prev_month", "mid", "prev_ratings")
        .agg(count("*").cast("int").alias("prev_pos"))
    )
    return top_movies.join(prev_ranks, ["prev_month", "mid"], "left").selectExpr(
        "yearmonth",
        "pos",
        "mid",
        "n_ratings",
        "coalesce(prev_ratings, 0) AS prev_ratings",
        "prev_pos",
    )


def estimate_audience(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct raters per movie and month, with all-time totals under ``NO_MONTH``.

    HyperLogLog sketches are shuffled instead of user IDs. Low-cardinality sketches are small and exact.
    """
    periods = explode(array(lit(NO_MONTH), year_month("ts")))
    estimated_raters = hll_sketch_estimate(hll_sketch_agg("uid", AUDIENCE_SKETCH_BITS))
    return (
        ratings.select("mid", "uid", periods.alias("yearmonth"))
        .filter("yearmonth IS NOT NULL")
        .groupBy("mid", "yearmonth")
        .agg(
            count("*").alias("n_ratings"),
            least(estimated_raters, count("*")).alias("n_raters"),
        )
    )
