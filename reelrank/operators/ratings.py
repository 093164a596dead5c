"""Views of the rating history: valid rows, latest ratings, rated movie sets and train/test splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    when,
)

from reelrank.functions.numbers import is_finite, deterministic_uniform

RATING_COLUMNS = ("uid", "mid", "score", "ts")
TEST_FRACTION = 0.2


def filter_finite_scores(ratings: DataFrame) -> DataFrame:
    """Keep the ratings with a finite score."""
    return ratings.filter(is_finite("score"))


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(uid, mid)`` pairs, regardless of score."""
    return (
        ratings.filter("uid IS NOT NULL AND mid IS NOT NULL")
        .select("uid", "mid")
        .distinct()
    )


def collect_rated_sets(ratings: DataFrame) -> DataFrame:
    """Collect each user's rated movie IDs in ascending order.

    Pairs are deduplicated first, so each array is bounded by the catalog size.
    """
    mids = sort_array(collect_list("mid")).alias("mids")
    return (
        get_rated_pairs(ratings).groupBy("uid").agg(mids, count("*").alias("n_movies"))
    )


def get_latest_ratings(ratings: DataFrame, tiebreaker_col: str) -> DataFrame:
    """Return the latest rating and the version count for each ``(uid, mid)``.

    The latest rating has the greatest ``ts``, treating nulls as lowest, then the greatest ``tiebreaker_col``.
    """
    latest = F.max(struct(*dict.fromkeys(("ts", tiebreaker_col, "score"))))
    pairs = ratings.groupBy("uid", "mid").agg(
        latest.alias("winner"), count("*").alias("n_versions")
    )
    return pairs.select("uid", "mid", "winner.*", "n_versions")


def compute_rating_upserts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the row to upsert for each incoming pair. An incoming rating replaces the current one unless older."""
    existing = current.selectExpr(
        "uid", "mid", "struct(score, ts, origin) AS old", "n_versions AS n_old"
    )
    joined = get_latest_ratings(incoming, "line_no").join(
        existing, ["uid", "mid"], "left"
    )
    latest = expr("if(old.ts > ts, old, struct(score, ts, 'delivered' AS origin))")
    return joined.withColumn("winner", latest).selectExpr(
        "uid", "mid", "winner.*", "n_versions + coalesce(n_old, 0) AS n_versions"
    )


def with_train_test_split(
    ratings: DataFrame, seed: int, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``side`` ('train' or 'test'), derived deterministically from each row's values without a shuffle."""
    is_test = deterministic_uniform(seed, *RATING_COLUMNS) < test_fraction
    return ratings.withColumn("side", when(is_test, "test").otherwise("train"))


def split_duplicate_counts(
    ratings: DataFrame, seed: int, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Split each distinct rating's occurrence count into ``n_train`` and ``n_test``.

    A unique row gets the same assignment as in ``with_train_test_split``. Duplicates are split
    proportionally, so a large number of identical rows cannot distort the test fraction.
    """
    counts = ratings.groupBy(*RATING_COLUMNS).agg(count("*").alias("copies"))
    n_test = ceil(
        col("copies") * test_fraction - deterministic_uniform(seed, *RATING_COLUMNS)
    )
    return counts.withColumn("n_test", n_test).selectExpr(
        "uid", "mid", "score", "copies - n_test AS n_train", "n_test"
    )
