"""Find users whose recommendations may include target movies, without computing every user's list.

A user can be pruned once enough *competitors* to fill a list outscore all of their target movies,
regardless of the remaining scores. A random sample of the catalog prunes most users. The rest are
checked against progressively larger samples, so the cost per user depends on how high their target
movies rank rather than on the catalog size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelrank.functions.numbers import COMPARISON_SCALE, deterministic_uniform
from reelrank.functions.vectors import norm
from reelrank.operators.prediction import predict
from reelrank.operators.top_movies import recommend_top_movies
from reelrank.sources.models import FactorModel
from reelrank.sources.scratch import materialize

# Approximate initial sample size and its growth factor per round, up to a quarter of the catalog.
INITIAL_COMPETITORS = 4096
COMPETITOR_GROWTH_FACTOR = 8
# Conservative bound on dot product error due to summation order, relative to the product of the vector norms.
_ROUNDING_TOLERANCE = 1e-12


def find_candidate_users(
    model: FactorModel, targets: DataFrame, top_n: int
) -> DataFrame:
    """Return ``(uid, features)`` for all users with one of their ``targets`` in their ``top_n`` recommendations.

    The result may include false positives.
    """
    users = model.users.select("uid", "features")
    n_movies = model.movies.count()
    sample_size = INITIAL_COMPETITORS
    if 4 * sample_size > n_movies:
        return users.join(targets, "uid", "left_semi")
    pairs = targets.select("uid", "mid").join(
        model.movies.select("mid", norm("features").alias("length")), "mid"
    )
    max_scores = (
        predict(pairs, model)
        .groupBy("uid")
        .agg(F.max("prediction").alias("best"), F.max("length").alias("length"))
    )
    margin = 2 / COMPARISON_SCALE + _ROUNDING_TOLERANCE * col("length") * norm(
        "features"
    )
    users = materialize(
        users.join(max_scores, "uid").select(
            "uid", "features", (col("best") + margin).alias("reach")
        )
    )
    while 4 * sample_size <= n_movies:
        competitors = model.movies.filter(
            deterministic_uniform(sample_size, "mid") < sample_size / n_movies
        )
        cutoffs = recommend_top_movies(
            FactorModel(users, competitors), top_n
        ).selectExpr("uid", f"get(recs, {top_n - 1}).score AS bar")
        users = materialize(
            users.join(cutoffs, "uid", "left")
            .filter("reach >= ifnull(bar, 0)")
            .drop("bar")
        )
        sample_size *= COMPETITOR_GROWTH_FACTOR
    return users.drop("reach")
