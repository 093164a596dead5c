"""Empirical Bayes shrinkage of group rates toward the rate of their parent group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

# Bounds on the prior strength, in document pseudo-counts. The maximum applies when the groups differ only by
# sampling noise, and is low enough that a large group's own data still outweighs the prior.
MIN_PRIOR_STRENGTH = 1.0
MAX_PRIOR_STRENGTH = 1000.0


def compute_group_stats(df: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """Compute each group's count (``n``), sum (``total``) and sum of squares (``squares``) of a value in [0, 1]."""
    value = value.cast("double")
    aggs = (
        count("*").cast("double").alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    )
    return df.groupBy(*keys).agg(*aggs)


def roll_up_stats(group_stats: DataFrame, keys: list[str]) -> DataFrame:
    """Sum group statistics to the coarser granularity given by ``keys``."""
    return group_stats.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )


def fit_prior(group_stats: DataFrame, parent_keys: list[str]) -> tuple[float, float]:
    """Estimate the overall rate and the strength (alpha + beta) of a beta prior centered on each parent's rate.

    The strength is a method-of-moments estimate: the within-group variance divided by the
    between-group variance of the true rates (Bühlmann and Straub 1970).
    """
    parent_stats = group_stats.groupBy(*parent_keys).agg(
        expr("sum(n) AS n"),
        expr("sum(total) AS total"),
        expr("sum(squares - total * total / n) AS within"),
        expr("sum(n - 1) AS within_degrees"),
        expr("sum(total * total / n) - pow(sum(total), 2) / sum(n) AS between"),
        expr("count(*) - 1 AS between_degrees"),
        expr("sum(n) - sum(n * n) / sum(n) AS weight"),
    )
    sums = parent_stats.drop(*parent_keys)
    moments = sums.agg(*(F.sum(name).alias(name) for name in sums.columns)).first()
    if not moments.n:
        return 0.5, MAX_PRIOR_STRENGTH
    rate = moments.total / moments.n
    if not moments.within_degrees or not moments.between_degrees:
        return rate, MAX_PRIOR_STRENGTH
    within_var = moments.within / moments.within_degrees
    between_var = (
        moments.between - moments.between_degrees * within_var
    ) / moments.weight
    return rate, (
        min(max(within_var / between_var, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)
        if between_var > 0
        else MAX_PRIOR_STRENGTH
    )


def posterior_rate(
    total: Column, n: Column, prior_rate: Column | float, strength: float
) -> Column:
    return (total + strength * prior_rate) / (n + strength)
