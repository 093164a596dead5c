"""Tests that predictions stay distributed across tasks when the data is skewed toward one movie or user."""

import pytest
from pyspark.sql.functions import count, count_if, expr, spark_partition_id

from reelrank.operators import prediction, skew
from reelrank.session import create_local_df
from reelrank.sources.models import FactorModel
from tests.support import rows, settings

STATIC_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize(("hot", "other"), [("mid", "uid"), ("uid", "mid")])
def test_hot_key_factor_lookup_is_spread_across_partitions(
    spark, monkeypatch, hot, other
):
    monkeypatch.setattr(skew, "SLICE_ROWS", 50, raising=False)
    pairs = spark.range(8000).selectExpr(
        f"if(id % 2 = 0, 2, id) AS {hot}", f"id AS {other}"
    )
    vectors = spark.range(7000).selectExpr("id", "array(double(id))")
    model = FactorModel(
        vectors.toDF("uid", "features"), vectors.toDF("mid", "features")
    )
    with settings(spark, STATIC_PLAN_SETTINGS):
        predictions = prediction.predict(pairs, model, keep_cold=True)
        is_correct = expr(
            "prediction <=> if(greatest(uid, mid) < 7000, uid * mid, NULL)"
        )
        partition_stats = rows(
            predictions.groupBy(spark_partition_id()).agg(
                count("*"), count_if(is_correct)
            )
        )
    _, partition_sizes, correct_counts = zip(*partition_stats)
    assert (
        sum(partition_sizes) == sum(correct_counts) == 8000
        and max(partition_sizes) < 2000
    )


def test_partition_size_stays_bounded_as_pair_count_grows(spark, monkeypatch):
    monkeypatch.setattr(prediction, "BLOCK_PREDICTIONS", 250, raising=False)
    pairs = spark.range(8000).selectExpr("id AS uid", "id % 100 AS mid")
    vectors = spark.range(8000).selectExpr("id", "array(double(id))")
    predictions = prediction.predict(
        pairs,
        FactorModel(vectors.toDF("uid", "features"), vectors.toDF("mid", "features")),
    )
    correct_predictions = predictions.filter("prediction = uid * mid")
    partition_sizes = [
        size
        for _, size in rows(correct_predictions.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 400


@pytest.mark.parametrize("keep_cold", [False, True])
def test_null_and_duplicate_ids_follow_join_semantics(spark, keep_cold):
    pairs = create_local_df(
        spark,
        [(1, 1), (1, 1), (1, 2), (None, 1), (1, None), (2, 1)],
        "uid bigint, mid bigint",
    )
    users = create_local_df(
        spark, [(1, [2.0]), (None, [9.0])], "uid bigint, features array<float>"
    )
    movies = create_local_df(
        spark,
        [(1, [3.0]), (2, [4.0]), (2, [5.0])],
        "mid bigint, features array<double>",
    )
    matched = [(1, 1, 6.0), (1, 1, 6.0), (1, 2, 8.0), (1, 2, 10.0)]
    unmatched = [(None, 1, None), (1, None, None), (2, 1, None)]
    assert rows(
        prediction.predict(pairs, FactorModel(users, movies), keep_cold)
    ) == rows(matched + unmatched * keep_cold)
