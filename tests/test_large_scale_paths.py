"""Tests for code paths specific to large or skewed data, triggered by lowering their thresholds."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from reelrank.operators import (
    components,
    skew,
    top_movies,
)
from tests.support import get_final_plan, rows, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


def test_skew_join_splits_hot_key_even_with_aggregated_lookup(spark):
    facts = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup = facts.groupBy("key").count()
    with settings(spark, NO_BROADCASTS | AGGRESSIVE_SKEW_JOIN_SETTINGS):
        assert "skew=true" not in get_final_plan(
            facts.join(lookup, "key").agg(F.sum(expr("id * count")))
        )
        assert "skew=true" in get_final_plan(
            skew.skew_join(facts, lookup, "key").agg(F.sum(expr("id * count")))
        )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    values = spark.range(5000).selectExpr("id * 7919 % 5000 AS value")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = skew.numbered(values, [desc("value")], "index")
    assert rows(numbered) == [(value, 4999 - value) for value in range(5000)]


@pytest.mark.parametrize("block_edges", [300, components.MAX_BLOCK_EDGES])
def test_connected_components_of_large_chain_and_star_graphs(
    spark, monkeypatch, block_edges
):
    monkeypatch.setattr(components, "MAX_BLOCK_EDGES", block_edges)
    chain_edges = spark.range(1, 3000).selectExpr("id AS mid", "id - 1 AS other_mid")
    star_edges = spark.range(3000, 5999).selectExpr("5999L AS mid", "id AS other_mid")
    groups = components.connected_groups(
        spark.range(6001).toDF("mid"), chain_edges.union(star_edges)
    )
    assert rows(groups.groupBy("group_id", "group_size").count()) == [
        (0, 3000, 3000),
        (3000, 3000, 3000),
        (6000, 1, 1),
    ]
