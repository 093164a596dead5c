"""Data skew tests: when a third of the rows share one text and host, results are complete and the hot key is split."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if, expr

from reelrank.llm import substring_dedup
from reelrank.llm.exact_dedup import find_exact_duplicates
from reelrank.llm.quality_classifier import N_FEATURES, QualityModel, score_quality
from reelrank.llm.quality_rules import judge_by_rules
from reelrank.llm.simhash import find_near_duplicates
from reelrank.sources.scratch import materialize
from tests.support import get_final_plan, settings
from tests.test_large_scale_paths import AGGRESSIVE_SKEW_JOIN_SETTINGS, NO_BROADCASTS

N_ROWS, N_COPIES = 60_000, 20_000
ACCEPT_ALL_MODEL = QualityModel(np.zeros(N_FEATURES), 1.0)


@pytest.fixture(scope="module")
def lopsided(spark):
    skewed_key = "if(id % 3 = 0, 0, id)"
    text_expr = f"concat_ws(' ', transform(sequence(1, 22), place -> hex(hash({skewed_key}, place)))) AS text"
    ids = spark.range(N_ROWS, numPartitions=8)
    return materialize(
        ids.selectExpr("id AS doc_id", text_expr, f"string({skewed_key}) AS source")
    )


@pytest.mark.parametrize(
    ("operator", "stays", "n_staying"),
    [
        (find_exact_duplicates, "kept", N_ROWS - N_COPIES + 1),
        (find_near_duplicates, "doc_id = component_id", N_ROWS - N_COPIES + 1),
        (judge_by_rules, "kept", N_ROWS),
        (
            partial(
                score_quality, model=ACCEPT_ALL_MODEL, host="source", path="source"
            ),
            "kept",
            N_ROWS,
        ),
    ],
    ids=["exact copies", "near copies", "rules", "classifier"],
)
def test_document_join_splits_skewed_partitions(
    spark, lopsided, operator, stays, n_staying
):
    with settings(spark, NO_BROADCASTS | AGGRESSIVE_SKEW_JOIN_SETTINGS):
        result = operator(lopsided)
        assert "skew=true" in get_final_plan(result)
        assert tuple(result.agg(count("*"), count_if(expr(stays))).first()) == (
            N_ROWS,
            n_staying,
        )


def test_hot_passage_is_split_across_shards(lopsided, monkeypatch):
    original_search_shard = substring_dedup._search_shard
    shard_size_limit = N_COPIES // 2

    def search_shard_with_size_check(passages, window):
        assert len(passages) < shard_size_limit
        return original_search_shard(passages, window)

    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 2000)
    monkeypatch.setattr(substring_dedup, "_search_shard", search_shard_with_size_check)
    assert substring_dedup.drop_repeats(lopsided).count() == N_ROWS - N_COPIES + 1
