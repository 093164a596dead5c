"""Tests for exact deduplication and the Bloom filters it uses."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lower, when, xxhash64

from reelrank.llm import bloom, dedup_sql
from reelrank.llm.corpus import read_documents
from reelrank.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import make_documents, make_edge_case_documents
from tests.support import assert_matches_sql, assert_same_rows, get_final_plan


def test_job_matches_reference_sql_without_python_udfs(spark, sample):
    result = exact_duplicates(spark, sample)
    assert_matches_sql(result, sample, dedup_sql.EXACT_DUPLICATES_SQL)
    assert "Python" not in (plan := get_final_plan(result)) and "Arrow" not in plan


def test_saturated_bloom_filter_does_not_change_result(spark, sample):
    result = find_exact_duplicates(read_documents(spark, sample), max_filter_words=3)
    assert_matches_sql(result, sample, dedup_sql.EXACT_DUPLICATES_SQL)


def test_case_folding_is_ascii_only(spark):
    result = find_exact_duplicates(
        make_documents(spark, [(1, "Été X"), (2, "ÉTé x"), (3, "été x"), (4, "Été X ")])
    )
    shared_hash, lowercase_hash, padded_hash = (
        sha256(text.encode()).hexdigest() for text in ("Été x", "été x", "Été x ")
    )
    expected = [
        (1, 2, 2, False, shared_hash),
        (2, 2, 2, True, shared_hash),
        (3, 3, 1, True, lowercase_hash),
        (4, 4, 1, True, padded_hash),
    ]
    assert_same_rows(result, expected)


def test_handles_edge_case_rows(spark):
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, 6, 6, None, None)]
    expected = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (5, 5, 2, True),
        (5, 5, 2, True),
        *unique_rows,
    ]
    assert_same_rows(
        find_exact_duplicates(make_edge_case_documents(spark)).drop("text_sha256"),
        expected,
    )
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_keeps_one_row_when_duplicates_share_an_id(spark):
    docs = make_documents(
        spark, [(7, "a"), (7, "A"), (7, "b"), (None, "b"), (None, "c"), (None, "c")]
    )
    deduplicated = drop_exact_duplicates(docs).select("doc_id", lower("text"))
    assert_same_rows(deduplicated, [(7, "a"), (7, "b"), (None, "c")])


@pytest.mark.parametrize("copies", [2, 3, 4, 257])
def test_duplicate_filter_has_no_false_negatives_and_few_false_positives(spark, copies):
    values = spark.range(20_000).select(
        when(col("id") < 50 * copies, col("id") % 50).otherwise(col("id"))
    )
    values = values.toDF("value")
    candidates, non_candidates = bloom.build_duplicate_filter(
        values, xxhash64("value")
    ).split(values, xxhash64("value"))
    n_candidates, n_duplicates = candidates.selectExpr(
        "count(*)", "count_if(value < 50)"
    ).first()
    assert n_duplicates == 50 * copies and n_candidates - n_duplicates < 600
    assert non_candidates.count() == 20_000 - n_candidates


@pytest.mark.parametrize(("hashes_per_word", "stopped"), [(4, 0.99), (16, 0.8)])
def test_bloom_filter_respects_size_limit_and_meets_rejection_rate(
    spark, hashes_per_word, stopped
):
    n_inserted = 3200 * hashes_per_word
    bloom_filter = bloom.build_bloom_filter(
        spark.range(n_inserted), xxhash64("id"), max_words=3200
    )
    _, rejected = bloom_filter.split(spark.range(n_inserted + 100_000), xxhash64("id"))
    min_rejected_id, n_rejected = rejected.selectExpr("min(id)", "count(*)").first()
    assert (
        min_rejected_id >= n_inserted
        and n_rejected > stopped * 100_000
        and bloom_filter.pages.count() == 100
    )


@pytest.mark.parametrize(
    ("own_heap", "executor_heap", "results", "megabytes"),
    [
        ("1g", "1g", "1g", 64),
        ("16G", "8192", "0", 512),
        ("1t", "64gb", "600m", 300),
        ("64g", "64g", "0", 2048),
    ],
)
def test_filter_size_is_limited_by_cluster_memory(
    own_heap, executor_heap, results, megabytes
):
    config_keys = (
        "spark.driver.memory",
        "spark.executor.memory",
        "spark.driver.maxResultSize",
    )
    n_words = bloom.get_max_filter_words(
        dict(zip(config_keys, (own_heap, executor_heap, results)))
    )
    assert megabytes - 1 < 12 * n_words / 2**20 <= megabytes
