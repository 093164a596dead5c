"""Tests that each pipeline stage passes its output to the next and handles edge-case rows."""

from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from reelrank import cli
from reelrank.llm.__main__ import JOB_MODULES
from reelrank.llm.packing import chunk_with_default_tokenizer
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, losing_executors, rows

SURVIVING_IDS = {
    corpus_pipeline.quality_rules: [4, 5, 5, 6, 6, None],
    corpus_pipeline.exact_dedup: [2, 3, 4, 5, 6, 6, None, None],
    corpus_pipeline.near_dedup: [1, 4, 5, 6, 6, None, None],
    corpus_pipeline.substring_dedup: [1, 2, 3, 4, 5, 5, 6, 6, None, None],
}


@pytest.mark.parametrize(
    "cluster", [nullcontext, losing_executors], ids=["stable", "losing executors"]
)
def test_pipeline_filters_deduplicates_and_packs_documents(spark, tmp_path, cluster):
    long_text = generate_text(1, 20_000)
    passage = generate_text(2, 60)
    input_texts = {
        1: "too short",
        2: generate_text(3, 50),
        3: generate_text(3, 50).upper(),
        4: long_text,
        5: f"{long_text} postscript",
        6: f"{generate_text(4, 200)} {passage}",
        7: f"{passage} {generate_text(5, 200)}",
        8: generate_text(6, 30),
    }
    make_documents(spark, input_texts.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_texts = {doc_id: input_texts[doc_id] for doc_id in (3, 4, 6, 8)} | {
        7: generate_text(5, 200)
    }
    expected = chunk_with_default_tokenizer(
        make_documents(spark, expected_texts.items())
    )
    with cluster(spark):
        packed = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(packed.select(expected.columns), expected)


@pytest.mark.parametrize("stage", SURVIVING_IDS)
def test_stage_preserves_columns_of_edge_case_rows(spark, stage):
    docs = make_edge_case_documents(spark)
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    output_rows = rows(result)
    assert_same_rows(
        [row[:1] for row in output_rows], [(doc_id,) for doc_id in SURVIVING_IDS[stage]]
    )
    assert set(output_rows) <= set(rows(docs)) and {row[5:] for row in output_rows} == {
        CLASHING_NAMES
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, stage):
    assert stage(spark, make_documents(spark, []), "").count() == 0


def test_substring_dedup_updates_character_counts(spark):
    docs = make_documents(
        spark, [(1, generate_text(1, 30)), (2, f"é {generate_text(1, 30)}")]
    )
    deduplicated = corpus_pipeline.substring_dedup(spark, docs, "").filter(
        col("doc_id") == 2
    )
    assert rows(deduplicated.select("text", "n_chars")) == [("é ", 2)]


def test_cli_exposes_all_jobs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda name, settings: spark)
    make_documents(spark, [(1, "a"), (2, "A")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    arguments = [
        "exact_duplicates",
        "--source",
        str(tmp_path),
        "--save",
        str(tmp_path / "copies"),
    ]
    cli.main(arguments, cli.build_parser(JOB_MODULES))
    assert rows(
        spark.read.parquet(str(tmp_path / "copies")).select("doc_id", "kept")
    ) == [(1, False), (2, True)]
    assert len(cli.discover_jobs(JOB_MODULES)) == 10
