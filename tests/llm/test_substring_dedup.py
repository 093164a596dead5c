"""Tests comparing the FM-index with brute-force search, and substring deduplication with an n-gram set reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import batches, dedup_sql, substring_dedup
from reelrank.llm.batches import sizes_to_offsets
from reelrank.llm.fm_index import FMIndex, WaveletTree
from reelrank.llm.substring_dedup import drop_repeats, find_repeats, repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_matches_sql, assert_same_rows, rows


def flatten_strings(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(map(ord, "".join(strings)), np.int64), np.fromiter(
        map(len, strings), np.int64
    )


def reference_dedup_words(texts: list[str], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


@settings(max_examples=300, deadline=None, database=None)
@given(
    indexed=st.lists(st.text("bbcd", min_size=1, max_size=30), min_size=1, max_size=6),
    streamed=st.lists(st.text("abcde", max_size=30), max_size=5),
    depth=st.integers(1, 9),
)
def test_matching_statistics_match_brute_force(indexed, streamed, depth):
    streamed, text = streamed + indexed[-1:], "|".join(indexed)
    lengths, positions = FMIndex(*flatten_strings(indexed), depth).matching_statistics(
        *flatten_strings(streamed)
    )
    queries = [
        string[start : start + depth]
        for string in streamed
        for start in range(len(string))
    ]
    assert lengths.tolist() == [
        max(size for size in range(len(query) + 1) if query[:size] in text)
        for query in queries
    ]
    for query, length, position in zip(queries, lengths, positions):
        assert position == (
            len(text[: text.find(query)].replace("|", "")) if length == depth else -1
        )


def test_wavelet_tree_has_correct_ranks_and_near_entropy_size():
    rng = np.random.default_rng(0)
    symbols = np.unique(rng.zipf(1.5, 20_000), return_inverse=True)[1]
    counts = np.bincount(symbols)
    tree = WaveletTree(symbols, sizes_to_offsets(counts))
    query_symbols = rng.choice(symbols, 200)
    positions = rng.integers(0, len(symbols) + 1, (1, 200))
    assert tree.rank(query_symbols, positions)[0].tolist() == [
        (symbols[:end] == s).sum() for s, end in zip(query_symbols, positions[0])
    ]
    assert tree.n_bits < -(counts * np.log2(counts / len(symbols))).sum() + len(symbols)


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(
        repeated_passages(spark, sample), sample, dedup_sql.REPEATED_PASSAGES_SQL
    )


@pytest.mark.parametrize(
    ("window", "anchor_passages"), [(1, 1000), (4, 1000), (9, 6), (20, 6), (20, 1000)]
)
def test_deduplicates_overlapping_periodic_and_common_passages(
    spark, monkeypatch, window, anchor_passages
):
    monkeypatch.setattr(substring_dedup, "ANCHOR_PASSAGES", anchor_passages)
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 100)
    monkeypatch.setattr(batches, "SLICE_BYTES", 2000)
    rng = random.Random(window)
    shared_words = generate_text(1, 60).split()
    texts = [" ".join(rng.choices("aaaaaaab", k=rng.randint(0, 70))) for _ in range(30)]
    texts += ["x y z " * 30, "q " * 21, "r " * 200]
    for seed in range(2, 90):
        start = rng.randrange(40)
        excerpt = " ".join(shared_words[start : start + rng.randint(5, 40)])
        texts.append(
            f"{generate_text(seed, rng.randint(0, 25))} {excerpt}\n{generate_text(-seed - 1000, rng.randint(0, 25))}"
        )
    rng.shuffle(texts)
    result = rows(
        find_repeats(make_documents(spark, enumerate(texts)).repartition(3), window)
    )
    assert [text.split() for _, text, _, _ in result] == reference_dedup_words(
        texts, window
    )
    for (_, text, n_removed, spans), original in zip(result, texts):
        assert (
            n_removed
            == sum(size for _, size in spans)
            == len(original.split()) - len(text.split())
        )


def test_preserves_whitespace_in_remaining_text(spark):
    passage = generate_text(1, 20)
    short_passage = generate_text(1, 19)
    texts = [
        (3, f"Title\n\n{passage.replace(' ', '\t')}  end.\n"),
        (1, passage),
        (2, f"{short_passage} x"),
        (4, passage),
    ]
    deduplicated = drop_repeats(make_documents(spark, texts)).select("doc_id", "text")
    assert rows(deduplicated) == [
        (1, passage),
        (2, f"{short_passage} x"),
        (3, "Title\n\nend.\n"),
    ]


def test_null_ids_sort_first_and_duplicate_rows_get_same_result(spark):
    passage = generate_text(1, 25)
    docs = make_documents(
        spark,
        [(0, f"a {passage}"), (0, f"a {passage}"), (None, passage), (None, passage)],
    )
    trimmed_row = (0, "a ", 25, ((1, 25),))
    unchanged_row = (None, passage, 0, ())
    assert_same_rows(
        find_repeats(docs), [trimmed_row, trimmed_row, unchanged_row, unchanged_row]
    )


def test_handles_edge_case_rows(spark):
    assert_same_rows(
        find_repeats(make_edge_case_documents(spark)),
        [(*row[:2], 0, ()) for row in EDGE_CASE_ROWS],
    )
    assert find_repeats(make_documents(spark, [])).isEmpty()
