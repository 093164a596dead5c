"""Tests for document quality rules, host-level filtering and the prior on host failure rates."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from reelrank.llm.corpus import extract_host, extract_section
from reelrank.llm.quality_rules import (
    QualityRules,
    drop_by_rules,
    judge_by_rules,
    rule_verdicts,
)
from reelrank.llm.shrinkage import MAX_PRIOR_STRENGTH, fit_prior, compute_group_stats
from reelrank.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id: int, text: str | None, window: int = 8) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [
        tuple(words[start : start + window]) for start in range(len(words) - window + 1)
    ]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(window)
    }
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        byte in b"#*$%&|<>" for byte in data
    )
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_job_matches_brute_force_and_keeps_good_documents(spark, sample):
    result = rule_verdicts(spark, sample)
    assert_same_rows(
        result.select(*METRIC_COLUMNS),
        [
            reference_metrics(row["doc_id"], row["text"])
            for row in read_sample_rows(sample)
        ],
    )
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    extra_dropped_labels = [
        quality_labels.get(doc_id)
        for doc_id, *_ in rows(result.filter("NOT (kept OR base_failed)"))
    ]
    assert 0 in extra_dropped_labels and 1 not in extra_dropped_labels


@pytest.mark.parametrize("window", [5, 8])
def test_metrics_match_reference_on_repetitive_texts(spark, window):
    rng = random.Random(1)
    parts = [
        "a",
        "a",
        "a",
        "b",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "🙂",
        "#",
        "\x1c",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 80))) for _ in range(100)]
    texts += [" ".join(rng.choices("aaab", k=size)) for size in range(60)] + [
        "a " * 8,
        "a " * 9,
    ]
    result = judge_by_rules(
        make_documents(spark, enumerate(texts)),
        rules=QualityRules(repeat_window=window),
    )
    assert_same_rows(
        result.select(*METRIC_COLUMNS),
        [reference_metrics(*row, window) for row in enumerate(texts)],
    )


def test_thresholds_are_inclusive(spark):
    repeated_prefix = f"{generate_text(1, 9)} x {generate_text(1, 9)} "
    texts = [
        generate_text(2, 20),
        generate_text(2, 19),
        repeated_prefix + generate_text(3, 41),
        repeated_prefix + generate_text(3, 40),
    ]
    result = judge_by_rules(make_documents(spark, enumerate(texts)))
    assert rows(result.select("doc_id", "kept")) == [
        (0, True),
        (1, False),
        (2, True),
        (3, False),
    ]


def test_drops_low_quality_host_but_keeps_small_sample_host(spark):
    page_counts = {f"good{index}.example": (18, 2) for index in range(12)}
    page_counts |= {"junk.example": (4, 36), "small.example": (1, 2)}
    input_rows = [
        (
            generate_text(page, 30) if page < n_clean else "too short",
            "en",
            f"https://WWW.{host}:8080/{page}",
        )
        for host, (n_clean, n_short) in page_counts.items()
        for page in range(n_clean + n_short)
    ]
    docs = make_documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(input_rows)]
    )
    retained_counts = dict(
        rows(drop_by_rules(docs).groupBy(extract_host("source")).count())
    )
    assert retained_counts == {
        host: n_clean
        for host, (n_clean, _) in page_counts.items()
        if host != "junk.example"
    }
    small_host_rate = (
        judge_by_rules(docs)
        .filter(col("doc_id") == len(input_rows) - 1)
        .first()
        .host_rate
    )
    assert 62 / 283 < small_host_rate < 2 / 3


def test_fit_prior_recovers_beta_mean_and_strength(spark):
    rng = random.Random(2)
    true_rates = [rng.betavariate(3, 12) for _ in range(600)]
    trials = [
        (host, rng.random() < rate, host % 2)
        for host, rate in enumerate(true_rates)
        for _ in range(5 + host % 60)
    ]
    trials = create_local_df(spark, trials, "host int, failed boolean, half int")
    rate, strength = fit_prior(compute_group_stats(trials, ["host"], col("failed")), [])
    assert rate == pytest.approx(0.2, abs=0.02) and strength == pytest.approx(
        15, rel=0.25
    )
    assert fit_prior(compute_group_stats(trials, ["half"], lit(False)), []) == (
        0,
        MAX_PRIOR_STRENGTH,
    )


def test_extracts_host_and_section_from_urls(spark):
    urls = [
        "https://me@www.A.example:80/News/1?x=/y/",
        "a.example/page.html",
        "src7",
        "",
        None,
    ]
    df = create_local_df(spark, list(enumerate(urls)), "n int, url string")
    expected = [
        (0, "a.example", "News"),
        (1, "a.example", ""),
        (2, "src7", ""),
        (3, "", ""),
        (4, "", ""),
    ]
    assert rows(df.select("n", extract_host("url"), extract_section("url"))) == expected


def test_handles_edge_case_rows(spark):
    result = judge_by_rules(make_edge_case_documents(spark))
    expected = [reference_metrics(*row[:2]) for row in EDGE_CASE_ROWS]
    assert_same_rows(
        result.select(*METRIC_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert rows(result.filter("host_rate IS NULL").select("doc_id")) == [
        (1,),
        (2,),
        (5,),
        (5,),
    ]
    assert judge_by_rules(make_documents(spark, [])).isEmpty()
