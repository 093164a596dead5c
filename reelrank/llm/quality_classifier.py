"""Document quality classifier with hierarchical empirical Bayes smoothing over hosts and paths.

A logistic regression model scores each text independently. Each host's mean score is shrunk toward
the corpus mean, and each path's mean toward its host's, by an amount estimated from the variance at
that level. The path rate then replaces the corpus rate as the document's prior, so borderline pages
benefit from being on a high-quality site, while sites with few pages have little effect.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, greatest, least, lit, when

from reelrank.llm.batches import (
    flatten_bytes,
    list_array,
    map_texts,
    sizes_to_parent_indices,
    run_starts,
)
from reelrank.llm.corpus import extract_host, read_documents, read_labels
from reelrank.llm.logistic import fit_logistic, sigmoid
from reelrank.llm.shrinkage import (
    fit_prior,
    posterior_rate,
    roll_up_stats,
    compute_group_stats,
)
from reelrank.llm.training_sample import (
    SampleLimits,
    collect_sample,
    build_training_sample,
)
from reelrank.llm.words import Words, rolling_hashes
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize

WORD_BUCKETS = 128
# Word n-gram sizes used for the distinct n-gram ratio features.
DIVERSITY_NGRAM_SIZES = (1, 2, 5)
N_FEATURES = 256 + WORD_BUCKETS + len(DIVERSITY_NGRAM_SIZES) + 2
L2_PENALTY = 0.01

# Probabilities are clipped this far from 0 and 1 to keep the text and site odds finite and nonzero.
_PROBABILITY_EPSILON = 1e-4


class QualityModel(NamedTuple):
    coefficients: np.ndarray
    intercept: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit a model to ``(doc_id, quality)`` labels (1 = good, 0 = bad) on a sample bounded by ``limits``.

    Null labels and labels with no matching document are ignored. Without any labels, every text scores 0.5.
    """

    def featurize_batch(texts: pa.Array) -> list:
        return [
            list_array(
                _extract_features(texts).ravel(), np.full(len(texts), N_FEATURES)
            )
        ]

    texts = build_training_sample(
        docs, limits, labels.selectExpr("doc_id", "int(quality) > 0 AS label")
    )
    sample = collect_sample(map_texts(texts, featurize_batch, "features array<float>"))
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .astype(float)
    )
    return QualityModel(
        *fit_logistic(
            features,
            sample["label"].to_numpy(),
            sample["weight"].to_numpy(),
            L2_PENALTY,
        )
    )


def score_quality(
    docs: DataFrame, model: QualityModel, host: Column | str, path: Column | str
) -> DataFrame:
    """Return ``(doc_id, score, kept, text_score, host_rate, path_rate)`` for each input row.

    ``host`` holds URLs or host names, and ``path`` the site section, e.g. ``extract_section(url)``.
    ``host_rate`` and ``path_rate`` are leave-one-out posterior means. ``score`` is the probability of
    good quality given both the text and the site, and ``kept`` is true when it is at least 0.5.

    Null or blank texts score 0, and long texts are not truncated. Rows without a host fall back to
    the corpus rate, so they keep their text score. A null path is treated as empty. IDs are passed
    through, so null IDs and duplicate rows get no special handling. Other columns are ignored, and
    empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> list:
        features = _extract_features(texts)
        return [
            sigmoid(features @ model.coefficients + model.intercept)
            * (features[:, -1] > 0)
        ]

    texts = docs.select(
        "doc_id",
        "text",
        extract_host(host).alias("host"),
        concat_ws("", path).alias("path"),
    )
    scored = materialize(map_texts(texts, score_batch, "text_score double"))
    text_score = col("text_score")
    path_stats = materialize(
        compute_group_stats(scored.filter("host != ''"), ["host", "path"], text_score)
    )
    host_stats = roll_up_stats(path_stats, ["host"])
    (corpus_rate, host_strength), (_, path_strength) = fit_prior(
        host_stats, []
    ), fit_prior(path_stats, ["host"])

    site_stats = skew_join(
        path_stats,
        host_stats.selectExpr("host", "total AS host_total", "n AS host_n"),
        "host",
    )
    with_stats = skew_join(scored, site_stats, ["host", "path"], "left")
    host_rate = posterior_rate(
        col("host_total") - text_score, col("host_n") - 1, corpus_rate, host_strength
    )
    path_rate = posterior_rate(
        col("total") - text_score, col("n") - 1, host_rate, path_strength
    )
    with_rates = with_stats.select(
        "doc_id", text_score, host_rate.alias("host_rate"), path_rate.alias("path_rate")
    )
    odds = _odds(text_score) * _odds(col("path_rate")) / _odds(lit(corpus_rate))
    score = when(text_score > 0, odds / (1 + odds)).otherwise(0.0)
    return with_rates.fillna(corpus_rate, ["host_rate", "path_rate"]).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).alias("kept"),
        text_score,
        "host_rate",
        "path_rate",
    )


def quality_scores(
    spark: SparkSession, source: str, *, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Score each document's quality, using its source as the host and its language as the path."""
    docs = read_documents(spark, source)
    return score_quality(
        docs,
        fit_quality_model(docs, read_labels(spark, source), limits),
        "source",
        "lang",
    )


def _odds(rate: Column) -> Column:
    clipped = least(
        greatest(rate, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return clipped / (1 - clipped)


def _extract_features(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Return one feature row per text: byte and hashed word frequencies, n-gram diversity, and length (last)."""
    words, (data, offsets) = Words(texts), flatten_bytes(texts)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)
    byte_counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    flat_indices = sizes_to_parent_indices(words.counts) * WORD_BUCKETS + (
        hashes % WORD_BUCKETS
    ).astype(np.int64)
    word_counts = np.bincount(
        flat_indices, minlength=len(texts) * WORD_BUCKETS
    ).reshape(len(texts), -1)
    return np.column_stack(
        [
            np.sqrt(byte_counts / np.maximum(np.diff(offsets), 1)[:, None]),
            np.sqrt(word_counts / n_words[:, None]),
            *(
                _distinct_ngram_ratio(words, hashes, size)
                for size in DIVERSITY_NGRAM_SIZES
            ),
            n_words**-0.5,
            np.log1p(words.counts) / 10,
        ]
    )


def _distinct_ngram_ratio(words: Words, hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the smoothed fraction of distinct ``size``-word n-grams in each text, or 1 if it has none."""
    starts, counts = words.windows(size)
    keys = np.sort(
        sizes_to_parent_indices(counts) << 32
        | rolling_hashes(hashes, size)[starts] >> 32 & 0xFFFFFFFF
    )
    return (np.bincount(keys[run_starts(keys)] >> 32, minlength=len(counts)) + 1) / (
        counts + 1
    )
