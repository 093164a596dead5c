"""Toxicity scoring with a classifier chain (Read et al. 2011).

Each classifier is a linear model for one category, using a text's terms and the probabilities from
the preceding classifiers as features. Training uses out-of-fold probabilities, so each classifier
relies on them only to the extent that they generalize to unseen texts.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    col,
    collect_set,
    concat,
    explode,
    lit,
    lower,
    split,
    xxhash64,
)

from reelrank.llm.batches import (
    map_texts,
    sizes_to_parent_indices,
    run_starts,
    slice_bounds,
)
from reelrank.llm.bloom import build_bloom_filter
from reelrank.llm.corpus import read_documents, read_labels, text_or_empty
from reelrank.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from reelrank.llm.training_sample import (
    SampleLimits,
    collect_sample,
    build_training_sample,
)
from reelrank.llm.words import ALPHANUMERIC, Words, hash_values
from reelrank.operators.skew import skew_join

# English keywords that identify the abuse category of a text already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "pathetic",
        "stupid",
        "ugly",
    ),
    "degrading": (
        "disgusting",
        "filth",
        "garbage",
        "parasite",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hang", "hurt", "kill", "murder", "punch", "shoot", "stab", "strangle"),
}

# Prefix lengths in bytes, used to approximate stemming. A text's terms are its words plus these prefixes.
STEM_BYTES = (4, 6, 8)
N_FOLDS = 4
# Feature selection per classifier: term limit, minimum positive-to-negative rate ratio and G-test cutoff (p < 0.001).
MAX_TERMS = 5_000
MIN_RATE_RATIO = 3
MIN_G_STATISTIC = 10.83
PENALTY = 0.3

_LOW_32_BITS_MASK = 2**32 - 1


class TermSets(NamedTuple):
    """The distinct terms of each text: sorted term hashes, plus a term index and text index per occurrence."""

    hashes: np.ndarray
    terms: np.ndarray
    texts: np.ndarray
    n_texts: int


class ChainClassifier(NamedTuple):
    """One category's model: sorted term hashes and coefficients for the terms, text length and preceding scores."""

    hashes: np.ndarray
    coefficients: np.ndarray
    intercept: float


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limits: SampleLimits = SampleLimits(),
) -> dict[str, ChainClassifier]:
    """Fit a chain for the 0/1 columns ``categories`` of ``labels``, in that order, on a sample within ``limits``.

    Labels with a null in any category or with no matching document are dropped. If there are no
    labels, every probability is 0.5.
    """
    flags = concat(
        *((col(name).cast("int") > 0).cast("int").cast("string") for name in categories)
    )
    sample = collect_sample(
        build_training_sample(
            docs, limits, labels.select("doc_id", flags.alias("label"))
        )
    )
    texts = sample["text"].cast(pa.large_binary()).combine_chunks()
    term_sets = _build_term_sets(texts)
    weights = sample["weight"].to_numpy()
    folds = np.arange(len(texts)) % N_FOLDS

    chain, oof_scores = {}, []
    for index, category in enumerate(categories):
        y_true = np.array(
            [label[index] == "1" for label in sample["label"].to_pylist()], bool
        )
        chain[category], _ = _fit_chain_classifier(
            term_sets, oof_scores, y_true, weights
        )
        if len(chain) < len(categories):
            fits = [
                _fit_chain_classifier(
                    term_sets, oof_scores, y_true, weights * (folds != fold)
                )
                for fold in range(N_FOLDS)
            ]
            oof_scores.append(
                np.choose(folds, [probabilities for _, probabilities in fits])
            )
    return chain


def predict_categories(
    docs: DataFrame, chain: Mapping[str, ChainClassifier]
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``<category>_score`` probability for each classifier in the chain.

    Null texts and texts without words score 0, and long texts are not truncated. Ids are passed
    through, so null ids and duplicate rows are preserved. Other columns are ignored, and empty
    input produces empty output.
    """

    def predict(texts: pa.Array) -> list:
        term_sets, scores = _build_term_sets(texts), []
        for clf in chain.values():
            scores.append(
                sigmoid(
                    _build_features(term_sets, clf.hashes, scores) @ clf.coefficients
                    + clf.intercept
                )
            )
        has_words = np.bincount(term_sets.texts, minlength=len(texts)) > 0
        return [probabilities * has_words for probabilities in scores]

    return map_texts(
        docs.select("doc_id", "text"),
        predict,
        ", ".join(f"`{name}_score` double" for name in chain),
    )


def with_seeded_categories(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> DataFrame:
    """Add category flags to ``(doc_id, toxic)`` labels, set when a toxic text contains a category's seed word."""
    words = split(lower(text_or_empty()), r"\P{L}+")
    seeds = array_intersect(
        words,
        lit(sorted({word for keywords in seed_words.values() for word in keywords})),
    )
    id_hash = xxhash64(col("doc_id").cast("long"))
    candidates, _ = build_bloom_filter(labels.filter("toxic = 1"), id_hash).split(
        docs.select("doc_id", "text"), id_hash
    )
    matches = (
        candidates.select("doc_id", explode(seeds).alias("seed"))
        .groupBy("doc_id")
        .agg(collect_set("seed"))
    )
    joined = skew_join(
        labels.select("doc_id", "toxic"),
        matches.toDF("doc_id", "seeds"),
        "doc_id",
        "left",
    )
    for category, keywords in seed_words.items():
        has_seed = arrays_overlap("seeds", lit(list(keywords))).eqNullSafe(True)
        joined = joined.withColumn(category, col("toxic") * has_seed.cast("int"))
    return joined.drop("seeds")


def toxicity_scores(
    spark: SparkSession, source: str, *, limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Score every document for insults, degrading language, threats and, given those scores, overall toxicity.

    A document is flagged as ``toxic`` if its ``toxic_score`` exceeds 0.5.
    """
    docs = read_documents(spark, source)
    chain = fit_chain(
        docs,
        with_seeded_categories(docs, read_labels(spark, source)),
        [*SEED_WORDS, "toxic"],
        limits,
    )
    score_columns = (f"{name}_score" for name in ("toxic", *SEED_WORDS))
    return predict_categories(docs, chain).selectExpr(
        "doc_id", "toxic_score > 0.5 AS toxic", *score_columns
    )


def _build_term_sets(texts: pa.LargeBinaryArray) -> TermSets:
    packed = np.concatenate(
        [
            np.empty(0, np.int64),
            *(_encode_term_occurrences(texts[a:b]) + a for a, b in slice_bounds(texts)),
        ]
    )
    packed.sort()
    term_starts = run_starts(packed >> 32)
    term_indices = np.repeat(
        np.arange(len(term_starts), dtype=np.int32),
        np.diff(term_starts, append=len(packed)),
    )
    return TermSets(
        packed[term_starts] >> 32, term_indices, packed.astype(np.int32), len(texts)
    )


def _encode_term_occurrences(texts: pa.LargeBinaryArray) -> np.ndarray:
    """Pack each distinct (term, text) pair into an int64: term hash in the high 32 bits, text index in the low 32."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    vocabulary, word_indices = words.vocabulary()
    occurrences = _unique_values(
        word_indices.astype(np.int64) << 32 | sizes_to_parent_indices(words.counts)
    )
    forms = [vocabulary, *(pc.binary_slice(vocabulary, 0, size) for size in STEM_BYTES)]
    hashes = np.stack(
        [hash_values(form).view(np.int64) & ~_LOW_32_BITS_MASK for form in forms]
    )
    return _unique_values(
        (hashes[:, occurrences >> 32] | occurrences & _LOW_32_BITS_MASK).ravel()
    )


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _fit_chain_classifier(
    term_sets: TermSets,
    previous_scores: list[np.ndarray],
    y_true: np.ndarray,
    weights: np.ndarray,
) -> tuple[ChainClassifier, np.ndarray]:
    """Fit a classifier on the texts with positive weight and return it with its probabilities for all texts."""
    hashes = _select_discriminative_terms(
        term_sets, y_true & (weights > 0), ~y_true & (weights > 0)
    )
    features = _build_features(term_sets, hashes, previous_scores)
    coefficients, intercept = fit_logistic(features, y_true, weights, PENALTY)
    return ChainClassifier(hashes, coefficients, intercept), sigmoid(
        features @ coefficients + intercept
    )


def _select_discriminative_terms(
    term_sets: TermSets, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Return the sorted hashes of terms significantly overrepresented in positive texts, adjusting for text size."""
    pos, neg = (
        np.bincount(
            term_sets.terms[class_mask[term_sets.texts]],
            minlength=len(term_sets.hashes),
        )
        for class_mask in (is_positive, is_negative)
    )
    if not pos.any() or not neg.any():
        return term_sets.hashes[:0]
    n_pos, n_neg = pos.sum(), neg.sum()
    candidates = np.flatnonzero(pos / n_pos > MIN_RATE_RATIO * neg / n_neg)
    pos, neg = pos[candidates], neg[candidates]
    pooled_rate = (pos + neg) / (n_pos + n_neg)
    g_statistic = 2 * (
        pos * np.log(pos / n_pos / pooled_rate)
        + neg * np.log(np.maximum(neg, 1) / n_neg / pooled_rate)
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:MAX_TERMS]
    return term_sets.hashes[
        np.sort(candidates[top_indices[g_statistic[top_indices] > MIN_G_STATISTIC]])
    ]


def _build_features(
    term_sets: TermSets, hashes: np.ndarray, previous_scores: list[np.ndarray]
) -> SparseMatrix:
    """Build the feature matrix: length-normalized term indicators, log length and preceding classifiers' scores."""
    n_texts = term_sets.n_texts
    matches = np.flatnonzero(
        np.isin(term_sets.hashes, hashes, assume_unique=True)[term_sets.terms]
    )
    rows = term_sets.texts[matches]
    columns = np.searchsorted(hashes, term_sets.hashes[term_sets.terms[matches]])
    # Scaled to about 1 for a page of prose, and smoothed so that it never approaches 0.
    length = (np.bincount(term_sets.texts, minlength=n_texts) + 100) / 500
    dense = [np.log(length), *previous_scores]
    return SparseMatrix(
        np.concatenate([rows, np.tile(np.arange(n_texts), len(dense))]),
        np.concatenate(
            [columns, len(hashes) + np.repeat(np.arange(len(dense)), n_texts)]
        ),
        np.concatenate([length[rows] ** -0.25, *dense]),
        (n_texts, len(hashes) + len(dense)),
    )
