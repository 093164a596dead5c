"""Language identification with a recurrent network that labels every byte of a text.

Texts are split into consecutive windows, so a task can batch about a thousand windows regardless
of text length. Document probabilities are the mean of the per-byte probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from reelrank.llm.batches import (
    flatten_bytes,
    list_array,
    map_texts,
    sizes_to_parent_indices,
    concat_ranges,
    run_starts,
)
from reelrank.llm.corpus import read_documents
from reelrank.llm.recurrent import (
    PAD,
    Network,
    init_network,
    predict_position_probabilities,
    train,
)
from reelrank.llm.training_sample import (
    SampleLimits,
    collect_sample,
    build_training_sample,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128

_WINDOW_BATCH_SIZE = 1024
# Fraction of training windows that switch to another text partway through, so the network learns language boundaries.
_SPLICE_FRACTION = 0.25


@dataclass(frozen=True)
class TrainingConfig:
    """Hidden units per direction, training steps and windows per batch. Increase all three for more languages."""

    width: int = 16
    steps: int = 300
    batch_windows: int = 32


class LanguageModel(NamedTuple):
    languages: list[str]
    network: Network


def fit_language_model(
    docs: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    limits: SampleLimits = SampleLimits(),
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text`` on a sample bounded by ``limits``, weighting languages equally.

    Rows with a null language or no text are excluded. If no rows remain, the model only predicts ``und``.
    """
    sample = collect_sample(
        build_training_sample(docs.selectExpr("text", "string(lang) AS label"), limits)
    )
    languages, labels = np.unique(
        sample["label"].to_pylist() or [UNDETERMINED], return_inverse=True
    )
    rng = np.random.default_rng(limits.seed)
    network = init_network(len(languages), training.width, rng)
    if len(languages) > 1:
        texts = sample["text"].cast(pa.large_binary()).combine_chunks()
        train(
            network,
            _generate_training_batches(texts, labels, training.batch_windows, rng),
            training.steps,
        )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row: the most probable language and its probability.

    Null text or text with no letters gets ``und`` with score 0. Long texts are not truncated, and
    ties go to the language that sorts first. Ids are passed through, so null ids and duplicate
    rows get no special handling. Other columns are ignored, and empty input gives empty output.
    """

    def predict_batch(texts: pa.Array) -> list:
        pooled = np.zeros((len(texts), len(model.languages)))
        for text_idx, valid_mask, probabilities in _predict_windows(
            texts, model.network
        ):
            np.add.at(
                pooled,
                text_idx,
                np.einsum(
                    "plw,pw->wl", probabilities, valid_mask.astype(probabilities.dtype)
                ),
            )
        has_letter = pc.match_substring_regex(
            texts.view(pa.large_string()), r"\p{L}"
        ).to_numpy(zero_copy_only=False)
        languages = np.where(
            has_letter, np.array(model.languages)[pooled.argmax(axis=1)], UNDETERMINED
        )
        return [
            languages.tolist(),
            has_letter * pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 1e-9),
        ]

    return map_texts(
        docs.select("doc_id", "text"), predict_batch, "lang_pred string, score double"
    )


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, start, size, lang)`` for each span of bytes with the same predicted language.

    The spans cover every byte of a text. Null or empty text has no spans.
    """

    def predict_spans(texts: pa.Array) -> list:
        label_batches = (
            probs.argmax(axis=1).T[valid_mask.T]
            for _, valid_mask, probs in _predict_windows(texts, model.network)
        )
        labels, (_, offsets) = np.concatenate(
            [np.empty(0, np.int64), *label_batches]
        ), flatten_bytes(texts)
        text_idx = sizes_to_parent_indices(np.diff(offsets))
        starts = run_starts(text_idx, labels)
        languages = pa.array(model.languages).take(labels[starts])
        spans = {
            "start": starts - offsets[text_idx[starts]],
            "size": np.diff(starts, append=len(labels)),
            "lang": languages,
        }
        return [list_array(spans, np.bincount(text_idx[starts], minlength=len(texts)))]

    schema = "spans array<struct<start: int, size: int, lang: string>>"
    return map_texts(docs.select("doc_id", "text"), predict_spans, schema).select(
        "doc_id", inline("spans")
    )


def document_languages(
    spark: SparkSession,
    source: str,
    *,
    training: TrainingConfig = TrainingConfig(),
    limits: SampleLimits = SampleLimits()
) -> DataFrame:
    """Predict the language of every document and flag the 25% held out from training."""
    docs = read_documents(spark, source)
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~held_out), training, limits)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _predict_windows(
    texts: pa.Array, network: Network
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split texts into windows and yield the text indices, non-padding mask and probabilities of each batch."""
    data, offsets = flatten_bytes(texts)
    n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
    text_idx = sizes_to_parent_indices(n_windows)
    starts = offsets[text_idx] + concat_ranges(0, n_windows) * WINDOW_BYTES
    for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        symbols = _extract_window_symbols(
            data, starts[batch], offsets[text_idx[batch] + 1]
        )
        yield text_idx[batch], symbols != PAD, predict_position_probabilities(
            network, symbols
        )


def _generate_training_batches(
    texts: pa.Array, labels: np.ndarray, n_windows: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of randomly sampled windows with per-position labels, indefinitely."""
    data, offsets = flatten_bytes(texts)
    sample_weights = 1 / np.bincount(labels)[labels]

    def sample_windows() -> tuple[np.ndarray, np.ndarray]:
        text_idx = rng.choice(
            len(labels), n_windows, p=sample_weights / sample_weights.sum()
        )
        starts = rng.integers(
            offsets[text_idx],
            np.maximum(
                offsets[text_idx + 1] - WINDOW_BYTES // 2, offsets[text_idx] + 1
            ),
        )
        return (
            _extract_window_symbols(data, starts, offsets[text_idx + 1]),
            labels[text_idx],
        )

    while True:
        (symbols, label), (other_symbols, other_label) = (
            sample_windows(),
            sample_windows(),
        )
        splice_points = rng.integers(1, WINDOW_BYTES / _SPLICE_FRACTION, n_windows)
        before_splice = np.arange(WINDOW_BYTES)[:, None] < splice_points
        yield np.where(before_splice, symbols, other_symbols), np.where(
            before_splice, label, other_label
        )


def _extract_window_symbols(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < text_ends, data.take(positions, mode="clip"), np.int16(PAD)
    )
