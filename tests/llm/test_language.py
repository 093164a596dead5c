"""Tests for RNN gradients and for language identification on held-out and synthetic text."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from reelrank.llm import language, recurrent
from reelrank.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    detect_language_spans,
)
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows

SHORT_TRAINING = TrainingConfig(steps=30)


def generate_second_language_text(seed: int, n_words: int) -> str:
    """Generate text in a second synthetic language by mapping letters to the reversed alphabet."""
    return generate_text(seed, n_words).translate(
        str.maketrans("abcdefghijklmnop", "zyxwvutsrqponmlk")
    )


@pytest.fixture(scope="module")
def two_languages(spark):
    return make_documents(
        spark,
        [
            (
                (n, generate_text(n, 60), "front")
                if n % 3
                else (n, generate_second_language_text(n, 60), "back")
            )
            for n in range(60)
        ],
    )


@pytest.fixture(scope="module")
def model(two_languages):
    return fit_language_model(two_languages, SHORT_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = recurrent.Network(
        *(weights.astype(float) for weights in recurrent.init_network(3, 4, rng))
    )
    symbols = rng.integers(0, 5, (9, 6))
    labels = rng.integers(0, 3, (9, 6))
    symbols[5:, :2] = recurrent.PAD
    loss, gradients = recurrent.loss_and_gradients(network, symbols, labels)
    for name, gradient in gradients._asdict().items():
        perturbation = 1e-7 * rng.normal(size=gradient.shape)
        perturbed_network = network._replace(
            **{name: getattr(network, name) + perturbation}
        )
        loss_delta = (
            recurrent.loss_and_gradients(perturbed_network, symbols, labels)[0] - loss
        )
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
        )


def test_prediction_uses_bidirectional_context_and_ignores_padding():
    network = recurrent.init_network(2, 8, np.random.default_rng(0))

    def predict_middle(*symbols: int) -> float:
        return recurrent.predict_position_probabilities(
            network, np.array(symbols)[:, None]
        )[1, 0, 0]

    assert predict_middle(1, 2, 3) == predict_middle(
        1, 2, 3, recurrent.PAD, recurrent.PAD
    )
    assert predict_middle(1, 2, 3) not in (
        predict_middle(9, 2, 3),
        predict_middle(1, 2, 9),
    )


def test_job_is_accurate_on_held_out_documents(spark, sample):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample)}
    result = rows(language.document_languages(spark, sample))
    assert [row[:2] for row in result] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(true_labels)
    ]
    assert (
        np.mean(
            [
                true_labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in result
                if held_out
            ]
        )
        > 0.98
    )
    assert all(0.25 <= score <= 1 for *_, score in result)


def test_held_out_labels_do_not_affect_predictions(spark, two_languages, tmp_path):
    relabelled = two_languages.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 4 = 2, 'wrong', lang)")
    )
    results = []
    for name, docs in (
        ("true", two_languages),
        ("relabelled", relabelled.repartition(3)),
    ):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        results.append(
            language.document_languages(
                spark, str(tmp_path / name), training=SHORT_TRAINING
            )
        )
    assert_same_rows(*results, tolerance=1e-5)


def test_every_byte_is_scored_and_labelled(spark, model):
    prefix = generate_text(100, 300)
    docs = make_documents(
        spark,
        [
            (1, text := prefix + " " + generate_second_language_text(101, 700)),
            (2, None),
        ],
    )
    (_, predicted, score), _ = rows(identify_languages(docs, model))
    assert predicted == "back" and score == pytest.approx(0.7, abs=0.05)
    labels = [
        lang
        for _, _, size, lang in rows(detect_language_spans(docs, model))
        for _ in range(size)
    ]
    assert len(labels) == len(text)
    assert (
        np.mean(
            [
                (lang == "front") == (position < len(prefix))
                for position, lang in enumerate(labels)
            ]
        )
        > 0.97
    )


def test_handles_edge_case_rows(spark, model):
    no_letters = make_documents(spark, [(0, "12 + 3 … 🙂")])
    predicted = rows(
        identify_languages(
            make_edge_case_documents(spark).unionByName(no_letters, True), model
        )
    )
    assert [row for row in predicted if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in range(4)
    ]
    assert [row[:2] for row in predicted if row[0] in (4, 5, 6)] == [
        (doc_id, "front") for doc_id in (4, 5, 5, 6, 6)
    ]
    assert len(predicted) == 11
    assert fit_language_model(
        make_edge_case_documents(spark), SHORT_TRAINING
    ).languages == ["en"]
    empty_docs = make_documents(spark, [])
    assert identify_languages(empty_docs, fit_language_model(empty_docs)).isEmpty()
