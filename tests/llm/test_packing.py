"""Tests for chunking parity with the reference tokenizer, sequence packing invariants and the genetic algorithm."""

import json
import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import Tokenizer

from reelrank.llm import packing
from reelrank.llm.bin_genetics import Island
from reelrank.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    chunk_with_default_tokenizer,
)
from reelrank.llm.tokens import TOKEN_DTYPE, read_vocabulary
from reelrank.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, rows

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


@pytest.fixture(scope="module")
def tokenizer_json() -> bytes:
    return read_vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_json) -> Tokenizer:
    return Tokenizer.from_buffer(tokenizer_json)


@pytest.fixture(scope="module")
def encoder(tokenizer_json):
    return packing.Encoder(tokenizer_json)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_pieces(
    tokenizer: Tokenizer, doc_id: int, text: str | None
) -> list[tuple]:
    ids = np.array([*reference_token_ids(tokenizer, text), 2], TOKEN_DTYPE)
    ends = sorted(range(len(ids), 0, -1024))
    spans = enumerate(zip([0, *ends], ends))
    return [
        (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
        for piece, (start, end) in spans
    ]


def count_gapless_sequences(packed: pa.Table, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed.select(["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_job_matches_reference_chunking_and_packs_near_optimally(
    spark, sample, tokenizer
):
    packed = packing.packed_sequences(spark, sample).toArrow()
    expected = [
        piece
        for row in read_sample_rows(sample)
        for piece in reference_pieces(tokenizer, row["doc_id"], row["text"])
    ]
    assert_same_rows(packed.select(PIECE_COLUMNS), expected)
    assert count_gapless_sequences(packed, 1024) <= 1.005 * math.ceil(
        sum(piece[3] for piece in expected) / 1024
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS)
def test_chunked_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    encoded = encoder(pa.array(texts, pa.large_binary())).to_pylist()
    assert [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding(tokenizer_json):
    config = json.loads(tokenizer_json)
    config["pre_tokenizer"]["add_prefix_space"] = True
    ids = packing.Encoder(json.dumps(config).encode())(
        pa.array(["one,two"], pa.large_binary())
    )[0].as_py()
    assert np.frombuffer(ids, TOKEN_DTYPE).tolist() == reference_token_ids(
        Tokenizer.from_str(json.dumps(config)), "one,two"
    )


def test_documents_can_be_reconstructed_from_sequences(
    spark, tokenizer_json, tokenizer
):
    texts = [" a" * size for size in (0, 14, 15, 16, 31, 32)] + [
        generate_text(seed, seed) for seed in range(30)
    ]
    pieces = chunk_documents(
        make_documents(spark, enumerate(texts)), tokenizer_json, capacity=16
    )
    packed = pack_pieces(pieces, 16, EvolutionConfig(shard_pieces=10))
    sequences = {
        sequence_id: np.frombuffer(ids, TOKEN_DTYPE)
        for sequence_id, ids, _, _ in rows(assemble_sequences(packed))
    }
    reconstructed = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in rows(
        packed.select("doc_id", "piece", "sequence_id", "offset", "length")
    ):
        reconstructed[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    assert list(reconstructed.values()) == [
        [*reference_token_ids(tokenizer, text), 2] for text in texts
    ]
    assert sum(map(len, sequences.values())) == sum(map(len, reconstructed.values()))


def test_evolution_improves_on_initial_population(spark):
    lengths = np.random.default_rng(0).integers(200, 520, 600)
    pieces = create_local_df(
        spark, [(length,) for length in lengths.tolist()], "length bigint"
    )
    baseline, evolved = (
        pack_pieces(pieces, evolution=EvolutionConfig(children=n_children)).toArrow()
        for n_children in (0, 300)
    )
    assert count_gapless_sequences(evolved, 1024) < count_gapless_sequences(
        baseline, 1024
    )
    assert sorted(evolved["length"].to_pylist()) == sorted(lengths)


def test_crossover_inherits_whole_bins_from_parents():
    rng = np.random.default_rng(1)
    island = Island(np.sort(rng.integers(1, 100, 2000))[::-1], 100, rng)
    receiver, donor = island.founders(2)
    child = island.crossed(receiver, donor)
    receiver_bins, donor_bins, child_bins = (
        {tuple(np.flatnonzero(bins == bin_id)) for bin_id in set(bins) - {-1}}
        for bins in (receiver, donor, child)
    )
    assert (
        child_bins <= receiver_bins | donor_bins
        and child_bins - receiver_bins
        and (child == -1).any()
    )


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_pieces(create_local_df(spark, [(9,)], "length bigint"), capacity=8)


def test_handles_edge_case_rows(spark, tokenizer):
    packed = pack_pieces(
        chunk_with_default_tokenizer(make_edge_case_documents(spark))
    ).toArrow()
    assert_same_rows(
        packed.select(PIECE_COLUMNS),
        [
            piece
            for row in EDGE_CASE_ROWS
            for piece in reference_pieces(tokenizer, *row[:2])
        ],
    )
    count_gapless_sequences(packed, 1024)
    assert pack_pieces(
        chunk_with_default_tokenizer(make_documents(spark, []))
    ).isEmpty()
