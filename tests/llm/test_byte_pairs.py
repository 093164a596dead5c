"""Tests for the backtracking BPE encoder: parity with tiktoken and encode/decode round trips."""

import base64
import sys
import time
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import tokens
from reelrank.llm.byte_pairs import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    token_round_trip,
)
from reelrank.llm.tokens import SPLIT_PATTERN, TOKEN_DTYPE, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return read_vocabulary("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(vocabulary) -> BytePairCodec:
    return BytePairCodec(vocabulary)


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    return make_reference_encoder(vocabulary, SPLIT_PATTERN)


def make_reference_encoder(vocabulary: bytes, pattern: str):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), TOKEN_DTYPE
    ).tobytes()


def as_binary(texts: list) -> pa.Array:
    return pa.array(texts, pa.large_binary())


def test_job_matches_tiktoken(spark, sample, library_ids):
    encoded = [
        (row["doc_id"], library_ids(row["text"]), row["text"].encode())
        for row in read_sample_rows(sample)
    ]
    expected = [
        (doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest())
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(token_round_trip(spark, sample), expected)


@settings(max_examples=500, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS)
def test_encoding_matches_tiktoken_and_round_trips(codec, library_ids, texts):
    ids = codec.encode(as_binary(texts))
    assert ids.to_pylist() == [library_ids(text) for text in texts]
    assert codec.decode(ids) == as_binary(texts)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab ", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab ", max_size=60),
)
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(
    merged_tokens, text
):
    entries = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    vocabulary = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(entries)
    )
    ids = BytePairCodec(vocabulary, ".+").encode(as_binary([text]))
    assert ids[0].as_py() == make_reference_encoder(vocabulary, ".+")(text)


def test_pretokenization_matches_tiktoken_for_all_alphanumerics(codec, library_ids):
    # A contraction is a separate pre-token after a letter or digit; otherwise its apostrophe joins the previous one.
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    text = "'s".join(alphanumerics)
    assert (
        sha256(codec.encode(as_binary([text]))[0].as_py()).digest()
        == sha256(library_ids(text)).digest()
    )


def test_capture_groups_do_not_truncate_matches(vocabulary):
    pattern, text = r"( ?)(\S+)|\s", "two  words"
    ids = BytePairCodec(vocabulary, pattern).encode(as_binary([text]))
    assert ids[0].as_py() == make_reference_encoder(vocabulary, pattern)(text)


@pytest.mark.parametrize("unit", ["a", " ", "ab", "=", "日本", "0"])
def test_encodes_long_pretoken_in_linear_time(codec, library_ids, unit):
    start_time = time.process_time()
    ids = codec.encode(as_binary([unit * 50_001]))
    assert time.process_time() - start_time < 10
    assert ids[0].as_py() == library_ids(unit * 50_001)


def test_small_cache_does_not_change_encoding(vocabulary, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_SLOTS", 5)
    small_cache_codec = BytePairCodec(vocabulary)
    for text in (generate_text(seed % 3, 10 + seed) for seed in range(10)):
        assert small_cache_codec.encode(as_binary([text]))[0].as_py() == library_ids(
            text
        )


@pytest.mark.parametrize("ids", [np.array([10**6], TOKEN_DTYPE).tobytes(), b"\x01\x00"])
def test_decode_rejects_invalid_token_ids(codec, ids):
    with pytest.raises(ValueError, match="not ids of this vocabulary"):
        codec.decode(as_binary([ids]))


def test_handles_edge_case_rows(spark, vocabulary, library_ids):
    decoded = decode_documents(
        encode_documents(make_edge_case_documents(spark), vocabulary), vocabulary
    )
    assert_same_rows(
        decoded,
        [
            (doc_id, library_ids(text), (text or "").encode())
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )
    assert encode_documents(make_documents(spark, []), vocabulary).isEmpty()
