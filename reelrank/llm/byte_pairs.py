"""Byte-level BPE encoding and decoding, in linear time and without a priority queue.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (van Antwerpen and Neubeck 2024). The encoder therefore takes the longest token that
is compatible with the previous one, and backtracks if there is none. No dead end is visited twice.
"""

import base64
import math
import sys
from functools import cached_property, lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.llm.batches import (
    binary_array,
    flatten_bytes,
    map_texts,
    cache_per_worker,
)
from reelrank.llm.corpus import read_documents
from reelrank.llm.tokens import (
    SPLIT_PATTERN,
    TOKEN_DTYPE,
    CachedChunkEncoder,
    read_vocabulary,
)

# Maximum number of token-pair compatibility results cached per worker.
PAIR_CACHE_SIZE = 2**18


class BytePairCodec:
    """BPE codec for a tiktoken-format vocabulary: each line has a base64 token and its rank, which is its id.

    Bytes are stored as Latin-1 strings, one character per byte, because the automaton only accepts strings.
    """

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        entries = (line.split() for line in vocabulary.splitlines() if line.strip())
        self._ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        tokens_by_id = {
            rank: token.encode("latin-1") for token, rank in self._ranks.items()
        }
        self._tokens = pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )
        self._pattern = regex.compile(pattern)
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, self._ranks)
        )
        self._memo = CachedChunkEncoder()

    def encode(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Encode each UTF-8 text to token ids."""
        skip_chunking = np.full(len(texts), self._pattern.pattern != SPLIT_PATTERN)
        return self._memo.encode(
            texts,
            skip_chunking,
            lambda chunks: [self._encode_text(chunk) for chunk in chunks],
        )

    def decode(self, ids: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Decode each sequence of token ids to bytes."""
        data, offsets = flatten_bytes(ids)
        if (offsets % TOKEN_DTYPE.itemsize).any() or data.view(TOKEN_DTYPE).max(
            initial=0
        ) >= len(self._tokens):
            raise ValueError("these are not ids of this vocabulary")
        tokens = self._tokens.take(data.view(TOKEN_DTYPE))
        if tokens.null_count:
            raise ValueError("these are not ids of this vocabulary")
        text, token_offsets = flatten_bytes(tokens)
        return binary_array(text, token_offsets[offsets // TOKEN_DTYPE.itemsize])

    def _encode_text(self, text: str) -> list[int]:
        pieces = (piece.encode().decode("latin-1") for piece in self._split(text))
        return [
            self._ranks[token] for piece in pieces for token in self._tokenize(piece)
        ]

    def _split(self, text: str) -> list[str]:
        masked = text if text.isascii() else text.translate(self._stand_ins)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    @cached_property
    def _stand_ins(self) -> dict[int, str]:
        """Translation table that maps letters and digits recognized by ``regex`` but not by Arrow to U+FFFD.

        Arrow and tiktoken both follow Unicode 16, in which newer characters are unassigned and so split like symbols.
        """
        characters = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        alphanumerics = pa.array(regex.findall(r"[\p{L}\p{N}]", characters))
        unassigned_chars = alphanumerics.filter(
            pc.invert(pc.utf8_is_alnum(alphanumerics))
        )
        return dict.fromkeys(
            map(ord, unassigned_chars.to_pylist()), "\N{REPLACEMENT CHARACTER}"
        )

    def _tokenize(self, piece: str) -> list[str]:
        if piece in self._ranks:
            return [piece]
        # Lengths of the tokens that start at each position, longest last. Each is tried at most once.
        candidate_lengths = [[] for _ in piece]
        for last_index, length in self._automaton.iter(piece):
            candidate_lengths[last_index + 1 - length].append(length)
        tokens, pos, end = [], 0, len(piece)
        while pos < end:
            if not candidate_lengths[pos]:
                pos -= len(tokens.pop())
                continue
            token = piece[pos : pos + candidate_lengths[pos].pop()]
            if self._compatible(tokens[-1] if tokens else "", token):
                tokens.append(token)
                pos += len(token)
        return tokens


def encode_documents(
    docs: DataFrame, vocabulary: bytes, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row, encoding each match of ``pattern`` without special tokens.

    Null or empty text yields no tokens, long text is not truncated, and invalid UTF-8 is treated as U+FFFD.
    Merge ties are broken leftmost first. ``doc_id`` is passed through, so null ids and duplicate rows
    get no special handling. Other columns are ignored, and empty input yields an empty result.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, partial(BytePairCodec, vocabulary, pattern)
    )
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [get_codec().encode(texts)],
        "ids binary",
    )


def decode_documents(encoded_df: DataFrame, vocabulary: bytes) -> DataFrame:
    """Return ``(doc_id, ids, decoded)`` for every row, where ``decoded`` holds the bytes decoded from ``ids``.

    Null ``ids`` are treated as empty. An out-of-vocabulary id raises an error. Other columns are ignored.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, partial(BytePairCodec, vocabulary)
    )
    input_df = encoded_df.select("doc_id", col("ids").alias("text"))
    return map_texts(
        input_df,
        lambda ids: [ids, get_codec().decode(ids)],
        "ids binary, decoded binary",
    )


def round_trip_documents(
    docs: DataFrame, vocabulary: bytes, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents``, using one Python worker per task instead of two."""
    get_codec = cache_per_worker(
        docs.sparkSession, partial(BytePairCodec, vocabulary, pattern)
    )

    def encode_and_decode(texts: pa.Array) -> list:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)]

    return map_texts(
        docs.select("doc_id", "text"), encode_and_decode, "ids binary, decoded binary"
    )


def token_round_trip(
    spark: SparkSession, source: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and compute SHA-256 hashes of both results."""
    vocabulary = read_vocabulary("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return round_trip_documents(read_documents(spark, source), vocabulary).selectExpr(
        "doc_id",
        f"octet_length(ids) div {TOKEN_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _is_valid_token_pair(vocabulary: dict[str, int], left: str, right: str) -> bool:
    """Return whether merging the two tokens' bytes (lowest rank first, then leftmost) reproduces the same tokens."""
    parts = [*left, *right]
    n_left = len(left)
    get_rank = vocabulary.get
    ranks = [get_rank(a + b, math.inf) for a, b in zip(parts, parts[1:])]
    while (min_rank := min(ranks, default=math.inf)) < math.inf:
        index = ranks.index(min_rank)
        if index == n_left - 1:
            return False
        n_left -= index < n_left
        parts[index] += parts.pop(index + 1)
        del ranks[index]
        if index > 0:
            ranks[index - 1] = get_rank(parts[index - 1] + parts[index], math.inf)
        if index < len(ranks):
            ranks[index] = get_rank(parts[index] + parts[index + 1], math.inf)
    return n_left <= 1 and len(parts) == n_left + 1
