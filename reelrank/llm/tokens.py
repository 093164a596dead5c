"""Shared utilities for byte-level tokenizers: vocabulary loading, the pre-tokenization pattern and cached encoding.

Token ids are stored as binary columns of little-endian unsigned 32-bit integers, the layout that
training loaders read.
"""

import os
import struct
from collections.abc import Callable
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa

from reelrank.llm.batches import binary_array, sizes_to_offsets, flatten_bytes

TOKEN_DTYPE = np.dtype("<u4")

ChunkTokenizer = Callable[[list[str]], list[list[int]]]

# The standard byte-level pre-tokenization pattern: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of cache slots per worker. Each 64-byte slot stores a chunk, its token ids and the length of each.
MEMO_SLOTS = 2**20

_CHUNK_BYTES, _IDS_BYTES = 24, 40
_CHUNK_BATCH_SIZE = 1024
# Odd multipliers that hash the three 64-bit words of a chunk.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_LETTER, _ASCII_NON_LETTER, _NEVER_BLANK = 1, 2, 4
_BYTE_FLAGS = bytes(
    (_LETTER if chr(byte) in ascii_letters else _ASCII_NON_LETTER * (byte < 128))
    | _NEVER_BLANK * (byte > 32 and byte not in _UNICODE_SPACE_LEAD_BYTES)
    for byte in range(256)
)


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory`` (default: ``$TOKENIZER_DIR``) on the submitting machine."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


class CachedChunkEncoder:
    """Encodes texts chunk by chunk, calling the tokenizer only on cache misses.

    Texts are split only where ``SPLIT_PATTERN`` splits regardless of context: between an ASCII letter
    and an ASCII non-letter, and before a space that is not followed by whitespace. The token ids
    therefore match those from encoding the whole text.
    """

    def __init__(self):
        self._slots = np.zeros((MEMO_SLOTS, _CHUNK_BYTES + _IDS_BYTES), np.uint8)

    def encode(
        self, texts: pa.LargeBinaryArray, no_split: np.ndarray, tokenize: ChunkTokenizer
    ) -> pa.LargeBinaryArray:
        """Return the token ids of each text. Texts flagged in ``no_split`` are tokenized as a single chunk."""
        data, offsets = flatten_bytes(texts)
        split_points = _find_safe_split_points(data, offsets, no_split)
        chunks = binary_array(data, split_points).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(chunks.dictionary, tokenize).take(chunks.indices)
        )
        return binary_array(ids, id_offsets[np.searchsorted(split_points, offsets)])

    def _ids_of(self, chunks: pa.Array, tokenize: ChunkTokenizer) -> pa.Array:
        """Look up token ids in a direct-mapped cache. Misses are tokenized and overwrite their slot if they fit."""
        keys, key_fits = _to_padded_rows(chunks, _CHUNK_BYTES)
        slots = (keys.view(np.uint64) @ _HASH_MULTIPLIERS >> 40) % len(self._slots)
        cached = self._slots[slots]
        is_hit = key_fits & (cached[:, :_CHUNK_BYTES] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        encoded_misses = _encode_chunks(chunks.take(misses), tokenize)
        values, value_fits = _to_padded_rows(encoded_misses, _IDS_BYTES)
        cacheable = key_fits[misses] & value_fits
        self._slots[slots[misses[cacheable]]] = np.hstack([keys[misses], values])[
            cacheable
        ]
        ids = pa.concat_arrays(
            [_from_padded_rows(cached[hits, _CHUNK_BYTES:]), encoded_misses]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses])))


def _encode_chunks(chunks: pa.Array, tokenize: ChunkTokenizer) -> pa.Array:
    texts = (
        chunk.decode(errors="replace")
        for chunk in chunks.to_numpy(zero_copy_only=False)
    )
    encoded = (
        ids
        for batch in batched(texts, _CHUNK_BATCH_SIZE)
        for ids in tokenize(list(batch))
    )
    return pa.array(
        [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded], pa.large_binary()
    )


def _to_padded_rows(values: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return padded rows with a trailing length byte and a mask of the values that fit. Other rows are left empty."""
    data, offsets = flatten_bytes(values)
    lengths = np.diff(offsets)
    rows = np.zeros((len(values), width), np.uint8)
    fits = lengths < width
    rows[:, -1] = lengths * fits
    rows[np.arange(width, dtype=np.uint8) < rows[:, -1:]] = data[
        np.repeat(fits, lengths)
    ]
    return rows, fits


def _from_padded_rows(rows: np.ndarray) -> pa.LargeBinaryArray:
    return binary_array(
        rows[np.arange(rows.shape[1], dtype=np.uint8) < rows[:, -1:]],
        sizes_to_offsets(rows[:, -1]),
    )


def _find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, no_split: np.ndarray
) -> np.ndarray:
    flags = np.frombuffer(data.tobytes().translate(_BYTE_FLAGS), np.uint8)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & (flags[1:] & _NEVER_BLANK != 0)
    is_split[offsets[1:] - 1] = False
    is_split[1:-1] |= (flags[:-1] & _LETTER != 0) & (flags[1:] & _ASCII_NON_LETTER != 0)
    for text_idx in np.flatnonzero(no_split):
        is_split[offsets[text_idx] : offsets[text_idx + 1]] = False
    is_split[offsets] = True
    return np.flatnonzero(is_split)
