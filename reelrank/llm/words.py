"""Vectorized word tokenization and n-gram hashing."""

from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reelrank.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    list_array,
    concat_ranges,
)

# Lookup tables that map word bytes to 1: either all non-whitespace, or only letters, digits and non-ASCII.
NON_WHITESPACE = bytes(chr(byte) not in whitespace for byte in range(256))
ALPHANUMERIC = bytes(
    byte > 127 or chr(byte) in ascii_letters + digits for byte in range(256)
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text ``t`` has ``counts[t]`` words, starting at index ``firsts[t]``. ``values`` holds their bytes, and
    ``starts`` their byte offsets in the concatenated texts.
    """

    def __init__(
        self,
        texts: pa.LargeBinaryArray,
        word_bytes: bytes = NON_WHITESPACE,
        lower: bool = False,
    ):
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        in_word = np.frombuffer(b"\0" + raw.translate(word_bytes) + b"\0", bool)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        lengths = np.flatnonzero(is_boundary & in_word[:-1]) - self.starts
        self.values = binary_array(
            np.frombuffer(raw, np.uint8)[in_word[1:-1]], sizes_to_offsets(lengths)
        )
        word_offsets = np.searchsorted(self.starts, offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def vocabulary(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Return the distinct words and each word's index into them."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocabulary, indices = self.vocabulary()
        return hash_values(vocabulary)[indices]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``size``-word n-gram within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.firsts, counts), counts

    def joined(
        self, start_indices: np.ndarray, sizes: np.ndarray
    ) -> pa.LargeBinaryArray:
        """Join the words of each span with single spaces."""
        spans = list_array(self.values.take(concat_ranges(start_indices, sizes)), sizes)
        return pc.binary_join(spans, pa.scalar(b" ", pa.large_binary()))


def hash_values(values: pa.LargeBinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def rolling_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a signed 64-bit hash for each full sliding window of ``size`` words."""
    n_windows = max(len(word_hashes) - size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(size):
        hashes += word_hashes[offset : offset + n_windows]
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)
