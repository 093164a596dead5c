"""DataFrame-backed Bloom filters that exclude rows with no possible match from a shuffle.

These are blocked Bloom filters: a 64-bit hash selects one 64-bit word and four bits in it. Building
a filter is a grouped ``bit_or`` and probing it is a broadcast join, so neither needs a Python UDF.

A filter grows with the number of hashes up to ``get_max_filter_words``, which depends on cluster
memory rather than on the data. It rejects 99% of non-matching rows at 4 hashes per word, and over
80% at 16. A more saturated filter lets more rows into the shuffle but does not change the results.
"""

import math
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    floor,
    get,
    lit,
    pmod,
    shiftrightunsigned,
)
from pyspark.sql.conf import RuntimeConfig

# Cap a filter at this fraction of the smallest heap, and at a quarter of Spark's broadcast size limit.
HEAP_FRACTION = 1 / 16
MAX_BYTES = 2**31

# Broadcast words in pages, since one row per word would be mostly overhead. The byte size includes page overhead.
_PAGE_WORDS, _PAGE_BYTES = 32, 384
_HASHES_PER_WORD = 4
_BIT_FIELDS = (40, 46, 52, 58)


class BloomFilter(NamedTuple):
    """A filter of ``n_words`` words stored as ``(_page, _words)``. Empty pages are omitted; empty words are null."""

    pages: DataFrame
    n_words: int

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        page, slot = _locate_word(pmod(hash_col, self.n_words))
        probed_df = df.withColumn("_page", page).join(
            broadcast(self.pages), "_page", "left"
        )
        might_contain = (
            get("_words", slot)
            .bitwiseAND(_bit_mask(hash_col))
            .eqNullSafe(_bit_mask(hash_col))
        )
        return probed_df.filter(might_contain).select(df.columns), probed_df.filter(
            ~might_contain
        ).select(df.columns)


def get_max_filter_words(conf: RuntimeConfig | Mapping[str, str]) -> int:
    """Return the maximum filter size in words for a session's memory configuration."""
    heap_bytes = min(
        _size(conf.get(key, "1g"), "m")
        for key in ("spark.driver.memory", "spark.executor.memory")
    )
    max_result_bytes = (
        _size(conf.get("spark.driver.maxResultSize", "1g"), "b") or math.inf
    )
    return (
        max(
            int(min(heap_bytes * HEAP_FRACTION, max_result_bytes / 2, MAX_BYTES))
            // _PAGE_BYTES,
            1,
        )
        * _PAGE_WORDS
    )


def build_bloom_filter(
    df: DataFrame, hash_col: Column, max_words: int | None = None
) -> BloomFilter:
    """Build a filter containing every row's hash, capped at ``max_words`` words (default: the session's limit)."""
    return _build_from_masks(
        df.select(hash_col, _bit_mask(hash_col)), _word_count(df, df.count(), max_words)
    )


def build_duplicate_filter(
    df: DataFrame, hash_col: Column, max_words: int | None = None
) -> BloomFilter:
    """Build a filter containing every hash that occurs in two or more rows.

    All hashes go into an intermediate filter with one word per row, which stays distributed. Only
    bits that were set more than once are merged into the result. A set bit with even parity was set
    repeatedly; if those bits do not account for all hits on a word, all of its set bits are included.
    """
    n_rows = max(df.count(), 1)
    n_words = _word_count(df, n_rows, max_words)
    word_index = pmod(hash_col, math.ceil(n_rows / n_words) * n_words)
    word_stats_df = (
        df.select(word_index.alias("word"), _bit_mask(hash_col).alias("mask"))
        .groupBy("word")
        .agg(
            bit_or("mask").alias("seen"),
            expr("bit_or(mask) & ~bit_xor(mask) AS even"),
            F.sum(bit_count("mask")).alias("hits"),
        )
    )
    repeated_df = word_stats_df.selectExpr(
        "word", "if(hits = bit_count(seen) + bit_count(even), even, seen) AS bits"
    )
    return _build_from_masks(repeated_df.filter("bits != 0"), n_words)


def _word_count(df: DataFrame, n_rows: int, max_words: int | None) -> int:
    return min(
        n_rows // _HASHES_PER_WORD + 1,
        max_words or get_max_filter_words(df.sparkSession.conf),
    )


def _build_from_masks(masks_df: DataFrame, n_words: int) -> BloomFilter:
    """Build a filter from ``(number, bits)`` rows by setting ``bits`` in the word at ``pmod(number, n_words)``."""
    by_word = masks_df.toDF("number", "bits").groupBy(
        pmod("number", n_words).alias("word")
    )
    page, slot = _locate_word(col("word"))
    words_df = by_word.agg(bit_or("bits").alias("bits")).select(
        page.alias("_page"), slot.alias("slot"), "bits"
    )
    slots = ", ".join(
        f"bit_or(bits) FILTER (WHERE slot = {slot})" for slot in range(_PAGE_WORDS)
    )
    # Repartition first: partial aggregation before the shuffle would emit a whole page for nearly every word.
    return BloomFilter(
        words_df.repartition("_page")
        .groupBy("_page")
        .agg(expr(f"array({slots}) AS _words")),
        n_words,
    )


def _locate_word(word_index: Column) -> tuple[Column, Column]:
    """Return a word's page index and its slot within that page."""
    return floor(word_index / _PAGE_WORDS), (word_index % _PAGE_WORDS).cast("int")


def _bit_mask(hash_col: Column) -> Column:
    mask = lit(0).cast("long")
    for shift in _BIT_FIELDS:
        bit = shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
    return mask


def _size(size_str: str, default_unit: str) -> int:
    """Parse a size such as ``512m`` into bytes, using ``default_unit`` if it has no unit suffix."""
    number, unit = re.match(r"\s*(\d+)([bkmgtp]?)", size_str.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or default_unit)
