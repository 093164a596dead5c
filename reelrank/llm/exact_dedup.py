"""Two-pass exact deduplication with a Bloom filter, using only DataFrame functions.

Each text is hashed once. The first pass builds a Bloom filter of the hashes that may be duplicated.
The second pass groups only the rows that match the filter; all other rows are unique and skip
the aggregation.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    length,
    lower,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
    xxhash64,
)

from reelrank.llm.bloom import build_duplicate_filter
from reelrank.llm.corpus import (
    doc_key,
    deduplicate_by_group,
    read_documents,
    text_or_empty,
)
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import materialize


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int | None = None
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are compared in full, ignoring ASCII case, and the largest id in each duplicate group is kept.
    Null text is treated as empty, and null ids sort lowest. Duplicate rows each count towards
    ``group_size`` and get the same ``kept`` flag. Other columns are ignored, and empty input gives
    empty output. ``max_filter_words`` overrides the session's broadcast size limit from
    ``bloom.get_max_filter_words`` and does not affect results.
    """
    return _assign_duplicate_groups(docs, max_filter_words).selectExpr(
        "doc.doc_id",
        "keep_id",
        "group_size",
        "doc.doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int | None = None
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns. If ids tie in a group, keep one row."""
    duplicates = _assign_duplicate_groups(docs, max_filter_words).filter(
        "group_size > 1"
    )
    return deduplicate_by_group(
        docs,
        duplicates.selectExpr(
            "doc", "digest AS group", "doc.doc_id <=> keep_id AS eligible"
        ),
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map every document in ``source`` to the document kept from its duplicate group."""
    return find_exact_duplicates(read_documents(spark, source))


def _assign_duplicate_groups(
    docs: DataFrame, max_filter_words: int | None
) -> DataFrame:
    """Return ``(doc, digest, keep_id, group_size)`` for every row."""
    digests = materialize(
        docs.select(
            doc_key(), unhex(sha2(_lower_ascii(text_or_empty()), 256)).alias("digest")
        )
    )
    digest_hash = xxhash64("digest")
    candidates, unique = build_duplicate_filter(
        digests, digest_hash, max_filter_words
    ).split(digests, digest_hash)
    groups = candidates.groupBy("digest").agg(
        F.max("doc.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.selectExpr("*", "doc.doc_id AS keep_id", "1L AS group_size")
    return singletons.unionByName(skew_join(candidates, groups, "digest"))


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only equivalent on ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
