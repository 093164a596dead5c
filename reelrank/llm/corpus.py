"""Corpus table definitions and helpers for joining operator results back to documents.

Operators work on narrow rows that identify a document by the ``doc`` join key. The key combines the
id with a hash of the text, so a null or duplicate id never joins one text's result to another text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    regexp_extract,
    row_number,
    split,
    struct,
    when,
    xxhash64,
)

from reelrank.llm.bloom import build_bloom_filter
from reelrank.sources.schemas import Dataset
from reelrank.sources.scratch import materialize
from reelrank.sources.warehouse import Warehouse

DOCUMENTS = Dataset(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Dataset("labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"})

# The characters that separate words: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Matches a URL or bare hostname: scheme, user, "www.", host (group 1), port, first directory (group 2).
_URL_PATTERN = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return Warehouse(spark, source).read(DOCUMENTS)


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    return Warehouse(spark, source).read(LABELS)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def doc_key() -> Column:
    """Build the ``doc`` join key: a struct that identifies a document and sorts by ``doc_id``, nulls first."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("hash"),
    ).alias("doc")


def split_words(text: Column) -> Column:
    return array_remove(split(text, f"[{WHITESPACE_CHARS}]+"), "")


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL or bare hostname, without ``www.``, or an empty string if there is none."""
    return lower(_extract_url_part(url, 1))


def extract_section(url: Column | str) -> Column:
    """Return the first directory in a URL's path, or an empty string if there is none."""
    return _extract_url_part(url, 2)


def split_by_bloom_match(
    df: DataFrame, results_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``doc`` key may be in ``results_df`` and the rest, which can skip the shuffle."""
    return build_bloom_filter(results_df, xxhash64("doc")).split(df, xxhash64("doc"))


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc`` key is in ``rejected_df``, preserving all columns."""
    rejected_df = materialize(rejected_df.select("doc").distinct())
    candidates_df, unmatched_df = split_by_bloom_match(
        docs.select(doc_key(), struct("*").alias("row")), rejected_df
    )
    return unmatched_df.unionByName(
        candidates_df.join(rejected_df, "doc", "left_anti")
    ).select("row.*")


def deduplicate_by_group(docs: DataFrame, members_df: DataFrame) -> DataFrame:
    """Keep all ungrouped documents and one row per group, preserving all columns.

    ``members_df`` has columns ``(doc, group, eligible)``. The eligible row with the lowest key is kept.
    """
    # Calling distinct any earlier would leave the members partitioned by group, so a large group could not be split.
    members_df = materialize(members_df.select("doc", "group", "eligible"))
    candidates_df, unmatched_df = split_by_bloom_match(
        docs.select(doc_key(), struct("*").alias("row")), members_df
    )
    eligible_df = candidates_df.join(members_df.distinct(), "doc", "left").filter(
        "eligible IS NOT FALSE"
    )
    group_window = Window.partitionBy(
        "group", when(isnull("eligible"), col("doc"))
    ).orderBy("doc")
    deduplicated_df = eligible_df.withColumn(
        "place", row_number().over(group_window)
    ).filter("place = 1")
    return unmatched_df.select("row.*").union(deduplicated_df.select("row.*"))


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(concat_ws("", url), _URL_PATTERN, group)
