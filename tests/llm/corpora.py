"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelrank.llm.corpus import DOCUMENTS
from reelrank.session import create_local_df

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    *(
        "doc",
        "row",
        "group",
        "eligible",
        "place",
        "_word",
        "_bits",
        "digest",
        "kept",
        "keep_id",
        "host",
        "path",
    ),
    *(
        "n_words",
        "words",
        "failed",
        "fingerprint",
        "component_id",
        "spans",
        "start",
        "size",
        "n_removed",
        "ids",
    ),
    *(
        "length",
        "piece",
        "sequence_id",
        "offset",
        "score",
        "label",
        "labels",
        "quality",
        "toxic",
        "a.b",
    ),
)

# Cover every character class that a tokenizer's split pattern distinguishes, in arbitrary order.
_WHITESPACE = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u3000",
]
_NON_WHITESPACE = [
    "a",
    "s",
    "ll",
    "The",
    "'",
    "1",
    "²",
    ".",
    "!?",
    "\0",
    "\x7f",
    "é",
    "я",
    "日",
    "—",
    "🙂",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(_WHITESPACE + _NON_WHITESPACE), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words, so that texts from different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a ``documents`` DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "site")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENTS.schema)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def read_sample_rows(folder: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


LONG_TEXT = generate_text(0, 70_000)

# Covers nulls in every column; empty, blank and long texts; a duplicate row; and two texts with the same ID.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", ""),
    (3, " \t\n", "en", "site"),
    (4, LONG_TEXT, "en", "site"),
    (5, generate_text(5, 40), "en", None),
    (5, generate_text(5, 40), "en", None),
    (6, generate_text(6, 40), None, "site"),
    (6, generate_text(7, 40), "en", "site"),
    (None, generate_text(8, 40), "en", "site"),
    (None, "Ünïcödé 日本語 🙂", "en", "site"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
