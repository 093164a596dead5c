"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Each
result is written as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor
recomputes at most one stage. All stages except the last preserve their input columns, regardless
of name, and every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelrank.llm.corpus import read_documents
from reelrank.llm.exact_dedup import drop_exact_duplicates
from reelrank.llm.packing import (
    assemble_sequences,
    pack_pieces,
    chunk_with_default_tokenizer,
)
from reelrank.llm.quality_rules import drop_by_rules
from reelrank.llm.simhash import drop_near_duplicates
from reelrank.llm.substring_dedup import drop_repeats
from reelrank.session import open_session
from reelrank.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source.

    Documents without a source are evaluated on text alone. Duplicate rows are kept or dropped
    together, and ids may be null.
    """
    return drop_by_rules(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id.

    Null text is treated as empty, and null ids sort lowest.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each group of SimHash near duplicates.

    Null and blank texts form one group. A null id is kept only if its group has no non-null id.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages of twenty or more words, and drop documents that lose every word.

    ``n_chars`` is recomputed from the new text. Null and empty texts are kept, null ids sort first,
    and duplicate rows get the same result.
    """
    return drop_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, with its token ``ids``, to a sequence of 1,024 tokens.

    A null or empty text yields a single end token. Document ids may be null or duplicated, and
    other columns are ignored.
    """
    return pack_pieces(chunk_with_default_tokenizer(docs)).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack documents into training sequences."
    )
    parser.add_argument("source", help="the folder that holds the documents table")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(open_session("corpus pipeline", {}), args.source)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
