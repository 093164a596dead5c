"""Size-bounded sampling of labelled texts for classifier training."""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from reelrank.functions.numbers import deterministic_uniform
from reelrank.llm.corpus import text_or_empty
from reelrank.operators.skew import skew_join
from reelrank.session import create_local_df
from reelrank.sources.scratch import materialized


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a sample's row count and total text bytes. Training loads the whole sample into one process."""

    max_rows: int = 20_000
    max_bytes: int = 2**25
    seed: int = 0


def build_training_sample(
    docs: DataFrame, limits: SampleLimits, labels: DataFrame | None = None
) -> DataFrame:
    """Return ``(hash, text, label, weight)`` for a class-balanced sample of deduplicated, untruncated texts.

    ``label`` comes from ``labels``, joined on ``doc_id``, if given, and otherwise from ``docs``. Rows
    without text or label are dropped, and a text with several labels takes the maximum. The
    weights average 1 and restore the label distribution of the full dataset.
    """
    text = text_or_empty()
    text_hash = xxhash64(text_or_empty()).alias("hash")
    df = docs.select(
        "label" if labels is None else "doc_id",
        text_hash,
        octet_length(text).alias("size"),
    )
    if labels is not None:
        df = skew_join(
            df, labels.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id"
        )
    deduped = (
        df.filter("size > 0 AND label IS NOT NULL")
        .groupBy("hash", "size")
        .agg(F.max("label").alias("label"))
    )
    with materialized(deduped) as texts:
        sample = _draw_stratified_sample(texts, limits)

    n_sampled = Counter(row.label for row in sample)
    n_texts = {row.label: row.n_texts for row in sample}
    weights = {
        label: n_texts[label] / sum(n_texts.values()) * len(sample) / n_sampled[label]
        for label in n_texts
    }
    schema = f"hash bigint, label {dict(deduped.dtypes)['label']}, weight double"
    lookup = create_local_df(
        docs.sparkSession,
        [(row.hash, row.label, weights[row.label]) for row in sample],
        schema,
    )
    matched_docs = docs.select(text_hash, text).join(broadcast(lookup), "hash")
    row_number = F.row_number().over(Window.partitionBy("hash").orderBy("hash"))
    return matched_docs.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def collect_sample(sample: DataFrame) -> pa.Table:
    """Collect a sample sorted by hash, so that training is reproducible regardless of partitioning."""
    return sample.toArrow().sort_by("hash")


def _draw_stratified_sample(texts: DataFrame, limits: SampleLimits) -> list[Row]:
    # Approximate rank of each text in a random ordering of the texts with the same label.
    rank = deterministic_uniform(limits.seed, "hash") * col("n_texts")
    candidates = skew_join(
        texts, texts.groupBy("label").agg(count("*").alias("n_texts")), "label"
    )
    sample, remaining_bytes = [], limits.max_bytes
    for row in (
        candidates.filter(rank < limits.max_rows)
        .orderBy(rank, "hash")
        .limit(limits.max_rows)
        .collect()
    ):
        if row.size <= remaining_bytes:
            sample.append(row)
            remaining_bytes -= row.size
    return sample
