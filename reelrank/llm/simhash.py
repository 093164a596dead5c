"""Near-duplicate detection using SimHash (Charikar 2002) and multi-index hashing (Norouzi et al. 2012).

Fingerprints within a given Hamming distance are within half that distance in one of their two segments.
Each segment is therefore used as an index key: every fingerprint probes a small Hamming ball around its
segments, and candidates are verified by their full distance. Fingerprints are deduplicated before the search.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    lower,
    lpad,
    posexplode,
)
from xxhash import xxh64_intdigest

from reelrank.llm.batches import map_texts
from reelrank.llm.corpus import doc_key, deduplicate_by_group, read_documents
from reelrank.operators.components import connected_components
from reelrank.operators.skew import skew_join
from reelrank.sources.scratch import ScratchTables, materialize

SHINGLE_SEED = 42
N_SEGMENTS = 2
SEGMENT_BITS = 64 // N_SEGMENTS
# Maximum number of fingerprints returned by one probe. Larger buckets are searched without pairwise comparison.
MAX_BUCKET_SIZE = 32

_SHINGLE_BATCH_SIZE = 2**16 - 1


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, component_size)`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is
    identified by its smallest document ID. Null or blank texts have fingerprint 0 and are matched
    normally; long texts are not truncated. ``component_id`` is null only if every ID in the component
    is null. Duplicate rows are counted individually and get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    clustered = _with_components(docs, shingle_words, max_distance)
    return clustered.select(
        "doc.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ID in each component, preserving all columns. Ties keep a single row."""
    duplicates = _with_components(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    return deduplicate_by_group(
        docs,
        duplicates.selectExpr(
            "doc", "group", "doc.doc_id <=> component_id AS eligible"
        ),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate component."""
    clustered = find_near_duplicates(read_documents(spark, source))
    return clustered.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, scratch: ScratchTables
) -> DataFrame:
    """Return enough ``(fingerprint, other)`` edges to connect all distinct fingerprints within ``max_distance``."""
    entries = _generate_segment_keys(fingerprints, [0] * N_SEGMENTS).withColumnRenamed(
        "fingerprint", "other"
    )
    hot_keys = scratch.add(
        entries.groupBy("key")
        .count()
        .filter(col("count") > MAX_BUCKET_SIZE)
        .select("key")
    )
    # Pigeonhole principle: if every segment exceeded its radius, the total distance would exceed max_distance.
    probes = _generate_segment_keys(
        fingerprints,
        [(max_distance - segment) // N_SEGMENTS for segment in range(N_SEGMENTS)],
    )
    index = entries.join(hot_keys, "key", "left_anti").unionByName(
        hot_keys, allowMissingColumns=True
    )
    is_near = expr(f"bit_count(fingerprint ^ other) BETWEEN 1 AND {max_distance}")
    # Hint a sort-merge join: the planner estimates the probes at their pre-explode size and might broadcast them.
    matches = scratch.add(
        skew_join(probes.hint("merge"), index, "key")
        .filter(is_near | isnull("other"))
        .drop("key")
    )
    hot_fingerprints = matches.filter("other IS NULL").select("fingerprint").distinct()
    return matches.unionByName(
        _find_midpoint_edges(hot_fingerprints, max_distance)
    ).filter(is_near)


def _with_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(doc, fingerprint, group, component_id, component_size)`` for each input row."""
    if shingle_words < 1 or not 0 <= max_distance <= 6:
        raise ValueError(
            "shingles need at least one word, and the distance must lie between 0 and 6 bits"
        )

    def fingerprint_batch(texts: pa.Array) -> list:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    fingerprinted = materialize(
        map_texts(
            docs.select(doc_key(), "text"), fingerprint_batch, "fingerprint bigint"
        )
    )
    with ScratchTables(docs.sparkSession) as scratch:
        aggs = F.min("doc.doc_id").alias("id"), count("*").alias("n")
        distinct = scratch.add(fingerprinted.groupBy("fingerprint").agg(*aggs))
        components = connected_components(
            find_hamming_edges(distinct.select("fingerprint"), max_distance, scratch)
        )
        labeled = distinct.join(components, col("fingerprint") == col("node"), "left")
        duplicates = labeled.filter("n > 1 OR node IS NOT NULL").withColumn(
            "group", coalesce("component", "fingerprint")
        )
        group_stats = duplicates.groupBy("group").agg(
            F.min("id").alias("lowest"), F.sum("n").alias("size")
        )
        component_lookup = materialize(
            skew_join(duplicates.select("fingerprint", "group"), group_stats, "group")
        )
    return fingerprinted.join(component_lookup, "fingerprint", "left").selectExpr(
        "doc",
        "fingerprint",
        "group",
        "coalesce(lowest, doc.doc_id) AS component_id",
        "coalesce(size, 1L) AS component_size",
    )


def _generate_segment_keys(fingerprints: DataFrame, radii: list[int]) -> DataFrame:
    """Return ``(fingerprint, key)`` for the index keys within each segment's Hamming radius.

    Keys greater than the fingerprint's own are skipped, since each pair only needs to be found from one side.
    """
    masks = array(*(_hamming_ball_masks(SEGMENT_BITS, radius) for radius in radii))
    segment_expr = f"shiftrightunsigned(fingerprint, segment * {SEGMENT_BITS}) & {2**SEGMENT_BITS - 1}"
    segments = fingerprints.select(
        "fingerprint", posexplode(masks).alias("segment", "ball")
    )
    exploded = segments.selectExpr(
        "fingerprint", "segment", f"{segment_expr} AS own", "explode(ball) AS flip"
    )
    return exploded.filter("own ^ flip <= own").selectExpr(
        "fingerprint", f"(own ^ flip) * {N_SEGMENTS} + segment AS key"
    )


def _find_midpoint_edges(hot_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges among fingerprints in or near oversized buckets, at a fixed cost per fingerprint.

    Two fingerprints within ``max_distance`` share a midpoint within half that distance of each. All
    fingerprints that share a midpoint are within ``max_distance`` of the smallest one near it, so one
    edge per fingerprint is enough to connect them.
    """

    def generate_midpoints(radius: int) -> DataFrame:
        exploded = hot_fingerprints.select(
            "fingerprint", explode(_hamming_ball_masks(64, radius)).alias("flip")
        )
        return exploded.selectExpr("fingerprint", "fingerprint ^ flip AS midpoint")

    representatives = (
        generate_midpoints(max_distance // 2)
        .groupBy("midpoint")
        .agg(F.min("fingerprint").alias("other"))
    )
    return (
        generate_midpoints((max_distance + 1) // 2)
        .join(representatives.hint("merge"), "midpoint")
        .drop("midpoint")
    )


def _hamming_ball_masks(n_bits: int, radius: int) -> Column:
    """Return an array column of all ``n_bits``-bit masks with at most ``radius`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(n_bits), size)
    ]
    return from_json(
        lit(str(np.array(masks, np.uint64).view(np.int64).tolist())), "array<bigint>"
    )
