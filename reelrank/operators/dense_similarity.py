"""Cosine similarity search over dense movie vectors.

Vectors are partitioned into blocks, and each task multiplies one pair of blocks. Only pairs above
the threshold are emitted. Exact search treats the catalog as one group of blocks; approximate
search first splits it into many small buckets with locality-sensitive hashing (LSH).

Pairs can far outnumber vectors. When all the blocks that a task needs fit in memory, it builds
complete neighbor lists locally to avoid shuffling pairs.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count, expr, lit, xxhash64

from reelrank.functions.numbers import COMPARISON_SCALE, hash_bucket, nine_decimals
from reelrank.functions.vectors import (
    is_nonzero,
    round_scores,
    split_into_lists,
    to_lists,
    to_matrix,
    normalize_rows,
    unit_vector,
)
from reelrank.operators import ranking
from reelrank.operators.look_alikes import complete_lists
from reelrank.operators.ranking import (
    score_desc_order,
    symmetrize_pairs,
    flatten,
    collect_paged_recs,
    rank_all,
)
from reelrank.operators.skew import skew_join, spread
from reelrank.operators.top_movies import recommend_top_movies
from reelrank.session import core_count, get_task_count
from reelrank.sources.models import FactorModel
from reelrank.sources.schemas import RECS_TYPE
from reelrank.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.6

# Maximum number of vectors per block.
BLOCK_VECTORS = 50_000
# Maximum number of blocks that a task loads to build neighbor lists locally.
MAX_IN_MEMORY_BLOCKS = 8
# Number of cosine scores that a task holds in memory at a time.
SCORES_PER_BATCH = 2**21
# Target LSH bucket size, chosen to balance shuffle cost against comparison cost.
VECTORS_PER_BUCKET = 16_384
# Fewer buckets would use so few random hyperplanes that recall would vary widely with the seed.
MIN_BUCKETS = 16
# Vectors are deduplicated before comparison if more than this many movies share the same one.
MAX_UNGROUPED_DUPLICATES = 500


class _Catalog(NamedTuple):
    """The vectors to compare. If they are deduplicated, ``members`` maps each movie to its representative."""

    vectors: DataFrame
    size: int
    rank: int
    n_movies: int
    members: DataFrame | None = None


def compute_neighbor_lists(
    movies: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``(mid, first_pos, recs)`` listing all neighbors above the cosine threshold, most similar first."""
    n_movies = movies.count()
    if n_movies <= min(MAX_IN_MEMORY_BLOCKS * BLOCK_VECTORS, ranking.MAX_TASK_ENTRIES):
        return _compute_lists_per_task(movies, n_movies, threshold)
    catalog = _build_catalog(movies)
    pairs = _find_exact_pairs(catalog, threshold)
    if catalog.members is not None:
        return _expand_duplicate_lists(pairs, catalog, threshold)
    return collect_paged_recs(
        rank_all(pairs, "mid", score_desc_order("other_mid"), catalog.size),
        "mid",
        "other_mid",
    )


def compute_profile_neighbor_lists(
    profiles: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Compute neighbor lists for movies ``(mid, profile)`` that share non-zero vectors ``(profile, features)``."""
    groups = members.groupBy("profile").agg(
        F.min("mid").alias("mid"), count("*").alias("n")
    )
    vectors = materialize(profiles.join(groups, "profile"))
    rekeyed = members.join(
        vectors.selectExpr("profile", "mid AS name"), "profile"
    ).selectExpr("mid", "name AS profile")
    size, rank, n_movies = vectors.selectExpr(
        "count(*)", "max(size(features))", "ifnull(sum(n), 0)"
    ).first()
    catalog = _Catalog(vectors.select("mid", "features"), size, rank, n_movies, rekeyed)
    return _expand_duplicate_lists(
        _find_exact_pairs(catalog, threshold), catalog, threshold
    )


def find_approximate_similar_pairs(
    movies: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Return ``(mid, other_mid, score)`` for nearly all entries of ``compute_neighbor_lists``, in subquadratic time.

    Random-hyperplane LSH (Charikar 2002) limits comparisons to movies in the same bucket. Enough hash
    tables are used for a pair exactly at the threshold to collide with probability ``recall``;
    more similar pairs collide with higher probability.
    """
    catalog = _build_catalog(movies)
    pairs = _find_lsh_pairs(catalog, threshold, recall, seed)
    if catalog.members is not None:
        return flatten(
            _expand_duplicate_lists(pairs, catalog, threshold), "other_mid"
        ).drop("pos")
    return pairs


def find_top_k_neighbors(movies: DataFrame, threshold: float, length: int) -> DataFrame:
    """Return ``(mid, recs)`` with the top ``length`` neighbors above the threshold, without building full lists."""
    normed = materialize(
        movies.filter(is_nonzero("features")).select(
            "mid", unit_vector("features").alias("features")
        )
    )
    # Alias each side's columns separately, or Spark may confuse them during column pruning of a cogroup.
    model = FactorModel(normed.toDF("uid", "features"), normed.toDF("mid", "features"))
    top_recs = recommend_top_movies(
        model, length + 1, above=threshold, tile_side=BLOCK_VECTORS
    )
    neighbors = F.filter(
        "recs",
        lambda entry: (entry.mid != col("uid"))
        & (nine_decimals(entry.score) > threshold),
    )
    return (
        top_recs.select("uid", F.slice(neighbors, 1, length))
        .toDF("mid", "recs")
        .filter("size(recs) > 0")
    )


def _build_catalog(movies: DataFrame) -> _Catalog:
    """Build a catalog of the non-zero vectors, deduplicating them if many movies share the same one."""
    movies = movies.filter(is_nonzero("features")).select("mid", "features")
    groups = movies.groupBy(
        xxhash64("features"), F.size("features").alias("rank")
    ).count()
    stats = groups.agg(
        F.sum("count"), count("*"), F.max("rank"), F.max("count")
    ).first()
    n_movies, n_vectors, rank, max_duplicates = (value or 0 for value in stats)
    if max_duplicates <= MAX_UNGROUPED_DUPLICATES:
        return _Catalog(movies, n_movies, rank, n_movies)
    vectors = materialize(movies.groupBy("features").agg(F.min("mid").alias("mid")))
    members = movies.join(vectors.withColumnRenamed("mid", "profile"), "features").drop(
        "features"
    )
    return _Catalog(vectors, n_vectors, rank, n_movies, materialize(members))


def _compute_lists_per_task(
    movies: DataFrame, n_movies: int, threshold: float
) -> DataFrame:
    """Build paged neighbor lists within each task by comparing its assigned movies against the full catalog."""
    n_cores = core_count(movies.sparkSession)
    page_size = ranking.PAGE_ENTRIES
    n_tiles = n_cores * max(math.ceil((n_movies / BLOCK_VECTORS) ** 2 / n_cores), 1)

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("mid")
        mids = tile["mid"].to_numpy()
        query_indices = np.flatnonzero(tile["is_own"].to_numpy())
        vectors = normalize_rows(to_matrix(tile["features"]))
        chunk_size = max(2 * SCORES_PER_BATCH // len(mids), 1)
        for chunk in np.split(
            query_indices, range(chunk_size, len(query_indices), chunk_size)
        ):
            pages = []
            for query_idx, cosines in zip(chunk, vectors[chunk] @ vectors.T):
                neighbors = np.flatnonzero(cosines > threshold - 1 / COMPARISON_SCALE)
                rounded_scores = round_scores(np.minimum(cosines[neighbors], 1.0))
                is_match = (rounded_scores > threshold) & (
                    mids[neighbors] != mids[query_idx]
                )
                neighbors = neighbors[is_match][
                    np.argsort(-rounded_scores[is_match], kind="stable")
                ]
                for offset in range(0, len(neighbors), page_size):
                    page = neighbors[offset : offset + page_size]
                    pages.append(
                        (
                            mids[query_idx],
                            offset + 1,
                            len(page),
                            mids[page],
                            np.minimum(cosines[page], 1.0),
                        )
                    )
            if pages:
                query_mids, page_starts, sizes, *fields = zip(*pages)
                entries = pa.StructArray.from_arrays(
                    [np.concatenate(field) for field in fields], ["mid", "score"]
                )
                recs = split_into_lists(entries, np.array(sizes))
                yield pa.record_batch(
                    {
                        "mid": np.int64(query_mids),
                        "first_pos": np.int32(page_starts),
                        "recs": recs,
                    }
                )

    tile_expr = f"explode(sequence(0, {n_tiles - 1})) AS tile"
    tiles = movies.filter(is_nonzero("features")).selectExpr(
        "bigint(mid) AS mid", "features", tile_expr
    )
    tiles = tiles.withColumn(
        "is_own", col("tile") == hash_bucket("mid", n_tiles)
    ).repartitionById(n_tiles, "tile")
    return tiles.groupBy("tile").applyInArrow(
        build_pages, f"mid bigint, first_pos int, recs {RECS_TYPE}"
    )


def _expand_duplicate_lists(
    pairs: DataFrame, catalog: _Catalog, threshold: float
) -> DataFrame:
    self_pairs = catalog.vectors.selectExpr(
        "mid", "mid AS other_mid", "1D AS score"
    ).filter(col("score") > threshold)
    return complete_lists(
        pairs.union(self_pairs).toDF("profile", "other_profile", "score"),
        catalog.members,
        catalog.n_movies,
    )


def _find_exact_pairs(catalog: _Catalog, threshold: float) -> DataFrame:
    spark = catalog.vectors.sparkSession
    n_blocks = max(
        math.ceil(catalog.size / BLOCK_VECTORS), math.isqrt(4 * core_count(spark))
    )
    tiles = _replicate_to_tiles(catalog.vectors.withColumn("n_blocks", lit(n_blocks)))
    pairs = _compare_tiles(
        tiles.repartitionById(get_task_count(spark), "tile").groupBy("tile"), threshold
    )
    return symmetrize_pairs(pairs, "mid", "other_mid")


def _find_lsh_pairs(
    catalog: _Catalog, threshold: float, recall: float, seed: int
) -> DataFrame:
    n_bits = math.ceil(math.log2(max(catalog.size / VECTORS_PER_BUCKET, MIN_BUCKETS)))
    collision_probability = (1 - math.acos(threshold) / math.pi) ** n_bits
    n_tables = math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))
    shape = (n_tables, catalog.rank, n_bits)

    @arrow_udf("array<bigint>")
    def assign_buckets(features: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        hyperplanes = np.random.default_rng(seed).standard_normal(shape)
        signatures = [
            (vectors @ planes > 0) @ (1 << np.arange(n_bits)) for planes in hyperplanes
        ]
        return to_lists(np.column_stack(signatures) + (np.arange(n_tables) << n_bits))

    hashed = materialize(
        catalog.vectors.withColumn("buckets", assign_buckets("features"))
    )
    members = hashed.selectExpr(
        "*", "posexplode(buckets) AS (draw, bucket)"
    ).selectExpr(
        "bucket",
        "mid",
        "features",
        "coalesce(get(buckets, draw - 1), mid) AS last_bucket",
    )
    block_counts = members.groupBy("bucket").agg(
        ceil(count("*") / BLOCK_VECTORS).alias("n_blocks")
    )
    members = skew_join(
        members, block_counts.filter("n_blocks > 1"), "bucket", "left"
    ).fillna({"n_blocks": 1})
    tiles = spread(_replicate_to_tiles(members), "bucket", "tile")
    bucket_pairs = _compare_tiles(tiles.groupBy("bucket", "tile"), threshold)
    pairs = bucket_pairs.groupBy("mid", "other_mid").agg(F.max("score").alias("score"))
    return symmetrize_pairs(pairs, "mid", "other_mid")


def _replicate_to_tiles(movies: DataFrame) -> DataFrame:
    """Replicate each vector to every ``tile`` (pair of blocks) that includes its block.

    ``side`` is -1 for the lower block of a pair, 1 for the higher and 0 when a block is paired with itself.
    """
    paired = movies.withColumn("own", hash_bucket("mid", col("n_blocks")))
    paired = paired.withColumn("other", expr("explode(sequence(0, n_blocks - 1))"))
    tile_id = expr(
        "int(greatest(own, other) * (greatest(own, other) + 1L) div 2 + least(own, other))"
    )
    tiled = paired.withColumns(
        {"tile": tile_id, "side": expr("int(sign(own - other))")}
    )
    return tiled.drop("own", "other", "n_blocks")


def _compare_tiles(tiles: GroupedData, threshold: float) -> DataFrame:
    """Return the similar pairs in each tile, lower id first, excluding pairs that share a ``last_bucket``."""

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        mids = tile["mid"].to_numpy()
        side = tile["side"].to_numpy()
        dedup_keys = (
            tile["last_bucket"].to_numpy()
            if "last_bucket" in tile.column_names
            else mids
        )
        vectors = normalize_rows(to_matrix(tile["features"]))
        left = np.flatnonzero(side <= 0)
        right = np.flatnonzero(side >= 0)
        right_vectors = vectors[right].T
        chunk_size = max(SCORES_PER_BATCH // max(len(right), 1), 1)
        for chunk in np.split(left, range(chunk_size, len(left), chunk_size)):
            # When comparing a block with itself, skip the columns already covered by earlier chunks.
            offset = chunk[0] if len(chunk) and side[chunk[0]] == 0 else 0
            cosines = (vectors[chunk] @ right_vectors[:, offset:]).ravel()
            candidates = np.flatnonzero(cosines > threshold - 1 / COMPARISON_SCALE)
            rows, columns = np.divmod(candidates, len(right) - offset)
            src = chunk[rows]
            dst = right[offset + columns]
            scores = np.minimum(cosines[candidates], 1.0)
            is_new = (dedup_keys[src] != dedup_keys[dst]) & (
                (side[src] != 0) | (src < dst)
            )
            is_match = is_new & (round_scores(scores) > threshold)
            src = mids[src[is_match]]
            dst = mids[dst[is_match]]
            pairs = {
                "mid": np.minimum(src, dst),
                "other_mid": np.maximum(src, dst),
                "score": scores[is_match],
            }
            yield pa.record_batch(pairs)

    return tiles.applyInArrow(
        compare_tile, "mid bigint, other_mid bigint, score double"
    )
