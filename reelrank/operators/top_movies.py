"""Exact top-K movie recommendations per user, ranked by the dot product of their factor vectors.

The user-by-movie score matrix is partitioned into tiles of bounded size. Each task scores one
tile and keeps the top K movies per user, so the other scores are never materialized as rows.

Pairs are first scored in single precision, whose rounding error has a known bound. Candidates that
could reach the top K within that bound are rescored in double precision for the final ranking.

In a large search, users are first scored against the movies most often recommended to a sample of
users. That gives each user a score threshold (``floor``), a lower bound on their top-K scores.
Similar users are then assigned to the same tiles, which prune the movies that provably fall below
their thresholds. The sample affects only the runtime, not the results.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.functions.numbers import (
    COMPARISON_SCALE,
    hash_bucket,
    deterministic_uniform,
)
from reelrank.functions.score_bounds import (
    Outline,
    abridged,
    close_groups,
    directions,
    line_up,
)
from reelrank.functions.vectors import round_scores, split_into_lists, to_matrix
from reelrank.session import core_count, run_concurrently
from reelrank.sources.models import FactorModel

LIST_LENGTH = 20

# Approximate maximum number of users, and of movies, per tile.
TILE_SIDE = 200_000
# Approximate maximum number of scores per tile, which bounds task runtime.
TILE_SCORES = 2**35
# Approximate maximum number of (user, seen movie) pairs per tile.
TILE_SEEN_PAIRS = 5_000_000
# Number of scores a task holds in memory at a time.
SCORES_PER_BATCH = 2**17
# Number of users scored in one pass over a tile's movies.
USERS_PER_BATCH = 256
# That pass keeps only each user's maximum score per group of this many movies.
MOVIES_PER_GROUP = 32
# Recommendations for SAMPLE_USERS users select up to FAVORITES popular movies. FAVORITES is also the catalog sample size.
SAMPLE_USERS = 4096
FAVORITES = 4096
# Score thresholds pay off once the user and movie counts exceed those sizes by this factor.
FLOOR_FACTOR = 8
# Number of times the user space is bisected to assign similar users to the same tiles.
HALVINGS = 7
# Number of similar users for which movies are pruned together.
PREFILTER_BLOCK_SIZE = 128
# A movie not pruned on the principal axes is checked on one of these fractions of the other axes before all are used.
PREFILTER_DEPTHS = (0.2, 0.4, 0.6)
# The fraction used is the first that is at least this much above the movie's excess over the thresholds.
DEPTH_MARGIN = 0.15

USER_RECS_SCHEMA = pa.schema(
    {
        "uid": pa.int64(),
        "recs": pa.list_(pa.struct({"mid": pa.int64(), "score": pa.float64()})),
    }
)


def recommend_top_movies(
    model: FactorModel,
    length: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    above: float = 0.0,
    tile_side: int | None = None,
) -> DataFrame:
    """Return ``(uid, recs)`` with the highest positive predictions for each user that has any.

    ``seen`` holds distinct ``(uid, mid)`` pairs to exclude before taking the top ``length`` movies.
    Tiles emit only scores greater than ``above``; if few qualify, a smaller ``tile_side`` adds little overhead.
    """
    users = model.users.select("uid", "features")
    movies = model.movies.select("mid", "features")
    spark = users.sparkSession
    n_users, n_movies = run_concurrently(spark, users.count, movies.count)
    min_user_blocks = count_blocks(n_users, tile_side)
    movie_blocks = count_blocks(n_movies, tile_side)
    min_tiles = max(
        n_users * n_movies / TILE_SCORES,
        0 if seen is None else seen.count() / TILE_SEEN_PAIRS,
    )
    cores = core_count(spark)
    n_tiles = cores * math.ceil(max(min_tiles, min_user_blocks * movie_blocks) / cores)
    user_blocks = max(min_user_blocks, math.ceil(n_tiles / movie_blocks))
    grid = {
        "first_tile": lit(0),
        "user_blocks": lit(user_blocks),
        "movie_blocks": lit(movie_blocks),
    }
    if (
        not above
        and n_users > FLOOR_FACTOR * SAMPLE_USERS
        and n_movies > FLOOR_FACTOR * FAVORITES
    ):
        users = _with_score_thresholds(users, movies, seen, length, user_blocks)
    users, movies = replicate_to_tiles(
        users.withColumns(grid), movies.withColumns(grid)
    )
    if seen is not None:
        seen_in_model = seen.join(model.movies, "mid", "left_semi").withColumn(
            "movie_block", hash_bucket("mid", movie_blocks)
        )
        seen_in_block = seen_in_model.groupBy("uid", "movie_block").agg(
            collect_list("mid").alias("seen")
        )
        users = users.withColumn("movie_block", col("tile") % movie_blocks)
        users = users.join(seen_in_block, ["uid", "movie_block"], "left").drop(
            "movie_block"
        )
    tile_recs = best_per_tile(users, movies, user_blocks * movie_blocks, length, above)
    return tile_recs if movie_blocks == 1 else merge_tile_lists(tile_recs, length)


def count_blocks(n_vectors: int, side: int | None = None) -> int:
    return max(math.ceil(n_vectors / min(side or TILE_SIDE, TILE_SIDE)), 1)


def replicate_to_tiles(
    users: DataFrame, movies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replicate each user to every tile in their grid row, and each movie to every tile in its grid column.

    The ``first_tile``, ``user_blocks`` and ``movie_blocks`` columns define each record's grid.
    If ``users`` has a ``floor`` column, it is preserved and ``user_block`` must already be assigned.
    """
    tile_expr = "int(first_tile + user_block * movie_blocks + movie_block) AS tile"
    threshold_cols = ["floor"] if "floor" in users.columns else []
    if not threshold_cols:
        users = users.withColumn("user_block", hash_bucket("uid", col("user_blocks")))
    users = users.withColumn(
        "movie_block", expr("explode(sequence(0, movie_blocks - 1))")
    )
    movies = movies.withColumn("movie_block", hash_bucket("mid", col("movie_blocks")))
    movies = movies.withColumn(
        "user_block", expr("explode(sequence(0, user_blocks - 1))")
    )
    return users.selectExpr(
        tile_expr, "uid", "features", *threshold_cols
    ), movies.selectExpr(tile_expr, "mid", "features")


def best_per_tile(
    users: DataFrame, movies: DataFrame, n_tiles: int, length: int, above: float = 0.0
) -> DataFrame:
    """Return ``(uid, recs)`` with each user's top movies within each tile. Each tile runs as a separate task."""
    user_tiles, movie_tiles = (
        df.repartitionById(n_tiles, "tile").groupBy("tile") for df in (users, movies)
    )

    def search(users: pa.Table, movies: pa.Table) -> pa.Table:
        return (
            _search_tile(users, movies, length, above)
            if len(users) and len(movies)
            else USER_RECS_SCHEMA.empty_table()
        )

    return user_tiles.cogroup(movie_tiles).applyInArrow(
        search, from_arrow_schema(USER_RECS_SCHEMA)
    )


def merge_tile_lists(tile_recs: DataFrame, length: int) -> DataFrame:
    """Merge per-tile recommendations into one list per user, streaming over partitions sorted by user."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = USER_RECS_SCHEMA.empty_table()
        for batch in batches:
            combined = pa.concat_tables(
                [pending, pa.table(batch).cast(USER_RECS_SCHEMA)]
            )
            uids, recs = (column.combine_chunks() for column in combined.columns)
            encoded_uids = uids.dictionary_encode(null_encoding="encode")
            rows = encoded_uids.indices.take(recs.value_parent_indices()).to_numpy()
            mids, scores = (field.to_numpy() for field in recs.flatten().flatten())
            merged = build_user_lists(
                pa.table({"uid": encoded_uids.dictionary}),
                *select_top_entries(rows, mids, scores, length),
            )
            # The last user's lists may continue in the next batch.
            n_complete = max(len(merged) - 1, 0)
            yield from merged.slice(0, n_complete).to_batches()
            pending = merged.slice(n_complete)
        yield from pending.to_batches()

    return (
        tile_recs.repartition("uid")
        .sortWithinPartitions("uid")
        .mapInArrow(merge_batches, from_arrow_schema(USER_RECS_SCHEMA))
    )


def select_top_entries(
    rows: np.ndarray, items: np.ndarray, scores: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return each row's top positive-scoring entries, sorted by row, then descending score, then item ID."""
    rounded_scores = round_scores(scores)
    # Sorting by three keys is slow, and only ties need the third. Small integers sort in linear time.
    order = np.argsort(-rounded_scores)
    order = order[
        np.argsort(
            rows.astype(np.min_scalar_type(rows.max(initial=0)))[order], kind="stable"
        )
    ]
    ties = np.flatnonzero(rounded_scores[order[1:]] == rounded_scores[order[:-1]])
    tie_positions = np.union1d(ties, ties + 1)
    tied = order[tie_positions]
    order[tie_positions] = tied[
        np.lexsort((items[tied], -rounded_scores[tied], rows[tied]))
    ]
    top_indices = order[
        (rank_within_group(rows[order]) < length) & (rounded_scores[order] > 0)
    ]
    return [rows[top_indices], items[top_indices], scores[top_indices]]


def build_user_lists(
    users: pa.Table | pa.RecordBatch,
    rows: np.ndarray,
    mids: np.ndarray,
    scores: np.ndarray,
) -> pa.Table:
    """Group entries into one list per user. ``rows`` indexes ``users`` and must be in ascending order."""
    user_rows, sizes = np.unique(rows, return_counts=True)
    entries = pa.StructArray.from_arrays([mids, scores], ["mid", "score"])
    return pa.table(
        [users["uid"].take(user_rows), split_into_lists(entries, sizes)],
        schema=USER_RECS_SCHEMA,
    )


def rank_within_group(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its group of equal values. The input must be sorted."""
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(
        positions * (np.diff(values, prepend=values[:1]) != 0)
    )


def _with_score_thresholds(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame | None,
    length: int,
    n_blocks: int,
) -> DataFrame:
    """Add ``floor``, a lower bound on the user's top-K scores, and ``user_block``, which groups similar users."""
    spark = users.sparkSession
    user_sample = users.orderBy(xxhash64("uid")).limit(SAMPLE_USERS).toArrow()
    sample_recs = recommend_top_movies(
        FactorModel(spark.createDataFrame(user_sample, users.schema), movies), length
    )
    rec_counts = (
        sample_recs.selectExpr("explode(recs.mid) AS mid").groupBy("mid").count()
    )
    popular_movies = (
        movies.join(rec_counts, "mid")
        .orderBy(desc("count"), "mid")
        .limit(FAVORITES)
        .toArrow()
        .sort_by("mid")
    )
    if len(popular_movies) < max(length, 1):
        return users
    mids = popular_movies["mid"].to_numpy()
    popular_vectors = to_matrix(popular_movies["features"])
    user_vectors = to_matrix(user_sample["features"])
    movie_sample = movies.orderBy(xxhash64("mid")).limit(FAVORITES).toArrow()
    scorer = _ApproximateScorer(popular_vectors, length)
    outline = Outline(user_vectors, to_matrix(movie_sample["features"]))

    def compute_thresholds(user_table: pa.Table) -> np.ndarray:
        batches = (
            user_table.slice(start, USERS_PER_BATCH)
            for start in range(0, len(user_table), USERS_PER_BATCH)
        )
        return np.concatenate(
            [
                scorer.floors(
                    to_matrix(batch["features"]), *_get_seen_indices(batch, mids)
                )
                for batch in batches
            ]
        )

    sample_points = outline.points(user_vectors, compute_thresholds(user_sample))
    depth = HALVINGS

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            thresholds = compute_thresholds(pa.table(batch))
            points = outline.points(to_matrix(batch["features"]), thresholds)
            positions = line_up(points, batch["draw"].to_numpy(), sample_points, depth)
            blocks = np.minimum(positions * n_blocks, n_blocks - 1).astype(np.int32)
            yield batch.select(["uid", "features"]).append_column(
                "floor", thresholds
            ).append_column("user_block", blocks)

    schema = users.selectExpr("*", "0D AS floor", "0 AS user_block").schema
    if seen is not None:
        seen_popular = seen.join(
            broadcast(spark.createDataFrame(popular_movies.select(["mid"]))),
            "mid",
            "left_semi",
        )
        users = users.join(
            seen_popular.groupBy("uid").agg(collect_list("mid").alias("seen")),
            "uid",
            "left",
        )
    return users.withColumn("draw", deterministic_uniform(0, "uid")).mapInArrow(
        assign_blocks, schema
    )


def _search_tile(
    users: pa.Table, movies: pa.Table, length: int, above: float = 0.0
) -> pa.Table:
    movies = movies.sort_by("mid")
    mids, movie_vectors = movies["mid"].to_numpy(), to_matrix(movies["features"])

    # Among movies with identical vectors, only the lowest IDs can reach the top K.
    is_candidate = (
        _count_prior_duplicates(movie_vectors)
        < length + np.bincount(_get_seen_pairs(users)[0], minlength=1).max()
    )
    mids, movie_vectors = mids[is_candidate], movie_vectors[is_candidate]

    get_scorer = cache(lambda: _ApproximateScorer(movie_vectors, length, above))
    results = [USER_RECS_SCHEMA.empty_table()]
    for batch, pairs in _iter_user_batches(users, movie_vectors):
        user_vectors, seen, top_entries = (
            to_matrix(batch["features"]),
            _get_seen_indices(batch, mids),
            [],
        )
        chunks = (
            get_scorer().contenders(user_vectors, *seen)
            if pairs is None
            else [_exclude_seen(*pairs, *seen, len(batch))]
        )
        for rows, columns in chunks:
            scores = np.vecdot(user_vectors[rows], movie_vectors[columns])
            mask = round_scores(scores) > above
            top_entries.append(
                select_top_entries(
                    rows[mask], mids[columns[mask]], scores[mask], length
                )
            )
        if len(top_entries) > 1:
            top_entries = [
                select_top_entries(*map(np.concatenate, zip(*top_entries)), length)
            ]
        results += [build_user_lists(batch, *entries) for entries in top_entries]
    return pa.concat_tables(results)


def _iter_user_batches(
    users: pa.Table, movies: np.ndarray
) -> Iterator[tuple[pa.Table, tuple[np.ndarray, np.ndarray] | None]]:
    """Yield user batches with their candidate ``(rows, columns)``, or None if thresholds are absent or leave too many."""
    offsets = range(0, len(users), USERS_PER_BATCH)
    if "floor" not in users.column_names:
        yield from ((users.slice(start, USERS_PER_BATCH), None) for start in offsets)
        return
    users = users.combine_chunks()
    sample = users["features"].take(
        np.arange(0, len(users), math.ceil(len(users) / SAMPLE_USERS))
    )
    prefilter = _ThresholdPrefilter(movies, to_matrix(sample))

    def unpack_batch(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return to_matrix(batch["features"]), batch["floor"].to_numpy()

    points = np.vstack(
        [
            prefilter.outline.points(*unpack_batch(users.slice(start, USERS_PER_BATCH)))
            for start in offsets
        ]
    )
    for rows in close_groups(points, PREFILTER_BLOCK_SIZE):
        batch = users.take(rows)
        yield batch, prefilter.reaching(*unpack_batch(batch), points[rows])


class _ThresholdPrefilter:
    """Prunes movies using float32 vectors, augmented so that one dot product gives score + error bound - threshold."""

    def __init__(self, vectors: np.ndarray, sample_users: np.ndarray):
        # Sort the highest-scoring movies first for memory locality, as they are accessed most often.
        self._columns = np.argsort(vectors @ -directions(sample_users).mean(axis=0))
        vectors = vectors[self._columns]
        self.outline = Outline(sample_users, vectors)
        norms = np.sqrt(np.vecdot(vectors, vectors))
        float32_info = np.finfo(np.float32)
        rank = vectors.shape[1]
        self._scale = norms.max() or 1.0
        self._movies = np.full((len(vectors), rank + 2), -1, np.float32)
        vectors /= self._scale
        self._movies[:, :rank] = vectors
        self._movies[:, -2] = (
            2
            * (rank + 4)
            * (float32_info.eps * norms / self._scale + float32_info.tiny)
        )
        self._allowance = 4 * (rank + 4) * float32_info.eps
        self._axes = [self.outline.axes(depth) for depth in PREFILTER_DEPTHS]
        self._abridged = [
            np.full((len(vectors), axes.shape[1] + 2), -1, np.float32)
            for axes in self._axes
        ]
        chunk_size = max(SCORES_PER_BATCH // rank, 1)
        for axes, movies in zip(self._axes, self._abridged):
            for start in range(0, len(vectors), chunk_size):
                movies[start : start + chunk_size, :-1] = abridged(
                    vectors[start : start + chunk_size], axes
                )

    def reaching(
        self, users: np.ndarray, thresholds: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the user rows and movie columns of pairs that may meet the thresholds, or None if there are too many."""
        upper_bounds = np.linalg.norm(users, axis=1) * self._scale
        scaled_thresholds = np.divide(
            thresholds,
            upper_bounds,
            out=np.full(len(users), 2.0),
            where=thresholds < 2 * upper_bounds,
        )
        unit_vectors = directions(users)
        augmented = np.column_stack(
            [unit_vectors, np.ones(len(users)), scaled_thresholds]
        ).astype(np.float32)
        candidates = _filter_candidate_rows(
            self._movies,
            self._undecided(unit_vectors, scaled_thresholds, points),
            augmented,
        )
        chunk_size = max(SCORES_PER_BATCH // len(users), 1)
        matches = [np.empty(0, np.int64)]
        n_matches = 0
        for start in range(0, len(candidates), chunk_size):
            margins = self._movies[candidates[start : start + chunk_size]] @ augmented.T
            matches.append(np.flatnonzero(margins >= 0) + start * len(users))
            n_matches += len(matches[-1])
            if n_matches > SCORES_PER_BATCH:
                return None
        positions, rows = np.divmod(np.concatenate(matches), len(users))
        return rows, self._columns[candidates[positions]]

    def _undecided(
        self,
        unit_vectors: np.ndarray,
        scaled_thresholds: np.ndarray,
        points: np.ndarray,
    ) -> np.ndarray:
        """Return the movies that neither the ``Outline`` bounds nor the reduced vectors can prune for the whole batch."""
        candidates = self.outline.in_reach(points)
        excess = self.outline.excess(points, candidates)
        tiers = sum(
            (excess > depth - DEPTH_MARGIN).view(np.int8) for depth in PREFILTER_DEPTHS
        )
        remaining = [candidates.compress(tiers == len(PREFILTER_DEPTHS))]
        for tier, (axes, movies) in enumerate(zip(self._axes, self._abridged)):
            augmented = np.column_stack(
                [abridged(unit_vectors, axes), scaled_thresholds - self._allowance]
            ).astype(np.float32)
            remaining.append(
                _filter_candidate_rows(
                    movies, candidates.compress(tiers == tier), augmented
                )
            )
        return np.concatenate(remaining)


def _filter_candidate_rows(
    movies: np.ndarray, rows: np.ndarray, users: np.ndarray
) -> np.ndarray:
    """Filter ``rows`` to the movies that have a non-negative dot product with at least one user."""
    chunk_size = max(SCORES_PER_BATCH // len(users), 1)
    max_scores = np.empty(len(rows), np.float32)
    for start in range(0, len(rows), chunk_size):
        (users @ movies.take(rows[start : start + chunk_size], axis=0).T).max(
            axis=0, out=max_scores[start : start + chunk_size]
        )
    return rows[max_scores >= 0]


class _ApproximateScorer:
    """Scores movies using float32 vectors scaled to a norm of at most 1, with an error bound per group of movies."""

    def __init__(self, vectors: np.ndarray, length: int, above: float = 0.0):
        self._length, self._above, (self._n_movies, rank) = length, above, vectors.shape
        self._size = min(
            max(self._n_movies // (32 * max(length, 1)), 1), MOVIES_PER_GROUP
        )
        norms = np.sqrt(np.vecdot(vectors, vectors))
        float32_info = np.finfo(np.float32)
        self._scale = norms.max() or 1.0
        self._groups = np.zeros(
            (math.ceil(self._n_movies / self._size), self._size, rank), np.float32
        )
        np.divide(
            vectors, self._scale, out=self._groups.reshape(-1, rank)[: self._n_movies]
        )
        max_norms = (
            np.maximum.reduceat(norms, np.arange(0, self._n_movies, self._size))
            / self._scale
        )
        self._errors = (
            (rank + 4) * (float32_info.eps * max_norms + float32_info.tiny)
        ).astype(np.float32)

    def contenders(
        self, users: np.ndarray, seen_rows: np.ndarray, seen_columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the user rows and movie columns of unseen top-K candidates, in chunks."""
        norms = np.linalg.norm(users, axis=1)
        divisors = np.where(norms > 0, norms, 1)
        unit_vectors = (users / divisors[:, None]).astype(np.float32)
        max_scores = self._peaks(unit_vectors, seen_rows, seen_columns)
        cutoffs = np.maximum(
            self._assured(max_scores), self._above / divisors / self._scale
        )
        # Scores just below the cutoff may still tie with it when rounded to nine decimals.
        thresholds = np.maximum(
            cutoffs - 2 / COMPARISON_SCALE / divisors / self._scale, 0
        )
        thresholds = np.where(norms > 0, thresholds, np.inf).astype(np.float32)
        max_scores += self._errors[:, None]
        candidates = np.flatnonzero(max_scores >= thresholds)
        chunk_size = max(SCORES_PER_BATCH // self._size, 1)
        for chunk in np.split(
            candidates, range(chunk_size, len(candidates), chunk_size)
        ):
            groups, rows = np.divmod(chunk, len(users))
            scores = (self._groups[groups] @ unit_vectors[rows, :, None])[:, :, 0]
            pair_indices, offsets = np.nonzero(
                scores + self._errors[groups, None] >= thresholds[rows, None]
            )
            rows = rows[pair_indices]
            columns = groups[pair_indices] * self._size + offsets
            in_bounds = columns < self._n_movies
            yield _exclude_seen(
                rows[in_bounds], columns[in_bounds], seen_rows, seen_columns, len(users)
            )

    def floors(
        self, users: np.ndarray, seen_rows: np.ndarray, seen_columns: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each user's top-K scores, including ties, for any catalog containing these movies."""
        lower_bounds = self._assured(
            self._peaks(directions(users).astype(np.float32), seen_rows, seen_columns)
        )
        return np.maximum(
            lower_bounds * np.linalg.norm(users, axis=1) * self._scale
            - 2 / COMPARISON_SCALE,
            0,
        )

    def _peaks(
        self, unit_vectors: np.ndarray, seen_rows: np.ndarray, seen_columns: np.ndarray
    ) -> np.ndarray:
        """Return the maximum score per movie group and user, scoring seen movies as 0."""
        order = np.argsort(seen_columns)
        seen_rows = seen_rows[order]
        seen_columns = seen_columns[order]
        max_scores = np.empty((len(self._groups), len(unit_vectors)), np.float32)
        chunk_size = max(SCORES_PER_BATCH // (self._size * len(unit_vectors)), 1)
        users_t = np.ascontiguousarray(unit_vectors.T)
        seen_offsets = np.searchsorted(
            seen_columns,
            np.arange(0, len(max_scores) + chunk_size, chunk_size) * self._size,
        )
        for start, seen_start, seen_end in zip(
            range(0, len(max_scores), chunk_size), seen_offsets, seen_offsets[1:]
        ):
            scores = (
                self._groups[start : start + chunk_size].reshape(-1, len(users_t))
                @ users_t
            )
            if seen_start < seen_end:
                scores[
                    seen_columns[seen_start:seen_end] - start * self._size,
                    seen_rows[seen_start:seen_end],
                ] = 0
            scores.reshape(-1, self._size, len(unit_vectors)).max(
                axis=1, out=max_scores[start : start + chunk_size]
            )
        return max_scores

    def _assured(self, max_scores: np.ndarray) -> np.ndarray:
        """Return a lower bound on each user's K-th highest score. The bound is valid only if positive."""
        if len(max_scores) < self._length:
            return np.zeros(max_scores.shape[1])
        bucket_size = max(len(max_scores) // (8 * max(self._length, 1)), 1)
        n_bucketed = len(max_scores) // bucket_size * bucket_size
        bucket_maxima = (
            max_scores[:n_bucketed]
            .reshape(-1, bucket_size, max_scores.shape[1])
            .max(axis=1)
        )
        errors = self._errors[:n_bucketed].reshape(-1, bucket_size).max(axis=1)
        return np.sort(bucket_maxima.T - errors, axis=1)[:, -self._length]


def _get_seen_pairs(users: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ``seen`` column into ascending user row indices and the corresponding movie IDs."""
    if "seen" not in users.column_names:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    seen = users["seen"].combine_chunks()
    return seen.value_parent_indices().to_numpy(), seen.flatten().to_numpy()


def _get_seen_indices(
    users: pa.Table, mids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return user row indices and the indices of their seen movies in ``mids``, which must be sorted."""
    rows, seen_mids = _get_seen_pairs(users)
    columns = np.searchsorted(mids, seen_mids)
    is_present = columns < np.searchsorted(mids, seen_mids, side="right")
    return rows[is_present], columns[is_present]


def _exclude_seen(
    rows: np.ndarray,
    columns: np.ndarray,
    seen_rows: np.ndarray,
    seen_columns: np.ndarray,
    n_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    is_unseen = ~np.isin(columns * n_rows + rows, seen_columns * n_rows + seen_rows)
    return rows[is_unseen], columns[is_unseen]


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row."""
    row_bytes = (
        np.ascontiguousarray(vectors)
        .view(f"V{vectors.shape[1] * vectors.itemsize}")
        .ravel()
    )
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    order = np.argsort(group_ids, kind="stable")
    duplicate_counts = np.empty_like(order)
    duplicate_counts[order] = rank_within_group(group_ids[order])
    return duplicate_counts
