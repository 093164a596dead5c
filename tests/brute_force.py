"""Single-machine reference implementations for results that cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

from tests.support import run_duckdb_query, rows

Vectors = dict[int, np.ndarray]


def load_finite_ratings(folder: str, where: str = "true") -> list[tuple]:
    return rows(
        run_duckdb_query(
            folder,
            f"SELECT uid, mid, score FROM ratings WHERE isfinite(score) AND {where}",
        )
    )


def load_stored_vectors(folder: str, table: str) -> Vectors:
    return {
        entity_id: np.array(features)
        for entity_id, features in rows(
            run_duckdb_query(folder, f"SELECT * FROM {table}")
        )
        if len(features) == 50
        and all(x is not None and math.isfinite(x) for x in features)
    }


def fit_ridge_vectors(
    ratings: list[tuple], fixed_factors: Vectors, reg: float
) -> Vectors:
    """Fit a ridge regression per entity on ``fixed_factors``, given ``(entity_id, fixed_id, score)`` rows."""
    samples_by_entity = defaultdict(list)
    for entity_id, fixed_id, score in ratings:
        samples_by_entity[entity_id].append([*fixed_factors[fixed_id], score])
    vectors = {}
    for entity_id, samples in samples_by_entity.items():
        features = np.array(samples)[:, :-1]
        scores = np.array(samples)[:, -1]
        penalty = reg * len(samples) * np.eye(features.shape[1])
        vectors[entity_id] = np.linalg.solve(
            features.T @ features + penalty, features.T @ scores
        )
    return vectors


def key_by_movie(ratings: list[tuple]) -> list[tuple]:
    return [(mid, uid, score) for uid, mid, score in ratings]


def run_als_iteration(
    ratings: list[tuple], movie_factors: Vectors, reg: float = 0.01
) -> tuple[Vectors, Vectors]:
    user_factors = fit_ridge_vectors(ratings, movie_factors, reg)
    return user_factors, fit_ridge_vectors(key_by_movie(ratings), user_factors, reg)


def select_top_entries(
    scores: dict[int, float], threshold: float, limit: int | None = None
) -> list[tuple]:
    """Return ranked ``(pos, mid, score)`` rows for the highest scores above ``threshold``."""
    ranked_mids = sorted(
        (mid for mid in scores if round(scores[mid], 9) > threshold),
        key=lambda m: (-round(scores[m], 9), m),
    )
    return [
        (pos, mid, float(scores[mid])) for pos, mid in enumerate(ranked_mids[:limit], 1)
    ]


def compute_top_lists(
    user_factors: Vectors, movie_factors: Vectors, limit: int = 20
) -> list[tuple]:
    """Return each user's top recommendations as ``(uid, pos, mid, score)`` rows."""
    return [
        (uid, *entry)
        for uid, x in user_factors.items()
        for entry in select_top_entries(
            {mid: float(x @ y) for mid, y in movie_factors.items()}, 0, limit
        )
    ]


def compute_cosine_neighbors(vectors: Vectors, threshold: float = 0.6) -> list[tuple]:
    """Return each movie's neighbors by cosine similarity as ``(mid, pos, other_mid, score)`` rows."""
    unit_vectors = {
        mid: vector / np.linalg.norm(vector)
        for mid, vector in vectors.items()
        if vector.any()
    }
    return [
        (mid, *entry)
        for mid, x in unit_vectors.items()
        for entry in select_top_entries(
            {other: float(x @ y) for other, y in unit_vectors.items() if other != mid},
            threshold,
        )
    ]


def load_catalog_terms(folder: str) -> dict[int, list[str]]:
    terms = {}
    for _, mid, genres in rows(
        run_duckdb_query(folder, "SELECT row_id, mid, genres FROM movies")
    ):
        terms[mid] = re.split(r"[|\s]", (genres or "").lower(), flags=re.ASCII)
        while genres and terms[mid] and not terms[mid][-1]:
            terms[mid].pop()
    return terms


def hash_to_bucket(term: str, n_buckets: int = 50) -> int:
    """Return the term's signed 32-bit MurmurHash3 with seed 42, modulo ``n_buckets``."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier % 2**32
    return (state - (state >> 31 << 32)) % n_buckets


def compute_idf(documents: list) -> dict:
    """Map each term to its document frequency and inverse document frequency."""
    doc_freqs = Counter(term for terms in documents for term in set(terms))
    return {
        term: (doc_freq, math.log((len(documents) + 1) / (doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }


def compute_hashed_weights(folder: str, n_buckets: int = 50) -> list[tuple]:
    """Return hashed TF-IDF weights as ``(mid, bucket, tf, weight)`` rows."""
    term_freqs = {
        mid: Counter(hash_to_bucket(term, n_buckets) for term in terms)
        for mid, terms in load_catalog_terms(folder).items()
    }
    idf_stats = compute_idf(list(term_freqs.values()))
    return [
        (mid, bucket, tf, tf * idf_stats[bucket][1])
        for mid in term_freqs
        for bucket, tf in term_freqs[mid].items()
    ]


def compute_content_neighbors(
    folder: str, n_buckets: int = 50, threshold: float = 0.6
) -> list[tuple]:
    """Return each movie's neighbors by TF-IDF cosine similarity as ``(mid, other_mid, pos, score)`` rows."""
    vectors = defaultdict(lambda: np.zeros(n_buckets))
    for mid, bucket, _, weight in compute_hashed_weights(folder, n_buckets):
        vectors[mid][bucket] = weight
    return [
        (mid, other, pos, score)
        for mid, pos, other, score in compute_cosine_neighbors(vectors, threshold)
    ]


def build_warm_start_report(folder: str, iterations: int = 5) -> list[tuple]:
    """Run warm-start ALS and return ``(mid, n_ratings, vector_length, mean_prediction, drift)`` rows."""
    initial_factors = movie_factors = load_stored_vectors(folder, "movie_factors")
    ratings = [
        rating for rating in load_finite_ratings(folder) if rating[1] in initial_factors
    ]
    for _ in range(iterations):
        user_factors, movie_factors = run_als_iteration(ratings, movie_factors)
    predictions = defaultdict(list)
    for uid, mid, _ in ratings:
        predictions[mid].append(user_factors[uid] @ movie_factors[mid])
    return [
        (
            mid,
            len(predictions[mid]),
            math.hypot(*y),
            float(np.mean(predictions[mid])),
            math.dist(y, initial_factors[mid]),
        )
        for mid, y in movie_factors.items()
    ]
