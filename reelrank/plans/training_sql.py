"""DuckDB reference queries for training job outputs that do not depend on a model."""

MATRIX_PROFILE = """
WITH used AS (SELECT * FROM ratings WHERE isfinite(score))
SELECT count(*) AS n_ratings, count(DISTINCT uid) AS n_users, count(DISTINCT mid) AS n_movies,
    count(DISTINCT (uid, mid)) AS n_pairs, n_pairs / nullif(n_users * n_movies, 0) AS density,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM used GROUP BY uid)) AS max_user_ratings,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM used GROUP BY mid)) AS max_movie_ratings
FROM used
"""
