"""DuckDB reference queries for the jobs that use the stored model."""

from reelrank.plans.shared_sql import (
    EVENTS,
    MEAN_SCORE,
    MOVIE_VECTORS,
    USER_VECTORS,
    place,
)

RECOMMENDATION_RANK = place("uid", "round(score, 9) DESC, mid")

MODEL_LISTS = f"""{USER_VECTORS}, {MOVIE_VECTORS},
positive AS (
    SELECT uid, mid, list_dot_product(x, y) AS score FROM user_vectors, movie_vectors WHERE round(score, 9) > 0
),
model_lists AS (SELECT uid, {RECOMMENDATION_RANK} AS pos, mid, score FROM positive QUALIFY pos <= 20)"""

USER_LISTS = f"WITH {MODEL_LISTS} SELECT * FROM model_lists"

UNSEEN_LISTS = f"""
WITH {MODEL_LISTS},
strangers AS (SELECT uid FROM ratings EXCEPT SELECT uid FROM user_vectors),
counts AS (SELECT mid, count(*) AS n FROM ratings GROUP BY mid),
offers AS (
    SELECT *, 'model' AS origin FROM positive UNION ALL SELECT uid, mid, n, 'popular' FROM strangers, counts
)
SELECT uid, {RECOMMENDATION_RANK} AS pos, mid, score, origin
FROM offers ANTI JOIN ratings USING (uid, mid)
QUALIFY pos <= 20
"""

PREDICTIONS = f"""
WITH {USER_VECTORS}, {MOVIE_VECTORS}
SELECT uid, mid, list_dot_product(x, y) AS prediction, avg_score
FROM (SELECT uid, mid, {MEAN_SCORE} AS avg_score FROM ratings GROUP BY ALL)
JOIN user_vectors USING (uid) JOIN movie_vectors USING (mid)
"""

PREDICTION_ERRORS = f"""
WITH {USER_VECTORS}, {MOVIE_VECTORS},
used AS (SELECT *, avg(score) OVER (PARTITION BY mid) AS average FROM ratings WHERE isfinite(score))
SELECT count(*) AS n_scored, (SELECT count(*) FROM used) - count(*) AS n_cold,
    sqrt(avg((score - list_dot_product(x, y)) ^ 2)) AS rmse, sqrt(avg((score - average) ^ 2)) AS baseline_rmse
FROM used JOIN user_vectors USING (uid) JOIN movie_vectors USING (mid)
"""

RANKING_QUALITY = f"""
WITH {MODEL_LISTS}, {EVENTS},
liked AS (SELECT DISTINCT uid, mid FROM events SEMI JOIN user_vectors USING (uid) WHERE score > 3),
found AS (
    SELECT uid, count(*) AS n_liked, count(pos) AS n_hits, coalesce(sum(1 / log2(pos + 1)), 0) AS gain
    FROM liked LEFT JOIN model_lists USING (uid, mid)
    GROUP BY uid
)
SELECT uid, n_liked, n_hits, n_hits / n_liked AS recall,
    gain / list_sum([1 / log2(p + 1) FOR p IN generate_series(1, least(20, n_liked))]) AS ndcg
FROM found
"""

EXPOSURE = f"""
WITH {MODEL_LISTS}
SELECT m.mid, count(pos) AS n_lists, count(*) FILTER (pos = 1) AS n_first, avg(pos) AS avg_pos,
    (SELECT count(*) FROM ratings WHERE mid = m.mid) AS n_ratings
FROM movie_vectors m LEFT JOIN model_lists USING (mid)
GROUP BY m.mid
"""
