"""DuckDB reference queries for the rating history jobs."""

from reelrank.plans.shared_sql import (
    DELIVERED_RATINGS,
    LATEST_RATINGS,
    STORED_RECENTS,
    VALID_TIME,
    place,
)

DATA_QUALITY_CHECKS = f"""
SELECT 'ratings_unknown_movie' AS check_name,
    count(*) FILTER (mid NOT IN (SELECT mid FROM movies)) AS n_bad, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'tags_unknown_movie',
    count(*) FILTER (mid NOT IN (SELECT mid FROM movies)), count(*) FROM user_tags
UNION ALL SELECT 'ratings_bad_score',
    count(*) FILTER (score IS NULL OR isnan(score) OR score < 0.5 OR score > 5), count(*) FROM ratings
UNION ALL SELECT 'ratings_bad_ts', count(*) FILTER (ts IS NULL OR NOT {VALID_TIME}), count(*) FROM ratings
UNION ALL SELECT 'ratings_repeated_row', count(*) - count(DISTINCT (uid, mid, score, ts)), count(*) FROM ratings
UNION ALL SELECT 'ratings_repeated_pair', count(*) - count(DISTINCT (uid, mid)), count(*) FROM ratings
UNION ALL SELECT 'movies_repeated_mid', count(*) - count(DISTINCT mid), count(*) FROM movies
UNION ALL SELECT 'movies_no_genres', count(*) FILTER (genres IS NULL OR genres = ''), count(*) FROM movies
UNION ALL SELECT 'movies_unrated', count(*) FILTER (mid NOT IN (SELECT mid FROM ratings)), count(*) FROM movies
"""

BURSTING_USERS = f"""
WITH dated AS (SELECT * FROM ratings WHERE ts <> 0 AND {VALID_TIME}),
seconds AS (SELECT uid, ts, count(*) AS n FROM dated GROUP BY ALL),
minutes AS (
    SELECT s.uid, s.ts AS start, count(DISTINCT mid) AS n_movies
    FROM seconds s JOIN dated d ON d.uid = s.uid AND d.ts BETWEEN s.ts AND s.ts + 59
    GROUP BY s.uid, s.ts
    HAVING n_movies >= 5
),
hasty AS (
    SELECT s.uid, ts, n, max(n_movies) AS peak, ts - lag(ts) OVER (PARTITION BY s.uid ORDER BY ts) AS pause
    FROM seconds s JOIN minutes m ON m.uid = s.uid AND ts BETWEEN start AND start + 59
    GROUP BY s.uid, ts, n
)
SELECT uid, n_ratings, count(*) FILTER (coalesce(pause >= 60, true)) AS n_bursts, sum(n)::BIGINT AS burst_ratings,
    max(peak) AS peak_movies
FROM hasty JOIN (SELECT uid, count(*) AS n_ratings FROM ratings GROUP BY uid) USING (uid)
GROUP BY ALL
"""

MERGED_RATINGS = f"""
WITH {DELIVERED_RATINGS},
versions AS (
    SELECT *, 'delivered' AS origin FROM delivered_ratings
    UNION ALL
    SELECT NULL, uid, mid, score, ts, 'stored' FROM ratings WHERE isfinite(score)
)
SELECT uid, mid, score, ts, origin, count(*) OVER (PARTITION BY uid, mid) AS n_versions
FROM versions
QUALIFY {place('uid, mid', 'ts DESC NULLS LAST, line_no DESC NULLS LAST, score DESC')} = 1
"""

RATED_SETS = """
SELECT uid, list(DISTINCT mid ORDER BY mid) AS mids, count(DISTINCT mid) AS n_movies FROM ratings GROUP BY uid
"""

RECENT_ENTRIES = f"WITH {STORED_RECENTS} SELECT * FROM stored_recents"

REBUILT_RECENT_LISTS = f"""
WITH {LATEST_RATINGS} SELECT uid, pos, 'uid:' || uid AS list_key, mid, score FROM latest_ratings
"""
