"""DuckDB reference queries for the statistics jobs."""

from reelrank.plans.shared_sql import (
    AVERAGES,
    CATALOG,
    DELIVERED_RATINGS,
    GENRE_RANKINGS,
    MEAN_SCORE,
    GENRE_MEMBERSHIPS,
    VALID_TIME,
    YEAR_MONTH,
    place,
)

RATING_COUNTS = "SELECT mid, count(*) AS n_ratings FROM ratings GROUP BY mid"

MONTHLY_COUNTS = f"""
SELECT {YEAR_MONTH} AS yearmonth, mid, count(*) AS n_ratings FROM ratings WHERE {VALID_TIME} GROUP BY ALL
"""

AVERAGE_SCORES = """
SELECT mid, avg(score) AS avg_score, count(*) AS n_scores FROM ratings WHERE isfinite(score) GROUP BY mid
"""

GENRE_LISTS = f"""
WITH {AVERAGES}, {GENRE_RANKINGS}
SELECT genre, list(struct_pack(mid, score) ORDER BY pos) AS recs FROM genre_charts GROUP BY genre
"""

DAMPED_GENRE_RANKINGS = f"""
WITH averages AS (
    SELECT mid, (sum(score) + 25 * (SELECT {MEAN_SCORE} FROM ratings)) / (count(*) + 25) AS score
    FROM ratings
    WHERE isfinite(score)
    GROUP BY mid
),
{GENRE_RANKINGS}
SELECT * FROM genre_charts
"""

STACKED_STATISTICS = f"""
WITH {AVERAGES}, {GENRE_RANKINGS}
SELECT 'genre' AS stat, genre AS bucket, mid, pos, score AS amount FROM genre_charts
UNION ALL SELECT 'count', '', mid, NULL, n_ratings FROM ({RATING_COUNTS})
UNION ALL SELECT 'month', yearmonth::VARCHAR, mid, NULL, n_ratings FROM ({MONTHLY_COUNTS})
UNION ALL SELECT 'average', '', mid, NULL, score FROM averages
"""

REFRESHED_STATISTICS = f"""
WITH {DELIVERED_RATINGS},
combined AS (SELECT * FROM delivered_ratings UNION ALL SELECT NULL, uid, mid, score, ts FROM ratings),
months AS (
    SELECT mid, coalesce({YEAR_MONTH}, 0) AS yearmonth, count(*) AS n_ratings, count(line_no) AS n_added
    FROM combined
    GROUP BY ALL
),
overall AS (SELECT mid, count(*) AS movie_ratings, {MEAN_SCORE} AS movie_avg FROM combined GROUP BY mid)
SELECT * FROM months JOIN overall USING (mid)
"""

SCORECARDS = f"""
WITH {CATALOG},
overall AS (
    SELECT mid, {MEAN_SCORE} AS avg_score, count(*) AS n_ratings, count(DISTINCT uid) AS n_raters
    FROM ratings
    GROUP BY mid
),
last_months AS (SELECT * FROM ({MONTHLY_COUNTS}) QUALIFY {place('mid', 'yearmonth DESC')} = 1)
SELECT mid, name, genres, avg_score, overall.n_ratings, n_raters, yearmonth AS last_month,
    coalesce(last_months.n_ratings, 0) AS last_month_ratings
FROM catalog JOIN overall USING (mid) LEFT JOIN last_months USING (mid)
WHERE avg_score IS NOT NULL
"""

MONTHLY_RANKINGS = f"""
WITH charts AS (
    SELECT *, {place('yearmonth', 'n_ratings DESC, mid')} AS pos, yearmonth // 100 * 12 + yearmonth % 100 AS month
    FROM ({MONTHLY_COUNTS})
)
SELECT c.yearmonth, c.pos, c.mid, c.n_ratings, coalesce(p.n_ratings, 0) AS prev_ratings, p.pos AS prev_pos
FROM charts c LEFT JOIN charts p ON p.mid = c.mid AND p.month = c.month - 1
WHERE c.pos <= 10
"""

GENRE_TRENDS = f"""
WITH {GENRE_MEMBERSHIPS}
SELECT genre, {YEAR_MONTH} AS yearmonth, count(*) AS n_ratings, count(DISTINCT uid) AS n_raters,
    {MEAN_SCORE} AS avg_score
FROM ratings JOIN memberships USING (mid)
WHERE {VALID_TIME}
GROUP BY ALL
"""

SITE_ACTIVITY = f"""
WITH dated AS (SELECT uid, {YEAR_MONTH} AS yearmonth FROM ratings WHERE ts <> 0 AND {VALID_TIME}),
debuts AS (SELECT uid, min(yearmonth) AS debut FROM dated GROUP BY uid)
SELECT yearmonth, count(*) AS n_ratings, count(DISTINCT uid) AS n_raters,
    count(DISTINCT uid) FILTER (yearmonth = debut) AS n_new_raters
FROM dated JOIN debuts USING (uid)
GROUP BY yearmonth
"""

# The exact counts that ``approx_movie_audience`` estimates.
EXACT_AUDIENCE = f"""
SELECT mid, yearmonth, count(*) AS n_ratings, count(DISTINCT uid) AS n_raters
FROM (SELECT mid, uid, unnest([0, {YEAR_MONTH}]) AS yearmonth FROM ratings)
WHERE yearmonth IS NOT NULL
GROUP BY ALL
"""
