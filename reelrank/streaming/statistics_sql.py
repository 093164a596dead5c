"""DuckDB reference queries for the live statistics at the end of the stream."""

from reelrank.plans.shared_sql import (
    EVENTS,
    GENRE_RANKINGS,
    MEAN_SCORE,
    VALID_TIME,
    place,
    utc_day_sql,
)

MOVIE_STATISTICS = f"""
WITH {EVENTS}
SELECT mid, count(*) AS n_ratings, count(msg_offset) AS n_live, {MEAN_SCORE} AS avg_score
FROM (SELECT mid, score, msg_offset FROM events UNION ALL SELECT mid, score, NULL FROM ratings)
GROUP BY mid
"""

GENRE_LISTS = f"""
WITH averages AS (SELECT mid, avg_score AS score FROM ({MOVIE_STATISTICS}) WHERE avg_score IS NOT NULL),
{GENRE_RANKINGS}
SELECT * FROM genre_charts
"""

DAILY_RANKINGS = f"""
WITH {EVENTS},
days AS (
    SELECT {utc_day_sql('ts')} AS event_day, mid, count(*) AS n_ratings, avg(score) AS avg_score,
        count(*) FILTER ({utc_day_sql('epoch(received_at)')} > {utc_day_sql('ts')}) AS n_late
    FROM events
    WHERE {VALID_TIME}
    GROUP BY 1, 2
)
SELECT event_day, {place('event_day', 'n_ratings DESC, mid')} AS pos, mid, n_ratings, avg_score, n_late
FROM days
QUALIFY pos <= 10
"""

# The exact counts that ``approx_popular_movies`` estimates.
EXACT_EVENT_COUNTS = (
    f"WITH {EVENTS} SELECT mid, count(*) AS n_ratings FROM events GROUP BY mid"
)
