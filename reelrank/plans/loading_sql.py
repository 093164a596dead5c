"""DuckDB reference queries for the loading jobs."""

from reelrank.plans.shared_sql import (
    DELIVERED_MOVIES,
    DELIVERED_RATINGS,
    DELIVERED_TAGS,
    MOVIE_TEXT_COLUMNS_SQL,
    parse_decimal_sql,
    parse_integer_sql,
    place,
)

PARSED_MOVIES = f"WITH {DELIVERED_MOVIES} SELECT * FROM delivered_movies"

PARSED_RATINGS = f"WITH {DELIVERED_RATINGS} SELECT * FROM delivered_ratings"

PARSED_TAGS = f"WITH {DELIVERED_TAGS} SELECT * FROM delivered_tags"

REJECTED_LINES = f"""
WITH checked AS (
    SELECT 'movies' AS source_file, line_no, line,
        CASE WHEN len(f) < 10 THEN 'too_few_fields' WHEN {parse_integer_sql('f[1]')} IS NULL THEN 'bad_mid' END AS reason
    FROM (SELECT *, string_split(line, '^') AS f FROM movie_lines)
    UNION ALL
    SELECT source_file, line_no, line,
        CASE WHEN len(f) < 4 THEN 'too_few_fields'
            WHEN {parse_integer_sql('f[1]')} IS NULL THEN 'bad_uid'
            WHEN {parse_integer_sql('f[2]')} IS NULL THEN 'bad_mid'
            WHEN source_file = 'ratings' AND {parse_decimal_sql('f[3]')} IS NULL THEN 'bad_score'
            WHEN {parse_integer_sql('f[4]')} IS NULL THEN 'bad_ts' END
    FROM (
        SELECT 'ratings' AS source_file, *, string_split(line, ',') AS f FROM rating_lines
        UNION ALL
        SELECT 'tags', *, string_split(line, ',') FROM tag_lines
    )
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

LOADED_DOCUMENTS = f"""
WITH {DELIVERED_MOVIES}, {DELIVERED_RATINGS}, {DELIVERED_TAGS}
SELECT mid, {MOVIE_TEXT_COLUMNS_SQL},
    (SELECT string_agg(DISTINCT tag, '|' ORDER BY tag) FROM delivered_tags WHERE mid = m.mid) AS tags,
    (SELECT count(*) FROM delivered_ratings WHERE mid = m.mid) AS n_ratings,
    (SELECT count(*) FROM delivered_tags WHERE mid = m.mid) AS n_tags
FROM delivered_movies m
QUALIFY {place('mid', 'line_no DESC')} = 1
"""
