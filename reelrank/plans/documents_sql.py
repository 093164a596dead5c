"""DuckDB reference queries for the search document jobs."""

from reelrank.plans.shared_sql import (
    CATALOG,
    DELIVERED_MOVIES,
    DELIVERED_TAGS,
    MOVIE_TEXT_COLUMNS_SQL,
    place,
)

JOINED_TAGS = "string_agg(DISTINCT tag, '|' ORDER BY tag)"

SEARCH_DOCUMENTS = f"""
WITH {CATALOG}
SELECT mid, {MOVIE_TEXT_COLUMNS_SQL}, {JOINED_TAGS} AS tags, count(DISTINCT tag) AS n_tags
FROM catalog LEFT JOIN user_tags USING (mid)
GROUP BY ALL
"""

MERGED_DOCUMENTS = f"""
WITH {DELIVERED_MOVIES}, {DELIVERED_TAGS},
earlier AS ({SEARCH_DOCUMENTS}),
texts AS (
    SELECT * FROM (SELECT * FROM delivered_movies UNION ALL SELECT NULL, mid, {MOVIE_TEXT_COLUMNS_SQL} FROM earlier)
    QUALIFY {place('mid', 'line_no DESC NULLS LAST')} = 1
),
merged AS (
    SELECT mid, {MOVIE_TEXT_COLUMNS_SQL}, {JOINED_TAGS} AS tags
    FROM texts LEFT JOIN (SELECT mid, tag FROM user_tags UNION SELECT mid, tag FROM delivered_tags) USING (mid)
    GROUP BY ALL
)
SELECT merged.*,
    CASE WHEN old_content IS NULL THEN 'inserted'
        WHEN old_content IS DISTINCT FROM [{MOVIE_TEXT_COLUMNS_SQL}, tags] THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM merged LEFT JOIN (SELECT mid, [{MOVIE_TEXT_COLUMNS_SQL}, tags] AS old_content FROM earlier) USING (mid)
"""
