"""DuckDB reference queries for the content jobs, valid as long as no term is hashed."""

from reelrank.plans.shared_sql import (
    CATALOG,
    DELIVERED_MOVIES,
    STORED_PAIRS,
    place,
    trim_sql,
)

GENRE_TERMS = r"""CASE
    WHEN coalesce(genres, '') = '' THEN ['']
    WHEN regexp_full_match(genres, '[|\s\x0b]+') THEN []
    ELSE string_split_regex(regexp_replace(lower(genres), '[|\s\x0b]+$', ''), '[|\s\x0b]') END"""

# Requires a ``weights`` CTE with columns mid, term and weight.
COSINES = """units AS (
    SELECT mid, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY mid)) AS weight
    FROM weights
    WHERE weight > 0
),
cosines AS (
    SELECT a.mid, b.mid AS other_mid, sum(a.weight * b.weight) AS score
    FROM units a JOIN units b USING (term)
    GROUP BY ALL
)"""

NEIGHBOR_RANK = place("mid", "round(score, 9) DESC, other_mid")


def genre_cosines(movies: str) -> str:
    """Build CTEs for the pairwise genre cosine similarity of ``movies``, using the catalog's IDF weights."""
    return f"""term_lists AS (SELECT mid, {GENRE_TERMS} AS terms FROM {movies}),
counts AS (SELECT mid, term, count(*) AS tf FROM (SELECT mid, unnest(terms) AS term FROM term_lists) GROUP BY ALL),
weights AS (
    SELECT counts.mid, term,
        tf * ln(((SELECT count(*) FROM catalog) + 1) / (count(catalog.mid) OVER (PARTITION BY term) + 1)) AS weight
    FROM counts LEFT JOIN catalog ON catalog.mid = counts.mid
),
{COSINES}"""


TOP_GENRE_NEIGHBORS = f"""
WITH {CATALOG}, {genre_cosines('catalog')}
SELECT mid, {NEIGHBOR_RANK} AS pos, other_mid, score
FROM cosines
WHERE mid <> other_mid AND round(score, 9) > 0.6
QUALIFY pos <= 20
"""

COLD_MOVIE_NEIGHBORS = f"""
WITH {STORED_PAIRS}
SELECT * FROM ({TOP_GENRE_NEIGHBORS}) WHERE mid NOT IN (SELECT mid FROM stored_pairs WHERE mid <> other_mid)
"""

PROFILE_PAIRS = f"""
WITH {CATALOG}, {genre_cosines('catalog')},
profiles AS (SELECT mid, array_to_string(list_sort(terms), '|') AS profile FROM term_lists)
SELECT a.profile, b.profile AS other_profile, max(score) AS score,
    count(*) FILTER (a.mid <> b.mid) AS n_movie_pairs
FROM cosines c JOIN profiles a ON a.mid = c.mid JOIN profiles b ON b.mid = c.other_mid
WHERE round(c.score, 9) > 0.6
GROUP BY ALL
"""

NEW_MOVIE_NEIGHBORS = f"""
WITH {CATALOG}, {DELIVERED_MOVIES},
newcomers AS (
    SELECT mid, genres FROM delivered_movies ANTI JOIN catalog USING (mid)
    QUALIFY {place('mid', 'line_no DESC')} = 1
),
{genre_cosines('(SELECT mid, genres FROM catalog UNION ALL SELECT * FROM newcomers)')}
SELECT mid, {NEIGHBOR_RANK} AS pos, other_mid, score
FROM cosines
WHERE mid IN (SELECT mid FROM newcomers) AND other_mid IN (SELECT mid FROM catalog) AND round(score, 9) > 0.6
QUALIFY pos <= 20
"""

TOP_TAG_NEIGHBORS = f"""
WITH votes AS (
    SELECT mid, lower({trim_sql('tag')}) AS term, count(DISTINCT uid) AS tf
    FROM user_tags
    WHERE term <> ''
    GROUP BY ALL
),
weights AS (
    SELECT mid, term,
        tf * ln(((SELECT count(DISTINCT mid) FROM votes) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS weight
    FROM votes
),
{COSINES}
SELECT mid, {NEIGHBOR_RANK} AS pos, other_mid, score
FROM cosines
WHERE mid <> other_mid AND round(score, 9) > 0.3
QUALIFY pos <= 20
"""

BLENDED_NEIGHBORS = f"""
WITH {CATALOG}, {genre_cosines('catalog')}, {STORED_PAIRS},
blended AS (
    SELECT mid, other_mid, sim AS model_sim, coalesce(c.score, 0) AS content_sim, (sim + content_sim) / 2 AS score
    FROM stored_pairs LEFT JOIN cosines c USING (mid, other_mid)
    WHERE mid <> other_mid
)
SELECT mid, other_mid, {NEIGHBOR_RANK} AS pos, model_sim, content_sim, score FROM blended
"""
