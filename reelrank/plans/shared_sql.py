"""Shared expressions and CTEs for the DuckDB reference queries.

The SQL is deliberately naive: it uses cross joins that the Spark jobs avoid.
It serves as a readable specification of each result, and the tests compare job output against it.
"""

from reelrank.operators.statistics import GENRES
from reelrank.sources.schemas import MOVIE_TEXT_COLUMNS


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def parse_decimal_sql(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = f"try_cast({trim_sql(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trim_sql(expr)}, '{pattern}') AND isfinite({number}) THEN {number} END"


def place(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT"


def utc_day_sql(epoch_seconds: str) -> str:
    return f"DATE '1970-01-01' + floor({epoch_seconds} / 86400)::INT"


MOVIE_TEXT_COLUMNS_SQL = ", ".join(MOVIE_TEXT_COLUMNS)
VALID_TIME = "ts BETWEEN 0 AND 253402300799"
YEAR_MONTH = (
    f"CASE WHEN {VALID_TIME} THEN strftime({utc_day_sql('ts')}, '%Y%m')::INT END"
)
MEAN_SCORE = "avg(score) FILTER (isfinite(score))"
RATING_FIELDS = f"""
    {parse_integer_sql('f[1]')} AS uid, {parse_integer_sql('f[2]')} AS mid, {parse_decimal_sql('f[3]')} AS score, {parse_integer_sql('f[4]')} AS ts"""

DELIVERED_MOVIES = f"""delivered_movies AS (
    SELECT line_no, {parse_integer_sql('f[1]')} AS mid,
        {', '.join(f"{trim_sql(f'f[{i}]')} AS {name}" for i, name in enumerate(MOVIE_TEXT_COLUMNS, 2))}
    FROM (SELECT line_no, string_split(line, '^') AS f FROM movie_lines)
    WHERE len(f) >= 10 AND mid IS NOT NULL
)"""

DELIVERED_RATINGS = f"""delivered_ratings AS (
    SELECT line_no, {RATING_FIELDS}
    FROM (SELECT line_no, string_split(line, ',') AS f FROM rating_lines)
    WHERE uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL
)"""

DELIVERED_TAGS = f"""delivered_tags AS (
    SELECT line_no, {parse_integer_sql('f[1]')} AS uid, {parse_integer_sql('f[2]')} AS mid, {trim_sql('f[3]')} AS tag,
        {parse_integer_sql('f[4]')} AS ts
    FROM (SELECT line_no, string_split(line, ',') AS f FROM tag_lines)
    WHERE uid IS NOT NULL AND mid IS NOT NULL AND ts IS NOT NULL
)"""


def build_events_cte(messages_table: str) -> str:
    return f"""events AS (
    SELECT msg_offset, received_at, {RATING_FIELDS}
    FROM (SELECT *, string_split(payload, '|') AS f FROM {messages_table})
    WHERE uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND ts IS NOT NULL
)"""


EVENTS = build_events_cte("rating_messages")

CATALOG = f"catalog AS (SELECT * FROM movies QUALIFY {place('mid', 'row_id DESC')} = 1)"

GENRE_MEMBERSHIPS = f"""memberships AS (
    SELECT DISTINCT mid, genre
    FROM movies JOIN unnest({list(GENRES)}) AS names(genre) ON contains(lower(genres), lower(genre))
)"""

AVERAGES = f"averages AS (SELECT mid, {MEAN_SCORE} AS score FROM ratings WHERE isfinite(score) GROUP BY mid)"

# Requires the ``averages`` CTE.
GENRE_RANKINGS = f"""{GENRE_MEMBERSHIPS}, genre_charts AS (
    SELECT genre, {place('genre', 'round(score, 9) DESC, mid')} AS pos, mid, score
    FROM memberships JOIN averages USING (mid)
    QUALIFY pos <= 10
)"""

VALID_VECTOR = "len(features) = 50 AND len([x FOR x IN features IF isfinite(x)]) = 50"
USER_VECTORS = f"user_vectors AS (SELECT uid, features::DOUBLE[] AS x FROM user_factors WHERE {VALID_VECTOR})"
MOVIE_VECTORS = f"movie_vectors AS (SELECT mid, features::DOUBLE[] AS y FROM movie_factors WHERE {VALID_VECTOR})"

FACTOR_PAIRS = f"""{MOVIE_VECTORS},
directed AS (SELECT * FROM movie_vectors WHERE list_dot_product(y, y) > 0),
factor_pairs AS (
    SELECT a.mid, b.mid AS other_mid, list_cosine_similarity(a.y, b.y) AS sim
    FROM directed a JOIN directed b ON a.mid <> b.mid
    WHERE round(sim, 9) > 0.6
)"""

STORED_PAIRS = """sound_entries AS (
    SELECT mid, entry.mid AS other_mid, entry.score AS sim, i
    FROM (SELECT mid, unnest(recs) AS entry, generate_subscripts(recs, 1) AS i FROM stored_neighbors)
    WHERE entry.mid IS NOT NULL AND isfinite(entry.score)
),
stored_pairs AS (SELECT mid, other_mid, arg_max(sim, i) AS sim FROM sound_entries GROUP BY ALL)"""

STORED_RECENTS = f"""stored_recents AS (
    SELECT uid, pos::INT AS pos, {parse_integer_sql(trim_sql('f[1]'))} AS mid, {parse_decimal_sql('f[2]')} AS score
    FROM (
        SELECT try_cast(list_key[5:] AS BIGINT) AS uid, generate_subscripts(entries, 1) AS pos,
            string_split(unnest(entries), ':') AS f
        FROM recent_lists
        WHERE regexp_full_match(list_key, 'uid:(0|-?[1-9][0-9]*)')
    )
    WHERE uid IS NOT NULL AND pos <= 20 AND mid IS NOT NULL AND score IS NOT NULL
)"""

LATEST_RATINGS = f"""latest_ratings AS (
    SELECT uid, {place('uid', 'ts DESC NULLS LAST, mid, score DESC')} AS pos, mid, score
    FROM ratings
    WHERE isfinite(score)
    QUALIFY pos <= 20
)"""
