"""DuckDB reference queries for the batch equivalents of real-time scoring."""

from reelrank.plans.shared_sql import (
    EVENTS,
    LATEST_RATINGS,
    STORED_PAIRS,
    STORED_RECENTS,
    place,
    utc_day_sql,
)

# ``compared`` is the similarity value used for ranking and threshold checks.
PAIRS = f"{STORED_PAIRS}, pairs AS (SELECT *, sim AS compared FROM stored_pairs)"

# Requires the CTEs ``pairs``, ``requests`` (request, uid, trigger_mid) and ``seen`` (uid, mid, since).
# A movie counts as seen for requests at or after ``since``, or for all requests if ``since`` is null.
CANDIDATES = f"""candidates AS (
    SELECT request, {place('request', 'compared DESC, other_mid')} AS pos, uid, other_mid AS mid, sim
    FROM requests r JOIN pairs p ON p.mid = r.trigger_mid
    WHERE NOT EXISTS (
        SELECT 1 FROM seen s WHERE s.uid = r.uid AND s.mid = p.other_mid AND coalesce(s.since <= r.request, true)
    )
    QUALIFY pos <= 20
)"""

# Also requires the ``recents`` CTE (request, mid, score).
LIVE_LISTS = f"""{CANDIDATES},
scored AS (
    SELECT c.request, c.uid, c.mid,
        (count(*) FILTER (r.score > 3))::INT AS n_liked, (count(*) FILTER (r.score <= 3))::INT AS n_disliked,
        avg(p.sim * r.score) + log10(greatest(1, n_liked)) - log10(greatest(1, n_disliked)) AS score
    FROM candidates c JOIN recents r USING (request) JOIN pairs p ON p.mid = c.mid AND p.other_mid = r.mid
    WHERE p.compared > 0.7
    GROUP BY c.request, c.uid, c.mid
),
live_lists AS (SELECT *, {place('request', 'round(score, 9) DESC, mid')} AS pos FROM scored)"""

LIST_PER_USER = f"""{LIVE_LISTS}
SELECT r.uid, coalesce(pos, 0) AS pos, mid, score FROM requests r LEFT JOIN live_lists USING (request)"""

SEEN_IN_RATINGS = "seen AS (SELECT uid, mid, NULL::BIGINT AS since FROM ratings)"

EVENT_REQUESTS = f"""{EVENTS}, {PAIRS},
requests AS (SELECT msg_offset AS request, uid, mid AS trigger_mid FROM events)"""

REPLAY = f"""{EVENT_REQUESTS},
seen AS (SELECT uid, mid, msg_offset AS since FROM events UNION ALL SELECT uid, mid, NULL FROM ratings),
steps AS (SELECT *, {place('uid', 'msg_offset')} AS step FROM events),
recents AS (
    SELECT a.msg_offset AS request, b.mid, b.score
    FROM steps a JOIN steps b ON a.uid = b.uid AND b.step BETWEEN a.step - 19 AND a.step
),
{LIVE_LISTS}"""

EVENT_CANDIDATES = f"""
WITH {EVENT_REQUESTS}, {SEEN_IN_RATINGS}, {CANDIDATES}
SELECT request AS msg_offset, pos, uid, mid, sim FROM candidates
"""

REPLAYED_LISTS = f"""
WITH {REPLAY} SELECT request AS msg_offset, pos, uid, mid, score, n_liked, n_disliked FROM live_lists
"""

DAILY_HIT_RATES = f"""
WITH {REPLAY},
trials AS (
    SELECT {utc_day_sql('epoch(a.received_at)')} AS event_day,
        EXISTS (SELECT 1 FROM live_lists WHERE request = a.msg_offset) AS served,
        EXISTS (SELECT 1 FROM live_lists WHERE request = a.msg_offset AND mid = b.mid) AS followed
    FROM steps a JOIN steps b ON a.uid = b.uid AND b.step = a.step + 1
)
SELECT event_day, count(*) AS n_trials, count(*) FILTER (served) AS n_served,
    count(*) FILTER (followed) AS n_followed, n_followed / nullif(n_served, 0) AS hit_rate
FROM trials
GROUP BY event_day
"""

BACKFILLED_LISTS = f"""
WITH {LATEST_RATINGS}, {PAIRS}, {SEEN_IN_RATINGS},
requests AS (SELECT uid AS request, uid, mid AS trigger_mid FROM latest_ratings WHERE pos = 1),
recents AS (SELECT uid AS request, mid, score FROM latest_ratings),
{LIST_PER_USER}
"""

LISTS_AS_PUBLISHED = f"""
WITH {EVENTS}, {STORED_RECENTS},
lists AS (
    SELECT from_offset, mid, arg_max(recs, row_id) AS recs FROM neighbor_publications GROUP BY ALL
    UNION ALL
    SELECT NULL, mid, recs FROM stored_neighbors
),
pairs AS (
    SELECT from_offset, mid, entry.mid AS other_mid, arg_max(entry.score, i) AS sim
    FROM (SELECT from_offset, mid, unnest(recs) AS entry, generate_subscripts(recs, 1) AS i FROM lists)
    WHERE entry.mid IS NOT NULL AND isfinite(entry.score)
    GROUP BY ALL
),
requests AS (
    SELECT uid, mid, (SELECT max(from_offset) FROM neighbor_publications WHERE from_offset <= msg_offset) AS in_force
    FROM (SELECT * FROM events QUALIFY {place('uid', 'msg_offset DESC')} = 1)
),
candidates AS (
    SELECT uid, in_force, other_mid AS mid
    FROM requests r JOIN pairs p ON p.mid = r.mid AND from_offset IS NOT DISTINCT FROM in_force
    WHERE NOT EXISTS (SELECT 1 FROM ratings s WHERE s.uid = r.uid AND s.mid = other_mid)
    QUALIFY {place('uid', 'sim DESC, other_mid')} <= 20
),
scored AS (
    SELECT uid, c.mid, avg(sim * r.score) + log10(greatest(1, count(*) FILTER (r.score > 3)))
        - log10(greatest(1, count(*) FILTER (r.score <= 3))) AS score
    FROM candidates c JOIN stored_recents r USING (uid)
    JOIN pairs p ON p.mid = c.mid AND other_mid = r.mid AND from_offset IS NOT DISTINCT FROM in_force
    WHERE sim > 0.7
    GROUP BY uid, c.mid
)
SELECT uid, in_force AS from_offset, if(s.mid IS NULL, 0, {place('uid', 'round(score, 9) DESC, s.mid')}) AS pos,
    s.mid, score
FROM requests LEFT JOIN scored s USING (uid)
"""
