"""DuckDB reference query for the recommendations in the external sink after the whole log is processed."""

from reelrank.plans.replay_sql import LIVE_LISTS, PAIRS, SEEN_IN_RATINGS
from reelrank.plans.shared_sql import STORED_RECENTS, place
from reelrank.streaming.ingest_sql import LOGGED_EVENTS

DELIVERED_LISTS = f"""
WITH {LOGGED_EVENTS}, {PAIRS}, {SEEN_IN_RATINGS}, {STORED_RECENTS},
recents AS (
    SELECT uid AS request, mid, score, msg_offset
    FROM (
        SELECT uid, NULL AS stored_pos, mid, score, msg_offset FROM events
        UNION ALL
        SELECT *, NULL FROM stored_recents SEMI JOIN events USING (uid)
    )
    QUALIFY {place('uid', 'msg_offset DESC NULLS LAST, stored_pos')} <= 20
),
requests AS (
    SELECT request, request AS uid, max(msg_offset) AS log_offset, arg_max(mid, msg_offset) AS trigger_mid,
        count(*)::INT AS n_recents
    FROM recents
    GROUP BY request
),
{LIVE_LISTS}
SELECT r.uid, log_offset, n_recents, coalesce(pos, 0) AS pos, mid, score
FROM requests r LEFT JOIN live_lists USING (request)
"""
