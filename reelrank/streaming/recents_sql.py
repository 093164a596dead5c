"""DuckDB reference query for each user's recent ratings at the end of the stream."""

from reelrank.plans.shared_sql import EVENTS, STORED_RECENTS, place

LIVE_RECENTS = f"""
WITH {EVENTS}, {STORED_RECENTS}
SELECT uid, {place('uid', 'msg_offset DESC NULLS LAST, stored_pos')} AS pos, mid, score, msg_offset
FROM (
    SELECT uid, NULL AS stored_pos, mid, score, msg_offset FROM events
    UNION ALL
    SELECT *, NULL FROM stored_recents SEMI JOIN events USING (uid)
)
QUALIFY pos <= 20
"""
