"""DuckDB reference queries for the live recommendations at the end of the stream."""

from reelrank.plans.replay_sql import LIST_PER_USER, PAIRS, SEEN_IN_RATINGS
from reelrank.plans.shared_sql import EVENTS, FACTOR_PAIRS, STORED_RECENTS
from reelrank.streaming.ingest_sql import LOGGED_EVENTS
from reelrank.streaming.recents_sql import LIVE_RECENTS

LAST_EVENTS = """requests AS (
    SELECT uid AS request, uid, arg_max(mid, msg_offset) AS trigger_mid FROM events GROUP BY uid
)"""

# Requires the ``events`` and ``pairs`` CTEs.
LISTS_FROM_STORED_HISTORY = f"""{LAST_EVENTS}, {SEEN_IN_RATINGS}, {STORED_RECENTS},
recents AS (SELECT uid AS request, mid, score FROM stored_recents),
{LIST_PER_USER}"""

LISTS_FROM_MESSAGES = f"WITH {EVENTS}, {PAIRS}, {LISTS_FROM_STORED_HISTORY}"

LISTS_FROM_LOG = f"WITH {LOGGED_EVENTS}, {PAIRS}, {LISTS_FROM_STORED_HISTORY}"

LISTS_FROM_FACTORS = f"""
WITH {EVENTS}, {FACTOR_PAIRS},
pairs AS (SELECT *, round(sim, 9) AS compared FROM factor_pairs),
{LISTS_FROM_STORED_HISTORY}
"""

LISTS_FROM_OWN_HISTORY = f"""
WITH {EVENTS}, {PAIRS}, {LAST_EVENTS},
seen AS (SELECT uid, mid, NULL::BIGINT AS since FROM ratings UNION ALL SELECT uid, mid, NULL FROM events),
recents AS (SELECT uid AS request, mid, score FROM ({LIVE_RECENTS})),
{LIST_PER_USER}
"""
