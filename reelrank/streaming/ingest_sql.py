"""DuckDB reference queries for the final output of the streaming ingestion jobs."""

from reelrank.operators.records import RATING_MARKER
from reelrank.plans.shared_sql import EVENTS, build_events_cte, place, trim_sql

# Regexes over hex-encoded UTF-8: a continuation byte, the first two bytes of a three-byte and of a
# four-byte character, a valid character, and an invalid sequence that is replaced by a single U+FFFD.
UTF8_CONTINUATION_BYTE = "[89AB]."
UTF8_3_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{UTF8_CONTINUATION_BYTE})"
UTF8_4_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{UTF8_CONTINUATION_BYTE}|F48.)"
UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.){UTF8_CONTINUATION_BYTE}|{UTF8_3_BYTE_PREFIX}{UTF8_CONTINUATION_BYTE}|{UTF8_4_BYTE_PREFIX}{UTF8_CONTINUATION_BYTE}{UTF8_CONTINUATION_BYTE}"
UTF8_INVALID_SEQUENCE = (
    f"{UTF8_4_BYTE_PREFIX}(?:{UTF8_CONTINUATION_BYTE})?|{UTF8_3_BYTE_PREFIX}|.."
)

DECODED_PAYLOAD = f"""coalesce(
    try(decode(payload)),
    decode(unhex(array_to_string([
        if(regexp_full_match(piece, '{UTF8_CHARACTER}'), piece, 'EFBFBD')
        FOR piece IN regexp_extract_all(hex(payload), '{UTF8_CHARACTER}|{UTF8_INVALID_SEQUENCE}')
    ], '')))
)"""

LOGGED_MESSAGES = f"""logged AS (
    SELECT log_offset AS msg_offset, received_at, host,
        {trim_sql(f"string_split(record, '{RATING_MARKER}')[2]")} AS payload
    FROM (SELECT log_offset, received_at, host, {DECODED_PAYLOAD} AS record FROM app_log)
)"""

LOGGED_EVENTS = f"{LOGGED_MESSAGES}, {build_events_cte('logged')}"

FORWARDED_MESSAGES = f"""
WITH {LOGGED_MESSAGES} SELECT msg_offset AS log_offset, payload AS message FROM logged WHERE payload <> ''
"""

LOG_HEALTH = f"""
WITH {LOGGED_EVENTS}
SELECT date_trunc('hour', make_timestamp(epoch_us(logged.received_at))) AS hour_start,
    coalesce(host, '') AS host, count(*) AS n_records, count(*) FILTER (payload IS NULL) AS n_unmarked,
    count(*) FILTER (payload = '') AS n_empty, count(uid) AS n_ratings,
    n_records - n_unmarked - n_empty - n_ratings AS n_malformed
FROM logged LEFT JOIN events USING (msg_offset)
GROUP BY 1, 2
"""

PARSED_MESSAGES = f"""
WITH {EVENTS}
SELECT msg_offset, uid IS NOT NULL AS accepted, uid, mid, score, ts, if(accepted, NULL, payload) AS bad_payload
FROM rating_messages LEFT JOIN events USING (msg_offset)
"""

CURRENT_RATINGS = f"""
WITH {EVENTS}
SELECT * FROM (
    SELECT uid, mid, score, ts, msg_offset FROM events
    UNION ALL
    SELECT uid, mid, score, ts, NULL FROM ratings WHERE isfinite(score)
)
QUALIFY {place('uid, mid', 'ts DESC NULLS LAST, msg_offset DESC NULLS LAST, score DESC')} = 1
"""
