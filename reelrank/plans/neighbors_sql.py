"""DuckDB reference queries for the movie similarity jobs."""

from reelrank.plans.shared_sql import FACTOR_PAIRS, STORED_PAIRS, place

FACTOR_NEIGHBORS = f"""
WITH {FACTOR_PAIRS}
SELECT mid, other_mid, {place('mid', 'round(sim, 9) DESC, other_mid')} AS pos, sim AS score FROM factor_pairs
"""

TOP_FACTOR_NEIGHBORS = (
    f"SELECT mid, pos, other_mid, score FROM ({FACTOR_NEIGHBORS}) WHERE pos <= 20"
)

PAIR_CHANGES = f"""
WITH {FACTOR_PAIRS}, {STORED_PAIRS}
SELECT mid, other_mid, s.sim AS old_score, f.sim AS new_score,
    CASE WHEN s.sim IS NULL THEN 'added' WHEN f.sim IS NULL THEN 'removed' ELSE 'kept' END AS outcome
FROM stored_pairs s FULL JOIN factor_pairs f USING (mid, other_mid)
"""

RANKED_PAIRS = f"""
WITH {STORED_PAIRS}
SELECT mid, other_mid, {place('mid', 'sim DESC, other_mid')} AS pos, sim AS score FROM stored_pairs
"""

LIST_VIOLATIONS = f"""
WITH {STORED_PAIRS},
checked AS (
    SELECT *, sim > lag(sim) OVER (PARTITION BY mid ORDER BY i) AS rises,
        other_mid NOT IN (SELECT mid FROM movies) AS is_unknown,
        NOT EXISTS (SELECT 1 FROM stored_pairs p WHERE p.mid = e.other_mid AND p.other_mid = e.mid) AS one_sided
    FROM sound_entries e
)
SELECT mid, len(recs) AS n_entries, len(recs) - count(i) AS n_broken,
    count(*) FILTER (other_mid = mid) AS n_self, count(i) - count(DISTINCT other_mid) AS n_repeated,
    count(*) FILTER (sim <= 0.6) AS n_weak, count(*) FILTER (rises) AS n_unordered,
    count(*) FILTER (is_unknown) AS n_unknown, count(*) FILTER (one_sided) AS n_one_sided
FROM stored_neighbors LEFT JOIN checked USING (mid)
GROUP BY mid, len(recs)
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {STORED_PAIRS},
links AS (SELECT unnest([mid, other_mid]) AS a, unnest([other_mid, mid]) AS b FROM stored_pairs WHERE sim > 0.7),
reached(mid, origin) AS (
    SELECT mid, mid FROM (SELECT mid FROM stored_neighbors UNION SELECT other_mid FROM stored_pairs)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = mid WHERE origin < b
),
labelled AS (SELECT mid, min(origin) AS group_id FROM reached GROUP BY mid)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
"""
