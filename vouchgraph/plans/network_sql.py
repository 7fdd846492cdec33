"""DuckDB SQL equivalents of the queries in :mod:`vouchgraph.plans.network`."""

from vouchgraph.plans.common_sql import FRIENDS, edges, utc_day

# Mutual friend count and Jaccard similarity for every ordered pair with a friend in common.
_MUTUAL_FRIEND_CTES = f"""
{FRIENDS},
shared AS MATERIALIZED (
    SELECT a.src AS user_a, b.src AS user_b, count(*) AS n_mutual
    FROM friends a JOIN friends b ON a.dst = b.dst AND a.src <> b.src GROUP BY ALL
),
compared AS (
    SELECT shared.*, least(a.n_friends, b.n_friends) AS fewer_friends,
        n_mutual / (a.n_friends + b.n_friends - n_mutual) AS similarity
    FROM shared JOIN degrees a ON a.user_id = user_a JOIN degrees b ON b.user_id = user_b
)"""

_SUSPECTS = """
suspects AS (
    SELECT to_id AS user_id FROM payment_ledger JOIN fraud_labels USING (payment_id)
    GROUP BY to_id HAVING count(*) FILTER (is_fraud) > count(*) FILTER (NOT is_fraud)
)"""


def _build_iteration_ctes(step_template: str, n_iterations: int) -> str:
    """Build CTEs ``state_1`` to ``state_<n_iterations>``, each derived from the previous state."""
    return ",".join(
        f"state_{n + 1} AS MATERIALIZED ({step_template.format(state=f'state_{n}')})"
        for n in range(n_iterations)
    )


MUTUAL_FRIENDS = f"""
WITH {_MUTUAL_FRIEND_CTES},
pairs AS (
    SELECT DISTINCT least(from_id, to_id) AS user_a, greatest(from_id, to_id) AS user_b
    FROM payment_ledger WHERE from_id <> to_id
)
SELECT user_a, user_b, src IS NOT NULL AS are_friends, coalesce(compared.n_mutual, 0) AS n_mutual,
    coalesce(similarity, 0) AS overlap, src IS NOT NULL OR similarity IS NOT NULL AS within_two_hops
FROM pairs LEFT JOIN compared USING (user_a, user_b)
LEFT JOIN friends ON src = user_a AND dst = user_b"""

FRIEND_TRIANGLES = f"""
WITH {_MUTUAL_FRIEND_CTES},
closed AS (
    SELECT src AS user_id, (sum(n_mutual) // 2)::BIGINT AS n
    FROM friends JOIN shared ON src = user_a AND dst = user_b GROUP BY src
)
SELECT user_id, n_friends, coalesce(n, 0) AS n_triangles,
    coalesce(n / (n_friends * (n_friends - 1) / 2), 0) AS clustering
FROM degrees LEFT JOIN closed USING (user_id)"""

SIMILAR_FRIEND_CIRCLES = f"""
WITH {_MUTUAL_FRIEND_CTES}
SELECT user_a, user_b, n_mutual, similarity FROM compared
WHERE user_a < user_b AND fewer_friends >= 4 AND similarity >= 0.5"""

FRIEND_SUGGESTIONS = f"""
WITH {_MUTUAL_FRIEND_CTES}
SELECT user_a AS user_id,
    row_number() OVER (PARTITION BY user_a ORDER BY n_mutual DESC, user_b)::INT AS rank_no,
    user_b AS candidate_id, n_mutual
FROM shared ANTI JOIN friends ON src = user_a AND dst = user_b QUALIFY rank_no <= 7"""

FRIEND_COMPONENTS = f"""
WITH RECURSIVE {edges()},
labels(user_id, label) USING KEY (user_id) AS (
    SELECT DISTINCT src, src FROM edges
    UNION ALL
    SELECT dst, min(news.label) FROM labels news
    JOIN edges ON src = news.user_id
    JOIN recurring.labels known ON known.user_id = dst AND news.label < known.label
    GROUP BY dst
)
SELECT user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels"""

_LABEL_PROPAGATION_STEP = """
SELECT user_id, label FROM (
    SELECT dst AS user_id, label FROM {state} JOIN friends ON src = user_id
    UNION ALL SELECT user_id, label FROM {state}
) GROUP BY user_id, label
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, label) = 1"""

FRIEND_COMMUNITIES = f"""
WITH {FRIENDS}, state_0 AS (SELECT user_id, user_id AS label FROM degrees), {_build_iteration_ctes(_LABEL_PROPAGATION_STEP, 10)}
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM state_10"""

_PAGERANK_STEP = """
SELECT user_id, 0.15 / n + 0.85 * (coalesce(passed, 0) + unpassed / n) AS score, n
FROM (
    SELECT user_id, n, sum(if(user_id IN (SELECT src FROM links), 0, score)) OVER () AS unpassed
    FROM {state}
) LEFT JOIN (
    SELECT dst AS user_id, sum(score * share) AS passed FROM {state} JOIN links ON src = user_id
    GROUP BY dst
) USING (user_id)"""

PAYMENT_PAGERANK = f"""
WITH links AS MATERIALIZED (
    SELECT from_id AS src, to_id AS dst,
        count(*) / sum(count(*)) OVER (PARTITION BY from_id) AS share
    FROM payment_ledger WHERE from_id <> to_id GROUP BY from_id, to_id
),
state_0 AS (
    SELECT user_id, 1 / count(*) OVER () AS score, count(*) OVER () AS n
    FROM (SELECT from_id AS user_id FROM payment_ledger UNION SELECT to_id FROM payment_ledger)
), {_build_iteration_ctes(_PAGERANK_STEP, 20)}
SELECT user_id, score FROM state_20"""

_RISK_PROPAGATION_STEP = """
SELECT bases.user_id, 0.15 * base + 0.85 * sum(risk / n_friends) AS risk
FROM bases JOIN friends ON src = bases.user_id
JOIN {state} s ON s.user_id = dst JOIN degrees ON degrees.user_id = dst
GROUP BY bases.user_id, base"""

FRAUD_RISK_PROPAGATION = f"""
WITH {FRIENDS}, {_SUSPECTS},
bases AS MATERIALIZED (
    SELECT *, if(is_suspect, 1 / count(*) FILTER (is_suspect) OVER (), 0) AS base
    FROM (SELECT user_id, user_id IN (FROM suspects) AS is_suspect FROM degrees)
),
state_0 AS (SELECT user_id, base AS risk FROM bases), {_build_iteration_ctes(_RISK_PROPAGATION_STEP, 10)}
SELECT user_id, is_suspect, risk FROM bases JOIN state_10 USING (user_id)"""

DISTANCE_TO_FRAUD = f"""
WITH RECURSIVE {edges()}, {_SUSPECTS},
reached(user_id, hops, suspect_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM suspects
    UNION ALL
    SELECT dst, hops + 1, min(suspect_id) FROM reached JOIN edges ON src = user_id
    WHERE dst NOT IN (SELECT user_id FROM recurring.reached) GROUP BY dst, hops
)
SELECT user_id, hops, suspect_id, coalesce(hops BETWEEN 1 AND 3, false) AS exposed
FROM (SELECT DISTINCT src AS user_id FROM edges) LEFT JOIN reached USING (user_id)"""

UNVERIFIED_RINGS = f"""
WITH RECURSIVE taken AS (
    SELECT {utc_day()} AS pay_date, from_id, to_id FROM payment_ledger
    WHERE NOT verified AND ts IS NOT NULL AND from_id <> to_id
),
reach AS (
    SELECT * FROM taken
    UNION
    SELECT r.pay_date, r.from_id, t.to_id FROM reach r
    JOIN taken t ON t.pay_date = r.pay_date AND t.from_id = r.to_id
),
members AS (
    SELECT pay_date, from_id AS user_id, min(to_id) AS ring_id, count(*) AS ring_size
    FROM (SELECT * FROM reach INTERSECT SELECT pay_date, to_id, from_id FROM reach)
    GROUP BY ALL HAVING ring_size >= 3
),
inside AS (
    SELECT t.pay_date, a.ring_id, count(*) AS n_payments FROM taken t
    JOIN members a ON a.pay_date = t.pay_date AND a.user_id = from_id
    JOIN members b ON b.pay_date = t.pay_date AND b.user_id = to_id AND b.ring_id = a.ring_id
    GROUP BY ALL
)
SELECT pay_date, user_id, ring_id, ring_size, n_payments
FROM members JOIN inside USING (pay_date, ring_id)"""
