"""DuckDB SQL equivalents of the queries in :mod:`vouchgraph.plans.verification`."""

from vouchgraph.plans.common_sql import (
    FEED,
    FRIENDS,
    IN_LAST_MINUTES,
    FEED_VERDICTS,
    edges,
    incremental_hops_ctes,
    verdict_ctes,
)

VERIFY_HOPS = f"WITH {FEED_VERDICTS} SELECT delivery_id, from_id, to_id, hops, verified FROM judged"

# Bidirectional search: join walks of up to three hops from the sender and from the receiver.
VERIFY_SIX_HOPS = f"""
WITH RECURSIVE {FEED}, {edges()},
pairs AS (SELECT from_id, to_id, count(*) AS n_deliveries FROM routable GROUP BY ALL),
walks AS (
    SELECT DISTINCT src AS start, src AS finish, 0 AS hops FROM edges
    UNION
    SELECT start, dst, hops + 1 FROM walks JOIN edges ON src = finish WHERE hops < 3
),
distances AS (
    SELECT from_id, to_id, min(a.hops + b.hops) AS hops FROM pairs
    JOIN walks a ON a.start = from_id AND a.hops > 0
    JOIN walks b ON b.start = to_id AND b.finish = a.finish
    GROUP BY ALL
)
SELECT * FROM pairs LEFT JOIN distances USING (from_id, to_id)"""

UNVERIFIED_REASONS = f"""
WITH {FEED_VERDICTS},
counted AS (
    SELECT delivery_id, from_id, to_id,
        (SELECT count(*) FROM edges WHERE src = from_id) AS from_friends,
        (SELECT count(*) FROM edges WHERE src = to_id) AS to_friends
    FROM judged WHERE NOT verified
)
SELECT *,
    CASE WHEN from_friends = 0 AND to_friends = 0 THEN 'both_friendless'
         WHEN from_friends = 0 THEN 'sender_friendless'
         WHEN to_friends = 0 THEN 'receiver_friendless'
         ELSE 'too_far' END AS reason,
    from_id NOT IN (SELECT user_id FROM app_users)
        OR to_id NOT IN (SELECT user_id FROM app_users) AS has_unknown_user
FROM counted"""

HOP_LIMIT_TRADEOFF = f"WITH {FEED_VERDICTS}" + " UNION ALL ".join(
    f"""
SELECT {limit} AS max_hops, count(*) FILTER (passes) AS n_verified,
    count(*) FILTER (NOT passes) AS n_unverified, avg(passes::INT) AS verified_share,
    count(DISTINCT from_id) FILTER (NOT passes) AS n_senders_left,
    count(DISTINCT to_id) FILTER (NOT passes) AS n_receivers_left
FROM (SELECT *, coalesce(hops <= {limit}, false) AS passes FROM judged)"""
    for limit in (1, 2, 3)
)

_NON_HUB_USER_IDS = (
    "(SELECT src FROM edges GROUP BY src HAVING count(*) FILTER (src <> dst) <= 25)"
)

VERIFY_WITHOUT_HUBS = f"""
WITH {FEED_VERDICTS}, {verdict_ctes("hubless", may_pass=_NON_HUB_USER_IDS)}
SELECT delivery_id, judged.hops, hubless.hops AS hops_without_hubs,
    hubless.hops IS NULL AS needs_hub
FROM judged JOIN hubless USING (delivery_id) WHERE judged.verified"""

STALE_TRUST = f"""
WITH {FEED_VERDICTS},
used AS (
    SELECT src, dst FROM edges JOIN payment_ledger ON src = from_id AND dst = to_id
    WHERE epoch_us(ts) > (SELECT epoch_us(max(ts)) - 90 * 86400000000 FROM payment_ledger)
), {edges("recent_edges", "used")}, {verdict_ctes("recent", "recent_edges")}
SELECT delivery_id, judged.hops, recent.hops AS recent_hops, recent.hops IS NULL AS is_stale
FROM judged JOIN recent USING (delivery_id) WHERE judged.verified"""

TRUST_BROKERS = f"""
WITH {FEED_VERDICTS},
pairs AS (
    SELECT from_id, to_id, hops, count(*) AS n FROM judged WHERE from_id <> to_id GROUP BY ALL
),
paths AS (
    SELECT from_id, to_id, n, [a.dst] AS inside FROM pairs
    JOIN edges a ON a.src = from_id
    JOIN edges b ON b.src = a.dst AND b.dst = to_id WHERE hops = 2
    UNION ALL
    SELECT from_id, to_id, n, [a.dst, b.dst] FROM pairs
    JOIN edges a ON a.src = from_id
    JOIN edges b ON b.src = a.dst
    JOIN edges c ON c.src = b.dst AND c.dst = to_id WHERE hops = 3
),
counted AS (SELECT *, count(*) OVER (PARTITION BY from_id, to_id) AS n_paths FROM paths),
carried AS (
    SELECT user_id, n, count(*) = n_paths AS is_sole
    FROM (SELECT *, unnest(inside) AS user_id FROM counted)
    GROUP BY from_id, to_id, user_id, n, n_paths
)
SELECT user_id, sum(n)::BIGINT AS n_carried, sum(if(is_sole, n, 0))::BIGINT AS n_sole
FROM carried GROUP BY user_id"""

SUSPECT_DRILLDOWN = f"""
WITH {FEED_VERDICTS},
kept AS (SELECT * FROM judged WHERE NOT verified AND {IN_LAST_MINUTES}),
suspects AS (
    SELECT to_id, row_number() OVER (ORDER BY count(*) DESC, to_id)::INT AS rank_no
    FROM kept GROUP BY to_id QUALIFY rank_no <= 20
)
SELECT to_id, from_id, rank_no, coalesce(t.username, 'user') AS to_name,
    coalesce(f.username, 'user') AS from_name, count(*) AS n_unverified,
    max(arrived_at) AS last_arrived_at
FROM kept JOIN suspects USING (to_id)
LEFT JOIN app_users t ON t.user_id = to_id
LEFT JOIN app_users f ON f.user_id = from_id
GROUP BY ALL"""

POINT_IN_TIME_VERIFICATION = f"""
WITH ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY ts, payment_id) AS place
    FROM payment_ledger WHERE ts IS NOT NULL
), {incremental_hops_ctes(stored_links="")}
SELECT payment_id, hops, hops IS NOT NULL AS would_verify
FROM ordered LEFT JOIN walks USING (place)"""

REVERIFY_LEDGER = f"""
WITH {FRIENDS},
pairs AS (
    SELECT DISTINCT from_id, to_id FROM payment_ledger WHERE NOT verified AND from_id <> to_id
),
connected AS (
    SELECT from_id, to_id, true AS is_connected FROM pairs
    JOIN friends a ON a.src = from_id
    JOIN friends b ON b.src = a.dst AND b.dst = to_id
    UNION
    SELECT from_id, to_id, true FROM pairs
    JOIN friends a ON a.src = from_id AND a.dst <> to_id
    JOIN friends b ON b.src = a.dst AND b.dst <> from_id
    JOIN friends c ON c.src = b.dst AND c.dst = to_id
)
SELECT payment_id, l.verified OR is_connected IS NOT NULL AS verified,
    NOT l.verified AND is_connected IS NOT NULL AS changed
FROM payment_ledger l LEFT JOIN connected USING (from_id, to_id)"""
