"""Batch DuckDB SQL equivalents of the queries in :mod:`vouchgraph.plans.streams`.

The ``amount`` column is omitted because it is a placeholder not determined by the input data.
"""

from vouchgraph.plans.common_sql import (
    ARCHIVE,
    FEED,
    IN_LAST_MINUTES,
    FEED_VERDICTS,
    UNVERIFIED_PARTIES,
    edges,
    incremental_hops_ctes,
    verdict_ctes,
    records_ctes,
    top_users_sql,
)
from vouchgraph.plans.loads_sql import YEAR_PAYMENTS
from vouchgraph.plans.reports_sql import CONNECTIONS_REPORT

_IS_FIRST_DELIVERY = (
    "row_number() OVER (PARTITION BY payment_id ORDER BY arrived_at, delivery_id) = 1"
)
_PAYMENT_COLUMNS = (
    "payment_id, from_id, from_username, to_id, to_username, ts, message, verified"
)

_TOPIC_VERDICTS = f"""
{records_ctes("verdict_feed")},
judged AS (SELECT *, topic = 'True' AS verified FROM routable WHERE topic IN ('True', 'False'))"""

_NEW_PAYMENTS = f"""
stored AS (
    SELECT * FROM judged
    WHERE reason IS NULL AND payment_id NOT IN (SELECT payment_id FROM payment_ledger)
    QUALIFY {_IS_FIRST_DELIVERY}
)"""

_SECOND_COUNTS = """
seconds AS (
    SELECT date_trunc('second', arrived_at) AS second_start, count(*) AS n_all,
        count(*) FILTER (verified) AS n_verified
    FROM judged GROUP BY 1
)"""

STREAM_VERIFY_ROUTE = f"""
WITH {FEED_VERDICTS}
SELECT delivery_id, if(verified, 'True', 'False') AS topic, payload FROM judged"""

STREAM_STORE_VERDICTS = (
    f"WITH {_TOPIC_VERDICTS}, {_NEW_PAYMENTS} SELECT {_PAYMENT_COLUMNS} FROM stored"
)

STREAM_LIVE_LEDGER = (
    f"WITH {FEED_VERDICTS}, {_NEW_PAYMENTS} SELECT {_PAYMENT_COLUMNS} FROM stored"
)

STREAM_DATABASE_LEDGER = STREAM_STORE_VERDICTS

STREAM_USER_PAGES = f"""
WITH {FEED_VERDICTS}, {_NEW_PAYMENTS},
requests AS (SELECT DISTINCT user_id, asked_at FROM watchlist),
payments AS (
    SELECT {_PAYMENT_COLUMNS}, arrived_at FROM stored UNION ALL SELECT {_PAYMENT_COLUMNS}, NULL FROM payment_ledger
),
entries AS (
    SELECT user_id, asked_at, 'payment' AS section,
        row_number() OVER (
            PARTITION BY user_id, asked_at ORDER BY ts DESC NULLS LAST, payment_id DESC
        )::INT AS rank_no,
        payment_id, ts, from_username, to_username, message,
        if(verified, 'Verified', 'Not verified') AS verdict
    FROM (SELECT *, unnest(list_distinct([from_id, to_id])) AS user_id FROM payments)
    JOIN requests USING (user_id)
    WHERE arrived_at IS NULL OR arrived_at <= asked_at
    QUALIFY rank_no <= 20
    UNION ALL BY NAME
    SELECT user_id, asked_at, 'friend' AS section,
        row_number() OVER (PARTITION BY user_id, asked_at ORDER BY friend_id)::INT AS rank_no,
        friend_id, friend_name, their_friends
    FROM ({CONNECTIONS_REPORT}) JOIN requests USING (user_id)
)
SELECT user_id, asked_at, section, rank_no, coalesce(username, 'user') AS display_name, payment_id,
    ts, from_username, to_username, message, verdict, friend_id, friend_name, their_friends
FROM entries LEFT JOIN app_users USING (user_id)"""

STREAM_RECENT_HISTORY = f"""
WITH {_TOPIC_VERDICTS}, {_NEW_PAYMENTS},
payments AS (SELECT {_PAYMENT_COLUMNS} FROM stored UNION ALL SELECT {_PAYMENT_COLUMNS} FROM payment_ledger)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, payment_id DESC)::INT
        AS rank_no,
    payment_id, if(user_id = from_id, to_id, from_id) AS other_id, ts, verified
FROM (SELECT *, unnest(list_distinct([from_id, to_id])) AS user_id FROM payments)
QUALIFY rank_no <= 20"""

STREAM_RESTART_RECOVERY = f"""
WITH {FEED_VERDICTS}, {_NEW_PAYMENTS}
SELECT date_trunc('minute', arrived_at) AS minute_start,
    count(*) FILTER (verified) AS n_true, count(*) FILTER (NOT verified) AS n_false,
    count(*) AS n_counted, n_false AS n_sender_marks, n_false AS n_receiver_marks,
    count(*) FILTER (delivery_id IN (SELECT delivery_id FROM stored)) AS n_stored
FROM judged GROUP BY 1"""

ARCHIVE_TO_FRAUD_REPORT = f"""
WITH links AS (
    WITH {YEAR_PAYMENTS}
    SELECT src, dst FROM friendships UNION SELECT from_id, to_id FROM added
),
{FEED}, {edges(links="links")}, {verdict_ctes()}, {UNVERIFIED_PARTIES},
recent AS (SELECT * FROM marks WHERE {IN_LAST_MINUTES})
{top_users_sql("recent")}"""

STREAM_DAILY_FILES = f"""
WITH days AS (
    SELECT * FROM payment_archive WHERE source_file IN (
        SELECT printf('2017_01/payments_2017_01_%02d.json', n) FROM range(1, 28) r(n)
    )
), {records_ctes("days")}, {edges()}, {verdict_ctes()}
SELECT source_file, count(*) AS n_routable, count(*) FILTER (verified) AS n_verified,
    count(*) FILTER (NOT verified) AS n_unverified
FROM judged GROUP BY source_file"""

STREAM_GRAPH_REFRESH = f"""
WITH links AS (
    WITH {ARCHIVE}
    SELECT src, dst FROM friendships UNION SELECT from_id, to_id FROM complete
),
{FEED_VERDICTS}, {edges("refreshed", "links")}, {verdict_ctes("rejudged", "refreshed")}
SELECT delivery_id, 1 AS graph_version, hops, verified FROM judged
WHERE arrived_at < TIMESTAMPTZ '2017-02-02 00:00:00+00'
UNION ALL
SELECT delivery_id, 2, hops, verified FROM rejudged
WHERE arrived_at >= TIMESTAMPTZ '2017-02-02 00:00:00+00'"""

STREAM_GROWING_GRAPH = f"""
WITH {FEED}, {edges()},
ordered AS MATERIALIZED (
    SELECT delivery_id, from_id, to_id,
        row_number() OVER (ORDER BY arrived_at, delivery_id) AS place
    FROM routable
), {incremental_hops_ctes(stored_links="UNION ALL SELECT src, dst, 0 FROM edges")}
SELECT delivery_id, hops, hops IS NOT NULL AS verified FROM ordered LEFT JOIN walks USING (place)"""

STREAM_DEDUPE_DELIVERIES = f"""
WITH {FEED}
SELECT payment_id, delivery_id, arrived_at, from_id, to_id, ts FROM complete QUALIFY {_IS_FIRST_DELIVERY}"""

STREAM_SECOND_COUNTS = f"WITH {FEED_VERDICTS}, {_SECOND_COUNTS} SELECT * FROM seconds"

STREAM_MINUTE_COUNTS = f"""
WITH {FEED_VERDICTS}, {UNVERIFIED_PARTIES}
SELECT date_trunc('minute', arrived_at) AS minute_start, side, user_id, count(*) AS n_unverified
FROM marks GROUP BY ALL"""

STREAM_VOLUME_SERIES = f"""
WITH {FEED_VERDICTS}, {_SECOND_COUNTS},
series AS (
    SELECT unnest(generate_series(
        max(second_start) - INTERVAL 20 SECOND, max(second_start), INTERVAL 1 SECOND
    )) AS second_start
    FROM seconds
)
SELECT second_start, epoch_ms(second_start) AS epoch_ms, coalesce(n_all, 0) AS n_all,
    coalesce(n_verified, 0) AS n_verified
FROM series LEFT JOIN seconds USING (second_start)"""

STREAM_TOP_UNVERIFIED = f"""
WITH {FEED_VERDICTS}, {UNVERIFIED_PARTIES},
windowed AS (
    SELECT *, date_trunc('minute', arrived_at) - to_minutes(unnest(range(6))) AS window_start
    FROM marks
)
{top_users_sql("windowed", by="window_start, side")}"""

STREAM_EVENT_TIME_COUNTS = f"""
WITH {FEED_VERDICTS}
SELECT date_trunc('minute', ts) AS minute_start, count(*) FILTER (NOT is_late) AS n_on_time,
    count(*) FILTER (NOT is_late AND verified) AS n_verified, count(*) FILTER (is_late) AS n_late
FROM (SELECT *, arrived_at > ts + INTERVAL 60 SECOND AS is_late FROM judged WHERE ts IS NOT NULL)
GROUP BY 1"""

STREAM_BURST_ALERTS = f"""
WITH {FEED_VERDICTS},
unverified AS (SELECT delivery_id, from_id, arrived_at FROM judged WHERE NOT verified)
SELECT a.delivery_id, a.from_id AS user_id, a.arrived_at, count(*) AS n_recent
FROM unverified a JOIN unverified b ON b.from_id = a.from_id
    AND (b.arrived_at, b.delivery_id) <= (a.arrived_at, a.delivery_id)
    AND b.arrived_at > a.arrived_at - INTERVAL 6 MINUTE
GROUP BY ALL HAVING n_recent >= 3"""

STREAM_SENDER_SESSIONS = f"""
WITH {FEED_VERDICTS},
gaps AS (
    SELECT *, arrived_at > INTERVAL 60 SECOND
        + lag(arrived_at) OVER (PARTITION BY from_id ORDER BY arrived_at) AS is_break
    FROM judged
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY from_id ORDER BY arrived_at) AS number
    FROM gaps
)
SELECT from_id AS user_id, min(arrived_at) AS session_start, max(arrived_at) AS session_end,
    count(*) AS n_deliveries, count(*) FILTER (NOT verified) AS n_unverified,
    count(DISTINCT to_id) AS n_receivers
FROM numbered GROUP BY from_id, number"""

STREAM_FORWARDED_PAYMENTS = f"""
WITH {FEED_VERDICTS},
payments AS (SELECT * FROM judged WHERE from_id <> to_id)
SELECT a.delivery_id, a.from_id, a.to_id, b.delivery_id AS next_delivery_id, b.to_id AS next_to_id
FROM payments a JOIN payments b ON b.from_id = a.to_id AND b.to_id <> a.from_id
    AND b.arrived_at > a.arrived_at AND b.arrived_at <= a.arrived_at + INTERVAL 5 MINUTE
WHERE NOT a.verified
QUALIFY row_number() OVER (PARTITION BY a.delivery_id ORDER BY b.arrived_at, b.delivery_id) = 1"""
