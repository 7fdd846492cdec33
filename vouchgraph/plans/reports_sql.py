"""DuckDB SQL equivalents of the queries in :mod:`vouchgraph.plans.reports`."""

from vouchgraph.plans.common_sql import edges, top_users_sql

_HISTORIES = """
histories AS (
    SELECT *, if(verified, 'Verified', 'Not verified') AS verdict,
        row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, payment_id DESC)
            AS place
    FROM (SELECT *, unnest(list_distinct([from_id, to_id])) AS user_id FROM payment_ledger)
)"""
_WATCHLIST_USER_IDS = "(SELECT user_id FROM watchlist)"

HISTORY_REPORT = f"""
WITH {_HISTORIES}
SELECT user_id, place::INT AS rank_no, coalesce(username, 'user') AS display_name, payment_id, ts,
    from_username, to_username, message, amount, verdict
FROM histories LEFT JOIN app_users USING (user_id) WHERE place <= 20"""

FULL_HISTORY_REPORT = f"""
WITH {_HISTORIES}
SELECT user_id, place AS rank_no, payment_id, ts, from_username, to_username, message, amount,
    verdict
FROM histories WHERE user_id IN {_WATCHLIST_USER_IDS}"""

CONNECTIONS_REPORT = f"""
WITH {edges()},
shown AS (
    SELECT src, dst, username FROM edges JOIN app_users ON user_id = dst
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY dst) <= 7
),
lists AS (SELECT src, string_agg(username, ', ' ORDER BY dst) AS names FROM shown GROUP BY src)
SELECT shown.src AS user_id, dst AS friend_id, coalesce(viewer.username, 'user') AS display_name,
    shown.username AS friend_name, coalesce(names, '') AS their_friends
FROM shown
LEFT JOIN lists ON lists.src = dst
LEFT JOIN app_users viewer ON viewer.user_id = shown.src"""

ALL_CONNECTIONS_REPORT = f"""
WITH {edges()},
shown AS (SELECT src, dst, username FROM edges JOIN app_users ON user_id = dst),
lists AS (
    SELECT src, count(*) AS n, string_agg(username, ', ' ORDER BY dst) AS names
    FROM shown GROUP BY src
)
SELECT shown.src AS user_id, dst AS friend_id, username AS friend_name,
    coalesce(n, 0) AS n_their_friends, coalesce(names, '') AS their_friends
FROM shown LEFT JOIN lists ON lists.src = dst WHERE shown.src IN {_WATCHLIST_USER_IDS}"""

FRIEND_LISTS = f"""
WITH {edges()}
SELECT src AS user_id, count(*) AS n_friends, string_agg(dst, ',' ORDER BY dst) AS friend_ids
FROM edges GROUP BY src"""

TWO_HOP_FRONTIER = f"""
WITH {edges()}
SELECT a.src AS user_id, b.dst AS reached_id, count(*) AS n_via, count(c.src) > 0 AS is_friend
FROM edges a
JOIN edges b ON b.src = a.dst
LEFT JOIN edges c ON c.src = a.src AND c.dst = b.dst
WHERE a.src IN {_WATCHLIST_USER_IDS} GROUP BY a.src, b.dst"""

VOLUME_REPORT = """
WITH seconds AS (
    SELECT TIMESTAMP '2017-02-01 23:30:30' - to_seconds(back) AS moment FROM range(21) r(back)
)
SELECT timezone('UTC', moment) AS second_start, epoch_ms(moment) AS epoch_ms,
    count(entry) AS n_all, count(*) FILTER (entry = 'True') AS n_verified
FROM seconds
LEFT JOIN counter_entries ON store_no = 0 AND bucket_key = strftime(moment, '%Y-%m-%d %H:%M:%S')
GROUP BY moment"""

_USER_ENTRIES = """
user_entries AS (
    SELECT if(store_no = 1, 'sender', 'receiver') AS side, bucket_key,
        try_cast(entry AS BIGINT) AS user_id
    FROM counter_entries
    WHERE store_no IN (1, 2) AND regexp_full_match(entry, '[0-9]+') AND user_id IS NOT NULL
)"""

FRAUD_REPORT = f"""
WITH {_USER_ENTRIES},
recent AS (
    SELECT * FROM user_entries
    WHERE bucket_key IN (SELECT '2017-02-01 23:' || n FROM range(25, 31) r(n))
)
{top_users_sql("recent")}"""

COUNTER_TABLES = f"""
WITH {_USER_ENTRIES},
entries AS (
    SELECT 'verdict' AS kind, bucket_key AS text, entry FROM counter_entries
    WHERE store_no = 0 AND entry IN ('True', 'False')
    UNION ALL SELECT side, bucket_key || ':00', user_id::VARCHAR FROM user_entries
),
timed AS (SELECT *, try_strptime(text, '%Y-%m-%d %H:%M:%S') AS moment FROM entries)
SELECT kind, timezone('UTC', moment) AS bucket_start, entry, count(*) AS n
FROM timed WHERE strftime(moment, '%Y-%m-%d %H:%M:%S') = text GROUP BY ALL"""

DATABASE_LOOKUP = """
WITH parties AS (
    SELECT user_id, count(*) AS n, max(ts) AS last_ts
    FROM (SELECT ts, unnest(list_distinct([from_id, to_id])) AS user_id FROM payment_ledger)
    GROUP BY user_id
)
SELECT user_id, coalesce(username, 'user') AS display_name,
    (SELECT count(DISTINCT dst) FROM friendships WHERE src = w.user_id) AS n_friend_rows,
    coalesce(n, 0) AS n_payments, last_ts
FROM (SELECT DISTINCT user_id FROM watchlist) w
LEFT JOIN app_users USING (user_id) LEFT JOIN parties USING (user_id)"""
