"""DuckDB reference SQL for the queries in :mod:`vouchgraph.plans.loads`.

The placeholder ``amount`` column is omitted because the input data does not determine its value.
"""

from vouchgraph.plans.common_sql import (
    ARCHIVE,
    FEED,
    clean_message_sql,
    edges,
    records_ctes,
)

_VERSION_ORDER = """
ts, from_id, from_username NULLS FIRST, to_id, to_username NULLS FIRST, message NULLS FIRST"""
_PAIR_WINDOW = """
PARTITION BY least(from_id, to_id), greatest(from_id, to_id) ORDER BY ts, payment_id"""
_FRIENDSHIP_EXISTS = "EXISTS (FROM edges WHERE src = from_id AND dst = to_id)"

_CLEANED = f"""
{ARCHIVE},
cleaned AS (
    SELECT source_file, payment_id, from_id, from_username, to_id, to_username, ts,
        {clean_message_sql()} AS message
    FROM complete
)"""

# ``kept``: the year's payments, deduplicated by id. ``added``: those not yet in the ledger.
YEAR_PAYMENTS = f"""
{_CLEANED},
kept AS (
    SELECT * EXCLUDE (source_file) FROM cleaned WHERE starts_with(source_file, '2016')
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY {_VERSION_ORDER}) = 1
),
added AS (SELECT * FROM kept ANTI JOIN payment_ledger USING (payment_id))"""

LOAD_HISTORY = f"""
WITH {YEAR_PAYMENTS}
SELECT *, row_number() OVER ({_PAIR_WINDOW}) > 1 AS verified FROM kept"""

LOAD_HISTORY_INCREMENTAL = f"""
WITH {YEAR_PAYMENTS}, {edges()}
SELECT *, row_number() OVER ({_PAIR_WINDOW}) > 1 OR {_FRIENDSHIP_EXISTS} AS verified
FROM added"""

_USER_OCCURRENCES = """
sightings AS (
    SELECT from_id AS user_id, from_username AS username, ts, payment_id, 0 AS side FROM added
    UNION ALL SELECT to_id, to_username, ts, payment_id, 1 FROM added
),
debuts AS (
    SELECT * FROM sightings ANTI JOIN app_users USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, payment_id, side) = 1
)"""

LOAD_HISTORY_KNOWN_USERS = f"""
WITH {YEAR_PAYMENTS}, {edges()}, {_USER_OCCURRENCES},
marked AS (SELECT *, payment_id IN (SELECT payment_id FROM debuts) AS gated FROM added)
SELECT payment_id, from_id, to_id, ts, gated,
    NOT gated AND (count(*) FILTER (NOT gated) OVER ({_PAIR_WINDOW}) > 1
                   OR {_FRIENDSHIP_EXISTS}) AS verified
FROM marked"""

MERGE_USERS = f"""
WITH {YEAR_PAYMENTS}, {_USER_OCCURRENCES}
SELECT user_id, username, false AS is_new FROM app_users
UNION ALL SELECT user_id, username, true FROM debuts"""

MERGE_FRIENDSHIPS = f"""
WITH {YEAR_PAYMENTS}
SELECT src, dst, bool_and(is_new) AS is_new FROM (
    SELECT src, dst, false AS is_new FROM friendships
    UNION ALL SELECT from_id, to_id, true FROM added
    UNION ALL SELECT to_id, from_id, true FROM added
) GROUP BY src, dst"""

REFRESH_GRAPH_FROM_LEDGER = """
WITH called_for AS (
    SELECT payment_id, from_id AS src, to_id AS dst, ts FROM payment_ledger
    UNION SELECT payment_id, to_id, from_id, ts FROM payment_ledger
)
SELECT src, dst, count(*) AS n_payments, min(ts) AS first_ts,
    src NOT IN (SELECT user_id FROM app_users) AS src_is_new
FROM called_for ANTI JOIN friendships USING (src, dst) GROUP BY src, dst"""

PARSE_ARCHIVE = f"""
WITH {ARCHIVE}
SELECT source_file, payment_id, from_id, from_username, to_id, to_username, ts, message
FROM complete"""

PARSE_FEED_IDS = (
    f"WITH {FEED} SELECT delivery_id, arrived_at, from_id, to_id FROM routable"
)

REJECTED_RECORDS = f"""
WITH {ARCHIVE}
SELECT source_file, payload, reason, routing_reason FROM lines WHERE reason IS NOT NULL"""

PAYMENT_LEGS = f"""
WITH {ARCHIVE},
legs AS (
    SELECT payment_id, from_id,
        coalesce(json_extract_string(doc, '$.type') = 'charge', false) AS is_charge,
        unnest(json_extract(doc, '$.transactions[*]')) AS leg,
        generate_subscripts(json_extract(doc, '$.transactions[*]'), 1)::INT AS leg_no
    FROM complete
),
kept AS (
    SELECT *, try_cast(json_extract_string(leg, '$.target.id') AS BIGINT) AS target_id FROM legs
    WHERE regexp_full_match(json_extract_string(leg, '$.target.id'), '[0-9]+')
        AND json_extract(leg, '$.target.is_business')::VARCHAR IS DISTINCT FROM 'true'
)
SELECT DISTINCT payment_id, leg_no, if(is_charge, target_id, from_id) AS payer_id,
    if(is_charge, from_id, target_id) AS payee_id, is_charge
FROM kept WHERE target_id IS NOT NULL"""

DUPLICATE_PAYMENTS = f"""
WITH {_CLEANED},
repeats AS (
    SELECT payment_id, count(*) AS n_lines, count(DISTINCT source_file) AS n_files,
        count(DISTINCT (ts, from_id, from_username, to_id, to_username, message)) AS n_versions
    FROM cleaned GROUP BY payment_id HAVING n_lines > 1
)
SELECT repeats.*, ts, from_id, to_id, message FROM repeats JOIN cleaned USING (payment_id)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY {_VERSION_ORDER}) = 1"""

LOAD_COUNTS = f"""
WITH {ARCHIVE},
fates AS (
    SELECT source_file,
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN payment_id IN (SELECT payment_id FROM payment_ledger) THEN 'stored'
             WHEN row_number() OVER (PARTITION BY reason, payment_id ORDER BY source_file) > 1
                 THEN 'repeated'
             ELSE 'new' END AS fate
    FROM lines
)
SELECT source_file, count(*) AS n_lines,
    count(*) FILTER (fate = 'rejected') AS n_rejected,
    count(*) FILTER (fate = 'stored') AS n_stored,
    count(*) FILTER (fate = 'repeated') AS n_repeated,
    count(*) FILTER (fate = 'new') AS n_new
FROM fates GROUP BY source_file"""

RECONCILE_ARCHIVE_LEDGER = f"""
WITH {_CLEANED}
SELECT coalesce(a.payment_id, l.payment_id) AS payment_id, count(a.payment_id) AS n_lines,
    CASE WHEN count(l.payment_id) = 0 THEN 'archive_only'
         WHEN count(a.payment_id) = 0 THEN 'ledger_only'
         WHEN bool_or(a.ts = l.ts AND a.from_id = l.from_id AND a.to_id = l.to_id
             AND a.from_username IS NOT DISTINCT FROM l.from_username
             AND a.to_username IS NOT DISTINCT FROM l.to_username
             AND a.message IS NOT DISTINCT FROM {clean_message_sql("l.message")}) THEN 'same'
         ELSE 'different' END AS status
FROM cleaned a FULL JOIN payment_ledger l ON a.payment_id = l.payment_id GROUP BY 1"""

ARCHIVE_KEY_PROFILE = f"""
WITH {ARCHIVE},
objects AS (
    SELECT source_file, 'record' AS scope, doc::JSON AS object FROM documents
    UNION ALL SELECT source_file, 'actor', json_extract(doc, '$.actor') FROM documents
    UNION ALL SELECT source_file, 'target', json_extract(doc, '$.transactions[0].target')
        FROM documents
),
members AS (
    SELECT source_file, scope, unnest(json_keys(object)) AS key_name,
        unnest(json_type(object, '$.*')) AS kind
    FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT split_part(source_file, '/', 1) AS folder, scope, key_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
         ELSE 'number' END AS json_type,
    count(*) AS n_lines
FROM members GROUP BY ALL"""

STORE_INTEGRITY_AUDIT = f"""
WITH {edges()},
stored AS (SELECT src, dst, count(*) AS n_rows FROM friendships GROUP BY ALL),
mentions AS (
    SELECT 'friend_without_user' AS issue, unnest(list_distinct([src, dst])) AS user_id
    FROM friendships
    UNION ALL
    SELECT 'ledger_id_without_user', unnest(list_distinct([from_id, to_id])) FROM payment_ledger
)
SELECT 'repeated_friendship' AS issue, src AS user_id, dst AS other_id, n_rows
FROM stored WHERE n_rows > 1
UNION ALL
SELECT 'one_way_friendship', src, dst, n_rows FROM stored s
WHERE NOT EXISTS (FROM stored r WHERE r.src = s.dst AND r.dst = s.src)
UNION ALL
SELECT issue, user_id, user_id, count(*) FROM mentions ANTI JOIN app_users USING (user_id)
GROUP BY issue, user_id
UNION ALL
SELECT 'payment_without_friendship', least(from_id, to_id), greatest(from_id, to_id), count(*)
FROM payment_ledger WHERE NOT {_FRIENDSHIP_EXISTS} GROUP BY 2, 3"""

VERDICT_CONFLICTS = f"""
WITH {records_ctes("verdict_feed")}
SELECT payment_id, count(*) FILTER (topic = 'True') AS n_verified,
    count(*) FILTER (topic = 'False') AS n_unverified,
    first(topic = 'True' ORDER BY arrived_at, delivery_id) AS first_verdict,
    count(DISTINCT (from_id, to_id)) = 1 AS same_parties,
    count(stored.verified) > 0 AS already_stored,
    coalesce(any_value(stored.verified), first_verdict) AS ledger_verdict
FROM complete LEFT JOIN (SELECT payment_id, verified FROM payment_ledger) stored USING (payment_id)
WHERE topic IN ('True', 'False')
GROUP BY payment_id HAVING count(DISTINCT topic) = 2"""

FEED_STALLS = """
WITH seconds AS (
    SELECT date_trunc('second', arrived_at) AS moment, count(*) AS n,
        lag(moment) OVER (ORDER BY moment) + INTERVAL 1 SECOND AS stall_start
    FROM payment_feed GROUP BY moment
)
SELECT stall_start, date_diff('second', stall_start, moment) AS n_seconds, n AS n_in_next_second
FROM seconds WHERE n_seconds >= 5"""

REVOKE_FRAUD_FRIENDSHIPS = """
WITH reviewed AS (
    SELECT least(from_id, to_id) AS low, greatest(from_id, to_id) AS high, is_fraud
    FROM payment_ledger JOIN fraud_labels USING (payment_id)
)
SELECT src, dst, count(*) FILTER (is_fraud) AS n_fraud, count(*) FILTER (NOT is_fraud) AS n_cleared,
    src <> dst AND n_fraud > n_cleared AS revoked
FROM (SELECT DISTINCT src, dst FROM friendships)
LEFT JOIN reviewed ON low = least(src, dst) AND high = greatest(src, dst)
GROUP BY src, dst"""
