"""Shared fragments for the DuckDB reference SQL.

The SQL favours obvious correctness over performance and shares no logic with the Spark jobs.
Queries are assembled from lists of common table expressions (CTEs).
"""


def _parse_id_sql(path: str) -> str:
    raw_id = f"json_extract_string(doc, '{path}')"
    return f"CASE WHEN regexp_full_match({raw_id}, '[0-9]+') THEN try_cast({raw_id} AS BIGINT) END"


def _any_missing_sql(*paths: str) -> str:
    return " OR ".join(f"json_type(doc, '{path}') IS NULL" for path in paths)


_ACTOR = "$.actor"
_TARGET = "$.transactions[0].target"


def records_ctes(table: str) -> str:
    """Build CTEs that parse and validate the JSON payloads in ``table``.

    ``lines`` holds the parsed fields and rejection reasons. ``complete`` and ``routable`` hold
    the rows that are valid for the ledger and for routing, respectively.
    """
    return f"""
documents AS (
    SELECT *, CASE WHEN json_valid(payload) THEN
        CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM {table}
),
fields AS (
    SELECT *,
        {_parse_id_sql("$.payment_id")} AS payment_id,
        {_parse_id_sql(f"{_ACTOR}.id")} AS from_id,
        json_extract_string(doc, '{_ACTOR}.username') AS from_username,
        {_parse_id_sql(f"{_TARGET}.id")} AS to_id,
        json_extract_string(doc, '{_TARGET}.username') AS to_username,
        json_extract_string(doc, '$.message') AS message,
        json_extract_string(doc, '$.created_time') AS created,
        CASE WHEN strftime(try_strptime(created, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ')
            = created AND created >= '0001' THEN try_cast(created AS TIMESTAMPTZ) END AS ts,
        {_any_missing_sql(*(f"{p}.{key}" for p in (_ACTOR, _TARGET) for key in ("id", "is_business")))}
            AS lacks_routing_key,
        {_any_missing_sql(*(f"{p}.{key}" for p in (_ACTOR, _TARGET) for key in ("username", "picture")))}
            OR {_any_missing_sql("$.payment_id", "$.message", "$.created_time")} AS lacks_ledger_key,
        json_extract(doc, '{_ACTOR}.is_business')::VARCHAR = 'true'
            OR json_extract(doc, '{_TARGET}.is_business')::VARCHAR = 'true' AS has_business
    FROM documents
),
lines AS MATERIALIZED (
    SELECT *,
        CASE WHEN doc IS NULL THEN 'bad_json'
             WHEN lacks_routing_key OR lacks_ledger_key THEN 'missing_field'
             WHEN has_business THEN 'business'
             WHEN from_id IS NULL OR to_id IS NULL OR payment_id IS NULL THEN 'bad_id'
             WHEN ts IS NULL THEN 'bad_timestamp' END AS reason,
        CASE WHEN doc IS NULL THEN 'bad_json'
             WHEN lacks_routing_key THEN 'missing_field'
             WHEN has_business THEN 'business'
             WHEN from_id IS NULL OR to_id IS NULL THEN 'bad_id' END AS routing_reason
    FROM fields
),
complete AS (SELECT * FROM lines WHERE reason IS NULL),
routable AS (SELECT * FROM lines WHERE routing_reason IS NULL)"""


def edges(name: str = "edges", links: str = "friendships") -> str:
    """Build a CTE with both directions of every edge in ``links``, including self-loops."""
    return (
        f"{name} AS (SELECT src, dst FROM {links} UNION SELECT dst, src FROM {links})"
    )


def verdict_ctes(
    name: str = "judged", graph: str = "edges", may_pass: str | None = None
) -> str:
    """Build CTEs that add ``hops`` and ``verified`` to the ``routable`` rows.

    ``may_pass`` is an optional subquery selecting the users allowed as intermediaries.
    """
    allowed = may_pass or f"(SELECT src FROM {graph})"
    return f"""
{name}_pairs AS (SELECT DISTINCT from_id, to_id FROM routable),
{name}_walks AS (
    SELECT p.*, 1 AS hops FROM {name}_pairs p
    JOIN {graph} a ON a.src = from_id AND a.dst = to_id
    UNION ALL
    SELECT p.*, 2 FROM {name}_pairs p
    JOIN {graph} a ON a.src = from_id
    JOIN {graph} b ON b.src = a.dst AND b.dst = to_id
    WHERE a.dst IN {allowed}
    UNION ALL
    SELECT p.*, 3 FROM {name}_pairs p
    JOIN {graph} a ON a.src = from_id
    JOIN {graph} b ON b.src = a.dst
    JOIN {graph} c ON c.src = b.dst AND c.dst = to_id
    WHERE a.dst IN {allowed} AND b.dst IN {allowed}
),
{name} AS MATERIALIZED (
    SELECT *, hops IS NOT NULL AS verified
    FROM routable
    LEFT JOIN (SELECT from_id, to_id, min(hops) AS hops FROM {name}_walks GROUP BY ALL)
        USING (from_id, to_id)
)"""


def clean_message_sql(message: str = "message") -> str:
    """Build SQL that strips non-ASCII characters and truncates to 250, matching the load job."""
    return rf"left(regexp_replace({message}, '[^\x00-\x7F]', '', 'g'), 250)"


def utc_day(ts: str = "ts") -> str:
    """Build SQL for the UTC date of a timestamp."""
    return f"timezone('UTC', {ts})::DATE"


def utc_month(ts: str = "ts") -> str:
    """Build SQL for the first day of a timestamp's UTC month."""
    return f"date_trunc('month', {utc_day(ts)})::DATE"


def top_users_sql(table: str, by: str = "side") -> str:
    """Build a query for the top 20 users by row count in ``table`` within each ``by`` group."""
    return f"""
SELECT {by},
    row_number() OVER (PARTITION BY {by} ORDER BY count(*) DESC, user_id)::INT AS rank_no,
    user_id, count(*) AS n_unverified
FROM {table} GROUP BY {by}, user_id QUALIFY rank_no <= 20"""


ARCHIVE = records_ctes("payment_archive")
FEED = records_ctes("payment_feed")
FEED_VERDICTS = f"{FEED}, {edges()}, {verdict_ctes()}"

# One sender row and one receiver row for each unverified delivery in the ``judged`` CTE.
UNVERIFIED_PARTIES = """
marks AS (
    SELECT arrived_at, 'sender' AS side, from_id AS user_id FROM judged WHERE NOT verified
    UNION ALL
    SELECT arrived_at, 'receiver', to_id FROM judged WHERE NOT verified
)"""

# Friendship edges excluding self-loops, and each user's degree.
FRIENDS = f"""
{edges()},
friends AS MATERIALIZED (SELECT * FROM edges WHERE src <> dst),
degrees AS MATERIALIZED (SELECT src AS user_id, count(*) AS n_friends FROM friends GROUP BY src)"""

IN_LAST_MINUTES = """
arrived_at >= (
    SELECT date_trunc('minute', max(arrived_at)) - INTERVAL 5 MINUTE FROM payment_feed
)"""


def incremental_hops_ctes(stored_links: str) -> str:
    """Build CTEs ending in ``walks``, the minimum ``hops`` for each ``place`` in ``ordered``.

    Each payment can use only edges created earlier in the sequence (at a lower ``place``).
    """
    return f"""
links AS MATERIALIZED (
    SELECT src, dst, min(place) AS born FROM (
        SELECT from_id AS src, to_id AS dst, place FROM ordered
        UNION ALL SELECT to_id, from_id, place FROM ordered
        {stored_links}
    ) GROUP BY ALL
),
pairs AS (SELECT DISTINCT from_id, to_id FROM ordered),
births AS (
    SELECT from_id, to_id, 1 AS hops, a.born FROM pairs
    JOIN links a ON a.src = from_id AND a.dst = to_id
    UNION ALL
    SELECT from_id, to_id, 2, min(greatest(a.born, b.born)) FROM pairs
    JOIN links a ON a.src = from_id
    JOIN links b ON b.src = a.dst AND b.dst = to_id GROUP BY from_id, to_id
    UNION ALL
    SELECT from_id, to_id, 3, min(greatest(a.born, b.born, c.born)) FROM pairs
    JOIN links a ON a.src = from_id
    JOIN links b ON b.src = a.dst
    JOIN links c ON c.src = b.dst AND c.dst = to_id GROUP BY from_id, to_id
),
walks AS (
    SELECT place, min(hops) AS hops FROM ordered JOIN births USING (from_id, to_id)
    WHERE born < place GROUP BY place
)"""
