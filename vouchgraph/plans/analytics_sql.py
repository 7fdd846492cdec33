"""DuckDB reference SQL for the queries in :mod:`vouchgraph.plans.analytics`."""

from vouchgraph.plans.common_sql import FRIENDS, utc_day, utc_month

_DATED = f"""
dated AS (
    SELECT *, epoch_us(ts) AS micros, {utc_day()} AS pay_date, {utc_month()} AS pay_month
    FROM payment_ledger WHERE ts IS NOT NULL
),
between_two AS (SELECT * FROM dated WHERE from_id <> to_id),
debuts AS (
    SELECT user_id, min(pay_date) AS first_date, min(pay_month) AS cohort_month
    FROM (SELECT *, unnest([from_id, to_id]) AS user_id FROM dated) GROUP BY user_id
)"""

_ROLLUP_METRICS = """
count(*) AS n_payments, count(*) FILTER (verified) AS n_verified,
avg(verified::INT) AS verified_share, count(DISTINCT from_id) AS n_senders,
count(DISTINCT from_id) FILTER (NOT verified) AS n_unverified_senders,
count(DISTINCT to_id) FILTER (NOT verified) AS n_unverified_receivers"""

VERIFICATION_ROLLUP = f"""
WITH {_DATED}
SELECT 'day' AS grain, pay_date::VARCHAR AS period, {_ROLLUP_METRICS} FROM dated GROUP BY 2
UNION ALL SELECT 'month', strftime(pay_date, '%Y-%m'), {_ROLLUP_METRICS} FROM dated GROUP BY 2
UNION ALL SELECT 'all', 'all', {_ROLLUP_METRICS} FROM payment_ledger"""

VERIFICATION_VS_FRAUD = f"""
WITH {_DATED}
SELECT pay_month AS month_start, count(*) AS n_payments, count(*) FILTER (verified) AS n_verified,
    count(is_fraud) AS n_labelled, count(*) FILTER (is_fraud) AS n_fraud,
    count(*) FILTER (is_fraud AND verified) AS n_fraud_verified,
    n_verified / n_payments AS saved_share, n_fraud_verified / nullif(n_fraud, 0) AS missed_share
FROM dated LEFT JOIN fraud_labels USING (payment_id) GROUP BY pay_month"""

USER_PROFILES = f"""
WITH {FRIENDS},
sides AS (
    SELECT from_id AS user_id, to_id AS other_id, true AS sent, verified, ts FROM payment_ledger
    UNION ALL SELECT to_id, from_id, false, verified, ts FROM payment_ledger
),
everyone AS (SELECT user_id FROM sides UNION SELECT user_id FROM app_users)
SELECT user_id, coalesce(username, 'user') AS display_name,
    count(*) FILTER (sent) AS n_sent, count(*) FILTER (NOT sent) AS n_received,
    count(*) FILTER (sent AND NOT verified) AS n_unverified_sent,
    count(*) FILTER (NOT sent AND NOT verified) AS n_unverified_received,
    count(DISTINCT other_id) FILTER (other_id <> user_id) AS n_counterparties,
    coalesce(max(degrees.n_friends), 0) AS n_friends, min(ts) AS first_ts, max(ts) AS last_ts
FROM everyone LEFT JOIN sides USING (user_id) LEFT JOIN app_users USING (user_id)
LEFT JOIN degrees USING (user_id) GROUP BY user_id, username"""

USERNAME_HISTORY = """
WITH sightings AS (
    SELECT from_id AS user_id, from_username AS username, ts, payment_id, 0 AS side
    FROM payment_ledger
    UNION ALL SELECT to_id, to_username, ts, payment_id, 1 FROM payment_ledger
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, payment_id, side) AS place,
        row_number() OVER (PARTITION BY user_id, username ORDER BY ts, payment_id, side) AS use_no
    FROM sightings WHERE ts IS NOT NULL AND username IS NOT NULL
),
runs AS (
    SELECT user_id, username, min(place) AS first_place, min(ts) AS valid_from, count(*) AS n
    FROM placed GROUP BY user_id, username, place - use_no
)
SELECT user_id, (row_number() OVER in_order)::INT AS version_no, username, valid_from,
    lead(valid_from) OVER in_order AS valid_to, n AS n_sightings
FROM runs WINDOW in_order AS (PARTITION BY user_id ORDER BY first_place)"""

FRIENDSHIP_STRENGTH = f"""
WITH paired AS (
    SELECT *, least(from_id, to_id) AS user_a, greatest(from_id, to_id) AS user_b
    FROM payment_ledger WHERE from_id <> to_id
),
gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY user_a, user_b ORDER BY ts)) AS gap
    FROM paired
)
SELECT user_a, user_b, count(*) FILTER (from_id = user_a) AS n_a_to_b,
    count(*) FILTER (from_id = user_b) AS n_b_to_a, n_a_to_b > 0 AND n_b_to_a > 0 AS is_mutual,
    min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT {utc_day()}) AS n_days,
    max(gap) // 1000000 AS longest_gap_seconds
FROM gaps GROUP BY user_a, user_b"""

GRAPH_GROWTH = f"""
WITH {_DATED},
pairs AS (
    SELECT min(pay_date) AS first_date FROM between_two
    GROUP BY least(from_id, to_id), greatest(from_id, to_id)
),
calendar AS (
    SELECT unnest(generate_series(min(pay_date), max(pay_date), INTERVAL 1 DAY))::DATE AS pay_date
    FROM dated
),
days AS (
    SELECT pay_date, (SELECT count(*) FROM dated d WHERE d.pay_date = c.pay_date) AS n_payments,
        (SELECT count(*) FROM debuts WHERE first_date = pay_date) AS new_users,
        (SELECT count(*) FROM pairs WHERE first_date = pay_date) AS new_pairs
    FROM calendar c
)
SELECT *, (sum(new_users) OVER (ORDER BY pay_date))::BIGINT AS total_users,
    (sum(new_pairs) OVER (ORDER BY pay_date))::BIGINT AS total_pairs
FROM days"""

COHORT_VERIFICATION = f"""
WITH {_DATED},
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM debuts)
SELECT cohort_month, date_diff('month', cohort_month, pay_month)::INT AS age_months, cohort_size,
    count(DISTINCT from_id) AS n_senders, count(*) AS n_payments,
    avg(verified::INT) AS verified_share
FROM dated JOIN cohorts ON user_id = from_id GROUP BY ALL"""

DEGREE_DISTRIBUTION = f"""
WITH {FRIENDS},
everyone AS (
    SELECT user_id FROM app_users UNION SELECT src FROM edges
    UNION SELECT from_id FROM payment_ledger
),
counted AS (
    SELECT coalesce(degrees.n_friends, 0) AS n_friends, count(DISTINCT user_id) AS n_users,
        count(payment_id) AS n_sent, avg(verified::INT) AS verified_share
    FROM everyone LEFT JOIN degrees USING (user_id) LEFT JOIN payment_ledger ON from_id = user_id
    GROUP BY 1
)
SELECT n_friends, n_users,
    sum(n_users) OVER (ORDER BY n_friends DESC) / sum(n_users) OVER () AS share_at_least,
    n_sent, verified_share
FROM counted"""

TAKEOVER_BURSTS = f"""
WITH {_DATED},
unverified AS (SELECT * FROM dated WHERE NOT verified),
windows AS (
    SELECT a.from_id AS user_id, a.ts AS burst_start, max(b.ts) AS burst_end,
        count(*) AS n_unverified, count(DISTINCT b.to_id) AS n_receivers
    FROM (SELECT DISTINCT from_id, ts FROM unverified) a
    JOIN unverified b ON b.from_id = a.from_id AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 6 MINUTE
    GROUP BY ALL
)
SELECT * FROM windows WHERE n_unverified >= 5
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_unverified DESC, burst_start) = 1"""

FAN_IN_COLLECTORS = f"""
WITH {_DATED},
marked AS (
    SELECT *, pay_date = min(pay_date)
        OVER (PARTITION BY least(from_id, to_id), greatest(from_id, to_id)) AS is_first_time
    FROM between_two
)
SELECT to_id AS user_id, pay_date, count(*) AS n_unverified, count(DISTINCT from_id) AS n_senders,
    count(DISTINCT from_id) FILTER (is_first_time) AS n_first_time
FROM marked WHERE NOT verified GROUP BY ALL HAVING n_first_time >= 3"""

PASS_THROUGH_PAYMENTS = f"""
WITH {_DATED}
SELECT p.payment_id, p.from_id AS user_id, p.to_id,
    count(*) OVER (PARTITION BY p.payment_id) AS n_sources, s.payment_id AS source_payment_id,
    s.from_id AS source_from_id, (p.micros - s.micros) // 1000000 AS gap_seconds
FROM between_two p JOIN between_two s ON s.to_id = p.from_id AND NOT s.verified
    AND p.micros - s.micros BETWEEN 1 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY p.payment_id ORDER BY s.ts DESC, s.payment_id DESC) = 1"""

PAYMENT_CYCLES = f"""
WITH {_DATED}
SELECT a.from_id AS user_a, b.from_id AS user_b, c.from_id AS user_c,
    count(DISTINCT a.payment_id) AS n_starts, min(a.ts) AS first_start, min(c.ts) AS first_close
FROM between_two a
JOIN between_two b ON b.from_id = a.to_id AND b.micros - a.micros BETWEEN 1 AND 86400000000
JOIN between_two c ON c.from_id = b.to_id AND c.to_id = a.from_id AND c.micros > b.micros
    AND c.micros - a.micros <= 86400000000
GROUP BY ALL"""

DORMANT_REACTIVATIONS = f"""
WITH {_DATED},
gaps AS (
    SELECT *, ((micros - lag(micros) OVER (PARTITION BY from_id ORDER BY ts, payment_id))
        // 86400000000)::INT AS silent_days
    FROM dated
)
SELECT w.payment_id, w.from_id AS user_id, w.ts, silent_days, count(*) AS n_unverified_next_day
FROM gaps w JOIN dated n ON n.from_id = w.from_id AND NOT n.verified
    AND n.micros - w.micros BETWEEN 0 AND 86400000000 - 1
WHERE NOT w.verified AND silent_days >= 90 GROUP BY ALL"""

TRACE_FUNDS = f"""
WITH RECURSIVE {_DATED},
steps AS MATERIALIZED (
    SELECT a.payment_id AS earlier, b.payment_id AS later FROM dated a
    JOIN dated b ON b.from_id = a.to_id AND b.micros - a.micros BETWEEN 1 AND 86400000000
),
chains AS (
    SELECT payment_id, 0 AS depth, payment_id AS origin_id
    FROM dated JOIN fraud_labels USING (payment_id) WHERE is_fraud
    UNION ALL
    SELECT later, depth + 1, min(origin_id) FROM chains JOIN steps ON earlier = payment_id
    GROUP BY later, depth
)
SELECT payment_id, from_id, to_id, depth, origin_id FROM chains JOIN dated USING (payment_id)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY depth, origin_id) = 1"""

PRIMED_PAIRS = f"""
WITH {_DATED},
paired AS (SELECT *, list_sort([from_id, to_id]) AS pair FROM between_two),
firsts AS (
    SELECT * FROM paired QUALIFY row_number() OVER (PARTITION BY pair ORDER BY ts, payment_id) = 1
)
SELECT f.payment_id, f.from_id, f.to_id, f.ts, count(*) AS n_verified_after,
    min(p.micros - f.micros) // 1000000 AS seconds_to_first
FROM firsts f JOIN paired p USING (pair)
WHERE NOT f.verified AND p.verified AND p.micros - f.micros <= 86400000000 GROUP BY ALL"""
