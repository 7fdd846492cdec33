"""Tests that sketches and samples stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import unix_seconds

from tests import brute_force
from tests.support import connect_duckdb, collect_rows
from vouchgraph.operators import estimates
from vouchgraph.plans import analytics, network, streams
from vouchgraph.plans.common_sql import FEED
from vouchgraph.sources.dataset import Dataset


@pytest.fixture(params=["supplied", "awkward"])
def folder(request, datasets, awkward_dataset) -> str:
    return str(datasets / "sf0.1") if request.param == "supplied" else awkward_dataset


def run_reference_query(dataset_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(dataset_dir).sql(sql).fetchall()


def is_close(estimate: int, exact: int, rel_tol: float, abs_tol: int) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_active_users(spark, folder):
    n_payments = Counter()
    users_by_day = defaultdict(set)
    query = "SELECT ts::DATE, from_id, to_id FROM payment_ledger WHERE ts IS NOT NULL"
    for day, *user_ids in run_reference_query(folder, query):
        n_payments[day] += 1
        users_by_day[day].update(user_ids)

    daily_rows = analytics.approx_active_users(spark, folder).collect()
    assert {row.pay_date: row.n_payments for row in daily_rows} == n_payments
    for row in daily_rows:
        for span in estimates.ACTIVE_SPANS:
            window_users = (
                users_by_day[day]
                for day in users_by_day
                if 0 <= (row.pay_date - day).days < span
            )
            assert is_close(
                row[f"active_{span}"], len(set().union(*window_users)), 0.05, 2
            )


def test_frequent_unverified_when_cardinality_exceeds_sketch_capacity(spark):
    n_payments = 600_000
    ledger = spark.range(0, n_payments, 1, 6).selectExpr(
        "if(id % 10 = 0, bigint(sqrt(id / 4)), -id) AS from_id",
        "if(id % 3 = 0, 9223372036854775807, id) AS to_id",
        "false AS verified",
    )
    actual = {
        (r.side, r.user_id): r for r in estimates.frequent_unverified(ledger).collect()
    }
    exact_counts = {
        (side, user): n
        for side, column in (("sender", "from_id"), ("receiver", "to_id"))
        for user, n in ledger.groupBy(column).count().filter("count > 1").collect()
    }
    heavy_hitters = {key for key, n in exact_counts.items() if n >= n_payments / 1_000}
    assert heavy_hitters and heavy_hitters <= actual.keys()
    for key, row in actual.items():
        assert (
            exact_counts[key]
            >= n_payments / 2_000
            >= abs(row.n_estimate - exact_counts[key])
        )
        assert row.n_total == n_payments


def test_frequent_unverified_is_exact_for_small_ledger(spark, awkward_dataset):
    expected = run_reference_query(
        awkward_dataset,
        """SELECT side, user_id, count(*), (sum(count(*)) OVER (PARTITION BY side))::BIGINT
           FROM (SELECT unnest(['sender', 'receiver']) AS side, unnest([from_id, to_id]) AS user_id
                 FROM payment_ledger WHERE NOT verified) GROUP BY side, user_id""",
    )
    assert collect_rows(
        analytics.approx_top_unverified(spark, awkward_dataset)
    ) == Counter(expected)


def test_trust_reach(spark, folder):
    friends = brute_force.build_adjacency_sets(
        run_reference_query(folder, "FROM friendships")
    )
    rows = network.approx_trust_reach(spark, folder).collect()
    assert sorted(row.user_id for row in rows) == sorted(friends)
    n_within_tolerance = Counter()
    for row in rows:
        assert len(friends[row.user_id]) == row.n_friends <= row.reach_2 <= row.reach_3
        reachable = set(friends[row.user_id])
        for column in ("reach_2", "reach_3"):
            reachable |= brute_force.step(friends, reachable)
            assert is_close(row[column], len(reachable) - 1, 0.3, 5)
            n_within_tolerance[column] += is_close(
                row[column], len(reachable) - 1, 0.1, 2
            )
    assert min(n_within_tolerance.values()) >= 0.95 * len(rows)


def test_delay_quantiles(spark, folder):
    reference_rows = run_reference_query(
        folder,
        f"""WITH {FEED}
            SELECT epoch(date_trunc('minute', arrived_at))::BIGINT, count(reason),
                list(floor((epoch_us(arrived_at) - epoch_us(ts)) / 1000)) FILTER (reason IS NULL)
            FROM lines GROUP BY 1""",
    )
    quantiles_df = streams.stream_delay_quantiles(spark, folder)
    keyed_df = quantiles_df.withColumn("minute", unix_seconds("minute_start"))
    rows_by_minute = {row.minute: row for row in keyed_df.collect()}
    assert len(rows_by_minute) == len(reference_rows)
    for minute, n_rejected, delays in reference_rows:
        row, delays = rows_by_minute[minute], delays or []
        assert (row.n_complete, row.n_rejected) == (len(delays), n_rejected)
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            assert estimate in (delays or [None])
            assert sum(delay < estimate for delay in delays) <= (quantile + 0.01) * len(
                delays
            )
            assert sum(delay <= estimate for delay in delays) >= (
                quantile - 0.01
            ) * len(delays)


def test_stratified_sample_is_unbiased_and_deterministic(spark, folder):
    ledger = Dataset(spark, folder).ledger
    sample = collect_rows(estimates.review_sample(ledger))
    assert sample == collect_rows(
        estimates.review_sample(ledger.repartition(5, "to_id"))
    )
    assert sample != collect_rows(estimates.review_sample(ledger, seed=1))

    population = run_reference_query(
        folder,
        """SELECT payment_id, date_trunc('month', ts)::DATE AS m, verified, count(*) OVER same AS n,
               (row_number() OVER (same ORDER BY payment_id) - 0.5) / n
           FROM payment_ledger WHERE ts IS NOT NULL WINDOW same AS (PARTITION BY m, verified)""",
    )
    percentile_ranks = {row[:4]: float(row[4]) for row in population}
    strata = Counter(row[1:] for row in sample.elements())
    assert strata == {
        (*row[1:4], row[3] / min(row[3], 50)): min(row[3], 50) for row in population
    }
    mean_rank = sum(percentile_ranks[row[:4]] for row in sample) / len(sample)
    assert abs(mean_rank - 0.5) <= 1.2 / len(sample) ** 0.5
