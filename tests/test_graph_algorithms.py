"""Tests for graph algorithms on worst-case topologies: long chains, long cycles and many hubs."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    make_ledger_row,
    collect_rows,
)
from vouchgraph import schemas
from vouchgraph.graph.components import connected_components
from vouchgraph.graph.cores import core_numbers
from vouchgraph.graph.index import FriendGraph
from vouchgraph.graph.mutual import find_similar_friend_sets
from vouchgraph.graph.nearest import find_nearest_source
from vouchgraph.graph.rings import find_unverified_rings
from vouchgraph.graph.suggestions import suggest_friends
from vouchgraph.operators.cycles import payment_cycles
from vouchgraph.operators.tracing import trace_funds
from vouchgraph.plans.analytics_sql import PAYMENT_CYCLES
from vouchgraph.plans.network import friend_core_numbers
from vouchgraph.sources.dataset import Dataset


def create_friendships_df(session, edges):
    return create_df(session, list(edges), schemas.FRIENDSHIPS)


def generate_skewed_edges(seed: int) -> list[tuple[int, int]]:
    rng = Random(seed)
    edges = [
        (hub, user) for hub in range(7) for user in rng.sample(range(70), 55 - 6 * hub)
    ]
    return edges + [(rng.randrange(80), rng.randrange(80)) for _ in range(60)]


def test_connected_components_on_long_chain(spark):
    edges = [*pairwise(range(10, 3_010)), (1, 1), (3, 2)]
    expected = {(user, 10, 3_000) for user in range(10, 3_010)} | {
        (1, 1, 1),
        (2, 2, 2),
        (3, 2, 2),
    }
    assert collect_rows(
        connected_components(create_friendships_df(spark, edges))
    ) == Counter(expected)


def test_core_numbers_match_brute_force(cramped):
    edges = generate_skewed_edges(1)
    friends = brute_force.build_adjacency_sets(edges)
    expected = [
        (u, len(friends[u]), k) for u, k in brute_force.core_numbers(friends).items()
    ]
    assert collect_rows(
        core_numbers(FriendGraph.of(create_friendships_df(cramped, edges)))
    ) == Counter(expected)


def test_core_numbers_on_supplied_dataset(spark, datasets):
    dataset_dir = str(datasets / "sf0.01")
    friends = brute_force.build_adjacency_sets(
        collect_rows(Dataset(spark, dataset_dir).friendships)
    )
    cores = collect_rows(
        friend_core_numbers(spark, dataset_dir), "user_id", "core_number"
    )
    assert cores == Counter(brute_force.core_numbers(friends).items())


def test_core_numbers_on_long_chains_and_cycles(spark):
    clique = combinations(range(5), 2)
    chain = pairwise(range(4, 1_000))
    edges = [*clique, *chain, *pairwise([0, *range(1_000, 1_500), 1])]
    cores = core_numbers(
        FriendGraph.of(create_friendships_df(spark, edges)), passes_per_collapse=2
    )
    expected = [
        (user, 4 if user < 5 else 1 if user < 1_000 else 2) for user in range(1_500)
    ]
    assert collect_rows(cores, "user_id", "core_number") == Counter(expected)


def test_nearest_source_on_long_chain(spark):
    graph = FriendGraph.of(
        create_friendships_df(spark, [*pairwise(range(1_001)), (2_000, 2_001)])
    )
    sources = create_df(spark, [(100,), (1_000,), (5_000,)], "user_id bigint")
    expected = [
        (user, *min((abs(user - s), s) for s in (100, 1_000))) for user in range(1_001)
    ]
    expected += [(2_000, None, None), (2_001, None, None)]
    assert collect_rows(find_nearest_source(graph, sources, plain_steps=1)) == Counter(
        expected
    )


def test_rings_connected_by_one_way_edges_are_not_merged(spark):
    rings = [range(400), range(400, 403), range(403, 409), range(409, 411)]
    edges = [edge for ring in rings for edge in pairwise([*ring, ring[0]])]
    edges += [(5, 400), (401, 500), (500, 403), (404, 409)]
    rows = [
        make_ledger_row(payment_id, *edge, seconds=0)
        for payment_id, edge in enumerate(edges)
    ]
    actual = find_unverified_rings(create_df(spark, rows, schemas.LEDGER)).drop(
        "pay_date"
    )
    expected = [
        (user, ring[0], len(ring), len(ring)) for ring in rings[:3] for user in ring
    ]
    assert collect_rows(actual) == Counter(expected)


@pytest.mark.parametrize("busy_ratio", [0, 1])
def test_range_based_cycle_counts_match_reference_sql(
    cramped, awkward_dataset, busy_ratio
):
    cycles = payment_cycles(
        Dataset(cramped, awkward_dataset).ledger, busy_ratio=busy_ratio
    )
    expected = connect_duckdb(awkward_dataset).sql(PAYMENT_CYCLES).to_arrow_table()
    assert_same_rows(cycles.toArrow(), expected)


def test_cycles_avoid_join_explosion_on_hot_pair(spark):
    """Joining every initial payment to every triangle would produce 600 million rows."""
    n_starts, n_cycles = 200_000, 3_000
    initial_payments = spark.range(n_starts).selectExpr(
        "id", "-1L", "-2L", "timestamp_micros(id)"
    )
    later_payments = spark.range(n_starts, n_starts + n_cycles).selectExpr(
        "stack(2, id, -2L, id, timestamp_seconds(5), -id, id, -1L, timestamp_seconds(9))"
    )
    ledger = initial_payments.union(later_payments).toDF(
        "payment_id", "from_id", "to_id", "ts"
    )
    cycles = payment_cycles(ledger.selectExpr("*", "false AS verified"))
    assert collect_rows(cycles, "user_a", "user_b", "n_starts") == {
        (-1, -2, n_starts): n_cycles
    }


def test_funds_are_traced_to_any_depth(spark):
    day, length = 86_400, 300
    rows = [make_ledger_row(i, i, i + 1, i * day) for i in range(length)]
    rows.append(make_ledger_row(length, length, 0, length * day + 1))
    labels = create_df(
        spark, [(0, True), (3, False)], "payment_id bigint, is_fraud boolean"
    )
    traced = trace_funds(create_df(spark, rows, schemas.LEDGER), labels, plain_steps=1)
    assert collect_rows(traced, "payment_id", "depth") == {
        (n, n): 1 for n in range(length)
    }


def test_fund_tracing_with_shortcuts_matches_brute_force(spark):
    rng, hour = Random(4), 3_600
    payments = [(n, *rng.choices(range(5), k=2), n // 2 * 4 * hour) for n in range(300)]
    expected = {}
    for payment_id, sender, _, ts in payments:
        candidates = [
            (expected[n][0] + 1, expected[n][1])
            for n, _, receiver, prior_ts in payments[:payment_id]
            if n in expected and receiver == sender and 0 < ts - prior_ts <= 24 * hour
        ]
        if candidates or payment_id in (0, 1, 70):
            expected[payment_id] = (
                (0, payment_id) if payment_id in (0, 1, 70) else min(candidates)
            )

    ledger = create_df(
        spark, [make_ledger_row(*payment) for payment in payments], schemas.LEDGER
    )
    labels = create_df(
        spark, [(n, True) for n in (0, 1, 70)], "payment_id bigint, is_fraud boolean"
    )
    traced = collect_rows(
        trace_funds(ledger, labels, plain_steps=0), "payment_id", "depth", "origin_id"
    )
    assert max(expected.values())[0] > 10
    assert traced == {(payment_id, *trace): 1 for payment_id, trace in expected.items()}


@pytest.mark.parametrize("hub_degree", [0, 2, 15])
def test_suggestions_are_exact_with_many_hubs(cramped, hub_degree):
    edges = generate_skewed_edges(2)
    friends = brute_force.build_adjacency_sets(edges)
    expected = []
    for user, neighbours in friends.items():
        candidates = brute_force.step(friends, neighbours) - neighbours - {user}
        top_k = sorted(
            (-len(neighbours & friends[candidate]), candidate)
            for candidate in candidates
        )[:7]
        expected += [
            (user, rank, candidate, -n)
            for rank, (n, candidate) in enumerate(top_k, start=1)
        ]
    suggestions = suggest_friends(
        FriendGraph.of(create_friendships_df(cramped, edges)), hub_degree=hub_degree
    )
    assert collect_rows(suggestions) == Counter(expected)


def test_suggestions_avoid_join_explosion_on_large_hubs(spark):
    """Self-joining the friends of these two hubs would produce 20 billion rows."""
    n_users = 100_000
    friendships = spark.range(2, n_users).selectExpr(
        "id AS src", "explode(array(0L, 1L)) AS dst"
    )
    suggestions = suggest_friends(FriendGraph.of(friendships)).filter("user_id > 8")
    expected = {(rank, rank + 1, 2): n_users - 9 for rank in range(1, 8)}
    assert collect_rows(suggestions, "rank_no", "candidate_id", "n_mutual") == expected


def test_suggestions_scale_linearly_with_eight_shared_hubs(spark, rows_written):
    """Each user is adjacent to all but one hub, so top candidates share the same seven hubs."""

    def count_rows_written(n_users: int) -> int:
        edges = spark.range(8, n_users).selectExpr(
            "id AS src", "explode(sequence(0L, 7L)) AS dst"
        )
        graph = FriendGraph.of(edges.filter("src % 8 <> dst"))
        rows_written.clear()
        suggestions = suggest_friends(graph).filter("user_id >= 64")
        is_expected = expr("candidate_id = 8 * rank_no + user_id % 8 AND n_mutual = 7")
        assert collect_rows(suggestions, is_expected) == {(True,): 7 * (n_users - 64)}
        return sum(rows_written)

    assert count_rows_written(2_000) < 2.2 * count_rows_written(1_000)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similar_friend_sets_match_brute_force_jaccard(spark, threshold):
    edges = generate_skewed_edges(3)
    friends = {
        u: neighbours
        for u, neighbours in brute_force.build_adjacency_sets(edges).items()
        if len(neighbours) >= 2
    }
    expected = [
        (u, v, len(friends[u] & friends[v]))
        for u, v in combinations(sorted(friends), 2)
        if len(friends[u] & friends[v]) / len(friends[u] | friends[v]) >= threshold
    ]
    actual = find_similar_friend_sets(
        FriendGraph.of(create_friendships_df(spark, edges)), 2, threshold
    )
    assert collect_rows(actual, "user_a", "user_b", "n_mutual") == Counter(expected)
