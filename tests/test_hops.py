"""Tests for the hop-distance search against a brute-force reference."""

from itertools import pairwise, product
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from tests import brute_force
from tests.support import create_df, collect_rows
from vouchgraph import schemas
from vouchgraph.graph.distances import compute_distances
from vouchgraph.graph.hops import (
    complete_walks,
    distinct_legs,
    distinct_pairs,
    expand_first_hop,
    verification_graph,
    verify_payments,
)
from vouchgraph.graph.temporal import find_candidate_edges
from vouchgraph.operators.verdicts import shortest_chains

PAYMENT_SCHEMA = "from_id bigint, to_id bigint"
N_USERS = 48


def build_graph(session, edges):
    return verification_graph(create_df(session, edges, schemas.FRIENDSHIPS))


@pytest.fixture(scope="module")
def network(cramped):
    """Build a sparse graph (two hubs, a long chain, isolated users) and payments for all pairs."""
    rng = Random(7)
    edges = [(hub, user) for hub in (0, 1) for user in rng.sample(range(30), 7)]
    edges += [(rng.randrange(36), rng.randrange(36)) for _ in range(26)]
    edges += [*pairwise(range(35, 45)), (5, 5), (46, 46)]
    payments = create_df(
        cramped, list(product(range(N_USERS), repeat=2)), PAYMENT_SCHEMA
    )
    return (
        payments,
        build_graph(cramped, edges),
        brute_force.build_adjacency_sets(edges, self_loops=True),
    )


def test_known_distances(spark):
    graph = build_graph(
        spark, [(1, 2), (2, 3), (3, 4), (4, 5), (6, 7), (8, 8), (0, 9), (9, 10)]
    )
    expected = [
        (1, 2, 1),
        (2, 1, 1),
        (1, 3, 2),
        (1, 4, 3),
        (8, 8, 1),
        (1, 1, 2),
        (0, 10, 2),
    ]
    expected += [
        (*pair, None) for pair in [(1, 5), (1, 6), (1, 99), (99, 1), (99, 99), (1, 10)]
    ]
    payments = create_df(spark, [row[:2] for row in expected], PAYMENT_SCHEMA)
    actual = collect_rows(verify_payments(payments, graph))
    assert set(actual) == {(*row, row[2] is not None) for row in expected}


@pytest.mark.parametrize("max_hops", [1, 2, 3, 4])
def test_all_pairs_match_brute_force_at_each_hop_limit(network, max_hops):
    payments, graph, friends = network
    actual = collect_rows(
        verify_payments(payments, graph, max_hops), "from_id", "to_id", "hops"
    )
    pairs = product(range(N_USERS), repeat=2)
    assert actual == {
        (*pair, brute_force.shortest_path_length(friends, *pair, max_hops)): 1
        for pair in pairs
    }


@pytest.mark.parametrize("hub_degree, max_hops", [(99, 6), (5, 7)])
def test_long_distances_are_independent_of_landmarks(network, hub_degree, max_hops):
    payments, graph, friends = network
    actual = collect_rows(
        compute_distances(distinct_pairs(payments), graph, max_hops, hub_degree)
    )
    pairs = [
        (user_a, user_b) for user_b in range(N_USERS) for user_a in range(user_b + 1)
    ]
    expected = [
        (*pair, brute_force.shortest_path_length(friends, *pair, max_hops))
        for pair in pairs
    ]
    assert actual == {row: 1 for row in expected if row[2]}


def test_chains_are_shortest_walks(network):
    payments, graph, friends = network
    chains = list(collect_rows(shortest_chains(payments, graph)).elements())
    pairs = product(range(N_USERS), repeat=2)
    assert len(chains) == sum(
        brute_force.shortest_path_length(friends, *pair, 3) is not None
        for pair in pairs
    )
    for sender, receiver, hops, *intermediates in chains:
        assert hops == brute_force.shortest_path_length(friends, sender, receiver, 3)
        assert all(user is None for user in intermediates[hops - 1 :])
        walk = [sender, *intermediates[: hops - 1], receiver]
        assert all(dst in friends[src] for src, dst in pairwise(walk))


def test_search_scales_linearly_between_two_large_hubs(spark):
    """Each user is a friend of one hub and pays the other; the hubs have one mutual friend."""
    n_users = 40_000
    users = spark.range(2, n_users)
    friendships = users.selectExpr("id AS src", "id % 2 AS dst").union(
        create_df(spark, [(n_users, 0), (n_users, 1)], schemas.FRIENDSHIPS)
    )
    graph = verification_graph(friendships)
    payments = users.selectExpr("id AS from_id", "1 - id % 2 AS to_id")

    assert graph.shards.agg(F.max(size("friends"))).first()[0] < 2 * graph.shard_size
    assert distinct_legs(expand_first_hop(distinct_pairs(payments), graph)).count() == 1
    assert collect_rows(verify_payments(payments, graph), "hops") == {(3,): n_users - 2}


def test_pinned_graph_distributes_hub_pairs_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    star_edges = session.range(1, 8_001).selectExpr("id AS src", "9000L AS dst")
    with verification_graph(star_edges).pinned() as graph:
        pairs = graph.with_ends(star_edges.toDF("user_a", "user_b"))
        partition_sizes = collect_rows(pairs, spark_partition_id(), "far.degree")
    assert {degree for _, degree in partition_sizes} == {8_000}
    assert partition_sizes.total() == 8_000 and max(partition_sizes.values()) < 2_000


@pytest.mark.parametrize("n_friends", [3, 0])
def test_pinned_graph_avoids_skew_on_low_degree_hot_key(spark, n_friends):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n_users, hot_key = 30_000, -1
    users = session.range(n_users)
    base_edges = users.selectExpr("id AS src", "explode(array(id + 1, id + 2)) AS dst")
    friendships = base_edges.union(
        session.range(n_friends).selectExpr(f"{hot_key}L", "id")
    )
    pairs = users.selectExpr(
        f"stack(3, {hot_key}L, id, id, id + 5, id, id + 9) AS (user_a, user_b)"
    )
    with verification_graph(friendships).pinned() as graph:
        endpoints = graph.with_ends(pairs, keep_strangers=True)
        for df in (endpoints, graph.with_near_friends(endpoints)):
            partition_sizes = collect_rows(df, spark_partition_id()).values()
            assert len(partition_sizes) > 4 and max(partition_sizes) < 2 * median(
                partition_sizes
            )


def test_walks_with_shared_leg_avoid_skew_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    hub, payee, n_payers = -1, -2, 4_000
    payers = session.range(n_payers)
    payee_edges = create_df(session, [(payee, hub), (payee, -3)], schemas.FRIENDSHIPS)
    graph = verification_graph(payee_edges.union(payers.selectExpr("id", f"{hub}L")))
    pairs = payers.selectExpr(f"{payee}L AS user_a", "id AS user_b")
    walks = complete_walks(expand_first_hop(pairs, graph), graph)
    partition_sizes = collect_rows(walks, spark_partition_id(), "hops")
    assert {hops for _, hops in partition_sizes} == {
        2
    } and partition_sizes.total() == n_payers
    assert max(partition_sizes.values()) < n_payers / 3


def test_six_hop_search_is_exact_and_scales_linearly_with_100_hubs(spark, rows_written):
    """The hubs form a chain, and each user pays a friend of a hub one to six hops further on."""

    def count_rows_written(n_friends: int) -> int:
        users = spark.range(100, 100 + 100 * n_friends)
        hub_chain = spark.range(99).selectExpr("id", "id + 1")
        graph = verification_graph(
            users.selectExpr("id src", "id % 100 dst").union(hub_chain)
        )
        pairs = users.filter("id % 100 < 90").selectExpr(
            "id user_a", "id + 1 + id % 6 user_b"
        )
        rows_written.clear()
        actual = collect_rows(compute_distances(pairs, graph, max_hops=6))
        assert actual == {
            (a, b, b - a + 2): 1 for a, b in collect_rows(pairs) if b - a <= 4
        }
        return sum(rows_written)

    assert count_rows_written(400) < 2.2 * count_rows_written(200)


def test_candidate_edge_pruning_preserves_batch_distances(spark):
    rng, hub = Random(3), -1
    base_edges, delta_edges, batch_edges = (
        [tuple(rng.sample(range(90), 2)) for _ in range(60)] for _ in range(3)
    )
    base_edges += [(hub, user) for user in range(80, 5_000)]
    batch_edges += [(hub, user) for user in range(10)]
    pairs = distinct_pairs(create_df(spark, batch_edges, PAYMENT_SCHEMA))
    delta_df = create_df(spark, delta_edges, schemas.FRIENDSHIPS)
    candidates = list(
        collect_rows(
            find_candidate_edges(pairs, build_graph(spark, base_edges), delta_df)
        )
    )
    assert len(candidates) < 500
    for i, pair in enumerate(batch_edges):
        subgraph, full_graph = (
            brute_force.build_adjacency_sets(edges + batch_edges[:i])
            for edges in (candidates, base_edges + delta_edges)
        )
        assert brute_force.shortest_path_length(
            subgraph, *pair, 3
        ) == brute_force.shortest_path_length(full_graph, *pair, 3)


def test_rejects_zero_max_hops(network):
    payments, graph, _ = network
    with pytest.raises(ValueError):
        verify_payments(payments, graph, max_hops=0)
