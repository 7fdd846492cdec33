"""Tests for the physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.support import get_formatted_plan
from vouchgraph.graph import cores, hops
from vouchgraph.graph.index import FriendGraph
from vouchgraph.models.fraud import payment_features
from vouchgraph.operators import connections, history, ingest, tracing
from vouchgraph.plans import analytics, loads
from vouchgraph.sources.dataset import Dataset
from vouchgraph.sources.files import ManagedFolder
from vouchgraph.sources.keys import KeySet
from vouchgraph.sources.scratch import materialize


@pytest.fixture
def data(spark, awkward_dataset):
    return Dataset(spark, awkward_dataset)


@pytest.mark.parametrize(
    "query",
    [
        loads.parse_feed_ids,
        loads.payment_legs,
        loads.duplicate_payments,
        loads.load_counts,
        loads.reconcile_archive_ledger,
        loads.archive_key_profile,
    ],
)
def test_each_line_is_parsed_once(spark, awkward_dataset, query):
    plan = get_formatted_plan(query(spark, awkward_dataset))
    assert plan.count("from_json(") <= 1 and plan.count("parseJson(") == 1


def test_source_file_filter_is_pushed_down_through_parser(data):
    payments = ingest.parse_payments(data.archive).filter("source_file LIKE '2016%'")
    assert "StringStartsWith(source_file,2016)" in get_formatted_plan(payments)


def test_history_limit_is_applied_before_shuffle(data):
    assert "row_number(), 20, Partial" in get_formatted_plan(
        history.payment_history(data.ledger)
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.verification_rollup,
        analytics.friendship_strength,
        analytics.fan_in_collectors,
        analytics.graph_growth,
        analytics.approx_active_users,
    ],
)
def test_ledger_reports_avoid_text_columns_python_udfs_and_cross_joins(
    spark, awkward_dataset, query
):
    plan = get_formatted_plan(query(spark, awkward_dataset))
    for forbidden in ("message", "username", "Python", "Cartesian", "NestedLoop"):
        assert forbidden not in plan


@pytest.fixture
def plans_written(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written during the test."""
    plans, original_write = [], ManagedFolder.write

    def write_spy(folder, df, *args, **metrics):
        plans.append(get_formatted_plan(df))
        return original_write(folder, df, *args, **metrics)

    monkeypatch.setattr(ManagedFolder, "write", write_spy)
    return plans


def test_cached_graph_is_not_shuffled_per_batch(
    cramped, awkward_dataset, plans_written
):
    data = Dataset(cramped, awkward_dataset)
    with hops.verification_graph(data.friendships).pinned() as cached_graph:
        first_hops = hops.expand_first_hop(
            hops.distinct_pairs(data.ledger), cached_graph
        )
        cache_scan_plans = [
            plan
            for plan in [*plans_written, get_formatted_plan(first_hops)]
            if "InMemoryTable" in plan
        ]
    cache_shuffle_pattern = r"Exchange.*\n(.*(Project|Filter).*\n)*.*InMemoryTableScan"
    assert len(cache_scan_plans) == 3 and not any(
        re.search(cache_shuffle_pattern, plan) for plan in cache_scan_plans
    )


def test_friends_of_pushes_user_filter_down_to_scan(data):
    friends = connections.friends_of(
        data.friendships, data.watchlist.filter("user_id = 3")
    )
    assert "Or(EqualTo(src,3),EqualTo(dst,3))" in get_formatted_plan(friends)


def test_live_features_sort_only_sender_and_receiver_activity(spark, rows_written):
    columns = (
        "id",
        "id AS at",
        "id % 1000 AS from_id",
        "id % 999 AS to_id",
        "false AS verified",
    )
    context = materialize(spark.range(20_000).selectExpr(*columns))
    parties = KeySet(spark.range(19, 1_000, 980).toDF("user_id"), "user_id")
    rows_written.clear()
    [features] = payment_features(
        context.filter("id = 19999"), context, parties
    ).collect()
    assert (features.sender_sent_burst, features.receiver_received_burst) == (19, 20)
    assert 39 <= max(rows_written) < 200


def test_trace_funds_scans_ledger_once_then_prunes_by_period(data, plans_written):
    labels = data.ledger.selectExpr("payment_id", "payment_id % 7 = 0 AS is_fraud")
    result_plan = get_formatted_plan(
        tracing.trace_funds(materialize(data.ledger), materialize(labels))
    )
    _, _, first_plan, *step_plans = plans_written
    assert "ts:timestamp" in first_plan and not any(
        "ts:timestamp" in plan for plan in [*step_plans, result_plan]
    )
    period_scan_plans = [
        plan for plan in step_plans if "to_id:bigint,period:bigint>" in plan
    ]
    assert period_scan_plans and all(
        re.search(r"(In|EqualTo)\(period,", plan) for plan in period_scan_plans
    )


def test_core_numbers_update_incrementally_after_first_pass(spark, monkeypatch):
    """The ring converges immediately, while its tail converges one user per iteration."""
    ring = spark.range(2_000).selectExpr("id AS src", "(id + 1) % 2000 AS dst")
    tail = spark.range(7).selectExpr("-id", "-id - 1")
    full_passes = []
    original_sweep_all = cores._sweep_all
    monkeypatch.setattr(
        cores,
        "_sweep_all",
        lambda *args: full_passes.append(1) or original_sweep_all(*args),
    )
    result = cores.core_numbers(FriendGraph.of(ring.union(tail)))
    assert dict(result.groupBy("core_number").count().collect()) == {1: 7, 2: 2_000}
    assert len(full_passes) == 1


def test_adjacency_lists_are_aggregated_only_after_shuffle(data, plans_written):
    FriendGraph.of(data.friendships)
    assert re.search(r"ObjectHashAggregate.*\n.*ObjectHashAggregate", plans_written[-1])


def test_mutual_friends_use_hash_join_when_adjacency_lists_fit_in_memory(
    cramped, monkeypatch
):
    chain = cramped.range(20).selectExpr("id AS src", "id + 1 AS dst")
    graph = FriendGraph.of(chain)
    pairs = chain.toDF("user_a", "user_b")
    assert "SortMergeJoin" not in get_formatted_plan(
        graph.with_mutual_friends(graph.with_ends(pairs))
    )
    monkeypatch.setattr("vouchgraph.operators.skew._MOST_HASHED_BYTES_PER_TASK", 1)
    assert "ShuffledHashJoin" not in get_formatted_plan(
        graph.with_mutual_friends(graph.with_ends(pairs))
    )
