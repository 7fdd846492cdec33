"""Tests that micro-batch cost scales with batch size. All users and payments are synthetic."""

import re
from unittest.mock import Mock

import pytest

from tests.support import (
    timestamp_at,
    create_df,
    make_payload,
    get_formatted_plan,
    collect_rows,
)
from vouchgraph import schemas
from vouchgraph.graph import index as graph_index
from vouchgraph.graph.hops import verification_graph
from vouchgraph.graph.index import FriendGraph
from vouchgraph.jobs import live
from vouchgraph.operators import ingest, live_patterns
from vouchgraph.plans import streams
from vouchgraph.sources.store import Store
from vouchgraph.sources.topics import Replay
from vouchgraph.streaming import alerts, runner
from vouchgraph.streaming.runner import verify_stream


@pytest.fixture
def pins(monkeypatch) -> list[FriendGraph]:
    """Capture each graph cached with `FriendGraph.pinned` during the test."""
    graphs, original_pinned = [], FriendGraph.pinned

    def pinned_spy(graph):
        graphs.append(graph)
        return original_pinned(graph)

    monkeypatch.setattr(FriendGraph, "pinned", pinned_spy)
    return graphs


@pytest.fixture
def chain(cramped):
    return cramped.range(0, 100, 1, 1).selectExpr("id AS src", "id + 1 AS dst")


def create_replay_feed(
    session, n_deliveries: int, base_dir, n_batches: int = 1
) -> Replay:
    """Create a feed of one delivery per second, each between users three hops apart in `chain`."""
    rows = [
        (i, timestamp_at(i), make_payload(i, 4 * i, 4 * i + 3))
        for i in range(n_deliveries)
    ]
    return Replay(
        create_df(session, rows, schemas.DELIVERIES), f"{base_dir}/topic", n_batches
    )


def test_restart_does_not_rebuild_index_or_reprocess_written_batch(
    spark, monkeypatch, tmp_path
):
    index_spy = Mock(wraps=live.verification_graph)
    verify_spy = Mock(wraps=runner.verify_payments)
    monkeypatch.setattr(live, "verification_graph", index_spy)
    monkeypatch.setattr(runner, "verify_payments", verify_spy)
    # The second payload is deliberately malformed so that it is rejected.
    deliveries = create_df(
        spark,
        [(1, timestamp_at(0), make_payload()), (2, timestamp_at(1), "{")],
        schemas.DELIVERIES,
    )
    topic_dir, store_dir, output_dir, checkpoint_dir = (
        f"{tmp_path}/{i}" for i in range(4)
    )
    summary = live.run_recovery_drill(
        Replay(deliveries, topic_dir, 1),
        Store(spark, store_dir),
        output_dir,
        checkpoint_dir,
        0,
    )
    assert collect_rows(
        summary, "n_false", "n_counted", "n_sender_marks", "n_stored"
    ) == {(1, 1, 1, 1): 1}
    assert index_spy.call_count == verify_spy.call_count == 1


def test_sender_sessions_do_not_recompute_delivery_join(spark, monkeypatch, tmp_path):
    sessions_spy = Mock(wraps=live_patterns.sender_sessions)
    monkeypatch.setattr(live_patterns, "sender_sessions", sessions_spy)
    sink = alerts.SenderSessions(spark, f"{tmp_path}/output")
    graph = verification_graph(create_df(spark, [(0, 3)], schemas.FRIENDSHIPS))
    verify_stream(
        create_replay_feed(spark, 2, tmp_path), graph, [sink], f"{tmp_path}/progress"
    )
    assert collect_rows(sink.read(), "user_id", "n_unverified") == {
        (0, 0): 1,
        (4, 1): 1,
    }
    assert "Join" not in get_formatted_plan(sessions_spy.call_args.args[0])


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_user_pages,
        streams.stream_fraud_scores,
        streams.stream_graph_refresh,
    ],
)
def test_large_batches_are_joined_without_caching_graph(
    cramped, awkward_dataset, pins, query
):
    assert query(cramped, awkward_dataset).count() and not pins


def test_sender_and_receiver_ids_are_parsed_once(spark, tmp_path):
    sender_ids = ["7", "007", "", "-7", " 7", "7\n", "7.0", "9" * 19]
    rows = [
        (i, timestamp_at(i), make_payload(i, sender_id, 2))
        for i, sender_id in enumerate(sender_ids)
    ]
    create_df(spark, rows, schemas.DELIVERIES).write.parquet(f"{tmp_path}/feed")
    parties = ingest.parse_parties(spark.read.parquet(f"{tmp_path}/feed"))
    assert len(re.findall(r"\.id as string", get_formatted_plan(parties))) == 2
    assert collect_rows(parties, "delivery_id", "from_id", "to_id") == {
        (0, 7, 2): 1,
        (1, 7, 2): 1,
    }


def test_small_hub_set_is_broadcast_in_large_graph(spark, monkeypatch):
    materialize_spy = Mock(wraps=graph_index.materialize)
    monkeypatch.setattr(graph_index, "materialize", materialize_spy)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    graph = verification_graph(
        session.range(1, 20_000).selectExpr("0L AS src", "id AS dst")
    )
    plan = get_formatted_plan(materialize_spy.call_args.args[0])
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    assert graph.edges().count() == 2 * 19_999
