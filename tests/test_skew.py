"""Tests that skew-aware operators match reference results and spread hot keys across tasks."""

import re
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, last, lit, spark_partition_id

from tests.support import create_df, get_formatted_plan, collect_rows
from vouchgraph.operators import activity, connections, ordering
from vouchgraph.operators.skew import TASK_ROWS_SETTING, replicate_rows, skew_join


@pytest.fixture(params=["spark", "cramped"])
def session(request):
    return request.getfixturevalue(request.param)


def generate_events(seed: int, n_rows: int) -> list[tuple]:
    rng = Random(seed)
    keys = rng.choices([0, 1, 2, 3], [12, 3, 1, 1], k=n_rows)
    return [(key, rng.randint(-20, 20), event_id) for event_id, key in enumerate(keys)]


def create_events_df(session, rows):
    return create_df(session, rows, "key bigint, at bigint, id bigint")


def test_running_aggregates_match_window_functions(session):
    mostly_null = expr("if(id % 9 = 0, hash(id), null)")
    df = create_events_df(session, generate_events(1, 400)).withColumn("v", mostly_null)
    value = col("v")
    ordered_window = Window.partitionBy("key").orderBy("at", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.select(
        "*",
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        F.min(value).over(preceding_window),
        last(value, ignorenulls=True).over(preceding_window),
    )
    agg_funcs = (ordering.total, ordering.least, ordering.latest)
    aggregates = {agg_func.__name__: agg_func(value) for agg_func in agg_funcs}
    assert collect_rows(
        ordering.with_running_aggregates(df, ["key"], ["at", "id"], **aggregates)
    ) == collect_rows(expected)


def test_hot_key_with_identical_timestamps_is_split(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS at", "id"
    )
    slice_counts = (
        ordering.with_slice_no(df, ["key"], ["at", "id"])
        .groupBy("key", "slice_no")
        .count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 150_000


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_event(session, forward):
    probes = generate_events(2, 80)
    events = generate_events(3, 60)

    def find_nearest_event_id(key, time):
        candidates = [
            (t, n)
            for k, t, n in events
            if k == key and t != time and (t > time) == forward
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    dfs = create_events_df(session, probes), create_events_df(session, events)
    joined = ordering.asof_join(*dfs, ["key"], "e", forward)
    expected = {
        (probe_id, find_nearest_event_id(key, time)) for key, time, probe_id in probes
    }
    assert set(collect_rows(joined, "id", col("e.id").alias("event"))) == expected


def test_count_events(session):
    probes = generate_events(4, 80)
    events = generate_events(5, 120)

    def count_in_range(key, start, end):
        return sum(k == key and start <= t < end for k, t, _ in events)

    result = ordering.count_events(
        create_events_df(session, probes),
        create_events_df(session, events),
        ["key"],
        past=(-5, 0),
        now=(0, 1),
    )
    expected = {
        (k, t, n, count_in_range(k, t - 5, t), count_in_range(k, t, t + 1))
        for k, t, n in probes
    }
    assert set(collect_rows(result)) == expected


@pytest.mark.parametrize("limit", [3, 1_500, None])
def test_limit_per_key(spark, limit):
    df = spark.range(2_000).selectExpr("0 AS key", "id")
    ranked = collect_rows(
        ordering.limit_per_key(df, ["key"], ["id"], limit), "id", "rank_no"
    )
    assert sorted(ranked) == [(i, i + 1) for i in range(limit or 2_000)]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [0, 1])
def test_skew_join_matches_unsalted_join(cramped, how, hot_key):
    skewed_df = cramped.range(9_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    lookup_df = cramped.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")
    assert collect_rows(skew_join(skewed_df, lookup_df, "key", how)) == collect_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(30_000).selectExpr("0L AS key", "id")
    joined = skew_join(skewed_df, session.range(10).toDF("key"), "key")
    assert (
        joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )


def test_replicate_rows_distributes_replicas_across_partitions(spark):
    replicas = replicate_rows(spark.range(1, 3), expr("if(id = 1, 1, 20000)"), "no")
    assert sorted(collect_rows(replicas)) == [(1, 0), *((2, i) for i in range(20_000))]
    assert max(collect_rows(replicas, spark_partition_id()).values()) < 5_000


def test_hub_friend_names_are_concatenated_only_after_last_join(cramped):
    friendships = cramped.range(1, 200).selectExpr("0L AS src", "id AS dst")
    users = cramped.range(200).selectExpr(
        "id AS user_id", "concat('u', id) AS username"
    )
    requested_users = create_df(cramped, [(1,), (2,)], "user_id bigint")
    report = connections.connections(
        friendships, users, limit=None, only=requested_users
    )
    names = ", ".join(f"u{user_id}" for user_id in range(1, 200))
    assert collect_rows(report) == {
        (1, 0, "u0", 199, names): 1,
        (2, 0, "u0", 199, names): 1,
    }
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    after_join, _, before_join = plan.partition("Join ")
    assert "collect_list" in after_join and "collect_list" not in before_join


@pytest.mark.parametrize("n_payments, n_tasks", [(6_000, 3), (24_000, 12)])
def test_rollup_shuffle_partitions_scale_with_ledger_size(spark, n_payments, n_tasks):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "4000")
    ts_expr = "if(id % 3 = 0, NULL, timestamp_seconds(id)) AS ts"
    columns = "id AS from_id", "-1L AS to_id", ts_expr, "id % 2 = 0 AS verified"
    rollup = activity.verification_rollup(
        session.range(n_payments).selectExpr(*columns)
    )
    assert re.search(
        rf"hashpartitioning\(user_id#\d+L, {n_tasks}\)", get_formatted_plan(rollup)
    )
    n_timestamped = n_payments * 2 // 3
    expected_counts = {
        ("day", "1970-01-01"): n_timestamped,
        ("month", "1970-01"): n_timestamped,
        ("all", "all"): n_payments,
    }
    assert collect_rows(rollup) == {
        (*key, n, n // 2, 0.5, n, n // 2, 1): 1 for key, n in expected_counts.items()
    }
