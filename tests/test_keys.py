"""Tests for key-based predicate pushdown when scanning large tables."""

from itertools import accumulate

import pytest

from tests.support import create_df, get_formatted_plan, collect_rows
from vouchgraph.sources.keys import KeySet, exclude_existing_keys
from vouchgraph.sources.scratch import materialize


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return session


@pytest.fixture(scope="module")
def stored(session):
    return materialize(session.range(400_000))


def test_small_key_set_is_pushed_down_as_in_filter(session, stored):
    new_keys = exclude_existing_keys(session.range(-2, 3), stored, "id")
    assert sorted(collect_rows(new_keys)) == [(-2,), (-1,)]
    assert "In(id, [-1,-2,0,1,2])" in get_formatted_plan(new_keys)


def test_small_batch_uses_broadcast_semi_join(session, stored):
    new_keys = exclude_existing_keys(session.range(-2, 1_500), stored, "id")
    assert sorted(collect_rows(new_keys)) == [(-2,), (-1,)]
    assert "BroadcastHashJoin LeftSemi" in get_formatted_plan(new_keys)


def test_batch_above_broadcast_threshold_pushes_down_range_filters(session, stored):
    batch = session.range(390_000, 430_000).union(session.range(5, 300_000, 100_000))
    new_keys = exclude_existing_keys(batch, stored, "id")
    assert sorted(collect_rows(new_keys)) == [(key,) for key in range(400_000, 430_000)]
    assert "BroadcastHashJoin LeftSemi" not in get_formatted_plan(new_keys)
    assert "GreaterThanOrEqual(id,390000)" in get_formatted_plan(new_keys)
    assert stored.filter(KeySet(batch, "id").cover()).count() == 10_003


@pytest.mark.parametrize("n_more", [0, 2_000])
def test_key_set_handles_extreme_and_null_keys(session, n_more):
    edge_case_keys = create_df(
        session, [(-(2**63),), (2**63 - 1,), (None,)], "id bigint"
    )
    df = edge_case_keys.union(session.range(n_more))
    assert KeySet(df, "id").pick(df).count() == n_more + 2


def test_range_predicate_uses_binary_search_for_many_ranges(session, stored):
    clustered_keys = stored.filter("id % 10000 < 50")
    predicate = KeySet(clustered_keys, "id").cover()
    assert collect_rows(stored.filter(predicate)) == collect_rows(clustered_keys)
    nesting_depths = accumulate(
        {"(": 1, ")": -1}.get(char, 0) for char in str(predicate)
    )
    assert max(nesting_depths) < 20
