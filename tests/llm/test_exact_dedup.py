import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import create_corpus_df, get_executed_plan
from tests.support import assert_same_rows, create_df, collect_rows
from vouchgraph.llm import queries, queries_sql
from vouchgraph.llm.exact_dedup import (
    copy_groups,
    drop_copies,
    find_heavy_hitters,
    misra_gries,
)

ROWS = [
    *(
        (doc_id, "hot  text" if doc_id % 2 else "hot\ttext")
        for doc_id in range(100, 140)
    ),
    *[(1, "a b"), (2, "a \r\n b"), (3, " a b"), (4, "A b"), (5, "a b")],
    *[(7, None), (6, ""), (8, "twice"), (8, "twice"), (None, "twice"), (None, "alone")],
]


def test_query_matches_reference_sql(spark, dataset, sql):
    actual = queries.exact_duplicates(spark, dataset).toArrow()
    assert_same_rows(actual, sql(queries_sql.EXACT_DUPLICATES))


@pytest.mark.parametrize("hot_share", [1.0, 0.3, 0.001])
def test_results_are_independent_of_hot_key_threshold(cramped, hot_share):
    docs = create_corpus_df(cramped, ROWS)
    assert collect_rows(
        copy_groups(docs, hot_share), "doc_id", "keep_id", "group_size", "kept"
    ) == (
        Counter((doc_id, 100, 40, doc_id == 100) for doc_id in range(100, 140))
        + Counter(
            [(1, 1, 2, True), (2, 1, 2, False), (6, 6, 2, True), (7, 6, 2, False)]
        )
        + Counter((doc_id, doc_id, 1, True) for doc_id in (3, 4, 5, None))
        + Counter([(8, 8, 3, True), (8, 8, 3, True), (None, 8, 3, False)])
    )
    deduplicated_ids = collect_rows(drop_copies(docs, hot_share), "doc_id")
    assert deduplicated_ids == Counter(
        (doc_id,) for doc_id in (100, 1, 3, 4, 5, 6, 8, None)
    )


def test_heavy_hitters_are_exactly_the_frequent_digests(spark):
    values = [
        b"hot" if n % 3 == 2 else b"warm" if n % 10 == 0 else b"%d" % n
        for n in range(900)
    ]
    digests_df = create_df(
        spark, enumerate(values), "doc_id long, digest binary"
    ).repartition(4)
    assert collect_rows(find_heavy_hitters(digests_df, 0.1)) == Counter(
        [(b"hot", 2, 300)]
    )


def test_misra_gries_respects_size_and_error_bounds():
    rng = random.Random(1)
    stream = [b"%d" % int(rng.paretovariate(0.5)) for _ in range(5000)]
    batches = pa.table({"digest": stream}).to_batches(max_chunksize=64)
    summary = pa.Table.from_batches(
        misra_gries(iter(batches), n_counters=20)
    ).to_pydict()
    counters = dict(zip(summary["digest"], summary["at_least"]))
    assert len(counters) <= 20
    assert all(
        0 <= n - counters.get(digest, 0) <= 5000 / 21
        for digest, n in Counter(stream).items()
    )


def test_hot_key_duplicates_are_removed_before_shuffle(cramped):
    plan = get_executed_plan(drop_copies(create_corpus_df(cramped, ROWS)))
    assert plan.index("Exchange hashpartitioning(digest") < plan.index(
        "BroadcastHashJoin"
    )
