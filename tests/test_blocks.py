"""Tests that blockwise vector averaging matches dense matrix algebra with low shuffle volume."""

import pickle
import sys
from contextlib import closing
from itertools import combinations
from random import Random
from unittest.mock import Mock

import numpy as np
from pyspark import cloudpickle
from pyspark.sql.functions import array, expr

from tests.support import create_df
from vouchgraph import schemas
from vouchgraph.graph import blocks
from vouchgraph.graph.blocks import BlockedVectors
from vouchgraph.graph.index import FriendGraph
from vouchgraph.models.embeddings import learn_embeddings
from vouchgraph.operators.skew import TASK_ROWS_SETTING


def test_partitioning_colocates_cliques_and_replicates_hub(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1000")
    hub = -1
    users = Random(1).sample(range(10**6), 400)
    cliques = [users[start : start + 8] for start in range(0, len(users), 8)]
    edges = [
        (*pair, 1.0) for clique in cliques for pair in combinations([hub, *clique], 2)
    ]
    edges_df = create_df(session, edges, "user_a bigint, user_b bigint, weight double")
    with closing(BlockedVectors(edges_df, array("user_id"))) as vectors:
        vectors.average()
        layouts = vectors._blocks.values().keys().collect()
        means = dict(vectors.rows().collect())
    replica_ids = [
        user for layout in layouts for _, ids in layout.homes.values() for user in ids
    ]
    assert len(layouts) == 4 and replica_ids == [hub] * 3
    assert max(len(layout.near) for layout in layouts) < len(edges) / 2
    np.testing.assert_allclose(means[hub], np.mean(users), 1e-6)


def test_embeddings_match_numpy_without_per_edge_messages(spark, monkeypatch):
    monkeypatch.delattr(FriendGraph, "send")
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "120")
    rng, n_users = Random(2), 40
    edges = [
        (user, rng.randrange(n_users)) for user in range(n_users) for _ in range(3)
    ]
    friendships = create_df(session, edges, schemas.FRIENDSHIPS)
    embeddings = learn_embeddings(
        friendships, create_df(session, [], schemas.LEDGER), 4, passes=1
    )

    def normalize_rows(matrix):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    weights = np.zeros((n_users, n_users))
    for src, dst in edges:
        weights[src, dst] = weights[dst, src] = 1
    np.fill_diagonal(weights, 2)
    signs_expr = "transform(sequence(1, 4), d -> signum(xxhash64(0, id, d)))"
    initial = np.array(
        [row[0] for row in session.range(n_users).selectExpr(signs_expr).collect()]
    )
    propagation = np.linalg.matrix_power(
        weights / weights.sum(axis=1, keepdims=True), 5
    )
    smoothed = normalize_rows(propagation @ initial)
    variances, axes = np.linalg.eigh(smoothed.T @ smoothed / n_users)
    whitening = axes / np.sqrt(np.maximum(variances, 0.05 * variances.max())) @ axes.T
    actual = [row.embedding for row in sorted(embeddings.collect())]
    np.testing.assert_allclose(actual, normalize_rows(smoothed @ whitening), atol=1e-7)


def test_vectors_exchanged_between_blocks_are_compressed(spark, monkeypatch):
    exchange_spy = Mock(wraps=blocks._exchange)
    monkeypatch.setattr(blocks, "_exchange", exchange_spy)
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "1500")
    edges = [
        (*pair, 1.0)
        for pair in Random(3).sample(list(combinations(range(500), 2)), 1500)
    ]
    edges_df = create_df(session, edges, "user_a bigint, user_b bigint, weight double")
    initial_vector = expr("transform(sequence(1, 32), d -> sin(32 * user_id + d))")
    with closing(BlockedVectors(edges_df, initial_vector)) as vectors:
        vectors.average()
        vector_blocks = vectors._blocks.values().collect()
    send = exchange_spy.call_args.args[1]
    n_bytes = sum(
        len(pickle.dumps(message))
        for block in vector_blocks
        for message in send(*block)
    )
    n_replicas = sum(layout.n_places - len(layout.ids) for layout, _ in vector_blocks)
    assert 0 < n_bytes < 0.9 * (2 * n_replicas * 32 * 8)


def test_averaging_closures_deserialize_without_library_installed(monkeypatch):
    monkeypatch.setattr(
        blocks, "_exchange", lambda _, *closures: cloudpickle.dumps(closures)
    )
    serialized = blocks._average_neighbours(None)
    monkeypatch.setitem(sys.modules, blocks.__name__, None)
    assert all(map(callable, pickle.loads(serialized)))


def test_vector_codec_round_trip_is_lossless():
    compress, decompress = blocks._make_lossless_codec()
    matrix = np.random.default_rng(4).normal(size=(50, 6))
    matrix[0] = 0.0, -0.0, np.inf, np.nan, 5e-324, -1.7e308
    for original in (matrix, matrix.T, matrix[:1, :1]):
        restored = decompress(*compress(original))
        assert (
            restored.shape == original.shape
            and restored.tobytes() == original.tobytes()
        )


def test_self_weights_write_no_extra_rows(spark, rows_written):
    edges = [*combinations(range(6), 2), (9, 9)]
    friendships = create_df(spark, edges, schemas.FRIENDSHIPS)
    embeddings = learn_embeddings(
        friendships, create_df(spark, [], schemas.LEDGER), 4, passes=1
    )
    assert sorted(row.user_id for row in embeddings.collect()) == [*range(6), 9]
    assert max(rows_written) == len(edges)
