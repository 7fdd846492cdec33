"""Iterative neighbour averaging of per-user vectors, with little data shuffled per iteration.

Users are clustered, and each cluster is assigned whole to a cached *block* of bounded size. An edge
is stored in the block of its lower-degree endpoint, which spreads a hub's edges across all blocks.
If the other endpoint belongs to a different block, it is a *ghost vertex*. Only ghosts cause
shuffle traffic: per iteration, a block receives one vector and returns one partial sum for each
ghost, regardless of its edge count. Partitioning affects shuffle volume, never the result.
"""

import math
import pickle
import zlib
from collections.abc import Callable
from operator import add
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from vouchgraph.functions.payments import PAIR, unordered_pair
from vouchgraph.graph.index import to_symmetric_edges, orient_by_degree, node_struct
from vouchgraph.operators.skew import skew_join, choose_partition_count
from vouchgraph.sources.scratch import materialize, count_rows

_COARSENING_ROUNDS = 3
# Maximum size of a merged cluster, as a fraction of the average block's edge count.
_MAX_CLUSTER_FRACTION = 0.25
# Mantissa-only bytes of a double, which don't compress. The rest include the sign and exponent.
_MANTISSA_BYTES = 6


class BlockedVectors:
    """Block-partitioned vectors, one per user in distinct ``(user_a, user_b, weight)`` pairs.

    ``start`` computes the initial vector from the ``user_id`` column. Every user also has an
    implicit self-loop of ``self_loop_weight``, which adds no rows. Call :meth:`close` to unpersist.
    """

    def __init__(self, pairs: DataFrame, start: Column, self_loop_weight: float = 0.0):
        self._spark = pairs.sparkSession
        pairs = materialize(pairs.dropna(subset=PAIR))
        user_aggs = (
            (expr("count_if(src <> dst)") + 1).alias("degree"),
            (expr("sum(if(src = dst, weight, 0))") + self_loop_weight).alias("own"),
            (F.sum("weight") + self_loop_weight).alias("total"),
        )
        users = materialize(
            to_symmetric_edges(pairs)
            .groupBy(col("src").alias("user_id"))
            .agg(*user_aggs)
        )
        links = materialize(_orient_by_degree(pairs, users))
        n_endpoints = 2 * (
            count_rows(links) + count_rows(users)
            if self_loop_weight
            else count_rows(pairs)
        )
        n_blocks = choose_partition_count(pairs, n_endpoints)
        assigned_users = materialize(
            _assign_blocks(users, links, n_endpoints, n_blocks)
        )
        self._n_users = count_rows(users)
        self._cached: list[RDD] = []
        blocks = _pack_blocks(
            assigned_users.withColumn("vector", start), links
        ).partitionBy(n_blocks)
        self._keep(_with_routing_tables(blocks))

    def average(self) -> None:
        """Replace each user's vector with the weighted mean of their neighbours' vectors."""
        self._keep(_average_neighbours(self._blocks))

    def transform(self, func: Callable[[np.ndarray], np.ndarray]) -> None:
        """Apply ``func`` to each block. It takes and returns a matrix with one vector per row."""
        self._blocks = self._blocks.mapValues(lambda block: (block[0], func(block[1])))

    def second_moments(self, dimensions: int) -> np.ndarray:
        """Return the mean, over all users, of each vector's outer product with itself."""
        gram_matrices = self._blocks.values().map(lambda block: block[1].T @ block[1])
        sums = gram_matrices.treeAggregate(np.zeros((dimensions, dimensions)), add, add)
        return sums / max(self._n_users, 1)

    def rows(self) -> DataFrame:
        """Return ``(user_id, vector)`` rows in single precision. Materialize them before closing."""

        def unpack(batches):
            for batch in batches:
                for payload in batch["packed"]:
                    ids, vectors = pickle.loads(payload.as_py())
                    offsets = np.arange(0, vectors.size + 1, vectors.shape[1])
                    vector_array = pa.ListArray.from_arrays(
                        offsets, vectors.astype(np.float32).ravel()
                    )
                    yield pa.record_batch({"user_id": ids, "vector": vector_array})

        serialized = self._blocks.values().map(
            lambda block: (pickle.dumps((block[0].ids, block[1])),)
        )
        blocks = self._spark.createDataFrame(serialized, "packed binary")
        return blocks.mapInArrow(unpack, "user_id bigint, vector array<float>")

    def close(self) -> None:
        """Unpersist the cached blocks."""
        while self._cached:
            self._cached.pop().unpersist()

    def _keep(self, blocks: RDD) -> None:
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            blocks.count()
        finally:
            self.close()
            self._cached.append(blocks)


def _orient_by_degree(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Drop self-loops, make ``user_b`` the higher-degree endpoint, and add its ``degree``."""
    with_degrees = _join_endpoint_values(
        pairs.filter("user_a <> user_b"), users.select("user_id", "degree")
    )
    with_nodes = with_degrees.withColumns(
        {"a": node_struct("user_a", "a"), "b": node_struct("user_b", "b")}
    )
    return with_nodes.withColumns(orient_by_degree("a", "b")).selectExpr(
        "near.id AS user_a", "far.id AS user_b", "far.degree", "weight"
    )


def _assign_blocks(
    users: DataFrame, links: DataFrame, n_endpoints: int, n_blocks: int
) -> DataFrame:
    """Add ``block`` by repeatedly coarsening users into clusters, then hashing clusters to blocks.

    Edges are weighted by inverse degree so that a hub can't pull all users into one cluster.
    """
    if n_blocks == 1:
        return users.withColumn("block", lit(0))
    # With edges oriented by degree, a user's out-degree is at most sqrt(n_endpoints).
    cluster_load = F.sum(least("degree", lit(math.isqrt(n_endpoints))))
    too_large = (cluster_load > _MAX_CLUSTER_FRACTION * n_endpoints / n_blocks).alias(
        "too_large"
    )
    cluster_expr = "if(too_large OR label IS NULL, circle, label) AS circle"

    cluster_edges = links.selectExpr(*PAIR, "1 / degree AS strength")
    members = users.withColumn("circle", col("user_id"))
    for round_no in range(_COARSENING_ROUNDS):
        cluster_edges = materialize(cluster_edges) if round_no else cluster_edges
        labels = materialize(_merge_clusters(cluster_edges))
        labelled = materialize(
            skew_join(members, labels.toDF("circle", "label"), "circle")
        )
        oversized = materialize(
            labelled.groupBy("label").agg(too_large).filter("too_large")
        )
        members = skew_join(labelled, oversized, "label").selectExpr(
            *users.columns, cluster_expr
        )
        cut_edges = _join_endpoint_values(cluster_edges, labels).filter("a <> b")
        cluster_edges = cut_edges.groupBy(unordered_pair("a", "b")).agg(
            F.sum("strength").alias("strength")
        )
    return members.selectExpr(
        *users.columns, f"int(pmod(xxhash64(circle), {n_blocks})) AS block"
    )


def _merge_clusters(cluster_edges: DataFrame) -> DataFrame:
    """Return ``(src, label)`` after two rounds of label propagation, weighted by ``strength``."""
    edges = to_symmetric_edges(cluster_edges)
    heaviest_edges = edges.groupBy("src").agg(
        expr("max_by(dst, (strength, hash(dst))) AS dst"),
        F.max("strength").alias("strength"),
    )
    initial_labels = materialize(
        heaviest_edges.selectExpr(
            "src", "if(hash(src) > hash(dst), src, dst) AS label", "strength"
        )
    )
    neighbour_labels = skew_join(
        edges, initial_labels.selectExpr("src AS dst", "label"), "dst"
    ).drop("dst")
    votes = (
        neighbour_labels.unionByName(initial_labels)
        .groupBy("src", "label")
        .agg(F.sum("strength").alias("n"))
    )
    return votes.groupBy("src").agg(expr("max_by(label, (n, hash(label))) AS label"))


def _join_endpoint_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Look up both endpoints in an ``(id, value)`` table and add the values as ``a`` and ``b``."""
    for endpoint, value_col in zip(PAIR, "ab"):
        pairs = skew_join(pairs, values.toDF(endpoint, value_col), endpoint)
    return pairs


def _pack_blocks(users: DataFrame, links: DataFrame) -> RDD:
    """Return ``(block_id, (layout, vectors))`` for each non-empty block.

    A layout stores edges as ``near`` and ``far`` indices into its local users followed by its
    ghosts. ``homes`` maps each remote block to the indices and ids of the ghosts that it owns.
    """
    links = _join_endpoint_values(
        links.drop("degree"), users.select("user_id", "block")
    ).selectExpr("a AS block", "user_a AS near", "user_b AS far", "b AS home", "weight")

    def pack(key, users, links):
        users = users.sort_by("user_id")
        block_id = key[0].as_py()
        ids = users["user_id"].to_numpy()
        near, far, far_block, weight = (
            links[name].to_numpy() for name in links.column_names[1:]
        )
        is_ghost = far_block != block_id
        ghost_ids, first_indices, ghost_indices = np.unique(
            far[is_ghost], return_index=True, return_inverse=True
        )
        far_indices = np.searchsorted(ids, far)
        far_indices[is_ghost] = len(ids) + ghost_indices
        owner_order = np.argsort(far_block[is_ghost][first_indices])
        owners, offsets = np.unique(
            far_block[is_ghost][first_indices][owner_order], return_index=True
        )
        ghosts_by_owner = zip(owners.tolist(), np.split(owner_order, offsets[1:]))
        layout = SimpleNamespace(
            number=block_id,
            ids=ids,
            own=users["own"].to_numpy(),
            totals=users["total"].to_numpy(),
            n_places=len(ids) + len(ghost_ids),
            near=np.searchsorted(ids, near),
            far=far_indices,
            weights=weight,
            homes={
                owner: (len(ids) + indices, ghost_ids[indices])
                for owner, indices in ghosts_by_owner
            },
        )
        vectors = (
            users["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        return pa.table(
            {"number": [block_id], "packed": [pickle.dumps((layout, vectors))]}
        )

    by_block = users.groupBy("block").cogroup(links.groupBy("block"))
    blocks = by_block.applyInArrow(pack, "number bigint, packed binary")
    return blocks.rdd.map(lambda row: (row.number, pickle.loads(row.packed)))


def _exchange(blocks: RDD, send: Callable, receive: Callable) -> RDD:
    """Route messages from ``send`` to ``receive`` by block id. Only the messages are shuffled."""
    messages = blocks.values().flatMap(lambda block: send(*block))
    n_blocks = blocks.getNumPartitions()
    cogrouped = blocks.cogroup(messages.partitionBy(n_blocks), n_blocks)
    return cogrouped.flatMapValues(
        lambda groups: [receive(*block, groups[1]) for block in groups[0]]
    )


def _with_routing_tables(blocks: RDD) -> RDD:
    """Add ``hosts`` to each layout: per remote block, indices of local users it holds as ghosts."""

    def send(layout, _):
        return [
            (owner, (layout.number, ids)) for owner, (_, ids) in layout.homes.items()
        ]

    def receive(layout, vectors, messages):
        routing_table = {
            sender: np.searchsorted(layout.ids, ids) for sender, ids in messages
        }
        return SimpleNamespace(**vars(layout), hosts=routing_table), vectors

    return _exchange(blocks, send, receive)


def _make_lossless_codec() -> tuple[Callable, Callable]:
    """Return functions that losslessly compress and decompress a matrix.

    Spark's shuffle compression is ineffective on doubles. Both functions are nested so that they
    are pickled by value and run on executors that don't have this library installed.
    """

    def compress(matrix):
        raw_bytes = (
            np.ascontiguousarray(matrix, "<f8").view(np.uint8).reshape(*matrix.shape, 8)
        )
        mantissas, exponents = np.split(
            np.moveaxis(raw_bytes, -1, 0).copy(), [_MANTISSA_BYTES]
        )
        compressor = zlib.compressobj(strategy=zlib.Z_HUFFMAN_ONLY)
        chunks = [
            compressor.compress(plane.tobytes()) + compressor.flush(zlib.Z_BLOCK)
            for plane in exponents
        ]
        return mantissas, b"".join([*chunks, compressor.flush()])

    def decompress(mantissas, compressed):
        exponents = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(
            -1, *mantissas.shape[1:]
        )
        return np.stack([*mantissas, *exponents], axis=-1).view("<f8")[..., 0]

    return compress, decompress


def _average_neighbours(blocks: RDD) -> RDD:
    compress, decompress = _make_lossless_codec()

    def scatter_add(vectors, sources, targets, weights, n_targets):
        terms = (
            dimension[sources] * weights
            for dimension in np.ascontiguousarray(vectors.T)
        )
        return np.array(
            [np.bincount(targets, term, n_targets) for term in terms], float
        ).T

    def send(layout, vectors):
        n_local = len(vectors)
        is_ghost = layout.far >= n_local
        cut_edges = (
            layout.near[is_ghost],
            layout.far[is_ghost] - n_local,
            layout.weights[is_ghost],
        )
        partial_sums = scatter_add(vectors, *cut_edges, layout.n_places - n_local)
        for owner, (indices, _) in layout.homes.items():
            yield owner, (
                layout.number,
                True,
                compress(partial_sums[indices - n_local]),
            )
        for recipient, indices in layout.hosts.items():
            yield recipient, (layout.number, False, compress(vectors[indices]))

    def receive(layout, vectors, messages):
        n_local = len(vectors)
        is_local = layout.far < n_local
        local_edges = (
            layout.near[is_local],
            layout.far[is_local],
            layout.weights[is_local],
        )
        sums = scatter_add(vectors, *local_edges, n_local)
        all_vectors = np.zeros((layout.n_places, vectors.shape[1]), order="F")
        all_vectors[:n_local] = vectors
        for sender, is_partial_sum, payload in sorted(
            messages, key=lambda message: message[0]
        ):
            if is_partial_sum:
                sums[layout.hosts[sender]] += decompress(*payload)
            else:
                all_vectors[layout.homes[sender][0]] = decompress(*payload)
        sums += scatter_add(
            all_vectors, layout.far, layout.near, layout.weights, n_local
        )
        sums += vectors * layout.own[:, None]
        return layout, sums / layout.totals[:, None]

    return _exchange(blocks, send, receive)
