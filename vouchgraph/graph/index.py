"""The friendship graph, stored as sharded adjacency lists of bounded length.

A user's friends are hashed into ``ceil(degree / SHARD_SIZE)`` *shards*, one row each. Most users
have one shard; an account with millions of friends has many, spread across all partitions. Joining
on ``(user_id, shard)`` therefore reads a hub in parallel, and an edge lookup touches a single row.
Each entry includes the friend's degree, so a search can always expand a pair from its lower-degree
endpoint.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from vouchgraph.functions.payments import PAIR, explode_parties, unordered_pair
from vouchgraph.operators.skew import (
    fits_broadcast,
    with_shuffle_hash_hint,
    skew_join,
    skew_join_cached,
    get_shuffle_partitions,
)
from vouchgraph.session import run_concurrently
from vouchgraph.sources.scratch import materialize, release

SHARD_SIZE_SETTING = "spark.vouchgraph.shardSize"
SHARD_SIZE = 128


def friend_edges(friendships: DataFrame, self_loops: bool = False) -> DataFrame:
    """Return distinct ``(src, dst)`` edges in both directions for every friendship.

    Rows with equal ids are dropped unless ``self_loops`` is set.
    """
    if not self_loops:
        friendships = friendships.filter(col("src") != col("dst"))
    return to_symmetric_edges(
        friendships.select(unordered_pair("src", "dst")).distinct()
    )


def to_symmetric_edges(pairs: DataFrame) -> DataFrame:
    """Emit each ``(user_a, user_b)`` in both directions (self-loops once), keeping other columns."""
    extra_cols = [column for column in pairs.columns if column not in PAIR]
    exploded = pairs.select("*", explode_parties(*PAIR))
    return exploded.selectExpr(
        "user_id AS src", "if(user_id = user_a, user_b, user_a) AS dst", *extra_cols
    )


def payment_links(payments: DataFrame) -> DataFrame:
    """Project payments to the ``(src, dst)`` friendship schema."""
    return payments.select(col("from_id").alias("src"), col("to_id").alias("dst"))


def node_struct(user_id: str, degree: str) -> Column:
    """Build the ``(id, degree)`` struct used in adjacency lists from the given columns."""
    return expr(f"struct({user_id} AS id, {degree} AS degree)")


def has_lower_degree(left: str, right: str) -> Column:
    """Return whether node ``left`` has a lower degree than ``right``, breaking ties by id."""
    return expr(
        f"{left}.degree < {right}.degree OR {left}.degree = {right}.degree AND {left}.id < {right}.id"
    )


def orient_by_degree(left: str, right: str) -> dict[str, Column]:
    """Return the lower-degree node as ``near`` and the other as ``far``."""
    left_is_lower = has_lower_degree(left, right)
    left_node = col(left)
    right_node = col(right)
    return {
        "near": when(left_is_lower, left_node).otherwise(right_node),
        "far": when(left_is_lower, right_node).otherwise(left_node),
    }


@dataclass(frozen=True)
class FriendGraph:
    """A materialized graph snapshot, indexed for search.

    ``users`` has ``user_id``, ``degree`` (excluding self-loops) and ``has_loop``.
    ``shards`` has ``user_id``, ``shard`` and ``friends``, an array of ``(id, degree, ...)``.
    """

    users: DataFrame
    shards: DataFrame
    shard_size: int
    is_pinned: bool = False

    @classmethod
    def of(cls, friendships: DataFrame, self_loops: bool = False) -> "FriendGraph":
        """Index stored friendship rows, which may contain duplicates or lack reverse edges."""
        return cls.from_edges(friend_edges(friendships, self_loops))

    @classmethod
    def from_edges(cls, edges: DataFrame) -> "FriendGraph":
        """Index distinct ``(src, dst)`` edges. Extra columns become fields of each friend struct."""
        shard_size = int(
            edges.sparkSession.conf.get(SHARD_SIZE_SETTING, str(SHARD_SIZE))
        )
        attribute_cols = edges.drop("src", "dst").columns
        edges = materialize(edges.withColumnsRenamed({"src": "user_id", "dst": "id"}))
        is_self_loop = col("user_id") == col("id")
        users = materialize(
            edges.groupBy("user_id").agg(
                count_if(~is_self_loop).alias("degree"),
                bool_or(is_self_loop).alias("has_loop"),
            )
        )

        hubs = users.filter(col("degree") > shard_size)
        if not fits_broadcast(hubs):
            # Spark's size estimate ignores the filter, so it would otherwise shuffle all edges.
            hubs = materialize(hubs)
        shard = _shard_id("id", "degree", shard_size)
        sharded = (
            skew_join(edges, hubs, "user_id").withColumn("shard", shard).drop("degree")
        )
        with_degrees = skew_join(
            sharded, users.select(col("user_id").alias("id"), "degree"), "id"
        )
        friend = struct(
            "id", coalesce("degree", lit(0)).alias("degree"), *attribute_cols
        )
        # Repartition first: map-side aggregation would produce mostly single-element lists.
        repartitioned = with_degrees.repartition("user_id", "shard")
        shards = repartitioned.groupBy("user_id", "shard").agg(
            collect_list(friend).alias("friends")
        )
        graph = cls(users, materialize(shards), shard_size)
        release(edges, hubs)
        return graph

    @contextmanager
    def pinned(self) -> Iterator["FriendGraph"]:
        """Yield the graph cached, partitioned and sorted by its join keys, for repeated joins.

        Only the other side of each join is then shuffled. Lost partitions are recomputed from the
        materialized snapshot. A graph small enough to broadcast is yielded unchanged.
        """
        if fits_broadcast(self.shards):
            yield self
            return
        users, shards = (
            table.repartition(get_shuffle_partitions(table), *key)
            .sortWithinPartitions(*key)
            .persist()
            for table, key in (
                (self.users, ["user_id"]),
                (self.shards, ["user_id", "shard"]),
            )
        )
        try:
            run_concurrently(users.sparkSession, users.count, shards.count)
            yield replace(self, users=users, shards=shards, is_pinned=True)
        finally:
            users.unpersist()
            shards.unpersist()

    def edges(self) -> DataFrame:
        """Explode the adjacency lists into ``(user_id, friend)`` rows."""
        return self.shards.select("user_id", explode("friends").alias("friend"))

    def n_shards(self, degree: str) -> Column:
        """Return a user's shard count, computed from the given degree column."""
        return expr(_n_shards(degree, self.shard_size))

    def each_shard(self, degree: str) -> Column:
        """Return an expression that explodes a user's shard ids, given their degree column."""
        return expr(f"explode(sequence(0, {_n_shards(degree, self.shard_size)} - 1))")

    def with_ends(self, pairs: DataFrame, keep_strangers: bool = False) -> DataFrame:
        """Add the ``near`` and ``far`` node structs to ``(user_a, user_b)`` rows.

        Pairs with an endpoint missing from the graph are dropped before any adjacency list is
        read. With ``keep_strangers``, they are kept and the missing endpoint gets degree 0.
        """
        df = pairs
        for endpoint in PAIR:
            degrees = self.users.selectExpr(
                f"user_id AS {endpoint}", "degree AS _degree"
            )
            joined = self._join(
                df, degrees, [endpoint], "left" if keep_strangers else "inner"
            )
            df = joined.withColumn(
                f"_{endpoint}", node_struct(endpoint, "coalesce(_degree, 0)")
            ).drop("_degree")
        oriented = df.withColumns(orient_by_degree("_user_a", "_user_b"))
        return oriented.selectExpr(*pairs.columns, "near", "far")

    def with_near_friends(self, df: DataFrame) -> DataFrame:
        """Join each row to every shard of its ``near`` node, adding that shard's ``friends``."""
        return self._fetch(df, "near.id", self.each_shard("near.degree"), "friends")

    def with_far_friends(self, df: DataFrame, candidates: Column) -> DataFrame:
        """Join an array of candidate nodes to the shards of ``far`` that could contain them.

        Adds ``candidates``, a subset of the array, and ``far_friends``, the shard to compare it to.
        """
        singletons_expr = "transform(candidates, candidate -> array(candidate))"
        batches_expr = f"explode(if(far.degree <= {self.shard_size}, array(candidates), {singletons_expr}))"
        shard = _shard_id("get(candidates, 0).id", "far.degree", self.shard_size)
        df = df.withColumn("candidates", candidates).withColumn(
            "candidates", expr(batches_expr)
        )
        return self._fetch(df, "far.id", shard, "far_friends")

    def with_mutual_friends(self, df: DataFrame) -> DataFrame:
        """Add the ``mutual`` friends of ``near`` and ``far``, with one row per non-empty batch.

        The cost per row depends only on the degree of the lower-degree endpoint.
        """
        adjacency = self.with_far_friends(self.with_near_friends(df), col("friends"))
        overlapping = adjacency.filter(
            arrays_overlap("candidates.id", "far_friends.id")
        )
        with_mutual_ids = overlapping.withColumn(
            "ids", array_intersect("far_friends.id", "candidates.id")
        )
        mutual = F.filter(
            "candidates", lambda friend: array_contains("ids", friend["id"])
        )
        return with_mutual_ids.select(*df.columns, mutual.alias("mutual"))

    def send(self, values: DataFrame) -> DataFrame:
        """Emit each row of ``values`` once per ``friend``. Requires ``user_id`` and ``degree``."""
        sharded = values.withColumn("shard", self.each_shard("degree"))
        adjacency = sharded.join(self.shards, ["user_id", "shard"])
        return adjacency.selectExpr(*values.columns, "explode(friends) AS friend")

    def _fetch(
        self, df: DataFrame, user_id: str, shard: Column, name: str
    ) -> DataFrame:
        join_keys = ["_user_id", "_shard"]
        keyed = df.withColumn("_shard", shard).withColumn("_user_id", col(user_id))
        return self._join(
            keyed, self.shards.toDF(*join_keys, name), join_keys, "inner"
        ).drop(*join_keys)

    def _join(
        self, df: DataFrame, table: DataFrame, key: list[str], how: str
    ) -> DataFrame:
        if self.is_pinned:
            return skew_join_cached(df, table, key, how)
        return df.join(with_shuffle_hash_hint(table), key, how)


def message_group_columns() -> list[Column]:
    """Return the columns that group messages from :meth:`FriendGraph.send` by recipient."""
    return [expr("friend.id AS user_id"), expr("friend.degree AS degree")]


def _n_shards(degree: str, shard_size: int) -> str:
    return f"greatest(int(ceil({degree} / {shard_size})), 1)"


def _shard_id(friend_id: str, degree: str, shard_size: int) -> Column:
    return expr(f"int(pmod(xxhash64({friend_id}), {_n_shards(degree, shard_size)}))")
