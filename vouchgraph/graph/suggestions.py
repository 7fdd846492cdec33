"""Exact top-k friend-of-friend suggestions for each user.

A pair's score is a weighted sum over its mutual friends. Pairs with a non-hub mutual friend are
found by a self-join. Self-joining a hub's friends would be quadratic, so they are grouped into
*circles*: friends of one hub who have the same set of larger hubs. Circles are compared instead of
users, and each circle gets a ranking of the hub's friends, scored by the hubs they share with it.

That score is exact if the hub is the pair's lowest-degree mutual friend, and a lower bound otherwise.
Each user therefore needs only a prefix of the ranking that contains enough non-friends.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, least, lit

from vouchgraph.graph.index import (
    FriendGraph,
    orient_by_degree,
    has_lower_degree,
    node_struct,
)
from vouchgraph.operators.ordering import (
    descending,
    with_running_aggregates,
    top_k_per_key,
    total,
)
from vouchgraph.operators.skew import replicate_rows, skew_join
from vouchgraph.session import run_concurrently
from vouchgraph.sources.scratch import materialize

# Degree threshold between the self-join and circle strategies. It does not affect results.
HUB_DEGREE = 64

WeightFn = Callable[[Column], Column]

_CIRCLE_KEYS = ["hub_id", "circle"]
_SCORE_COLUMNS = ["user_id", "candidate_id", "score"]


def suggest_friends(
    graph: FriendGraph, limit: int = 7, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return up to ``limit`` non-friends per user, ranked by ``n_mutual`` descending, then by id."""
    top_candidates = CandidateSearch(graph, hub_degree).best(limit)
    return top_candidates.withColumnRenamed("score", "n_mutual")


class CandidateSearch:
    """A graph preprocessed for finding each user's top candidates under any weight function."""

    def __init__(self, graph: FriendGraph, hub_degree: int = HUB_DEGREE):
        self._graph = graph
        is_hub = col("friend.degree") > hub_degree
        hub_edges = graph.edges().filter(is_hub).select("user_id", "friend.*")
        # This graph has only user-to-hub edges. ``size`` is the hub's degree in the full graph.
        self._hubs = FriendGraph.from_edges(hub_edges.toDF("src", "dst", "size"))
        hub_counts = self._hubs.users.selectExpr("user_id", "degree AS n_hubs")
        users = graph.users.join(hub_counts, "user_id", "left").select(
            "user_id",
            "degree",
            node_struct("user_id", "coalesce(n_hubs, 0)").alias("user"),
        )
        entries = materialize(graph.send(users))
        self._close_entries = entries.filter(~is_hub)
        self._members = _assign_circles(materialize(entries.filter(is_hub)))

    def best(
        self, limit: int, weight_fn: WeightFn = lambda degree: lit(1)
    ) -> DataFrame:
        """Return up to ``limit`` non-friends per user, ranked by ``score`` descending, then by id.

        ``weight_fn`` maps a mutual friend's degree to a positive integer.
        """
        non_hub_scores, hub_scores = run_concurrently(
            self._members.sparkSession,
            lambda: self._with_close_friends(weight_fn),
            lambda: self._with_hubs_alone(limit, weight_fn),
        )
        pair_keys = _SCORE_COLUMNS[:2]
        scored = (
            non_hub_scores.union(hub_scores)
            .filter(col("user_id") != col("candidate_id"))
            .groupBy(pair_keys)
            .agg(F.max("score").alias("score"))
            .join(
                self._graph.edges().select("user_id", "friend.id").toDF(*pair_keys),
                pair_keys,
                "left_anti",
            )
        )
        top_candidates = top_k_per_key(
            scored, ["user_id"], [desc("score"), "candidate_id"], limit
        )
        return top_candidates.select("user_id", "rank_no", "candidate_id", "score")

    def _with_close_friends(self, weight_fn: WeightFn) -> DataFrame:
        """Compute exact scores for all pairs with a non-hub mutual friend."""
        near, far = (
            self._close_entries.selectExpr("friend.*", f"user AS {endpoint}")
            for endpoint in ("near", "far")
        )
        pairs = materialize(
            near.join(far.drop("degree"), "id")
            .filter(has_lower_degree("near", "far"))
            .groupBy("near", "far")
            .agg(F.sum(weight_fn(col("degree"))).alias("score"))
        )
        common_hubs = self._common_hubs(pairs.filter("near.degree > 0"))
        partial_scores = pairs.union(
            common_hubs.select("near", "far", weight_fn(col("hub.size")))
        )
        totals = (
            partial_scores.groupBy("near.id", "far.id")
            .agg(F.sum("score"))
            .toDF("a", "b", "score")
        )
        return totals.selectExpr("stack(2, a, b, b, a)", "score").toDF(*_SCORE_COLUMNS)

    def _with_hubs_alone(self, limit: int, weight_fn: WeightFn) -> DataFrame:
        """For each friend of each hub, return the top candidates from their circle's ranking."""
        n_needed = least(col("degree") + limit + 1, col("hub_size"))
        circles = materialize(
            self._members.groupBy(*_CIRCLE_KEYS, "hub_size").agg(
                F.min("user").alias("user"),
                count("*").alias("n_members"),
                F.max(n_needed).alias("n_needed"),
            )
        )
        peer_circles = circles.selectExpr(
            "hub_id", "circle AS other", "user AS peer", "n_members AS n"
        )
        circle_pairs = skew_join(circles, peer_circles, "hub_id", "inner").withColumns(
            orient_by_degree("user", "peer")
        )
        scores = (
            self._common_hubs(circle_pairs)
            .filter("(hub.size, hub.id) >= (hub_size, hub_id)")
            .groupBy(*_CIRCLE_KEYS, "other", least("n", "n_needed").alias("n"))
            .agg(F.sum(weight_fn(col("hub.size"))).alias("score"))
        )

        member_ids = self._members.selectExpr(
            "hub_id", "circle other", "place", "user_id candidate_id"
        )
        replicated_scores = materialize(replicate_rows(scores, col("n"), "place"))
        candidates = skew_join(
            replicated_scores, member_ids, ["hub_id", "other", "place"], "inner"
        )
        candidates = candidates.select(
            *_CIRCLE_KEYS, "candidate_id", "score", descending("score").alias("by")
        )
        sort_keys = ["by", "candidate_id"]
        rankings = materialize(
            with_running_aggregates(
                materialize(candidates), _CIRCLE_KEYS, sort_keys, place=total(lit(1))
            )
        )

        rank_lookups = replicate_rows(self._members, n_needed, "place").select(
            *_CIRCLE_KEYS, "place", "user_id"
        )
        return skew_join(
            materialize(rank_lookups), rankings, [*_CIRCLE_KEYS, "place"], "inner"
        ).select(_SCORE_COLUMNS)

    def _common_hubs(self, pairs: DataFrame) -> DataFrame:
        return self._hubs.with_mutual_friends(pairs).withColumn(
            "hub", explode("mutual")
        )


def _assign_circles(entries: DataFrame) -> DataFrame:
    """Assign each friend of each hub a ``circle`` and a row number by id within it (``place``).

    The circle id is the sum of the 90-bit hashes of this hub and the user's larger hubs.
    """
    members = entries.selectExpr(
        "* EXCEPT (friend)", "friend.id hub_id", "friend.degree hub_size"
    )
    hub_hash = expr(
        "cast(xxhash64(hub_id) AS decimal(20)) * 67108864 + (hash(hub_id) >>> 6)"
    )
    sort_keys = {"by_size": descending("hub_size"), "by_id": descending("hub_id")}
    with_circles = with_running_aggregates(
        members.withColumns(sort_keys),
        ["user_id"],
        list(sort_keys),
        circle=total(hub_hash),
    )
    with_circles = materialize(with_circles.drop(*sort_keys))
    return materialize(
        with_running_aggregates(
            with_circles, _CIRCLE_KEYS, ["user_id"], place=total(lit(1))
        )
    )
