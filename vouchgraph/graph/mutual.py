"""Mutual-friend metrics. Each pair is computed from its lower-degree endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    least,
    lit,
    size,
    try_divide,
)

from vouchgraph.functions.payments import PAIR, explode_parties, unordered_pair
from vouchgraph.graph.index import FriendGraph, has_lower_degree, node_struct
from vouchgraph.operators.ordering import with_running_aggregates, total
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import materialize

# Tolerance that prevents floating-point error from tightening an integer bound.
_EPSILON = 1e-6


def mutual_friend_counts(pairs: DataFrame, graph: FriendGraph) -> DataFrame:
    """Return the friendship status and mutual friend count for distinct pairs of different users.

    ``overlap`` is the Jaccard similarity of the two users' friend sets.
    """
    overlaps = _compute_friend_overlap(graph.with_ends(pairs), graph)
    friendships = graph.edges().filter(col("user_id") < col("friend.id"))
    direct_pairs = friendships.selectExpr(
        "user_id AS user_a", "friend.id AS user_b", "true AS direct"
    )
    return (
        pairs.join(direct_pairs, PAIR, "left")
        .join(overlaps, PAIR, "left")
        .select(
            *PAIR,
            isnotnull("direct").alias("are_friends"),
            coalesce("n_mutual", lit(0)).alias("n_mutual"),
            coalesce("similarity", lit(0.0)).alias("overlap"),
            (isnotnull("direct") | isnotnull("n_mutual")).alias("within_two_hops"),
        )
    )


def count_triangles(graph: FriendGraph) -> DataFrame:
    """Return the triangle count and local clustering coefficient for each user."""
    friendships = graph.send(graph.users).select(
        node_struct("user_id", "degree"), "friend"
    )
    oriented_edges = friendships.toDF("near", "far").filter(
        has_lower_degree("near", "far")
    )
    triangle_edges = graph.with_mutual_friends(oriented_edges)
    endpoint_counts = triangle_edges.select(
        explode_parties("near.id", "far.id"), size("mutual").alias("n_mutual")
    )
    # Each triangle is counted twice per user, once for each incident edge.
    triangle_counts = (
        endpoint_counts.unionByName(graph.users, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.max("degree").alias("n_friends"),
            expr("coalesce(sum(n_mutual), 0) div 2").alias("n_triangles"),
        )
    )
    n_pairs = col("n_friends") / 2 * (col("n_friends") - 1)
    return triangle_counts.withColumn(
        "clustering", coalesce(try_divide("n_triangles", n_pairs), lit(0.0))
    )


def find_similar_friend_sets(
    graph: FriendGraph, min_friends: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Return all user pairs whose friend sets have a Jaccard similarity of at least ``threshold``.

    With friend lists sorted by ascending degree, two similar lists must share an entry in their
    prefixes (prefix filtering; Xiao et al., WWW 2008). Only the prefixes are joined, and they rarely
    contain hubs, which sort last. The filter produces no false negatives.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    entries = graph.send(graph.users.filter(col("degree") >= min_friends)).select(
        "user_id",
        "degree",
        col("friend.degree").alias("rarity"),
        col("friend.id").alias("id"),
    )
    ranked = with_running_aggregates(
        materialize(entries), ["user_id"], ["rarity", "id"], place=total(lit(1))
    )
    # ``n_left`` is an upper bound on the mutual friends of a pair whose first match is this entry.
    with_bounds = ranked.withColumn("n_left", col("degree") - col("place") + _EPSILON)
    prefixes = materialize(
        with_bounds.filter(col("n_left") >= threshold * col("degree"))
    )

    def select_join_side(df: DataFrame, side: str) -> DataFrame:
        user = node_struct("user_id", "degree").alias(side)
        return df.select("id", user, col("n_left").alias(f"{side}_left"))

    min_overlap_ratio = threshold / (1 + threshold)
    short_prefixes = prefixes.filter(
        col("n_left") >= 2 * min_overlap_ratio * col("degree")
    )
    min_overlap = min_overlap_ratio * (col("near.degree") + col("far.degree"))
    candidates = (
        skew_join(
            select_join_side(prefixes, "far"),
            select_join_side(short_prefixes, "near"),
            "id",
            "inner",
        )
        .filter(has_lower_degree("near", "far"))
        .filter(least("near_left", "far_left") >= min_overlap)
        .select("near", "far")
        .distinct()
    )
    return _compute_friend_overlap(candidates, graph).filter(
        col("similarity") >= threshold
    )


def _compute_friend_overlap(pairs: DataFrame, graph: FriendGraph) -> DataFrame:
    """Compute ``n_mutual`` and ``similarity`` for the ``(near, far)`` pairs with a mutual friend."""
    degree_sum = (col("near.degree") + col("far.degree")).alias("n_listed")
    mutual_counts = (
        graph.with_mutual_friends(pairs.select("near", "far"))
        .groupBy(*unordered_pair("near.id", "far.id"), degree_sum)
        .agg(F.sum(size("mutual")).alias("n_mutual"))
    )
    similarity = col("n_mutual") / (col("n_listed") - col("n_mutual"))
    return mutual_counts.select(*PAIR, "n_mutual", similarity.alias("similarity"))
