"""Exact shortest-path distances between given pairs, for hop limits above three.

Most searches reach the same hubs within a few hops, so the highest-degree users serve as
*landmarks*. One sweep over the graph per hop labels every user with their distances to the
landmarks, which gives each pair its shortest walk through one. Walks that avoid all landmarks are
found by bidirectional breadth-first search (BFS), which stops once it can't beat that bound. See
Farhan et al., "A Highly Scalable Labelling Approach for Exact Distance Queries" (EDBT 2019).

Any number of landmarks is supported, packed into bitmask *blocks* with one bit per landmark. A user
is a landmark if copying their adjacency list into each neighbour's visited set would cost more than
propagating one more bit in a sweep.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count_if, desc, lit, when

from vouchgraph.functions.payments import PAIR, explode_parties
from vouchgraph.graph.index import FriendGraph, message_group_columns
from vouchgraph.operators.ordering import descending, with_running_aggregates, total
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import materialize, get_observed_metric, release

_BLOCK_BITS = 64


def compute_distances(
    pairs: DataFrame, graph: FriendGraph, max_hops: int, hub_degree: int | None = None
) -> DataFrame:
    """Given distinct pairs, return ``(user_a, user_b, hops)`` for those within ``max_hops``.

    Users with a degree above ``hub_degree`` are landmarks. The threshold doesn't affect the result
    and is derived from the graph by default.
    """
    if hub_degree is None:
        hub_degree = _balanced_hub_degree(graph)
    pairs = materialize(graph.with_ends(pairs.select(PAIR)).select(*PAIR, "far.degree"))

    is_self_pair = col("user_a") == col("user_b")
    with graph.pinned() as pinned:
        upper_bounds = _distances_via_landmarks(
            pairs.filter(~is_self_pair), pinned, hub_degree, max_hops
        )
        distances = _distances_avoiding_landmarks(upper_bounds, pinned, hub_degree)
    self_hops = graph.users.select(
        col("user_id").alias("user_a"),
        when(col("has_loop"), 1).otherwise(2).alias("hops"),
    )
    self_distances = pairs.filter(is_self_pair).join(self_hops, "user_a")
    return (
        distances.unionByName(self_distances)
        .filter(col("hops") <= max_hops)
        .drop("degree")
    )


def _balanced_hub_degree(graph: FriendGraph) -> int:
    """Return the break-even degree for landmarks vs. BFS, lowered if needed to fill one block."""
    total_degree = graph.users.select(F.sum("degree")).first()[0] or 0
    top_degrees = (
        graph.users.select("degree").orderBy(desc("degree")).take(_BLOCK_BITS + 1)
    )
    return min(
        [
            math.isqrt(total_degree // _BLOCK_BITS) + _BLOCK_BITS,
            *(degree for (degree,) in top_degrees),
        ]
    )


def _build_landmark_masks(
    graph: FriendGraph, hub_degree: int, max_hops: int
) -> DataFrame:
    """Build bitmasks per user and block, where ``masks[d]`` marks the landmarks within ``d`` hops.

    Propagation is pruned at users whose degree exceeds the block's maximum, because an earlier
    block already covers walks through them.
    """
    landmarks = graph.users.filter(col("degree") > hub_degree).select(
        "user_id",
        "degree",
        lit("all").alias("group"),
        descending("degree").alias("by_size"),
    )
    ranked = with_running_aggregates(
        landmarks, ["group"], ["by_size", "user_id"], no=total(lit(1))
    )
    mask_cols = ["within_0"]
    masks = ranked.selectExpr(
        "user_id",
        "degree",
        f"no div {_BLOCK_BITS} AS block",
        f"max(degree) OVER (PARTITION BY no div {_BLOCK_BITS}) AS largest",
        f"shiftleft(1L, int(no % {_BLOCK_BITS})) AS {mask_cols[0]}",
    )
    for hops in range(1, max_hops + 1):
        current_mask = col(mask_cols[-1])
        next_col = f"within_{hops}"
        has_changed = (
            ~current_mask.eqNullSafe(col(mask_cols[-2])) if hops > 1 else lit(True)
        )
        messages = graph.send(masks.filter(has_changed)).filter(
            "friend.degree <= largest"
        )
        incoming_masks = messages.select(
            *message_group_columns(), "block", "largest", current_mask.alias(next_col)
        )
        mask_cols.append(next_col)
        merged = (
            masks.withColumn(next_col, current_mask)
            .unionByName(incoming_masks, allowMissingColumns=True)
            .groupBy("user_id", "degree", "block", "largest")
            .agg(*(bit_or(column).alias(column) for column in mask_cols))
        )
        previous, masks = masks, materialize(merged)
        release(previous)
    return masks.select("user_id", "block", array(*mask_cols).alias("masks"))


def _distances_via_landmarks(
    pairs: DataFrame, graph: FriendGraph, hub_degree: int, max_hops: int
) -> DataFrame:
    """Add ``hops``, each pair's shortest distance via a landmark, capped at ``max_hops + 1``."""
    masks = _build_landmark_masks(graph, hub_degree, max_hops)
    with_a_masks = skew_join(
        pairs, masks.toDF("user_a", "block", "of_a"), "user_a", "inner"
    )
    with_both_masks = skew_join(
        with_a_masks,
        masks.toDF("user_b", "block", "of_b"),
        ["user_b", "block"],
        "inner",
    )
    length_exprs = [
        f"if(of_a[{hops_from_a}] & of_b[{hops - hops_from_a}] <> 0, {hops}, null)"
        for hops in range(1, max_hops + 1)
        for hops_from_a in range(hops + 1)
    ]
    candidates = with_both_masks.selectExpr(
        *PAIR, f"least({', '.join(length_exprs)}) AS hops"
    )
    return _merge_min_hops(pairs.withColumn("hops", lit(max_hops + 1)), candidates)


def _merge_min_hops(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    grouped = pairs.unionByName(candidates, allowMissingColumns=True).groupBy(PAIR)
    return grouped.agg(F.max("degree").alias("degree"), F.min("hops").alias("hops"))


def _distances_avoiding_landmarks(
    pairs: DataFrame, graph: FriendGraph, hub_degree: int
) -> DataFrame:
    """Update ``hops`` where bidirectional BFS finds a shorter walk that avoids all landmarks."""
    avoids_landmarks = col("degree") <= hub_degree

    def is_active(depth: int) -> Column:
        return avoids_landmarks & (col("hops") > 2 * depth + 1)

    depth = 0
    pairs = materialize(pairs, n_open=count_if(is_active(depth)))
    visited = graph.users.select(
        col("user_id").alias("centre"), "user_id", "degree", lit(0).alias("distance")
    )
    while get_observed_metric(pairs, "n_open"):
        active_pairs = pairs.filter(is_active(depth))
        sources = active_pairs.select(explode_parties(*PAIR)).distinct().toDF("centre")
        active_visited = visited.join(sources, "centre", "left_semi")
        messages = graph.send(active_visited.filter(col("distance") == depth))
        depth += 1
        neighbours = messages.select(
            "centre", *message_group_columns(), lit(depth).alias("distance")
        )
        next_visited = materialize(
            active_visited.unionByName(neighbours.filter(avoids_landmarks))
            .groupBy("centre", "user_id", "degree")
            .agg(F.min("distance").alias("distance"))
        )

        # Any walk not found at a smaller depth must pass through the frontier of user_a.
        distances = next_visited.select("centre", "user_id", "distance")
        frontier_a = distances.filter(col("distance") == depth).toDF(
            "user_a", "user_id", "from_a"
        )
        last_levels_b = distances.filter(col("distance") >= depth - 1).toDF(
            "user_b", "user_id", "from_b"
        )
        reached_from_a = skew_join(active_pairs, frontier_a, "user_a", "inner")
        intersections = reached_from_a.join(last_levels_b, ["user_b", "user_id"])
        candidates = intersections.select(
            *PAIR, (col("from_a") + col("from_b")).alias("hops")
        )
        updated_pairs = materialize(
            _merge_min_hops(pairs, candidates), n_open=count_if(is_active(depth))
        )
        release(pairs, visited)
        pairs, visited = updated_pairs, next_visited
    release(visited)
    return pairs
