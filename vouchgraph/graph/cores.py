"""Core numbers by h-index iteration (Montresor et al., "Distributed k-Core Decomposition").

Each estimate starts at the user's degree. A sweep lowers it to the largest ``k`` such that ``k``
neighbours have an estimate of at least ``k``. The estimates converge to the exact core numbers.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnotnull, least

from vouchgraph.graph.components import find_component_roots
from vouchgraph.graph.index import FriendGraph, message_group_columns
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.keys import filter_by_keys
from vouchgraph.sources.scratch import (
    materialize,
    get_observed_metric,
    release,
    count_rows,
)

_SWEEPS_PER_PASS = 4

# When a pass changes less than this fraction of the estimates, sweep only those users' neighbours.
_LOCAL_SWEEP_FRACTION = 0.02

_USER_COLUMNS = ["user_id", "degree"]


def core_numbers(graph: FriendGraph, passes_per_collapse: int = 8) -> DataFrame:
    """Return each user's core number: the largest ``k`` for which they belong to a k-core."""
    estimates = graph.users.select(*_USER_COLUMNS, col("degree").alias("core"))
    n_changed = n_users = count_rows(graph.users)
    with graph.pinned() as pinned:
        for pass_no in count(1):
            if pass_no % passes_per_collapse == 0:
                updates = _sweep_all(_collapse_chains(estimates, pinned), pinned)
            elif n_changed >= _LOCAL_SWEEP_FRACTION * n_users:
                updates = _sweep_all(estimates, pinned)
            else:
                updates = _sweep_frontier(estimates, pinned)
            previous, estimates = estimates, _update_estimates(estimates, updates)
            release(previous)
            if not (n_changed := get_observed_metric(estimates, "n_fallen")):
                break
    return estimates.selectExpr(
        "user_id", "degree AS n_friends", "int(core) AS core_number"
    )


def _update_estimates(estimates: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a pass's updates and sort partitions by id. ``fell`` flags estimates that decreased."""
    joined = estimates.join(
        updates.selectExpr("user_id", "core AS new"), "user_id", "left"
    )
    updated = joined.selectExpr(
        *_USER_COLUMNS, "least(core, new) AS core", "new < core AS fell"
    )
    return materialize(
        updated.sortWithinPartitions("user_id"), n_fallen=count_if("fell")
    )


def _sweep_all(estimates: DataFrame, graph: FriendGraph) -> DataFrame:
    for _ in range(_SWEEPS_PER_PASS):
        estimates = _compute_h_indexes(
            graph.send(estimates).select(*message_group_columns(), "core")
        )
    return estimates


def _sweep_frontier(estimates: DataFrame, graph: FriendGraph) -> DataFrame:
    """Sweep only the neighbours of users that just changed, and return the decreased estimates."""
    frontier = updates = estimates.filter("fell").select(*_USER_COLUMNS, "core")

    def get_current_estimates(users: DataFrame) -> DataFrame:
        stored = filter_by_keys(estimates, users, "user_id").select(updates.columns)
        return (
            stored.union(updates)
            .groupBy(_USER_COLUMNS)
            .agg(F.min("core").alias("core"))
        )

    for _ in range(_SWEEPS_PER_PASS):
        messages = (
            graph.send(frontier)
            .groupBy(message_group_columns())
            .agg(F.min("core").alias("lowest"))
        )
        affected = materialize(
            get_current_estimates(messages)
            .join(messages, _USER_COLUMNS)
            .filter("lowest < core")
        )
        requests = graph.send(affected).selectExpr(
            "friend.id user_id", "struct(user_id, degree) by"
        )
        neighbour_cores = skew_join(
            requests, get_current_estimates(requests), "user_id"
        ).select("by.*", "core")
        recomputed = _compute_h_indexes(neighbour_cores).join(
            affected.selectExpr("user_id", "core was"), "user_id"
        )
        frontier = materialize(recomputed.filter("core < was").select(updates.columns))
        if not count_rows(frontier):
            break
        updates = updates.union(frontier)
    return updates.groupBy(_USER_COLUMNS).agg(F.min("core").alias("core"))


def _compute_h_indexes(neighbour_cores: DataFrame) -> DataFrame:
    """Compute each user's h-index from one row per neighbour holding that neighbour's ``core``.

    Neighbours are pre-aggregated by level to keep window partitions small, even for hubs.
    """
    level_counts = neighbour_cores.groupBy(
        *_USER_COLUMNS, least("core", "degree").alias("level")
    ).count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("user_id").orderBy(desc("level"))
    )
    candidates = level_counts.withColumn("core", least("level", cumulative_count))
    return candidates.groupBy(_USER_COLUMNS).agg(F.max("core").alias("core"))


def _collapse_chains(estimates: DataFrame, graph: FriendGraph) -> DataFrame:
    """Apply in one step the cascading decrements that sweeps would propagate one edge at a time.

    If a user has estimate ``k`` and at most ``k`` neighbours at that level or above, the estimate
    decreases as soon as one of them drops below ``k``. A connected component of such users can
    therefore be decremented as a whole if any member's estimate decreases.
    """
    neighbour_cores = graph.send(estimates).select(
        col("friend.id").alias("src"),
        col("user_id").alias("dst"),
        col("core").alias("level"),
    )
    src_cores = estimates.select(col("user_id").alias("src"), "core")
    support_edges = materialize(
        skew_join(neighbour_cores, src_cores, "src").filter(col("level") >= col("core"))
    )
    slack = (F.count("*") - F.max("core")).alias("n_spare")
    critical_users = materialize(
        support_edges.groupBy("src").agg(slack).filter(col("n_spare") <= 0)
    )

    chain_edges = support_edges.filter(col("level") == col("core")).select("src", "dst")
    for endpoint in ("src", "dst"):
        chain_edges = skew_join(
            chain_edges,
            critical_users.select(col("src").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    components = materialize(find_component_roots(chain_edges))
    unsupported = critical_users.filter(col("n_spare") < 0).select(
        col("src").alias("user_id")
    )
    affected_roots = (
        components.join(unsupported, "user_id", "left_semi").select("leader").distinct()
    )
    to_decrement = skew_join(components, affected_roots, "leader", "left_semi")
    release(support_edges)
    new_core = col("core") - isnotnull("leader").cast("int")
    return (
        estimates.join(to_decrement, "user_id", "left")
        .withColumn("core", new_core)
        .drop("leader")
    )
