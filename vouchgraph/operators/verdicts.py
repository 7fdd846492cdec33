"""Verdict analysis: failure reasons, intermediary users and the impact of verification rules.

Each function reads its payments more than once, so pass a table scan or a materialized DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
)

from vouchgraph.functions.payments import PAIR, SENDER, explode_sides, unordered_pair
from vouchgraph.functions.times import DAY
from vouchgraph.graph.hops import (
    MAX_HOPS,
    complete_walks,
    distinct_pairs,
    expand_first_hop,
    compute_pair_hops,
    min_hops_per_pair,
    verify_payments,
    with_pair_columns,
)
from vouchgraph.graph.index import FriendGraph, orient_by_degree
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import materialize


def explain_unverified(
    payments: DataFrame, graph: FriendGraph, users: DataFrame
) -> DataFrame:
    """Return unverified payments with each party's friend count and the failure ``reason``."""
    n_friends = (col("degree") + col("has_loop").cast("int")).alias("n_friends")
    user_info = materialize(
        graph.users.select("user_id", n_friends).join(
            users.select("user_id", lit(True).alias("is_known")), "user_id", "full"
        )
    )
    unverified = verify_payments(payments, graph).filter(~col("verified"))
    for side in ("from", "to"):
        side_info = user_info.toDF(f"{side}_id", f"{side}_friends", f"{side}_known")
        unverified = skew_join(unverified, side_info, f"{side}_id")

    sender_isolated = col("from_friends") == 0
    receiver_isolated = col("to_friends") == 0
    reason = (
        when(sender_isolated & receiver_isolated, "both_friendless")
        .when(sender_isolated, "sender_friendless")
        .when(receiver_isolated, "receiver_friendless")
        .otherwise("too_far")
    )
    return unverified.fillna(0, ["from_friends", "to_friends"]).select(
        *payments.columns,
        "from_friends",
        "to_friends",
        reason.alias("reason"),
        (isnull("from_known") | isnull("to_known")).alias("has_unknown_user"),
    )


def shortest_chains(payments: DataFrame, graph: FriendGraph) -> DataFrame:
    """Return verified payments with intermediaries ``via_1`` and ``via_2`` of one shortest walk."""
    walk = struct(
        "hops",
        col("near.id").alias("start"),
        when(col("hops") > 1, col("via.id")).alias("first"),
        when(col("hops") > 2, col("first_middle")).alias("second"),
    )
    walks = complete_walks(expand_first_hop(distinct_pairs(payments), graph), graph)
    shortest_walks = materialize(walks.groupBy(PAIR).agg(F.min(walk).alias("walk")))

    first = col("walk.first")
    second = col("walk.second")
    is_reversed = second.isNotNull() & (col("walk.start") != col("from_id"))
    return with_pair_columns(payments, shortest_walks, "inner").select(
        *payments.columns,
        "walk.hops",
        when(is_reversed, second).otherwise(first).alias("via_1"),
        when(is_reversed, first).otherwise(second).alias("via_2"),
    )


def hub_dependence(
    payments: DataFrame, graph: FriendGraph, hub_threshold: int = 25
) -> DataFrame:
    """Return verified payments, flagging those verified only through a hub (high-degree user)."""
    hops = materialize(compute_pair_hops(distinct_pairs(payments), graph))
    first_hops = expand_first_hop(hops.filter(col("hops") > 1).select(PAIR), graph)
    detours = min_hops_per_pair(
        complete_walks(first_hops, graph, hub_threshold)
    ).withColumnRenamed("hops", "detour")
    hops_without_hubs = when(col("hops") == 1, 1).otherwise(col("detour"))
    joined = hops.join(detours, PAIR, "left")
    pair_hops = joined.select(
        *PAIR, "hops", hops_without_hubs.alias("hops_without_hubs")
    )
    verified = with_pair_columns(payments, materialize(pair_hops), "inner")
    return verified.withColumn("needs_hub", isnull("hops_without_hubs"))


def filter_recent_friendships(
    friendships: DataFrame, ledger: DataFrame, days: int
) -> DataFrame:
    """Return stored friendships with a payment in the last ``days`` days of the ledger."""
    ts_micros = unix_micros("ts")
    recent_payments = ledger.filter(
        ts_micros > ledger.select(F.max(ts_micros)).scalar() - days * DAY
    )
    stored_pairs = friendships.select(unordered_pair("src", "dst")).distinct()
    return stored_pairs.join(distinct_pairs(recent_payments), PAIR, "left_semi").toDF(
        "src", "dst"
    )


def staleness(
    payments: DataFrame, graph: FriendGraph, recent_graph: FriendGraph
) -> DataFrame:
    """Return verified payments, flagging those that would fail if inactive friendships expired."""
    hops = materialize(compute_pair_hops(distinct_pairs(payments), graph))
    recent_hops = compute_pair_hops(hops.select(PAIR), recent_graph).withColumnRenamed(
        "hops", "recent_hops"
    )
    verified = with_pair_columns(
        payments, materialize(hops.join(recent_hops, PAIR, "left")), "inner"
    )
    return verified.withColumn("is_stale", isnull("recent_hops"))


def hop_limit_tradeoff(
    payments: DataFrame, graph: FriendGraph, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Count the verified payments and the users still needing review at each hop limit."""
    unreachable_hops = max_hops + 1
    user_counts = (
        verify_payments(payments, graph, max_hops)
        .select(coalesce("hops", lit(unreachable_hops)).alias("hops"), explode_sides())
        .groupBy("side", "user_id")
        .agg(
            array(*(count_if(col("hops") > n) for n in range(unreachable_hops))).alias(
                "n_beyond"
            )
        )
    )
    is_sender = col("side") == SENDER
    n_beyond = col("n_beyond")

    def count_payments_beyond(limit: int) -> Column:
        return coalesce(F.sum(when(is_sender, n_beyond[limit])), lit(0))

    def build_metrics(limit: int) -> Column:
        n_verified = count_payments_beyond(0) - count_payments_beyond(limit)
        return struct(
            lit(limit).alias("max_hops"),
            n_verified.alias("n_verified"),
            count_payments_beyond(limit).alias("n_unverified"),
            try_divide(n_verified, count_payments_beyond(0)).alias("verified_share"),
            count_if(is_sender & (n_beyond[limit] > 0)).alias("n_senders_left"),
            count_if(~is_sender & (n_beyond[limit] > 0)).alias("n_receivers_left"),
        )

    metrics = array(*(build_metrics(limit) for limit in range(1, unreachable_hops)))
    return user_counts.agg(metrics.alias("outcomes")).select(inline("outcomes"))


def trust_brokers(payments: DataFrame, graph: FriendGraph) -> DataFrame:
    """Count the payments for which each account is a shortest-path intermediary.

    ``n_carried`` counts payments where the account is on at least one shortest path, and
    ``n_sole`` those where it is on all of them. ``graph`` must not contain self-loops.
    """
    non_self_payments = payments.filter(col("from_id") != col("to_id"))
    pairs = non_self_payments.groupBy(unordered_pair()).agg(
        count("*").alias("n_carried")
    )
    walks = materialize(complete_walks(expand_first_hop(pairs, graph), graph))
    path_stats = struct(
        col("hops").alias("least_hops"),
        (count("*") == 1).alias("has_one_via"),
        (F.min("first_middle") == F.max("last_middle")).alias("has_one_middle"),
        F.max(struct("n_middles", "via.id"))["id"].alias("widest_via"),
    )
    by_length = walks.groupBy(*PAIR, "hops").agg(path_stats.alias("paths"))
    by_pair = (
        by_length.groupBy(PAIR)
        .agg(F.min("paths").alias("paths"))
        .select(*PAIR, "paths.*")
    )
    shortest_walks = materialize(
        skew_join(walks, by_pair, PAIR).filter("hops = least_hops AND hops > 1")
    )

    via_credits = shortest_walks.select(
        col("via.id").alias("user_id"), "n_carried", _sole_broker_count("has_one_via")
    )
    credits = via_credits.unionByName(
        _middle_credits(shortest_walks.filter(col("hops") == 3), graph)
    )
    return credits.groupBy("user_id").agg(
        F.sum("n_carried").alias("n_carried"), F.sum("n_sole").alias("n_sole")
    )


def _sole_broker_count(is_sole_col: str) -> Column:
    return when(col(is_sole_col), col("n_carried")).otherwise(0).alias("n_sole")


def _middle_credits(walks: DataFrame, graph: FriendGraph) -> DataFrame:
    """Credit payment counts to the second intermediary on three-hop paths, once per pair.

    Two hubs have many mutual friends and connect many pairs, so a direct join would fan out.
    Counts for each pair's widest leg (the one with the most mutual friends) are therefore
    pre-aggregated, and its other legs add only the users missing from that leg.
    """
    leg_keys = ["via_id", "far_id"]
    id_columns = {"via_id": col("via.id"), "far_id": col("far.id")}
    legs = (
        walks.select("via", "far")
        .distinct()
        .withColumns(id_columns | orient_by_degree("via", "far"))
    )
    intermediaries = materialize(
        graph.with_mutual_friends(legs).select(
            *leg_keys, explode("mutual.id").alias("user_id")
        )
    )

    walks = walks.withColumns(id_columns)
    is_widest = col("via_id") == col("widest_via")
    widest_leg_totals = (
        walks.filter(is_widest)
        .groupBy(leg_keys)
        .agg(F.sum("n_carried"), F.sum(_sole_broker_count("has_one_middle")))
        .toDF(*leg_keys, "n_carried", "n_sole")
    )
    other_leg_credits = (
        skew_join(walks.filter(~is_widest), intermediaries, leg_keys, "inner")
        .select(
            *PAIR, col("widest_via").alias("via_id"), "far_id", "user_id", "n_carried"
        )
        .distinct()
        .join(intermediaries, [*leg_keys, "user_id"], "left_anti")
        .withColumn("n_sole", lit(0))
    )
    output_cols = ["user_id", "n_carried", "n_sole"]
    widest_leg_credits = skew_join(intermediaries, widest_leg_totals, leg_keys, "inner")
    return widest_leg_credits.select(output_cols).unionByName(
        other_leg_credits.select(output_cols)
    )


def verify_connected_payments(ledger: DataFrame, graph: FriendGraph) -> DataFrame:
    """Mark unverified ledger payments as verified if other users now connect their parties.

    A direct friendship is ignored, since the payment itself may have created it. Returns the full
    ledger, with ``changed`` flagging the updated rows. ``graph`` must not contain self-loops.
    """
    unverified_pairs = distinct_pairs(
        ledger.filter("NOT verified AND from_id <> to_id")
    )
    walks = complete_walks(
        expand_first_hop(unverified_pairs, graph, stop_at_friends=False), graph
    )
    # For direct friends, every leg counts the start vertex itself as one intermediary.
    n_spurious_intermediaries = count_if(col("hops") == 1)
    is_connected = bool_or(col("hops") == 2) | (
        F.max("n_middles") > n_spurious_intermediaries
    )
    connected = (
        walks.groupBy(PAIR)
        .agg(is_connected.alias("is_connected"))
        .filter("is_connected")
    )

    changed = ~col("verified") & isnotnull("is_connected")
    joined = with_pair_columns(ledger, materialize(connected))
    updated = joined.withColumns(
        {"changed": changed, "verified": col("verified") | changed}
    )
    return updated.select(*ledger.columns, "changed")
