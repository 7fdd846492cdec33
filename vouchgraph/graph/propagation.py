"""Message-passing algorithms that run for a fixed number of iterations.

Each iteration sends one value per user to their adjacency list shards and aggregates the messages.
Partial aggregation limits the data a hub receives, and the graph itself is never reshuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
)

from vouchgraph.functions.payments import explode_parties
from vouchgraph.graph.index import (
    FriendGraph,
    friend_edges,
    payment_links,
    message_group_columns,
)
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import (
    materialize,
    get_observed_metric,
    release,
    count_rows,
)

DAMPING = 0.85
_CHECKPOINT_INTERVAL = 5
# 2**11 registers give a standard error of about 2%.
_SKETCH_BITS = 11


def pagerank(
    payments: DataFrame, iterations: int = 20, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank for every sender and receiver, weighting edges by payment count."""
    edges = payment_links(payments).filter(col("src") != col("dst"))
    graph = FriendGraph.from_edges(
        edges.groupBy("src", "dst").agg(count("*").alias("weight"))
    )
    n_paid = count_if(col("user_id") != col("to_id")).alias("n_paid")
    parties = payments.select("to_id", explode_parties()).groupBy("user_id").agg(n_paid)
    accounts = materialize(
        parties.join(graph.users.select("user_id", "degree"), "user_id", "left")
    )
    n_accounts = max(count_rows(accounts), 1)

    # A score is the user's incoming contributions plus a uniform base score. Scores sum to 1,
    # so the base score is an equal share of the rank mass not propagated along an edge.
    initial_state = accounts.withColumn("passed", lit(0.0))
    state, base_score = initial_state, 1 / n_accounts
    contribution = (
        damping * col("score") * col("friend.weight") / col("n_paid")
    ).alias("passed")
    account_aggs = [F.max("degree").alias("degree"), F.max("n_paid").alias("n_paid")]
    with graph.pinned() as pinned:
        for _ in range(iterations):
            payers = state.filter(col("n_paid") > 0).withColumn(
                "score", col("passed") + base_score
            )
            messages = pinned.send(payers).select(
                col("friend.id").alias("user_id"), contribution
            )
            grouped = initial_state.unionByName(
                messages, allowMissingColumns=True
            ).groupBy("user_id")
            totals = grouped.agg(*account_aggs, F.sum("passed").alias("passed"))
            previous_state, state = state, materialize(totals, passed=F.sum("passed"))
            release(previous_state)
            base_score = (
                1 - (get_observed_metric(state, "passed") or 0.0)
            ) / n_accounts
    return state.select("user_id", (col("passed") + base_score).alias("score"))


def propagate_risk(
    graph: FriendGraph,
    suspects: DataFrame,
    iterations: int = 10,
    damping: float = DAMPING,
) -> DataFrame:
    """Run personalised PageRank from the distinct ``suspects``. Users close to many score highest."""
    suspect_flags = suspects.select("user_id", lit(True).alias("is_suspect"))
    users = materialize(
        graph.users.join(suspect_flags, "user_id", "left").fillna(
            {"is_suspect": False}
        ),
        n_suspects=count_if("is_suspect"),
    )
    initial_risk = 1 / max(get_observed_metric(users, "n_suspects"), 1)
    seeds = users.filter("is_suspect").select("user_id", "degree")
    restarts = seeds.withColumn("risk", lit((1 - damping) * initial_risk))
    contribution = (damping * col("risk") / col("degree")).alias("risk")

    def aggregate_risk(messages: DataFrame) -> DataFrame:
        received = messages.select(*message_group_columns(), contribution).unionByName(
            restarts
        )
        return received.groupBy("user_id", "degree").agg(F.sum("risk").alias("risk"))

    risks = _iterate(
        graph, seeds.withColumn("risk", lit(initial_risk)), aggregate_risk, iterations
    )
    joined = users.join(risks, "user_id", "left")
    return joined.select(
        "user_id", "is_suspect", coalesce("risk", lit(0.0)).alias("risk")
    )


def detect_communities(friendships: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities by synchronous label propagation, counting each user's own label too."""
    edges = friendships.filter(col("src") != col("dst")).select("src", "dst")
    self_loops = edges.select(explode_parties("src", "dst")).select(
        "user_id", "user_id"
    )
    graph = FriendGraph.from_edges(
        friend_edges(edges.union(self_loops), self_loops=True)
    )
    top_label = min_by("label", struct(-col("count"), "label")).alias("label")

    def update_labels(messages: DataFrame) -> DataFrame:
        return (
            messages.groupBy(*message_group_columns(), "label")
            .count()
            .groupBy("user_id", "degree")
            .agg(top_label)
        )

    initial_labels = graph.users.select(
        "user_id", "degree", col("user_id").alias("label")
    )
    labels = _iterate(graph, initial_labels, update_labels, iterations)
    members = labels.select("user_id", col("label").alias("community_id"))
    sizes = members.groupBy("community_id").agg(count("*").alias("community_size"))
    return skew_join(members, sizes, "community_id").select(
        *members.columns, "community_size"
    )


def estimate_reach(graph: FriendGraph) -> DataFrame:
    """Estimate the number of other users within two and within three hops of each user.

    Neighbourhoods are propagated as HyperLogLog sketches (Boldi et al., "HyperANF", WWW 2011), so
    each friend of a hub receives a few kilobytes rather than the hub's full adjacency list.
    """
    users = graph.users.select("user_id", "degree")
    friend_sketch = hll_sketch_agg(col("user_id"), _SKETCH_BITS).alias("sketch")

    def expand_one_hop(sketches: DataFrame) -> DataFrame:
        received = (
            graph.send(sketches)
            .select(*message_group_columns(), "sketch")
            .unionByName(sketches)
        )
        return received.groupBy("user_id", "degree").agg(
            hll_union_agg("sketch").alias("sketch")
        )

    def estimate_other_users(name: str) -> Column:
        return (hll_sketch_estimate("sketch") - 1).alias(name)

    one_hop_sketches = materialize(
        graph.send(users).groupBy(message_group_columns()).agg(friend_sketch)
    )
    two_hop_sketches = materialize(expand_one_hop(one_hop_sketches))
    release(one_hop_sketches)
    estimates = two_hop_sketches.select(
        "user_id", "degree", estimate_other_users("reach_2")
    ).join(
        expand_one_hop(two_hop_sketches).select(
            "user_id", "degree", estimate_other_users("reach_3")
        ),
        ["user_id", "degree"],
    )
    return estimates.select(
        "user_id",
        col("degree").alias("n_friends"),
        greatest("degree", "reach_2").alias("reach_2"),
        greatest("degree", "reach_2", "reach_3").alias("reach_3"),
    )


def _iterate(
    graph: FriendGraph,
    state: DataFrame,
    aggregate_messages: Callable[[DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    """Repeatedly send ``state`` to all friends and aggregate it, checkpointing periodically."""
    checkpoint = state
    with graph.pinned() as pinned:
        for iteration in range(1, iterations + 1):
            state = aggregate_messages(pinned.send(state))
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                state = materialize(state)
                release(checkpoint)
                checkpoint = state
    return state
