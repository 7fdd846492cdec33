"""Verification: is there a walk of at most three friendships between two people?

The search starts from the distinct pairs that need an answer, never from the graph. It takes one
*step* from the end with fewer friends, which leaves a *leg* from that friend to the other end.
Each distinct leg is then closed, again from its cheaper end, by a friendship or a mutual friend.
A hub is thus expanded only towards a larger hub, and only once for all payments that need it.
Nobody is skipped for having many friends.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, bit_or, expr, isnotnull, lit

from vouchgraph.functions.payments import PAIR, unordered_pair
from vouchgraph.graph.distances import compute_distances
from vouchgraph.graph.index import SHARD_SIZE, FriendGraph, orient_by_degree
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import materialize

MAX_HOPS = 3

# A leg is shared by at most one step per friend of ``via``, so only steps to a hub need a salt.
# The salts that a leg is asked for under are the bits of one long.
_N_SALTS = 64
_SALT_EXPR = f"if(via.degree > {SHARD_SIZE}, pmod(hash(near.id), {_N_SALTS}), 0)"

_LEG_KEYS = ["leg_a", "leg_b", "leg_salt"]
_IS_DIRECT = "via.id = far.id"
_IS_ADJACENT_TO_FAR = "array_contains(friends.id, far.id)"


def verification_graph(friendships: DataFrame) -> FriendGraph:
    """The graph that payments are verified against. Paying oneself is a link like any other."""
    return FriendGraph.of(friendships, self_loops=True)


def distinct_pairs(payments: DataFrame) -> DataFrame:
    """The unordered pairs of people in some payments."""
    return payments.select(unordered_pair()).distinct()


def with_pair_columns(
    payments: DataFrame, by_pair: DataFrame, how: str = "left"
) -> DataFrame:
    """Add to each payment the columns of its pair's row in ``by_pair``."""
    return skew_join(payments.select("*", *unordered_pair()), by_pair, PAIR, how).drop(
        *PAIR
    )


def verify_payments(
    payments: DataFrame, graph: FriendGraph, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Add ``hops``, null beyond ``max_hops``, and ``verified`` to every payment.

    ``hops`` is the length of the shortest walk of at least one friendship. A self-payment has 1
    if its user has paid themselves before, else 2 if they have any friend. ``payments`` is read
    twice, so one that is costly to compute should be materialized or cached.
    """
    hops = materialize(compute_pair_hops(distinct_pairs(payments), graph, max_hops))
    return with_pair_columns(payments, hops).withColumn("verified", isnotnull("hops"))


def compute_pair_hops(
    pairs: DataFrame, graph: FriendGraph, max_hops: int = MAX_HOPS
) -> DataFrame:
    """``(user_a, user_b, hops)`` for those of the distinct pairs within ``max_hops``."""
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, not {max_hops}")
    if max_hops > MAX_HOPS:
        return compute_distances(pairs, graph, max_hops)
    steps = expand_first_hop(pairs, graph)
    if max_hops == 1:
        return steps.filter(_IS_DIRECT).select(*PAIR, lit(1).alias("hops"))
    return min_hops_per_pair(complete_walks(steps, graph, max_hops=max_hops))


def min_hops_per_pair(walks: DataFrame) -> DataFrame:
    """The least ``hops`` of each pair among rows from :func:`close_steps`."""
    return walks.groupBy(PAIR).agg(F.min("hops").alias("hops"))


def expand_first_hop(
    pairs: DataFrame, graph: FriendGraph, stop_at_friends: bool = True
) -> DataFrame:
    """One row per pair and friend ``via`` of its ``near`` end.

    ``via`` equals ``far`` where the two are friends; their other steps are needed only if the
    search doesn't ``stop_at_friends``.
    """
    onward = (
        f"if({_IS_ADJACENT_TO_FAR}, array(far), friends)"
        if stop_at_friends
        else "friends"
    )
    lists = graph.with_near_friends(graph.with_ends(pairs))
    return lists.selectExpr(*pairs.columns, "near", "far", f"explode({onward}) AS via")


def complete_walks(
    steps: DataFrame,
    graph: FriendGraph,
    max_degree: int | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """The steps that begin a walk of up to two or three hops, with its length in ``hops``.

    For three hops, ``n_middles`` counts the mutual friends of ``via`` and ``far``, of which
    ``first_middle`` and ``last_middle`` are the least and greatest. With ``max_degree``, nobody
    between the two ends may have more friends than that.
    """
    allowed = "friends"
    if max_degree is not None:
        steps = steps.filter(f"{_IS_DIRECT} OR via.degree <= {max_degree}")
        allowed = f"filter(friends, friend -> friend.degree <= {max_degree})"

    lists = graph.with_near_friends(distinct_legs(steps))
    lists = lists.withColumn("are_friends", expr(_IS_ADJACENT_TO_FAR))
    if max_hops == 2:
        lists = lists.filter("are_friends")
    # Friends need no mutual friend: asking for the near end itself finds exactly one row.
    candidates = expr(f"if(are_friends, array(near), {allowed})")
    closed_legs = (
        graph.with_far_friends(lists, candidates)
        .filter("are_friends OR arrays_overlap(candidates.id, far_friends.id)")
        .withColumn("middles", array_intersect("far_friends.id", "candidates.id"))
        .groupBy(expr("near.id AS near_id"), expr("far.id AS far_id"), "salts")
        .agg(
            expr("min(if(are_friends, 2, 3)) AS hops"),
            expr("sum(size(middles)) AS n_middles"),
            expr("min(array_min(middles)) AS first_middle"),
            expr("max(array_max(middles)) AS last_middle"),
        )
    )
    walks = with_leg_columns(steps, closed_legs)
    return walks.withColumn("hops", expr(f"if({_IS_DIRECT}, 1, hops)")).filter(
        "hops IS NOT NULL"
    )


def distinct_legs(steps: DataFrame) -> DataFrame:
    """The distinct legs that remain after some steps: ``near``, ``far`` and their ``salts``."""
    salted = {"salts": expr(f"shiftleft(1L, {_SALT_EXPR})")}
    legs = steps.filter(f"NOT {_IS_DIRECT}").withColumns(
        orient_by_degree("via", "far") | salted
    )
    return legs.groupBy("near", "far").agg(bit_or("salts").alias("salts"))


def with_leg_columns(steps: DataFrame, by_leg: DataFrame) -> DataFrame:
    """Add to each step the columns of its leg's ``(near_id, far_id, salts)`` row in ``by_leg``.

    A leg from a hub can be shared by very many steps. They are salted, and the leg is copied to
    just the salts in use, which needs neither a sample nor another job.
    """

    def keyed(rows: DataFrame, ends: str, salt: str) -> DataFrame:
        key = (f"least({ends})", f"greatest({ends})", salt)
        return rows.selectExpr(
            "*", *(f"{part} AS {name}" for part, name in zip(key, _LEG_KEYS))
        )

    each_salt = f"explode(sequence(0, if(salts = 1, 0, {_N_SALTS - 1})))"
    copies = keyed(by_leg, "near_id, far_id", each_salt).filter(
        "bit_get(salts, leg_salt) = 1"
    )
    joined = keyed(steps, "via.id, far.id", _SALT_EXPR).join(copies, _LEG_KEYS, "left")
    return joined.drop(*_LEG_KEYS, "near_id", "far_id", "salts")
