"""Point-in-time verification: each payment is checked against the graph of earlier payments.

The graph is not rebuilt per payment. Each edge carries the timestamp of its first payment, and a
path is valid from the latest timestamp among its edges. Only a pair's first payment needs a
search, because it creates a direct edge for all later ones.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    arrays_overlap,
    col,
    element_at,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    unix_micros,
    when,
)

from vouchgraph.functions.payments import PAIR, explode_directions, unordered_pair
from vouchgraph.functions.times import MIN_MICROS
from vouchgraph.graph.hops import distinct_legs, expand_first_hop, with_leg_columns
from vouchgraph.graph.index import FriendGraph, to_symmetric_edges, node_struct
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import materialize


def verify_in_order(
    payments: DataFrame,
    time_column: str,
    key_column: str,
    friendships: DataFrame | None = None,
) -> DataFrame:
    """Add ``hops``, up to three, using only earlier payments in ``(time_column, key_column)`` order.

    ``time_column`` must be a non-null timestamp column and ``key_column`` a unique bigint column.
    ``friendships`` holds edges that predate all of the payments.
    """
    timestamped = payments.select(
        *unordered_pair(), _event_order_key(unix_micros(time_column), col(key_column))
    )
    if friendships is not None:
        min_order_key = _event_order_key(lit(MIN_MICROS), lit(0).cast("bigint"))
        timestamped = timestamped.unionByName(
            friendships.select(*unordered_pair("src", "dst"), min_order_key)
        )
    edges = materialize(timestamped.groupBy(PAIR).agg(F.min("since").alias("since")))
    graph = FriendGraph.from_edges(to_symmetric_edges(edges))

    new_edges = edges.filter(col("since.at") > MIN_MICROS)
    first_hops = (
        expand_first_hop(new_edges, graph, stop_at_friends=False)
        .filter(col("via.since") < col("since"))
        .withColumn("via", node_struct("via.id", "via.degree"))
    )
    hops = when(col("friends_since") < col("since"), 2).when(
        col("mutual_since") < col("since"), 3
    )
    paths = with_leg_columns(
        first_hops, _find_leg_connection_times(distinct_legs(first_hops), graph)
    )
    first_payments = (
        paths.select("since", hops.alias("hops"))
        .filter(isnotnull("hops"))
        .unionByName(new_edges.select("since"), allowMissingColumns=True)
        .groupBy(col("since.id").alias(key_column))
        .agg(struct(F.min("hops").alias("hops")).alias("_first"))
    )
    joined = payments.join(first_payments, key_column, "left")
    return joined.select(
        *payments.columns,
        when(isnull("_first"), 1).otherwise(col("_first.hops")).alias("hops"),
    )


def _event_order_key(event_time: Column, event_id: Column) -> Column:
    return struct(event_time.alias("at"), event_id.alias("id")).alias("since")


def _find_leg_connection_times(legs: DataFrame, graph: FriendGraph) -> DataFrame:
    """Return when each leg's endpoints became friends and when they first had a mutual friend."""
    near_id = col("near.id")
    far_id = col("far.id")
    # ``far`` lists the direct edge under ``near.id``, so drop self-loops to avoid an id collision.
    candidates = transform(
        F.filter("friends", lambda edge: edge["id"] != near_id),
        lambda edge: when(
            edge["id"] == far_id, edge.withField("id", near_id)
        ).otherwise(edge),
    )
    matches = (
        graph.with_far_friends(graph.with_near_friends(legs), candidates)
        .filter(arrays_overlap("candidates.id", "far_friends.id"))
        .withColumn(
            "middle", explode(array_intersect("far_friends.id", "candidates.id"))
        )
    )

    def get_edge_time(edges_column: str) -> Column:
        position = array_position(f"{edges_column}.id", col("middle")).cast("int")
        return element_at(edges_column, position)["since"]

    since = greatest(get_edge_time("candidates"), get_edge_time("far_friends"))
    is_direct = col("middle") == near_id
    return matches.groupBy(
        near_id.alias("near_id"), far_id.alias("far_id"), "salts"
    ).agg(
        F.min(when(is_direct, since)).alias("friends_since"),
        F.min(when(~is_direct, since)).alias("mutual_since"),
    )


def find_candidate_edges(
    pairs: DataFrame, graph: FriendGraph, new_edges: DataFrame
) -> DataFrame:
    """Return the edges of ``graph`` and ``new_edges`` that a three-hop path between pairs could use.

    Paths may also use the pairs themselves as edges. Two hops are expanded, each from the endpoint
    with the lower degree, and the last edge is looked up. The result therefore scales with the
    pairs, and a hub's adjacency list is expanded only when the other endpoint is a larger hub.
    """
    stored = new_edges.select(
        *unordered_pair("src", "dst"), lit(True).alias("is_stored")
    )
    unindexed = stored.union(pairs.withColumn("is_stored", lit(False)))
    out_edges = materialize(unindexed.select(explode_directions(*PAIR), "is_stored"))
    unindexed_degrees = materialize(out_edges.groupBy("src").count())
    edge_dfs = []
    for _ in range(2):
        endpoints = materialize(
            _orient_by_total_degree(materialize(pairs), graph, unindexed_degrees)
        )
        adjacency_lists = graph.with_near_friends(endpoints)
        indexed = adjacency_lists.selectExpr(
            "near.id", "far.id", "explode(friends.id)", "true"
        )
        frontier = endpoints.selectExpr("near.id AS src", "far.id AS goal")
        expanded = materialize(
            skew_join(frontier, out_edges, "src", "inner").union(indexed)
        )
        edge_dfs.append(expanded.filter("is_stored").select("src", "dst"))
        pairs = (
            expanded.filter("dst <> goal")
            .select(unordered_pair("dst", "goal"))
            .distinct()
        )

    probed = graph.with_far_friends(graph.with_ends(pairs), array("near"))
    edge_dfs.append(
        probed.filter("array_contains(far_friends.id, near.id)").select(PAIR)
    )
    edge_dfs.append(pairs.join(stored, PAIR, "left_semi"))
    return reduce(DataFrame.union, edge_dfs)


def _orient_by_total_degree(
    pairs: DataFrame, graph: FriendGraph, unindexed_degrees: DataFrame
) -> DataFrame:
    """Orient each pair as ``near`` (lower degree) and ``far``, counting unindexed edges too."""
    for endpoint, count_column in zip(PAIR, ("n_a", "n_b")):
        pairs = skew_join(
            pairs, unindexed_degrees.toDF(endpoint, count_column), endpoint
        ).fillna({count_column: 0})
    should_swap = (
        "near.degree - far.degree + if(near.id = user_a, n_a - n_b, n_b - n_a) > 0"
    )
    endpoints = graph.with_ends(pairs, keep_strangers=True)
    return endpoints.selectExpr(
        f"if({should_swap}, far, near) AS near", f"if({should_swap}, near, far) AS far"
    )
