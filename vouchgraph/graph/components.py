"""Connected components by randomised contraction (Bögeholz et al., ICDE 2020).

Each round merges every user into the neighbour with the lowest hash, and the resulting groups
become the vertices of a smaller graph. The graph shrinks by a constant factor regardless of its
topology, so a path of a million users takes about a dozen rounds rather than a million.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from vouchgraph.graph.index import friend_edges
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import materialize, release, count_rows


def connected_components(friendships: DataFrame) -> DataFrame:
    """Return each user's ``component_id`` (its smallest user id) and ``component_size``."""
    members = materialize(find_component_roots(friendships))
    components = members.groupBy("leader").agg(
        F.min("user_id").alias("component_id"), count("*").alias("component_size")
    )
    return skew_join(members, components, "leader").drop("leader")


def find_component_roots(friendships: DataFrame) -> DataFrame:
    """Return ``(user_id, leader)`` for every user, where ``leader`` is their component's root."""
    edges = materialize(friend_edges(friendships, self_loops=True))
    mappings: list[DataFrame] = []
    while count_rows(edges) or not mappings:
        mappings.append(_merge_neighbours(edges, seed=len(mappings)))
        previous = edges
        edges = materialize(_contract_edges(edges, mappings[-1]))
        release(previous)

    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = _resolve_roots(mapping, roots)
    return roots


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    src_hash, dst_hash = (xxhash64(endpoint, lit(seed)) for endpoint in ("src", "dst"))
    candidate = when(dst_hash < src_hash, col("dst")).otherwise(col("src"))
    parent = min_by(candidate, least(src_hash, dst_hash))
    parents = materialize(edges.groupBy("src").agg(parent).toDF("user_id", "leader"))
    mapping = materialize(_resolve_roots(_resolve_roots(parents, parents), parents))
    release(parents)
    return mapping


def _resolve_roots(members: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each member's ``leader`` with its parent, if it has one (pointer jumping)."""
    joined = skew_join(members, parents.toDF("leader", "next_leader"), "leader")
    return joined.select("user_id", coalesce("next_leader", "leader").alias("leader"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    contracted = edges.filter(col("src") < col("dst"))
    for endpoint in ("src", "dst"):
        joined = skew_join(contracted, mapping.toDF(endpoint, "leader"), endpoint)
        contracted = joined.withColumn(endpoint, col("leader")).drop("leader")
    return friend_edges(contracted)
