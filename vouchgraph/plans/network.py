"""Structural analytics queries on the friendship and payment graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from vouchgraph.graph import (
    components,
    cores,
    mutual,
    nearest,
    propagation,
    rings,
    suggestions,
)
from vouchgraph.graph.hops import MAX_HOPS, distinct_pairs
from vouchgraph.graph.index import FriendGraph
from vouchgraph.operators.patterns import fraud_receivers
from vouchgraph.sources.dataset import Dataset


def _graph(spark: SparkSession, folder: str) -> FriendGraph:
    return FriendGraph.of(Dataset(spark, folder).friendships)


def mutual_friends(spark: SparkSession, folder: str) -> DataFrame:
    """Count mutual friends for each pair of users with a payment between them."""
    payments = Dataset(spark, folder).ledger.filter(col("from_id") != col("to_id"))
    return mutual.mutual_friend_counts(distinct_pairs(payments), _graph(spark, folder))


def friend_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return mutual.count_triangles(_graph(spark, folder))


def similar_friend_circles(
    spark: SparkSession, folder: str, *, min_friends: int = 4, threshold: float = 0.5
) -> DataFrame:
    """Find account pairs whose friend sets have a Jaccard similarity of at least ``threshold``."""
    return mutual.find_similar_friend_sets(
        _graph(spark, folder), min_friends, threshold
    )


def friend_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest up to seven friends of friends per user, ranked by mutual friend count."""
    return suggestions.suggest_friends(_graph(spark, folder))


def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return components.connected_components(Dataset(spark, folder).friendships)


def friend_core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's k-core number in the friendship graph."""
    return cores.core_numbers(_graph(spark, folder))


def friend_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each user to a community using label propagation."""
    return propagation.detect_communities(Dataset(spark, folder).friendships)


def approx_trust_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many accounts each user could pay without confirmation."""
    return propagation.estimate_reach(_graph(spark, folder))


def payment_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's PageRank in the payment graph, weighted by payment count."""
    return propagation.pagerank(Dataset(spark, folder).ledger)


def fraud_risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate risk scores from confirmed fraud receivers through the friendship graph."""
    dataset = Dataset(spark, folder)
    suspects = fraud_receivers(dataset.ledger, dataset.fraud_labels)
    return propagation.propagate_risk(_graph(spark, folder), suspects)


def distance_to_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Find each user's nearest confirmed fraud receiver and whether paying them would verify."""
    dataset = Dataset(spark, folder)
    graph = FriendGraph.of(dataset.friendships, self_loops=True)
    distances = nearest.find_nearest_source(
        graph, fraud_receivers(dataset.ledger, dataset.fraud_labels)
    )
    is_exposed = coalesce(col("hops").between(1, MAX_HOPS), lit(False))
    return distances.withColumnRenamed("source_id", "suspect_id").withColumn(
        "exposed", is_exposed
    )


def unverified_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find rings of accounts whose unverified payments form cycles within a single day."""
    return rings.find_unverified_rings(Dataset(spark, folder).ledger)
