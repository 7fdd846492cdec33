"""Batch queries that verify payments and explain the verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from vouchgraph.functions.times import MINUTE, period_index
from vouchgraph.graph import hops, temporal
from vouchgraph.graph.index import FriendGraph
from vouchgraph.jobs import maintenance
from vouchgraph.operators import counters, verdicts
from vouchgraph.plans.staging import load_backlog, create_writable_store
from vouchgraph.sources.dataset import Dataset


def _load_dataset_backlog(
    spark: SparkSession, folder: str, **options
) -> tuple[DataFrame, FriendGraph]:
    dataset = Dataset(spark, folder)
    return load_backlog(dataset.feed.drop("arrived_at"), dataset.friendships, **options)


def verify_hops(
    spark: SparkSession, folder: str, *, max_hops: int = hops.MAX_HOPS
) -> DataFrame:
    """Return each routable delivery with its hop distance (up to ``max_hops``) and verdict."""
    return hops.verify_payments(*_load_dataset_backlog(spark, folder), max_hops)


def verify_six_hops(
    spark: SparkSession, folder: str, *, max_hops: int = 6
) -> DataFrame:
    """Return the hop distance (up to ``max_hops``) for each sender-receiver pair in the feed."""
    deliveries, graph = _load_dataset_backlog(spark, folder)
    pairs = deliveries.groupBy("from_id", "to_id").agg(count("*").alias("n_deliveries"))
    return hops.verify_payments(pairs, graph, max_hops).drop("verified")


def unverified_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Classify unverified deliveries by reason: a party with no friends, or too many hops."""
    return verdicts.explain_unverified(
        *_load_dataset_backlog(spark, folder), Dataset(spark, folder).users
    )


def verification_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return a shortest path through the friendship graph for each verified delivery."""
    return verdicts.shortest_chains(*_load_dataset_backlog(spark, folder))


def hop_limit_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Compare verified and unverified counts under hop limits of one, two and three."""
    return verdicts.hop_limit_tradeoff(*_load_dataset_backlog(spark, folder))


def verify_without_hubs(
    spark: SparkSession, folder: str, *, hub_friends: int = 25
) -> DataFrame:
    """Flag verified deliveries that depend on a path through a hub (high-degree account)."""
    return verdicts.hub_dependence(
        *_load_dataset_backlog(spark, folder), hub_friends
    ).drop("from_id", "to_id")


def stale_trust(spark: SparkSession, folder: str, *, days: int = 90) -> DataFrame:
    """Flag verified deliveries that depend on friendships with no recent payments."""
    dataset = Dataset(spark, folder)
    recent_graph = hops.verification_graph(
        verdicts.filter_recent_friendships(dataset.friendships, dataset.ledger, days)
    )
    return verdicts.staleness(*_load_dataset_backlog(spark, folder), recent_graph).drop(
        "from_id", "to_id"
    )


def trust_brokers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the intermediary accounts on the shortest paths that verify payments."""
    return verdicts.trust_brokers(
        *_load_dataset_backlog(spark, folder, self_loops=False)
    )


def suspect_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """List the senders who paid the top unverified receivers in the latest ranking window."""
    dataset = Dataset(spark, folder)
    arrival_minute = period_index("arrived_at", MINUTE)
    last_minute = dataset.feed.select(F.max(arrival_minute)).scalar()
    recent_feed = dataset.feed.filter(
        arrival_minute > last_minute - counters.RANKING_MINUTES
    )
    verdicts_df = hops.verify_payments(*load_backlog(recent_feed, dataset.friendships))
    return counters.possible_victims(verdicts_df, dataset.users)


def point_in_time_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each timestamped ledger payment using only the payments made before it."""
    timestamped_payments = Dataset(spark, folder).ledger.filter(isnotnull("ts"))
    verdicts_df = temporal.verify_in_order(timestamped_payments, "ts", "payment_id")
    return verdicts_df.select(
        "payment_id", "hops", isnotnull("hops").alias("would_verify")
    )


def reverify_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return ledger flags after verifying payments whose parties are now indirectly connected."""
    store = create_writable_store(Dataset(spark, folder), "friendships", "ledger")
    return maintenance.reverify_ledger(store).select(
        "payment_id", "verified", "changed"
    )
