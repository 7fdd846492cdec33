"""Queries that replay a recorded feed through a streaming job and return its output."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vouchgraph.functions.times import timestamp_lit, to_micros
from vouchgraph.graph.hops import verification_graph
from vouchgraph.graph.index import FriendGraph
from vouchgraph.jobs import live, maintenance, publishing
from vouchgraph.jobs.pages import PageStore
from vouchgraph.models import fraud
from vouchgraph.plans.staging import (
    ALL_TABLES,
    read_archive_lines,
    create_writable_store,
)
from vouchgraph.session import run_concurrently
from vouchgraph.sources import archive
from vouchgraph.sources.database import Database
from vouchgraph.sources.dataset import Dataset
from vouchgraph.sources.scratch import allocate_scratch_path
from vouchgraph.sources.store import Store
from vouchgraph.sources.topics import Replay
from vouchgraph.streaming import alerts, dashboards, routing
from vouchgraph.streaming.runner import Sink, consume, verify_stream

GRAPH_SWITCH_TIME = "2017-02-02 00:00:00"

_S = TypeVar("_S", bound=Sink)


class _StreamRunContext:
    """The dataset and fresh topic, output and checkpoint directories for one streaming run."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.data = Dataset(spark, folder)
        root = allocate_scratch_path(spark, "stream")
        self.topic, self.output, self.progress = (
            f"{root}/{name}" for name in ("topic", "output", "progress")
        )

    def feed(self, **options) -> Replay:
        return Replay(self.data.feed, self.topic, **options)

    def graph(self) -> FriendGraph:
        return verification_graph(self.data.friendships)

    def feed_and_graph(self) -> list:
        return run_concurrently(self.spark, self.feed, self.graph)

    def verdict_feed(self) -> Replay:
        return Replay(self.data.verdict_feed, self.topic)

    def store(self, *table_names: str) -> Store:
        return create_writable_store(self.data, *table_names)


def _verify_feed_into(
    sink_type: type[_S], spark: SparkSession, folder: str, *sink_args
) -> _S:
    ctx = _StreamRunContext(spark, folder)
    sink = sink_type(spark, ctx.output, *sink_args)
    verify_stream(*ctx.feed_and_graph(), [sink], ctx.progress)
    return sink


def _read_added_payments(store: Store) -> DataFrame:
    return routing.LedgerWriter(store).read_added().drop("arrived_at")


def stream_verify_route(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each routable delivery and route it, unchanged, to its verdict topic."""
    ctx = _StreamRunContext(spark, folder)
    live.verify_and_route(*ctx.feed_and_graph(), ctx.output, ctx.progress)
    return routing.Router(spark, ctx.output).table.read().drop("arrived_at")


def stream_store_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Consume both verdict topics and return the payments added to the ledger."""
    ctx = _StreamRunContext(spark, folder)
    feed, store = run_concurrently(spark, ctx.verdict_feed, lambda: ctx.store("ledger"))
    live.store_verdicts(feed, store, ctx.progress)
    return _read_added_payments(store)


def stream_database_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Consume both verdict topics and return the payments inserted into the database ledger.

    Without ``spark.vouchgraph.jdbc.url``, a single-process session uses an embedded database.
    """
    ctx = _StreamRunContext(spark, folder)
    database = Database.from_settings(spark, allow_embedded=True)
    initial_ledger = ctx.data.ledger
    database.publish(publishing.LEDGER, initial_ledger, key=["payment_id"])
    publishing.store_verdicts(ctx.verdict_feed(), database, ctx.progress)
    partition_ranges = database.ranges(initial_ledger, "payment_id")
    updated_ledger = database.query(
        f"SELECT * FROM {publishing.LEDGER}", partition_ranges
    )
    return updated_ledger.join(initial_ledger, "payment_id", "left_anti")


def stream_user_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watchlist user's page as of its request time."""
    ctx = _StreamRunContext(spark, folder)
    feed, graph, page_store = run_concurrently(
        spark,
        ctx.feed,
        ctx.graph,
        lambda: PageStore(ctx.store(*ALL_TABLES), ctx.output).fill(),
    )
    verify_stream(feed, graph, [page_store], ctx.progress)
    return page_store.answer(ctx.data.watchlist)


def stream_recent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's 20 latest payments, incrementally updated from the verdict topics."""
    ctx = _StreamRunContext(spark, folder)
    feed, store = run_concurrently(spark, ctx.verdict_feed, lambda: ctx.store("ledger"))
    live.store_verdicts(feed, store, ctx.progress, history=ctx.output)
    return routing.LedgerWriterWithHistory(store, ctx.output).view.read()


def stream_live_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full streaming pipeline and return the payments added to the ledger."""
    ctx = _StreamRunContext(spark, folder)
    feed, store = run_concurrently(
        spark, ctx.feed, lambda: ctx.store("friendships", "ledger")
    )
    live.run_live_path(feed, store, ctx.output, ctx.progress)
    return _read_added_payments(store)


def stream_restart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-minute routed, counted and stored totals after a mid-stream crash and restart."""
    ctx = _StreamRunContext(spark, folder)
    feed, store = run_concurrently(
        spark, lambda: ctx.feed(n_batches=3), lambda: ctx.store("friendships", "ledger")
    )
    return live.run_recovery_drill(
        feed, store, ctx.output, ctx.progress, feed.n_batches // 2
    )


def archive_to_fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top unverified senders and receivers after an archive load and full feed replay."""
    ctx = _StreamRunContext(spark, folder)
    store, feed = run_concurrently(spark, lambda: ctx.store(*ALL_TABLES), ctx.feed)
    return live.run_end_to_end(
        read_archive_lines(ctx.data), feed, store, ctx.output, ctx.progress
    )


def stream_daily_files(
    spark: SparkSession,
    folder: str,
    *,
    month: str = "2017_01",
    first_day: int = 1,
    last_day: int = 27,
) -> DataFrame:
    """Return verdict counts for each daily archive file in the given month and day range."""
    ctx = _StreamRunContext(spark, folder)
    archive.export_lines(read_archive_lines(ctx.data, month), ctx.topic)
    files_per_batch = 2 * spark.sparkContext.defaultParallelism
    daily_files = archive.DailyFiles(
        spark, ctx.topic, month, first_day, last_day, files_per_batch
    )
    return live.verify_daily_files(daily_files, ctx.graph(), ctx.output, ctx.progress)


def stream_graph_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdicts from a stream that is stopped and resumed with a refreshed graph."""
    ctx = _StreamRunContext(spark, folder)
    store = ctx.store("friendships")

    def verify_deliveries(deliveries: DataFrame) -> routing.VerdictLog:
        verdict_log = routing.VerdictLog(
            spark, ctx.output, graph_version=store.graph_version()
        )
        feed, graph = run_concurrently(
            spark,
            lambda: Replay(deliveries, ctx.topic, n_batches=1),
            lambda: verification_graph(store.friendships.read()),
        )
        verify_stream(feed, graph, [verdict_log], ctx.progress)
        return verdict_log

    is_before_switch = col("arrived_at") < timestamp_lit(to_micros(GRAPH_SWITCH_TIME))
    verify_deliveries(ctx.data.feed.filter(is_before_switch))
    maintenance.refresh_graph_from_archive(store, ctx.data.archive)
    return verify_deliveries(ctx.data.feed.filter(~is_before_switch)).table.read()


def stream_growing_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Verify deliveries, immediately adding each new sender-receiver pair to the graph."""
    ctx = _StreamRunContext(spark, folder)
    sink = routing.GrowingGraph(ctx.store("friendships"), ctx.output)
    consume(ctx.feed(), [sink], ctx.progress)
    return sink.table.read()


def stream_dedupe_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed, keeping the first complete delivery of each payment."""
    ctx = _StreamRunContext(spark, folder)
    sink = routing.FirstDeliveries(spark, ctx.output)
    consume(ctx.feed(), [sink], ctx.progress)
    return sink.table.read()


def stream_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's rejected delivery counts and delay quantiles per minute."""
    ctx = _StreamRunContext(spark, folder)
    return dashboards.monitor_feed_health(
        spark, ctx.feed(), ctx.output, ctx.progress
    ).read()


def stream_second_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and verified deliveries per second."""
    return (
        _verify_feed_into(dashboards.SecondCounts, spark, folder)
        .counts.read()
        .drop("date")
    )


def stream_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count unverified deliveries per minute for each sender and each receiver."""
    return (
        _verify_feed_into(dashboards.MinuteCounts, spark, folder)
        .counts.read()
        .drop("date")
    )


def stream_volume_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last published 21-second series of total and verified delivery counts."""
    return _verify_feed_into(dashboards.VolumeSeries, spark, folder).table.read()


def stream_top_unverified(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 unverified senders and receivers per six-minute sliding window."""
    return _verify_feed_into(dashboards.SlidingRankings, spark, folder).table.read()


def stream_event_time_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count deliveries per event-time minute, with late arrivals counted separately."""
    return _verify_feed_into(dashboards.EventTimeCounts, spark, folder).counts.read()


def stream_burst_alerts(
    spark: SparkSession, folder: str, *, threshold: int = 3
) -> DataFrame:
    """Alert on each unverified delivery whose sender has ``threshold`` or more in six minutes."""
    return _verify_feed_into(alerts.BurstAlerts, spark, folder, threshold).table.read()


def stream_sender_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize deliveries by sender and count the unverified deliveries in each session."""
    return _verify_feed_into(alerts.SenderSessions, spark, folder).read()


def stream_forwarded_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find unverified deliveries whose receiver pays a third account within five minutes."""
    return _verify_feed_into(alerts.ForwardedPayments, spark, folder).table.read()


def stream_fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each unverified delivery with a fraud model trained on the ledger."""
    ctx = _StreamRunContext(spark, folder)
    model_path = allocate_scratch_path(spark, "fraud-model")
    ledger = ctx.data.ledger
    labels = ctx.data.fraud_labels
    feed, graph, _ = run_concurrently(
        spark, ctx.feed, ctx.graph, lambda: fraud.train(ledger, labels, model_path)
    )
    sink = alerts.FraudScores(spark, ctx.output, fraud.FraudModel(model_path))
    verify_stream(feed, graph, [sink], ctx.progress)
    return sink.table.read()
