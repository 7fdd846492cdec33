"""Streaming pipeline that verifies raw deliveries and writes to topics, counters and the ledger.

Each job resumes from its ``progress`` checkpoint directory and runs until its source ends.
"""

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit, when

from vouchgraph.functions.payments import RECEIVER, SENDER, VERIFIED_TOPIC
from vouchgraph.functions.times import MINUTE, period_start, to_datetime
from vouchgraph.graph.hops import MAX_HOPS, verification_graph
from vouchgraph.graph.index import FriendGraph
from vouchgraph.jobs.load import load_lines
from vouchgraph.jobs.pages import PageStore
from vouchgraph.jobs.reports import fraud_report
from vouchgraph.sources.archive import DailyFiles
from vouchgraph.sources.store import Store
from vouchgraph.sources.tables import Table
from vouchgraph.sources.topics import Source
from vouchgraph.streaming.alerts import BurstAlerts, ForwardedPayments, SenderSessions
from vouchgraph.streaming.dashboards import (
    EventTimeCounts,
    FileCounts,
    MinuteCounts,
    SecondCounts,
    SlidingRankings,
    VolumeSeries,
    open_feed_health_table,
)
from vouchgraph.streaming.routing import (
    FirstDeliveries,
    KafkaRouter,
    LedgerWriter,
    LedgerWriterWithHistory,
    RejectedDeliveries,
    Router,
)
from vouchgraph.streaming.runner import Batch, Sink, consume_verdicts, verify_stream


def verify_and_route(
    source: Source,
    graph: FriendGraph,
    output: str,
    progress: str,
    more_sinks: Sequence[Sink] = (),
    max_hops: int = MAX_HOPS,
    dashboards: bool = False,
    kafka: str | None = None,
) -> None:
    """Verify each delivery, count it, and route its payload to the topic for its verdict.

    Topics are directories under ``output``, or Kafka topics on the ``kafka`` brokers. If
    ``dashboards`` is set, the volume series and rankings are published after every micro-batch.
    """
    spark = graph.users.sparkSession
    counters = (
        (VolumeSeries, SlidingRankings) if dashboards else (SecondCounts, MinuteCounts)
    )
    sinks = [
        KafkaRouter(kafka) if kafka else Router(spark, output),
        *(counter(spark, output) for counter in counters),
        *more_sinks,
    ]
    verify_stream(source, graph, sinks, progress, max_hops)


def store_verdicts(
    source: Source, store: Store, progress: str, history: str | None = None
) -> None:
    """Append deduplicated payments from both verdict topics to the ledger.

    If a ``history`` directory is given, also maintain a view of each user's latest payments there.
    """
    writer = LedgerWriter(store)
    if history is not None:
        writer = LedgerWriterWithHistory(store, history)
        writer.write_first_view()
    consume_verdicts(source, [writer], progress)


def run_live_path(
    source: Source,
    store: Store,
    output: str,
    progress: str,
    more_sinks: Sequence[Sink] = (),
    pages: bool = False,
    graph: FriendGraph | None = None,
    **options,
) -> None:
    """Run :func:`verify_and_route`, storing complete payments and quarantining the rest.

    If ``pages`` is set, also maintain a :class:`PageStore` in ``output``. On restart, pass the
    ``graph`` already built from the store's friendships to avoid reindexing them.
    """
    writer = PageStore(store, output).fill() if pages else LedgerWriter(store)
    sinks = [writer, RejectedDeliveries(store.spark, output), *more_sinks]
    graph = graph or verification_graph(store.friendships.read())
    verify_and_route(source, graph, output, progress, sinks, **options)


def verify_daily_files(
    files: DailyFiles, graph: FriendGraph, output: str, progress: str
) -> DataFrame:
    """Verify and route the lines of daily files as they arrive. Return verdict counts per file."""
    spark = files.spark
    router = Router(spark, output, "source_file string, topic string, payload string")
    file_counts = FileCounts(spark, output)
    verify_stream(files, graph, [router, file_counts], progress)
    return file_counts.counts.read()


def run_end_to_end(
    lines: DataFrame, source: Source, store: Store, output: str, progress: str
) -> DataFrame:
    """Load archive lines, run the stream, and return the fraud report as of the last arrival."""
    load_lines(store, lines)
    run_live_path(source, store, output, progress)
    return fraud_report(
        store.spark, output, to_datetime(last_arrival(store.spark, output))
    )


def last_arrival(spark: SparkSession, output: str) -> int:
    """Return the latest arrival time, as recorded by every write of routed or rejected deliveries."""
    tables = (Router(spark, output).table, RejectedDeliveries(spark, output).table)
    return max(
        (part.until or 0 for table in tables for part in table.parts()), default=0
    )


def get_compactable_tables(store: Store, output: str) -> list[Table]:
    """Return the tables that gain a part per micro-batch and are read by full scan or key lookup.

    The stream merges their most recent parts itself. Periodic compaction merges the rest.
    """
    spark = store.spark
    counters = (SecondCounts, MinuteCounts, EventTimeCounts, FileCounts)
    views = (
        FirstDeliveries,
        SlidingRankings,
        BurstAlerts,
        SenderSessions,
        ForwardedPayments,
    )
    return [
        store.users,
        store.friendships,
        LedgerWriter(store).ledger,
        LedgerWriterWithHistory(store, output).view,
        PageStore(store, output).payments,
        open_feed_health_table(spark, output),
        *(counter(spark, output).counts for counter in counters),
        *(view(spark, output).table for view in views),
    ]


class _FailOnce(Sink):
    """Sink that fails one micro-batch. Other sinks still finish, but the batch is not checkpointed."""

    def __init__(self, after_batches: int):
        self.batches_left = after_batches
        self.has_failed = False

    def write(self, batch: Batch) -> None:
        self.batches_left -= 1
        if self.batches_left == -1:
            self.has_failed = True
            raise RuntimeError(f"the recovery drill stops {batch.label} on purpose")


def run_recovery_drill(
    source: Source, store: Store, output: str, progress: str, after_batches: int = 1
) -> DataFrame:
    """Run the stream, fail it just before a checkpoint, restart, and return :func:`reconcile_counts`.

    Raises ``RuntimeError`` if the source has deliveries but ends before the failure is injected.
    """
    failing_sink = _FailOnce(after_batches)
    graph = verification_graph(store.friendships.read())
    try:
        run_live_path(source, store, output, progress, [failing_sink], graph=graph)
    except StreamingQueryException:
        if not failing_sink.has_failed:
            raise
        run_live_path(source, store, output, progress, graph=graph)
    if 0 <= failing_sink.batches_left < after_batches:
        raise RuntimeError(
            f"the drill needs more than {after_batches} batches; nothing has failed"
        )
    return reconcile_counts(store, output)


def reconcile_counts(store: Store, output: str) -> DataFrame:
    """Return routed, counted and stored totals per arrival minute, read from the stream's outputs.

    If no records were lost or duplicated, ``n_counted`` equals ``n_true`` plus ``n_false``, and the
    sender and receiver unverified counts (``n_<side>_marks``) both equal ``n_false``.
    """
    spark = store.spark
    routed = Router(spark, output).table.read()
    second_counts = SecondCounts(spark, output).counts.read()
    minute_counts = MinuteCounts(spark, output).counts.read()
    stored = LedgerWriter(store).read_added()

    topic_metric = when(col("topic") == VERIFIED_TOPIC, "n_true").otherwise("n_false")
    metrics = (
        routed.select("arrived_at", topic_metric.alias("figure"), lit(1).alias("n"))
        .union(second_counts.select("second_start", lit("n_counted"), "n_all"))
        .union(
            minute_counts.select(
                "minute_start", format_string("n_%s_marks", "side"), "n_unverified"
            )
        )
        .union(stored.select("arrived_at", lit("n_stored"), lit(1)))
    )
    side_metric_names = [f"n_{side}_marks" for side in (SENDER, RECEIVER)]
    totals = [
        expr(f"sum(if(figure = '{name}', n, 0)) AS {name}")
        for name in ("n_true", "n_false", "n_counted", *side_metric_names, "n_stored")
    ]
    return metrics.groupBy(
        period_start("arrived_at", MINUTE).alias("minute_start")
    ).agg(*totals)
