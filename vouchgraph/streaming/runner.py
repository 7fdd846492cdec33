"""Running a stream of deliveries through decoding and a judge into any number of sinks.

Verification takes several joins and aggregations, so it runs inside ``foreachBatch``, with the same
operators as in batch jobs. Sinks keep their state in tables rather than behind a watermark. That is
why nothing is ever dropped as late, and why one busy account's state is not tied to one task.
Every write carries the batch's label, which makes a replayed batch harmless.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, unix_micros

from vouchgraph.functions.payments import UNVERIFIED_TOPIC, VERIFIED_TOPIC
from vouchgraph.graph.hops import MAX_HOPS, verify_payments
from vouchgraph.graph.index import FriendGraph
from vouchgraph.operators import ingest
from vouchgraph.operators.skew import fits_broadcast, coalesce_if_tiny
from vouchgraph.session import run_concurrently, overridden
from vouchgraph.sources.scratch import (
    materialize,
    get_observed_metric,
    count_rows,
    scratch_scope,
)
from vouchgraph.sources.tables import BATCH
from vouchgraph.sources.topics import Source

Transform = Callable[[DataFrame], DataFrame]

# Shuffling the friend lists of so many users costs about what a pinned graph adds to one delivery.
_USERS_SHUFFLED_PER_DELIVERY = 16


@dataclass(frozen=True)
class Batch:
    """One micro-batch.

    ``deliveries`` are its decoded rows, and ``verdicts`` the routable ones as judged. Their
    arrivals lie from ``first_arrival`` to ``last_arrival``, in epoch microseconds.
    """

    label: str
    deliveries: DataFrame
    verdicts: DataFrame
    first_arrival: int
    last_arrival: int


class Sink(ABC):
    """Something that a stream keeps up to date.

    A stream decodes only the two parties and drops the payload, unless a sink says that it
    ``reads_payments``, with all their fields and reasons, or ``reads_payloads``.
    """

    reads_payments = False
    reads_payloads = False

    @abstractmethod
    def write(self, batch: Batch) -> None:
        """Take in a batch. After a failure the same batch comes again and must count once."""

    def has_written(self, label: str) -> bool:
        """Whether every output is known to hold a batch, so that writing it would do nothing."""
        return False

    def close(self) -> None:
        """Free whatever is held between batches. The stream may later be resumed."""


def verify_stream(
    source: Source,
    graph: FriendGraph,
    sinks: Sequence[Sink],
    progress: str,
    max_hops: int = MAX_HOPS,
) -> None:
    """Verify each routable delivery against a graph that stays fixed during the stream.

    A pinned graph stays in place, but the batch is written down and shuffled several times for each
    join. That pays only for a batch far smaller than the graph, so the first such batch pins it.
    """
    n_users = count_rows(graph.users)
    with ExitStack() as held:
        pinned = cache(lambda: held.enter_context(graph.pinned()))

        def judge(deliveries: DataFrame) -> DataFrame:
            stays = not fits_broadcast(graph.shards) and (
                count_rows(deliveries) * _USERS_SHUFFLED_PER_DELIVERY < n_users
            )
            return verify_payments(deliveries, pinned() if stays else graph, max_hops)

        consume(source, sinks, progress, judge)


def consume_verdicts(source: Source, sinks: Sequence[Sink], progress: str) -> None:
    """Read the two verdict topics, taking each delivery's verdict from its topic."""

    def by_topic(deliveries: DataFrame) -> DataFrame:
        routed = deliveries.filter(col("topic").isin(VERIFIED_TOPIC, UNVERIFIED_TOPIC))
        return routed.withColumn("verified", col("topic") == VERIFIED_TOPIC)

    consume(source, sinks, progress, by_topic)


def consume(
    source: Source,
    sinks: Sequence[Sink],
    progress: str,
    judge: Transform = lambda rows: rows,
) -> None:
    """Decode each batch once, ``judge`` its routable deliveries, and write all sinks at once."""
    whole_payments = any(sink.reads_payments for sink in sinks)
    keep_payloads = any(sink.reads_payloads for sink in sinks)

    def decode(deliveries: DataFrame) -> DataFrame:
        decoded = (
            ingest.classify_lines(deliveries)
            if whole_payments
            else ingest.filter_routable(deliveries)
        )
        return decoded if keep_payloads else decoded.drop("payload")

    def handle(decoded: DataFrame, label: str) -> None:
        if all(sink.has_written(label) for sink in sinks):
            return
        arrival = unix_micros("arrived_at")
        rows = materialize(decoded, first=F.min(arrival), last=F.max(arrival))
        if not count_rows(rows):
            return
        span = get_observed_metric(rows, "first"), get_observed_metric(rows, "last")
        rows = coalesce_if_tiny(rows)
        routable = rows.filter(isnull("routing_reason")) if whole_payments else rows
        batch = Batch(label, rows, judge(routable), *span)
        run_concurrently(
            rows.sparkSession, *(partial(sink.write, batch) for sink in sinks)
        )

    try:
        run_stream(source, decode, handle, progress)
    finally:
        for sink in sinks:
            sink.close()


def run_stream(
    source: Source,
    transform: Transform,
    handle: Callable[[DataFrame, str], object],
    progress: str,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a streaming query from its saved ``progress``, handing on each batch with its label.

    ``settings`` apply to this query alone, which copies the session's when it starts.
    """

    def with_label(rows: DataFrame, batch_id: int) -> None:
        # The query's id is saved with its progress, so batches of a new stream get new labels.
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handle(rows, f"{BATCH}-{query_id}-{batch_id}")
        source.batch_done()

    deliveries = source.stream()
    writer = (
        transform(deliveries)
        .writeStream.outputMode(output_mode)
        .foreachBatch(with_label)
    )
    with overridden(deliveries.sparkSession, settings or {}):
        query = writer.trigger(**source.trigger()).start(checkpointLocation=progress)
    try:
        source.wait_for(query)
    finally:
        query.stop()
