"""Stateful sinks that detect fraud patterns across micro-batches.

Each sink logs a subset of the verdict columns and reads back only the time range relevant to the
current batch, so per-batch cost scales with recent traffic rather than the stream's full history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, unix_micros

from vouchgraph.functions.payments import explode_parties
from vouchgraph.functions.times import timestamp_lit
from vouchgraph.models.fraud import LOOKBACK, FraudModel, payment_features
from vouchgraph.operators import live_patterns
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.keys import KeySet
from vouchgraph.sources.scratch import materialize, get_observed_metric
from vouchgraph.sources.tables import KeyedTable, Table
from vouchgraph.streaming.runner import Batch, Sink

_VERDICT_SCHEMA = "delivery_id bigint, arrived_at timestamp, from_id bigint, to_id bigint, verified boolean"


class _RecentVerdicts:
    """Append-only verdict log that holds a sink's state across batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _VERDICT_SCHEMA)

    def add(self, batch: Batch, only_unverified: bool = False) -> None:
        verdicts = (
            batch.verdicts.filter(~col("verified"))
            if only_unverified
            else batch.verdicts
        )
        self._table.append(verdicts, batch.label, until=batch.last_arrival)

    def since(self, min_arrival: int) -> DataFrame:
        return self._table.read(min_arrival).filter(
            col("arrived_at") >= timestamp_lit(min_arrival)
        )


class BurstAlerts(Sink):
    """Alerts on bursts of unverified deliveries from a single sender.

    An unverified delivery triggers an alert if its sender has at least ``threshold`` unverified
    deliveries, including this one, in the trailing window of length ``span``. Batches must be
    processed in arrival order because alerts are never updated.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        threshold: int = 3,
        span: int = live_patterns.BURST_SPAN,
    ):
        schema = (
            "delivery_id bigint, user_id bigint, arrived_at timestamp, n_recent bigint"
        )
        self.table = Table(spark, f"{output_dir}/burst_alerts", schema)
        self._log = _RecentVerdicts(spark, f"{output_dir}/burst_alerts_state")
        self.threshold, self.span = threshold, span

    def write(self, batch: Batch) -> None:
        self._log.add(batch, only_unverified=True)
        recent_verdicts = self._log.since(batch.first_arrival - self.span)
        alerts = (
            live_patterns.with_recent_count(recent_verdicts, self.span)
            .filter(col("n_recent") >= self.threshold)
            .join(batch.deliveries.select("delivery_id"), "delivery_id", "left_semi")
            .withColumnRenamed("from_id", "user_id")
        )
        self.table.append(alerts, batch.label, until=batch.last_arrival)


class SenderSessions(Sink):
    """Sessionizes deliveries by sender and stores both open and closed sessions.

    A late delivery may extend or merge existing sessions.
    """

    _COUNTS = ("n_deliveries", "n_unverified", "n_receivers")

    def __init__(
        self, spark: SparkSession, output_dir: str, gap: int = live_patterns.SESSION_GAP
    ):
        schema = (
            "user_id bigint, session_start timestamp, session_end timestamp, "
            + ", ".join(f"{name} bigint" for name in self._COUNTS)
        )
        self.table = KeyedTable(
            spark, f"{output_dir}/sessions", schema, ["user_id", "session_start"]
        )
        self._log = _RecentVerdicts(spark, f"{output_dir}/sessions_state")
        self.gap = gap

    def read(
        self, since: int | None = None, filter_keys: DataFrame | None = None
    ) -> DataFrame:
        """Return sessions, excluding the zero-count tombstones left by session merges."""
        return self.table.read(since, filter_keys).filter(col("n_deliveries") > 0)

    def write(self, batch: Batch) -> None:
        self._log.add(batch)
        cutoff = batch.first_arrival - self.gap
        senders = materialize(
            batch.verdicts.select(col("from_id").alias("user_id")).distinct()
        )
        reopened_sessions = materialize(
            self.read(cutoff, senders).filter(
                col("session_end") >= timestamp_lit(cutoff)
            ),
            first=least(F.min(unix_micros("session_start")), lit(batch.first_arrival)),
            last=greatest(F.max(unix_micros("session_end")), lit(batch.last_arrival)),
        )

        starts = senders.withColumn("session_start", timestamp_lit(batch.first_arrival))
        starts = starts.unionByName(reopened_sessions.select(starts.columns))
        min_starts = (
            starts.groupBy("user_id")
            .agg(F.min("session_start"))
            .toDF("from_id", "start")
        )
        recent_verdicts = self._log.since(
            get_observed_metric(reopened_sessions, "first")
        )
        joined = skew_join(recent_verdicts, materialize(min_starts), "from_id", "inner")
        affected = materialize(
            joined.filter("arrived_at >= start").drop("start", "delivery_id")
        )
        sessions = live_patterns.sender_sessions(affected, self.gap)

        tombstones = reopened_sessions.withColumns(
            {name: lit(0) for name in self._COUNTS}
        )
        agg_exprs = [F.max(name).alias(name) for name in ("session_end", *self._COUNTS)]
        upserts = (
            sessions.unionByName(tombstones).groupBy(self.table.keys).agg(*agg_exprs)
        )
        self.table.append(
            upserts, batch.label, until=get_observed_metric(reopened_sessions, "last")
        )


class ForwardedPayments(Sink):
    """Matches unverified deliveries to the subsequent payment in which the receiver forwards them."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        span: int = live_patterns.FORWARDING_SPAN,
    ):
        schema = (
            "delivery_id bigint, from_id bigint, to_id bigint, "
            "next_delivery_id bigint, next_to_id bigint"
        )
        self.table = KeyedTable(
            spark, f"{output_dir}/forwarded", schema, keys=["delivery_id"]
        )
        self._log = _RecentVerdicts(spark, f"{output_dir}/forwarded_state")
        self.span = span

    def write(self, batch: Batch) -> None:
        self._log.add(batch)
        recent_verdicts = self._log.since(batch.first_arrival - self.span)
        matches = live_patterns.forwarded_payments(recent_verdicts, self.span)
        new_matches = matches.filter(
            col("next_arrived_at") >= timestamp_lit(batch.first_arrival)
        )
        self.table.append(new_matches, batch.label)


class FraudScores(Sink):
    """Scores each unverified delivery using its message and both parties' recent stream activity."""

    reads_payments = True

    def __init__(self, spark: SparkSession, output_dir: str, model: FraudModel):
        schema = (
            "delivery_id bigint, arrived_at timestamp, from_id bigint, to_id bigint, "
            "sender_sent_burst bigint, receiver_received_burst bigint, score double"
        )
        self.table = Table(spark, f"{output_dir}/fraud_scores", schema)
        self._log = _RecentVerdicts(spark, f"{output_dir}/fraud_scores_state")
        self.model = model

    def write(self, batch: Batch) -> None:
        self._log.add(batch, only_unverified=True)
        event_cols = {"id": col("delivery_id"), "at": unix_micros("arrived_at")}
        unverified = materialize(
            batch.verdicts.filter(~col("verified")).withColumns(event_cols)
        )
        parties = KeySet(unverified.select(explode_parties()), "user_id")
        recent_verdicts = self._log.since(batch.first_arrival - LOOKBACK).withColumns(
            event_cols
        )
        scored = self.model.score(
            payment_features(unverified, recent_verdicts, parties)
        )
        self.table.append(scored, batch.label, until=batch.last_arrival)
