"""Aggregation sinks for the verifier's counters and the live dashboards built on them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    percentile_approx,
    unix_micros,
    when,
    window,
)

from vouchgraph import schemas
from vouchgraph.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_div,
    timestamp_lit,
    period_start,
    to_datetime,
)
from vouchgraph.operators import counters, ingest
from vouchgraph.sources.store import open_minute_count_table, open_second_count_table
from vouchgraph.sources.tables import CountTable, KeyedTable, Table
from vouchgraph.sources.topics import Source
from vouchgraph.streaming.runner import Batch, Sink, run_stream

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


class SecondCounts(Sink):
    """Counts total and verified deliveries per second of arrival time."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.counts = open_second_count_table(spark, output_dir)

    def write(self, batch: Batch) -> None:
        second_counts = counters.second_counts(batch.verdicts)
        self.counts.append(second_counts, batch.label, until=col("second_start"))

    def has_written(self, label: str) -> bool:
        return self.counts.has(label)


class VolumeSeries(SecondCounts):
    """Updates per-second counts and publishes a volume time series after each batch.

    The series ends at the latest second that has a count.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        seconds: int = counters.SERIES_SECONDS,
    ):
        super().__init__(spark, output_dir)
        schema = (
            "second_start timestamp, epoch_ms bigint, n_all bigint, n_verified bigint"
        )
        self.table = Table(spark, f"{output_dir}/volume_series", schema)
        self.seconds = seconds

    def write(self, batch: Batch) -> None:
        super().write(batch)
        if end_times := [
            part.until for part in self.counts.current_parts() if part.until is not None
        ]:
            recent_counts = self.counts.read(
                since=max(end_times) - self.seconds * SECOND
            )
            series = counters.volume_series(
                recent_counts, to_datetime(max(end_times)), self.seconds
            )
            self.table.replace(series, batch.label)

    def has_written(self, label: str) -> bool:
        return super().has_written(label) and self.table.has(label)


class MinuteCounts(Sink):
    """Counts unverified deliveries per minute of arrival time, for each sender and each receiver."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.counts = open_minute_count_table(spark, output_dir)

    def write(self, batch: Batch) -> None:
        self.counts.append(
            counters.minute_counts(batch.verdicts), batch.label, batch.last_arrival
        )

    def has_written(self, label: str) -> bool:
        return self.counts.has(label)


class SlidingRankings(MinuteCounts):
    """Updates per-minute counts and recomputes rankings for sliding windows a batch overlaps."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        minutes: int = counters.RANKING_MINUTES,
        limit: int = counters.RANKING_LENGTH,
    ):
        super().__init__(spark, output_dir)
        self.table = KeyedTable(
            spark,
            f"{output_dir}/rankings",
            "window_start timestamp, side string, rank_no int, user_id bigint, n_unverified bigint",
            keys=["window_start", "side", "rank_no"],
        )
        self.minutes, self.limit = minutes, limit

    def write(self, batch: Batch) -> None:
        super().write(batch)
        min_start, _ = counters.trailing_periods(
            to_datetime(batch.first_arrival), MINUTE, self.minutes
        )
        recent_counts = self.counts.read(since=min_start)
        rankings = counters.sliding_top_unverified(
            recent_counts, self.minutes, self.limit
        )
        is_affected = col("window_start").between(
            timestamp_lit(min_start), timestamp_lit(batch.last_arrival)
        )
        self.table.append(
            rankings.filter(is_affected), batch.label, until=batch.last_arrival
        )

    def has_written(self, label: str) -> bool:
        return super().has_written(label) and self.table.has(label)


class EventTimeCounts(Sink):
    """Counts deliveries per minute of event time and writes late arrivals to a separate table."""

    reads_payments = reads_payloads = True

    def __init__(
        self, spark: SparkSession, output_dir: str, allowed_delay: int = MINUTE
    ):
        key_schema = "minute_start timestamp"
        count_cols = ["n_on_time", "n_verified", "n_late"]
        self.counts = CountTable(
            spark, f"{output_dir}/event_time_counts", key_schema, count_cols
        )
        late_schema = f"{schemas.DELIVERIES}, ts timestamp, verified boolean"
        self.late = Table(spark, f"{output_dir}/late_deliveries", late_schema)
        self.allowed_delay = allowed_delay

    def write(self, batch: Batch) -> None:
        timestamped = batch.verdicts.filter(isnotnull("ts"))
        is_late = _arrival_delay_micros() > self.allowed_delay
        minute_counts = timestamped.groupBy(
            period_start("ts", MINUTE).alias("minute_start")
        ).agg(
            count_if(~is_late).alias("n_on_time"),
            count_if(~is_late & col("verified")).alias("n_verified"),
            count_if(is_late).alias("n_late"),
        )
        self.counts.append(minute_counts, batch.label)
        self.late.append(
            timestamped.filter(is_late), batch.label, until=batch.last_arrival
        )


class FileCounts(Sink):
    """Counts verdicts per archive file."""

    def __init__(self, spark: SparkSession, output_dir: str):
        count_cols = ["n_routable", "n_verified", "n_unverified"]
        self.counts = CountTable(
            spark, f"{output_dir}/file_counts", "source_file string", count_cols
        )

    def write(self, batch: Batch) -> None:
        file_counts = batch.verdicts.groupBy("source_file").agg(
            count("*").alias("n_routable"),
            count_if("verified").alias("n_verified"),
            count_if(~col("verified")).alias("n_unverified"),
        )
        self.counts.append(file_counts, batch.label)


def _arrival_delay_micros() -> Column:
    return unix_micros("arrived_at") - unix_micros("ts")


def feed_health(deliveries: DataFrame) -> DataFrame:
    """Compute complete and rejected delivery counts and delay quantiles per minute of arrival time.

    No graph is required, so on a stream this is a plain windowed aggregation. State is one small
    quantile sketch per minute regardless of traffic, so no watermark is needed and late data is
    never dropped.
    """
    delay_ms = when(isnull("reason"), floor_div(_arrival_delay_micros(), MILLISECOND))
    metrics = (
        ingest.classify_lines(deliveries)
        .withColumn("delay_ms", delay_ms)
        .groupBy(window("arrived_at", "1 minute"))
        .agg(
            count("delay_ms").alias("n_complete"),
            count_if(isnull("delay_ms")).alias("n_rejected"),
            percentile_approx("delay_ms", list(DELAY_QUANTILES.values()), 1_000).alias(
                "delays"
            ),
        )
    )
    quantiles = [
        f"get(delays, {index}) AS {name}" for index, name in enumerate(DELAY_QUANTILES)
    ]
    return metrics.selectExpr(
        "window.start minute_start", "n_complete", "n_rejected", *quantiles
    )


def open_feed_health_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table maintained by :func:`monitor_feed_health`."""
    metric_schema = ", ".join(
        f"{name} bigint" for name in ("n_complete", "n_rejected", *DELAY_QUANTILES)
    )
    schema = f"minute_start timestamp, {metric_schema}"
    return KeyedTable(spark, f"{output_dir}/feed_health", schema, keys=["minute_start"])


def monitor_feed_health(
    spark: SparkSession, source: Source, output_dir: str, checkpoint_dir: str
) -> KeyedTable:
    """Run a streaming query that upserts :func:`feed_health` metrics into a table."""
    table = open_feed_health_table(spark, output_dir)
    # Use few shuffle partitions: every state store partition commits on every batch, and only a
    # few one-minute windows are active at a time.
    spark_conf = {"spark.sql.shuffle.partitions": "4"}
    run_stream(source, feed_health, table.append, checkpoint_dir, "update", spark_conf)
    return table
