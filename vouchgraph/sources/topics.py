"""Message topics backed by Kafka, or emulated with directories of Parquet files."""

import math
from abc import ABC, abstractmethod
from collections import deque
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    regexp_extract,
    shiftleft,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from vouchgraph import schemas
from vouchgraph.operators.skew import estimated_bytes, ensure_parallelism
from vouchgraph.sources.files import ManagedFolder, list_names, make_folder
from vouchgraph.sources.tables import generate_label

KAFKA_SCHEME = "kafka://"

_PARTITION_BITS = 16
_REPLAY_BYTES_PER_CORE = 128 * 1024 * 1024
_MAX_REPLAY_BATCHES = 200
_SAMPLES_PER_BATCH = 200
_ARRIVAL_SORT_KEY = "(unix_micros(arrived_at), delivery_id)"


class Source(ABC):
    """Base class for the input source of a streaming job.

    With a trigger ``interval``, such as ``"1 second"``, the job polls for new data indefinitely.
    Without one, it processes the data available at startup and then stops.
    """

    interval: str | None = None

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the deliveries as a streaming DataFrame."""

    def trigger(self) -> dict:
        """Return the keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

    def batch_done(self) -> None:
        """Hook called after all sinks have written a micro-batch."""

    def wait_for(self, query: StreamingQuery) -> None:
        """Block until the query finishes processing, raising its exception if it fails."""
        query.awaitTermination()


@dataclass
class Topic(Source):
    """Streaming source for ``kafka://host:port/topic[,topic]`` or a recursively read directory.

    ``max_per_batch`` limits the number of Kafka messages or files per micro-batch.
    """

    spark: SparkSession
    location: str
    max_per_batch: int | None = None
    interval: str | None = None

    def stream(self) -> DataFrame:
        if not is_kafka(self.location):
            return self._from_folder()
        options = build_kafka_read_options(self.location, self.max_per_batch)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _from_folder(self) -> DataFrame:
        make_folder(self.spark, self.location)
        reader = self.spark.readStream.schema(schemas.ROUTED_DELIVERIES)
        if self.max_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_per_batch)
        deliveries_df = reader.parquet(self.location, recursiveFileLookup=True)
        topic_from_path = regexp_extract(
            "_metadata.file_path", "/topic=([^/]+)/[^/]+$", 1
        )
        return deliveries_df.withColumn("topic", coalesce("topic", topic_from_path))


class Replay(Source):
    """Source that replays recorded deliveries to a topic directory in batches, in arrival order.

    It uses ``n_batches`` batches, or more if a batch would exceed one input split per core. Each is
    published only after the previous one is written, so a failed job reprocesses the same batch.
    """

    def __init__(self, df: DataFrame, topic_dir: str, n_batches: int = 2):
        self.topic = Topic(df.sparkSession, topic_dir)
        self._staging = ManagedFolder(self.topic.spark, topic_dir, "_staging")
        boundary_flags = [
            f"int({_ARRIVAL_SORT_KEY} >= ({ts}L, {id_}L))"
            for ts, id_ in _cuts(df, n_batches)
        ]
        batch_id = expr(f"lpad(string({' + '.join(['0', *boundary_flags])}), 6, '0')")
        self._staging.write(
            ensure_parallelism(df).withColumn("batch", batch_id), partition_by=["batch"]
        )
        names = list_names(self.topic.spark, self._staging.path)
        self._waiting = deque(name for name in names if name.startswith("batch="))
        self.n_batches = len(self._waiting)
        self.batch_done()

    def stream(self) -> DataFrame:
        return self.topic.stream()

    def trigger(self) -> dict:
        return {"processingTime": "0 seconds"}

    def batch_done(self) -> None:
        if self._waiting:
            destination = f"{self.topic.location}/{generate_label('replayed')}"
            self._staging.publish(destination, child=self._waiting.popleft())

    def wait_for(self, query: StreamingQuery) -> None:
        query.processAllAvailable()


def _cuts(df: DataFrame, n_batches: int) -> set[tuple[int, int]]:
    """Return the (arrival time, delivery ID) boundaries that start roughly equal-sized batches."""
    if df.inputFiles():
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        required_batches = math.ceil(
            estimated_bytes(df) / (n_cores * _REPLAY_BYTES_PER_CORE)
        )
        n_batches = max(n_batches, min(required_batches, _MAX_REPLAY_BATCHES))
    if n_batches == 1:
        return set()
    randomized_df = df.orderBy(xxhash64("delivery_id")).selectExpr(_ARRIVAL_SORT_KEY)
    sample = sorted(
        tuple(key) for (key,) in randomized_df.take(_SAMPLES_PER_BATCH * n_batches)
    )
    return {sample[i * len(sample) // n_batches] for i in range(1, n_batches) if sample}


def is_kafka(location: str) -> bool:
    """Return whether ``location`` is a Kafka URL rather than a directory path."""
    return location.startswith(KAFKA_SCHEME)


def build_kafka_write_options(location: str) -> dict[str, str]:
    """Build the connector options for the brokers at ``kafka://host:port[,host:port]``."""
    servers = location.removeprefix(KAFKA_SCHEME).partition("/")[0]
    if not is_kafka(location) or not servers:
        raise ValueError(f"{location!r} names no broker; write {KAFKA_SCHEME}host:port")
    return {"kafka.bootstrap.servers": servers}


def build_kafka_read_options(
    location: str, max_per_batch: int | None = None
) -> dict[str, str]:
    """Build the options to read ``kafka://host:port/topic[,topic]`` from the earliest offsets."""
    topics = location.removeprefix(KAFKA_SCHEME).partition("/")[2]
    if not topics:
        raise ValueError(
            f"{location!r} names no topic; write {KAFKA_SCHEME}host:port/topic"
        )
    options = build_kafka_write_options(location) | {
        "subscribe": topics,
        "startingOffsets": "earliest",
    }
    if max_per_batch:
        options["maxOffsetsPerTrigger"] = str(max_per_batch)
    return options


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to deliveries. Offset and partition form an ID unique to the topic."""
    return records_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("delivery_id"),
        col("timestamp").alias("arrived_at"),
        "topic",
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(routed_df: DataFrame) -> DataFrame:
    """Convert routed deliveries to Kafka records, leaving the payload unchanged."""
    return routed_df.select("topic", col("payload").alias("value"))


def send_to_kafka(routed_df: DataFrame, location: str) -> None:
    """Send each payload to the Kafka topic in its ``topic`` column, with at-least-once delivery."""
    to_kafka_records(routed_df).write.format("kafka").options(
        **build_kafka_write_options(location)
    ).save()
