"""Parquet tables with atomic, idempotent writes, so retries never lose or duplicate rows.

Each write is staged in a hidden directory and committed by renaming it into the table as a numbered
*part*, so readers never see a partial write. A part is labeled with the load or micro-batch that
wrote it. The label is an idempotency key: a write that reuses a recent label is skipped. Parts are
immutable and never deleted, but a new part can supersede earlier ones. They are grouped into
*blocks* of 64, and reads and writes list only the few blocks that contain current parts.

Like a streaming checkpoint directory, a table requires a file system with atomic directory renames
and a single writer at a time.
"""

import re
import uuid
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, unix_micros
from pyspark.sql.types import StringType, StructField, StructType

from vouchgraph.functions.times import timestamp_lit, utc_date
from vouchgraph.operators.skew import (
    ROW_GROUP_BYTES,
    estimated_bytes,
    coalesce_if_tiny,
    is_tiny,
    skew_join,
)
from vouchgraph.sources.files import ManagedFolder, list_names, make_folder
from vouchgraph.sources.keys import KeySet, filter_by_keys

_PARTS_PER_BLOCK = 64
_PARTS_PER_MERGE = 8
_LABEL_PATTERN = r"[\w-]+"
_PART_NAME_PATTERN = re.compile(
    rf"part=(\d+)\.from(\d+)\.({_LABEL_PATTERN})\.(-?\d+|open)"
)

# Label prefixes for micro-batch appends, full overwrites and merged parts.
BATCH = "batch"
SNAPSHOT = "snapshot"
_MERGED = "merged"


class Part(NamedTuple):
    """A committed write, which supersedes any earlier parts numbered ``first`` or higher.

    ``until`` is the upper bound on its timestamps, in epoch microseconds.
    """

    number: int
    first: int
    label: str
    until: int | None

    @property
    def folder(self) -> str:
        """The part's directory, relative to the table root."""
        until = "open" if self.until is None else self.until
        block = self.number // _PARTS_PER_BLOCK
        return f"block={block}/part={self.number:010d}.from{self.first}.{self.label}.{until}"

    @property
    def n_writes(self) -> int:
        """The number of parts that this part supersedes, plus itself."""
        return self.number - self.first + 1


def generate_label(prefix: str) -> str:
    """Generate a unique write label with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Table:
    """A directory of parts with a declared schema. Each file is sorted by ``sort_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)

    def parts(self) -> list[Part]:
        """Return all committed parts, oldest first. Avoid in streams: it lists the whole table."""
        return [part for block in self._blocks() for part in self._parts_in(block)]

    def current_parts(self) -> list[Part]:
        """Return the parts not yet superseded. A retention job may delete parts in older blocks."""
        list_parts = cache(self._parts_in)
        current = self._recent_parts()[-1:]
        while current and current[-1].first:
            number = current[-1].first - 1
            [previous] = [
                p for p in list_parts(number // _PARTS_PER_BLOCK) if p.number == number
            ]
            current.append(previous)
        return current[::-1]

    def has(self, label: str) -> bool:
        """Return whether a recent write has this label, checking at least the last 64 writes."""
        return any(part.label == label for part in self._recent_parts())

    def read(self, since: int | None = None) -> DataFrame:
        """Read the table. If ``since`` is given, prune parts known to end before that time."""
        return self._combined(self._scan(self._parts_since(since)))

    def read_part(self, label: str, recent: bool = False) -> DataFrame:
        """Read one write by label. Set ``recent`` for a recent write to avoid a full listing."""
        parts = self._recent_parts() if recent else self.parts()
        return self._scan([part for part in parts if part.label == label]).drop("part")

    def read_after(self, number: int) -> DataFrame:
        """Read the current parts after ``number``. Merged parts may also contain older rows."""
        return self._combined(
            self._scan([p for p in self.current_parts() if p.number > number])
        )

    def append(
        self, df: DataFrame, label: str, until: int | Column | None = None
    ) -> int:
        """Append ``df`` unless ``label`` is already committed, and return the number of rows added.

        ``until`` is the maximum timestamp in ``df``, or the column to compute it from.
        """
        n_rows = self._write(df, label, until)
        if n_rows and label.startswith(BATCH):
            self._merge_newest()
        return n_rows

    def replace(
        self, df: DataFrame, label: str | None = None, until: int | None = None
    ) -> int:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(df, label or generate_label(SNAPSHOT), until, first=0)

    def compact(self) -> None:
        """Compact all current parts into one, with files range-partitioned by ``sort_by``."""
        if len(parts := self.current_parts()) > 1:
            self._supersede(
                parts, self._in_ranges(self._scan(parts)), generate_label("compacted")
            )

    def _merge_newest(self) -> None:
        """Run tiered compaction: merge eight batches into one part, then eight such parts, etc.

        Compaction blocks the stream, so it is skipped if the input exceeds one row group per core.
        """
        max_bytes = self.spark.sparkContext.defaultParallelism * ROW_GROUP_BYTES
        while (
            len(latest_parts := self.current_parts()[-_PARTS_PER_MERGE:])
            == _PARTS_PER_MERGE
        ):
            all_streamed = all(
                part.label.startswith((BATCH, _MERGED)) for part in latest_parts
            )
            if not all_streamed or latest_parts[0].n_writes > latest_parts[-1].n_writes:
                return
            df = self._scan(latest_parts)
            if estimated_bytes(df) > max_bytes:
                return
            df = self._combined(df.coalesce(1)) if is_tiny(df) else self._in_ranges(df)
            self._supersede(latest_parts, df, generate_label(_MERGED))

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        if self.sort_by:
            return self._combined(df).repartitionByRange(
                *self.partition_by, *self.sort_by
            )
        return self._combined(df).hint("rebalance", *self.partition_by)

    def _supersede(self, parts: list[Part], df: DataFrame, label: str) -> None:
        end_times = [part.until for part in parts]
        self._write(
            df, label, None if None in end_times else max(end_times), parts[0].first
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple parts, tagged by a ``part`` column, into the logical table."""
        return df.drop("part")

    def _blocks(self) -> list[int]:
        split_names = (
            name.partition("=") for name in list_names(self.spark, self.path)
        )
        return sorted(
            int(number) for prefix, _, number in split_names if prefix == "block"
        )

    def _parts_in(self, block: int) -> list[Part]:
        names = list_names(self.spark, f"{self.path}/block={block}")
        fields = (
            match.groups()
            for match in map(_PART_NAME_PATTERN.fullmatch, names)
            if match
        )
        return [
            Part(
                int(number), int(first), label, None if until == "open" else int(until)
            )
            for number, first, label, until in fields
        ]

    def _recent_parts(self) -> list[Part]:
        return [part for block in self._blocks()[-2:] for part in self._parts_in(block)]

    def _parts_since(self, since: int | None) -> list[Part]:
        return [
            part
            for part in self.current_parts()
            if since is None or part.until is None or part.until >= since
        ]

    def _scan(self, parts: list[Part]) -> DataFrame:
        schema = StructType([*self.schema, StructField("part", StringType())])
        reader = self.spark.read.schema(schema)
        if parts:
            reader = reader.option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{part.folder}" for part in parts))
        return df.selectExpr(*schema.names)

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return df.selectExpr(*casts)

    def _write(
        self,
        df: DataFrame,
        label: str,
        until: int | Column | None,
        first: int | None = None,
    ) -> int:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', not {label!r}"
            )
        recent_parts = self._recent_parts()
        if any(part.label == label for part in recent_parts):
            return 0

        df = self._stored_columns(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        metrics = (
            {"until": F.max(unix_micros(until))} if isinstance(until, Column) else {}
        )
        staging_dir = ManagedFolder(self.spark, self.path, "_pending")
        write_stats = {"until": until} | staging_dir.write(
            df, self.partition_by, **metrics
        )
        if write_stats["n_rows"] or first is not None:
            number = recent_parts[-1].number + 1 if recent_parts else 0
            part = Part(
                number, number if first is None else first, label, write_stats["until"]
            )
            make_folder(self.spark, f"{self.path}/{part.folder}".rpartition("/")[0])
            staging_dir.publish(f"{self.path}/{part.folder}")
        else:
            staging_dir.remove()
        return write_stats["n_rows"]


class TopicTable(Table):
    """A table that streams read as a topic. Auto-compaction is disabled to avoid redelivery."""

    def _merge_newest(self) -> None:
        return


class CountTable(Table):
    """A table of counts by key. Each write stores only its increments, which are summed on read.

    With ``by_date``, the first key is a timestamp and the table is partitioned by its UTC ``date``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: str,
        counts: list[str],
        by_date: bool = False,
    ):
        columns = [
            keys,
            *(f"{name} bigint" for name in counts),
            *["date date"] * by_date,
        ]
        super().__init__(spark, path, ", ".join(columns), ["date"] if by_date else [])
        self.counts = counts
        self.keys = [name for name in self.schema.names if name not in counts]
        self.sort_by = self.keys[:1]

    def read(self, since: int | None = None) -> DataFrame:
        """Return total counts per key. If partitioned by date, exclude rows before ``since``."""
        increments_df = self._scan(self._parts_since(since))
        if since is not None and self.partition_by:
            start = timestamp_lit(since)
            increments_df = increments_df.filter(col("date") >= utc_date(start))
            increments_df = increments_df.filter(col(self.keys[0]) >= start)
        return self._combined(coalesce_if_tiny(increments_df))

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.keys).agg(
            *(F.sum(name).alias(name) for name in self.counts)
        )

    def _stored_columns(self, df: DataFrame) -> DataFrame:
        if self.partition_by:
            df = df.withColumn("date", utc_date(self.keys[0]))
        return super()._stored_columns(df)


class KeyedTable(Table):
    """A merge-on-read table: appends are upserts, and reads return the latest row per key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema, sort_by=keys)
        self.keys = list(keys)

    def read(
        self, since: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key. ``matching`` filters on the first key, an integer."""
        versions_df = self._scan(self._parts_since(since))
        if matching is not None:
            versions_df = filter_by_keys(versions_df, matching, self.keys[0])
        return self._combined(versions_df)

    def _combined(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in self.schema.names if name not in self.keys))
        latest_df = df.groupBy(self.keys).agg(max_by(values, "part").alias("newest"))
        return latest_df.select(*self.keys, "newest.*").select(self.schema.names)


class UserTable(Table):
    """A report table that supports lookups and partial refreshes by user.

    Files are sorted by ``user_id``, so a lookup reads at most a few pages per file.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, sort_by=["user_id"])

    def publish(self, df: DataFrame, only: DataFrame | None = None) -> None:
        """Overwrite the report, or just the users in ``only``, deleting any absent from ``df``.

        Both cases write a full snapshot, so no merging is needed on read.
        """
        if only is not None:
            refreshed_users_df = only.select("user_id").distinct()
            unchanged_df = skew_join(
                self.read_users(), refreshed_users_df, "user_id", "left_anti"
            )
            df = unchanged_df.unionByName(self._stored_columns(df))
        self.replace(df)

    def read_users(self, users: KeySet | None = None) -> DataFrame:
        """Read the rows for the given users, or all rows if ``users`` is None."""
        parts = self.current_parts()
        if any(part.label.startswith("refresh") for part in parts):
            raise ValueError(
                f"{self.path} holds refreshes of an older layout: publish it in full"
            )
        df = self._scan(parts).drop("part")
        return users.pick(df) if users else df
