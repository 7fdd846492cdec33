"""Join and partitioning helpers that keep tasks balanced under key skew."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from vouchgraph.sources.scratch import materialize

TASK_ROWS_SETTING = "spark.vouchgraph.taskRows"
_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 500_000

# Hot keys are detected by sampling. Missing one affects performance, not correctness.
_SAMPLE_FRACTION = 0.01
_MIN_HOT_KEY_SAMPLES = 10
_MAX_HOT_KEYS = 200

_TINY_BYTES = 64 * 1024

# A hash table can't spill, and takes up to ten times the stored size of its rows.
_MOST_HASHED_BYTES_PER_TASK = 32 * 1024 * 1024

_COPIES_PER_CHUNK = 1_024
_BIGINT_TYPE_PATTERN = re.compile(r"bigint|struct<(\w+:bigint,?)+>")

# Text is stored compressed and is expensive to parse, so even a small input justifies a task.
_STORED_BYTES_PER_TASK = 128 * 1024

# Typical size of a Parquet row group, the unit at which a file can be split.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(df: DataFrame, n_rows: int) -> int:
    """Choose a partition count for ``n_rows`` that keeps the cores busy and bounds rows per task."""
    spark = df.sparkSession
    rows_per_core = math.ceil(n_rows / spark.sparkContext.defaultParallelism)
    default_rows = min(max(rows_per_core, _MIN_TASK_ROWS), _MAX_TASK_ROWS)
    return max(
        math.ceil(n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(default_rows)))), 1
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: exact for files and caches, inflated after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def with_shuffle_hash_hint(table: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a stored ``table`` with one row per key.

    The probe side is then streamed instead of buffered and sorted. The hint is skipped if the table
    can be broadcast, or if its partitions are large enough to need a join that can spill.
    """
    too_large = (
        estimated_bytes(table)
        > get_shuffle_partitions(table) * _MOST_HASHED_BYTES_PER_TASK
    )
    return table if too_large or fits_broadcast(table) else table.hint("shuffle_hash")


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is so small that shuffle overhead outweighs the gain in parallelism."""
    return estimated_bytes(df) < _TINY_BYTES


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny ``df`` to one partition so that grouping and ranking need no shuffle."""
    return df.coalesce(1) if is_tiny(df) else df


def ensure_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition a text scan that has too few splits for the cores. Large scans are unchanged."""
    if lines.isStreaming:
        return lines
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(lines)
    n_partitions = min(n_cores, size_bytes // _STORED_BYTES_PER_TASK)
    if n_partitions > 2 * (
        1 + size_bytes // ROW_GROUP_BYTES
    ) and n_partitions > 2 * len(lines.inputFiles()):
        return lines.repartition(n_partitions)
    return lines


def skew_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``table`` with far fewer rows per key (left, inner, semi or anti).

    A table within the broadcast threshold is broadcast. Otherwise, rows with hot keys are salted
    across all partitions, and the table's rows for those keys are replicated once per salt.
    Hot key detection reads ``df`` an extra time, so it should be a scan or materialized.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return df.join(broadcast(table), keys, how)
    hot_keys = [] if is_tiny(df) else _hot_key_hashes(df, keys)
    if not hot_keys:
        return df.join(table, keys, how)

    n_salts = when(
        xxhash64(*keys).isin(hot_keys), 4 * get_shuffle_partitions(df)
    ).otherwise(1)
    replicated = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return _add_salt(df, n_salts).join(replicated, [*keys, "_salt"], how).drop("_salt")


def skew_join_cached(
    df: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join like :func:`skew_join` without shuffling ``table``, which is cached in ``keys`` order.

    A regular join would send all rows of a key to the one partition that holds it, where AQE skew
    handling can't split them. Instead, look up each distinct key and salt once, then join the
    matches back to the salted rows.
    """
    salted_keys = [*keys, "_salt"]
    salted = materialize(_add_salt(df, lit(8 * get_shuffle_partitions(df))))
    matches = salted.select(salted_keys).distinct().join(table, keys)
    repartitioned = salted.repartition(get_shuffle_partitions(df), *salted_keys)
    return repartitioned.join(matches, salted_keys, how).drop("_salt")


def _add_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    """Add a salt that is stable across task retries. The partition id spreads out duplicate rows."""
    id_columns = [
        name for name, dtype in df.dtypes if _BIGINT_TYPE_PATTERN.fullmatch(dtype)
    ]
    return df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *id_columns), n_salts)
    )


def has_hot_key(df: DataFrame, keys: list[str]) -> Column:
    """Return a predicate for rows with a hot key. Hot key detection reads ``df`` an extra time."""
    return xxhash64(*keys).isin(_hot_key_hashes(df, keys))


def _hot_key_hashes(df: DataFrame, keys: list[str]) -> list[int]:
    sample = df.select(xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    hot_key_counts = (
        sample.groupBy("key").count().filter(col("count") >= _MIN_HOT_KEY_SAMPLES)
    )
    return [
        row.key for row in hot_key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]


def replicate_rows(df: DataFrame, n: Column, index_column: str) -> DataFrame:
    """Replicate each row ``n`` times (at least once), indexed from 0, spreading large ``n`` over tasks."""
    chunk_starts = explode(sequence(lit(0), n - 1, lit(_COPIES_PER_CHUNK)))
    chunks = df.withColumn(index_column, chunk_starts).repartition(
        get_shuffle_partitions(df)
    )
    chunk_end = least(col(index_column) + _COPIES_PER_CHUNK, n) - 1
    return chunks.withColumn(index_column, explode(sequence(index_column, chunk_end)))
