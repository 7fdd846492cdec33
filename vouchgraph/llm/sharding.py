"""Shard assignment using Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled
round-robin, with each shard taking the next free slot in its permutation. Slot counts therefore
differ by at most one, and adding or removing a shard moves few documents between the others. The
table depends only on the shard names. It is broadcast, so assigning a document takes one hash and
one lookup, with no shuffle.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

from vouchgraph.llm.rows import pack_columns, unpack_columns

TABLE_SIZE = 65_537

# Limits the size of the broadcast lookup table.
_MAX_TABLE_SIZE = 2**21


def assign_shards(
    docs: DataFrame,
    shards: int | Sequence[str],
    key: Sequence[str] = ("doc_id",),
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add the ``slot`` that each row's ``key`` columns hash to and the ``shard`` it maps to.

    ``shards`` is a list of shard names or a shard count. For stable assignments, keep
    ``table_size`` fixed at 100 times the maximum expected shard count. Rows with equal keys, such
    as duplicate rows or null ids, go to the same shard. Only the key columns are read. All input
    columns pass through, except that existing ``slot`` and ``shard`` columns are overwritten.
    Empty input produces empty output.
    """
    packed_df = pack_columns(
        docs, slot=pmod(xxhash64(*key), lit(table_size)).cast("int")
    )
    lookup_df = _slot_table(docs.sparkSession, shard_names(shards), table_size)
    return unpack_columns(
        packed_df.join(broadcast(lookup_df), "slot", "left"), "slot", "shard"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows as Parquet to a new directory, with one ``shard=<name>`` partition per shard.

    Large shards are split across multiple write tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_names(shards: int | Sequence[str]) -> list[str]:
    """Return validated shard names in the sorted order used to fill the lookup table."""
    names = (
        [f"shard-{i:05d}" for i in range(shards)] if isinstance(shards, int) else shards
    )
    if not names or len(set(names)) < len(names) or any("\n" in name for name in names):
        raise ValueError(
            "there must be at least one shard, each with a one-line name of its own"
        )
    return sorted(names)


def build_lookup_table(names: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """Build a table mapping each slot to the index of its shard in ``names``."""
    if not len(names) <= table_size <= _MAX_TABLE_SIZE or not _build_slot_table(
        table_size
    ):
        raise ValueError(
            f"table_size must be a prime between {len(names)} and {_MAX_TABLE_SIZE}"
        )
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle(
        enumerate([_slot_permutation(name, table_size) for name in names])
    )
    for shard, permutation in islice(round_robin, table_size):
        slot_to_shard[
            next(slot for slot in permutation if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(table_size)]


def _slot_permutation(name: str, table_size: int) -> Iterator[int]:
    """Generate a shard's slot permutation. Any stride covers all slots as the size is prime."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + step * stride) % table_size for step in range(table_size))


def _build_slot_table(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_table(spark: SparkSession, names: list[str], table_size: int) -> DataFrame:
    # Passing the table as two string literals takes two JVM calls and starts no Python worker.
    shard_indices = split(
        lit(",".join(map(str, build_lookup_table(names, table_size)))), ","
    )
    slots_df = spark.range(1, numPartitions=1).select(
        posexplode(shard_indices).alias("slot", "owner")
    )
    shard = get(split(lit("\n".join(names)), "\n"), col("owner").cast("int"))
    return slots_df.select("slot", shard.alias("shard"))
