"""Store a tokenized corpus as Re-Pair compressed shards with random access.

A token file directory contains two Parquet tables, both written by Spark's output committer:

``shards``
    One row per shard of whole documents, in ascending id order. Each row stores the document ids
    and lengths, and the arrays of the shard's :class:`~vouchgraph.llm.grammar.Grammar` as
    little-endian 32-bit integers. ``offset`` is the shard's token offset within its ``part``.
``parts``
    One row per write task. ``part_start`` is the total token count of all preceding parts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from vouchgraph.llm.batches import (
    split_bytes,
    lengths_to_offsets,
    add_package_to_worker_path,
    slice_batches,
)
from vouchgraph.llm.grammar import Grammar, compress
from vouchgraph.llm.rows import text_or_empty
from vouchgraph.llm.vocabularies import shared_encoder
from vouchgraph.operators.skew import skew_join

SHARD_TEXT_BYTES = 1024 * 1024

_GRAMMAR_ARRAY_COLUMNS = ("lefts", "rights", "lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "n_terminals": pa.int32(),
        **dict.fromkeys(_GRAMMAR_ARRAY_COLUMNS, pa.binary()),
    }
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are large, so check the size after every row. Small row groups reduce the I/O per lookup.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: bytes,
    end_id: int = 0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Encode each text with a ``tokenizers`` vocabulary, append ``end_id`` and write to ``path``.

    ``path`` must not already exist. A null or empty text encodes to just ``end_id``. Every row is
    written, including duplicates; rows with the same id are ordered by text hash, and null ids sort
    last. Documents are added to a shard until it reaches ``shard_text_bytes`` of text, so even very
    long ones are never split. Other columns are ignored. Empty input produces a directory with no
    shards.
    """
    if end_id < 0:
        raise ValueError("end_id can't be negative")
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Identical rows can be in any order, so salt the sort key by source partition to avoid skew.
    sorted_df = texts_df.withColumn("origin", spark_partition_id()).orderBy(
        asc_nulls_last("doc_id"), xxhash64("text"), "origin"
    )
    encode = partial(
        _encode_shards,
        vocabulary=spark.sparkContext.broadcast(vocabulary),
        end_id=end_id,
        text_bytes=shard_text_bytes,
    )
    partitioned_df = sorted_df.select(
        "doc_id", "text", spark_partition_id().alias("part")
    )
    shards_df = partitioned_df.mapInArrow(encode, from_arrow_schema(_SHARD_SCHEMA))
    shards_df.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    sizes_df = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    running_total = F.sum("size").over(Window.orderBy("part"))
    parts_df = sizes_df.select(
        "part", (running_total - col("size")).alias("part_start")
    )
    parts_df.write.parquet(f"{path}/parts")


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian 32-bit token ids. ``between`` filters to an
    inclusive range of document ids: other shards are pruned using Parquet statistics, and only the
    requested range is decompressed within each shard.
    """
    add_package_to_worker_path(spark)
    shards_df = _read_shards(spark, path)
    if between:
        low, high = between
        shards_df = shards_df.where(
            (col("last_doc_id") >= low) & (col("first_doc_id") <= high)
        )
    parts_df = spark.read.schema("part int, part_start long").parquet(f"{path}/parts")
    joined_df = skew_join(shards_df, parts_df, "part")
    return joined_df.mapInArrow(
        partial(_decode_shards, between=between), _DOCUMENT_SCHEMA
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    end_id: int,
    text_bytes: int,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for docs in slice_batches(batches, text_bytes):
        token_ids, bounds = shared_encoder(vocabulary.value).encode(docs["text"])
        token_ids = np.insert(token_ids, bounds[1:], end_id)
        grammar = compress(token_ids)
        non_null_ids = docs["doc_id"].drop_null().to_pylist() or [None]
        shard = {
            "part": docs["part"][0].as_py(),
            "offset": offset,
            "n_tokens": len(token_ids),
            "first_doc_id": non_null_ids[0],
            "last_doc_id": non_null_ids[-1],
            "doc_ids": docs["doc_id"].to_pylist(),
            "doc_lengths": np.diff(bounds) + 1,
            "n_terminals": grammar.n_terminals,
            **{
                name: getattr(grammar, name).astype("<i4").tobytes()
                for name in _GRAMMAR_ARRAY_COLUMNS
            },
        }
        yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
        offset += len(token_ids)


def _decode_shards(
    batches: Iterator[pa.RecordBatch], between: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for shard in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        arrays = (np.frombuffer(shard[name], "<i4") for name in _GRAMMAR_ARRAY_COLUMNS)
        grammar = Grammar(shard["n_terminals"], *arrays)
        doc_ids = pa.array(shard["doc_ids"], pa.int64())
        start, end = 0, len(doc_ids)
        if between:
            non_null_ids = doc_ids.drop_null().to_numpy()
            start, end = map(non_null_ids.searchsorted, between, ("left", "right"))
        bounds = lengths_to_offsets(shard["doc_lengths"])[start : end + 1]
        token_bytes = grammar.expand(bounds[0], bounds[-1]).astype("<u4").view(np.uint8)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": shard["part_start"] + shard["offset"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": split_bytes(token_bytes, 4 * (bounds - bounds[0])).cast(
                    pa.binary()
                ),
            }
        )
