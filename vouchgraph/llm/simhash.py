"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming distance search.

Two fingerprints are within distance r if and only if some value is within r/2 of both. Each
distinct fingerprint therefore emits every variant within half the radius (65 for a radius of 2,
versus 2,081 for the full Hamming ball), and rows are shuffled by variant. Exact duplicates share a
fingerprint and emit only once, so the fingerprints per variant are bounded by the size of a
half-radius ball.
"""

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
)

from vouchgraph.graph.components import find_component_roots
from vouchgraph.llm.batches import add_package_to_worker_path
from vouchgraph.llm.rows import (
    deduplicate_by_key,
    document_key,
    pack_columns,
    checkpoint_rows,
    unpack_columns,
    text_or_empty,
)
from vouchgraph.operators.skew import skew_join, get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_HASH_SEED = 42

# Larger distances require at least 43,745 variants per fingerprint.
_MAX_SUPPORTED_DISTANCE = 4


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components, with an edge between fingerprints whose Hamming distance is at
    most ``max_distance``. Null texts and texts with no words have fingerprint zero and are grouped
    like any others. Duplicate rows are preserved. ``component_id`` is null only if every id in the
    group is null. Other columns are ignored. Empty input produces empty output.
    """
    fingerprints_df, representatives_df = _compute_fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    return skew_join(fingerprints_df, representatives_df, "fingerprint").select(
        "document.doc_id", "fingerprint", col("winner.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per :func:`near_duplicate_groups` group, choosing the smallest id."""
    _, representatives_df = _compute_fingerprints_and_representatives(
        docs, shingle_words, max_distance
    )
    deduplicated_df = deduplicate_by_key(
        pack_columns(docs, winner=document_key()), "winner"
    )
    return unpack_columns(
        deduplicated_df.join(representatives_df, "winner", "left_semi")
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of non-null text as a long.

    A bit is set if it is set in the XXH64 hash of more than half the word shingles, counting
    duplicates. ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary())
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in encoded], pa.int64()
        )

    return simhash(text)


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(src, dst)`` edges between distinct ``fingerprint`` values within ``max_distance``.

    Fingerprints that share a variant are paired only with the one nearest to that variant. This
    gives the same connected components as comparing all pairs: the fingerprint nearest the midpoint
    of a matching pair is within ``max_distance`` of both.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )
    flip_mask = explode(lit(_flip_masks((max_distance + 1) // 2))).alias("flips")
    variants_df = fingerprints_df.select("fingerprint", flip_mask).select(
        col("fingerprint").bitwiseXOR(col("flips")).alias("variant"), "flips"
    )
    variant_window = Window.partitionBy("variant").orderBy(bit_count("flips"), "flips")
    nearest_df = variants_df.withColumn("nearest", first("flips").over(variant_window))
    collisions_df = nearest_df.filter(col("flips") != col("nearest"))
    endpoints = [col("variant").bitwiseXOR(col(mask)) for mask in ("flips", "nearest")]
    pairs_df = collisions_df.select(
        least(*endpoints).alias("src"), greatest(*endpoints).alias("dst")
    )
    distance = bit_count(col("src").bitwiseXOR(col("dst")))
    return pairs_df.distinct().filter(distance <= max_distance)


def _compute_fingerprints_and_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(document, fingerprint)`` rows and the first document in each fingerprint's group."""
    add_package_to_worker_path(docs.sparkSession)
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprints_df = checkpoint_rows(
        docs.select(document_key().alias("document"), fingerprint_col)
    )
    first_docs_df = checkpoint_rows(
        fingerprints_df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )

    # Repartition before exploding: fingerprints are small, so a scan puts too many in one task.
    repartitioned_df = first_docs_df.select("fingerprint").repartition(
        get_shuffle_partitions(docs), "fingerprint"
    )
    roots_df = find_component_roots(
        find_near_duplicate_pairs(repartitioned_df, max_distance)
    ).toDF("fingerprint", "leader")

    members_df = checkpoint_rows(first_docs_df.join(roots_df, "fingerprint"))
    component_min_df = members_df.groupBy("leader").agg(F.min("first").alias("best"))
    resolved_df = skew_join(members_df, component_min_df, "leader").select(
        "fingerprint", "best"
    )
    representatives_df = first_docs_df.join(resolved_df, "fingerprint", "left")
    representative = coalesce("best", "first").alias("winner")
    return fingerprints_df, checkpoint_rows(
        representatives_df.select("fingerprint", representative)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    digests = b"".join(map(partial(xxhash.xxh64_digest, seed=_HASH_SEED), shingles))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _flip_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``radius`` bits set."""
    bit_sets = (
        bits for size in range(radius + 1) for bits in combinations(range(_BITS), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
