"""Exact deduplication that avoids shuffling the largest duplicate groups.

A Misra-Gries summary of each partition yields candidate heavy-hitter digests. These are counted
exactly, and the id to keep for each confirmed one is broadcast, so its duplicates are resolved
map-side. Every other digest covers at most ``hot_share`` of the rows and is shuffled as usual.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    sha2,
    unhex,
)

from vouchgraph.llm.batches import add_package_to_worker_path
from vouchgraph.llm.rows import (
    deduplicate_by_key,
    pack_columns,
    checkpoint_rows,
    normalize_whitespace,
    unpack_columns,
    text_or_empty,
)
from vouchgraph.sources.scratch import release, count_rows

HEAVY_HITTER_FRACTION = 1 / 4096

# Caps the broadcast size, which is under 2 / hot_share digests: 200,000 at this limit.
_MIN_HEAVY_HITTER_FRACTION = 1e-5


def copy_groups(docs: DataFrame, hot_share: float = HEAVY_HITTER_FRACTION) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and SHA-256 ``digest``.

    Texts are compared after whitespace normalisation, with null treated as empty. Each duplicate
    group keeps its smallest id, or a null id only if it has no other. Repeated rows each count
    towards ``group_size`` and get the same result. Other columns are ignored, and empty input
    returns no rows. ``hot_share`` affects only the query plan.
    """
    digests = checkpoint_rows(docs.select("doc_id", _text_digest().alias("digest")))
    heavy_hitters = broadcast(find_heavy_hitters(digests, hot_share))
    digest_window = Window.partitionBy("digest")
    non_skewed_rows = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    group_assignments = non_skewed_rows.unionByName(
        digests.join(heavy_hitters, "digest")
    )
    return group_assignments.select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def drop_copies(docs: DataFrame, hot_share: float = HEAVY_HITTER_FRACTION) -> DataFrame:
    """Deduplicate documents, keeping exactly one unmodified row per :func:`copy_groups` group.

    Ties between rows with the smallest id are broken by a hash of all their columns.
    """
    digests = checkpoint_rows(docs.select("doc_id", _text_digest().alias("digest")))
    heavy_hitters = find_heavy_hitters(digests, hot_share)
    release(digests)
    packed_rows = pack_columns(docs, doc_id=col("doc_id"), digest=_text_digest())
    candidates = packed_rows.join(broadcast(heavy_hitters), "digest", "left").filter(
        isnull("group_size") | col("doc_id").eqNullSafe(col("keep_id"))
    )
    return unpack_columns(
        deduplicate_by_key(candidates, "digest", asc_nulls_last("doc_id"))
    )


def find_heavy_hitters(digests: DataFrame, hot_share: float) -> DataFrame:
    """Return ``(digest, keep_id, group_size)`` for duplicate digests in over ``hot_share`` of rows.

    With ``2 / hot_share`` counters, the total undercount is less than half the threshold. Every heavy
    hitter's estimate thus exceeds half the threshold, as fewer than ``2 / hot_share`` digests can.
    """
    if not _MIN_HEAVY_HITTER_FRACTION <= hot_share <= 1:
        raise ValueError(
            f"hot_share must be between {_MIN_HEAVY_HITTER_FRACTION} and 1"
        )
    add_package_to_worker_path(digests.sparkSession)
    threshold = hot_share * count_rows(digests)
    summarise = partial(misra_gries, n_counters=math.ceil(2 / hot_share))
    summaries = digests.select("digest").mapInArrow(
        summarise, "digest binary, at_least long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("at_least").alias("at_least"))
    candidates = merged.filter(col("at_least") > threshold / 2).select("digest")
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return checkpoint_rows(exact_counts.filter(col("group_size") > max(threshold, 1)))


def misra_gries(
    batches: Iterator[pa.RecordBatch], n_counters: int
) -> Iterator[pa.RecordBatch]:
    """Build a summary of at most ``n_counters`` digests, merged per batch (Agarwal et al., 2012)."""
    summary = None
    for batch in batches:
        batch_counts = pa.table(
            {"digest": batch["digest"], "at_least": np.ones(len(batch), np.int64)}
        )
        combined = (
            batch_counts
            if summary is None
            else pa.concat_tables([summary, batch_counts])
        )
        merged = combined.group_by("digest", use_threads=False).aggregate(
            [("at_least", "sum")]
        )
        counts = merged["at_least_sum"].to_numpy()
        if len(counts) > n_counters:
            counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
        summary = pa.table({"digest": merged["digest"], "at_least": counts}).filter(
            counts > 0
        )
    if summary is not None:
        yield from summary.to_batches()


def _text_digest() -> Column:
    # The digest is never null. Marking it non-nullable stops joins recomputing it for a null check.
    return coalesce(unhex(sha2(normalize_whitespace(text_or_empty()), 256)), lit(b""))
