"""Seed-and-extend substring deduplication: remove later occurrences of long word sequences.

1. *Winnow* (Schleimer et al., SIGMOD 2003). Each window of ``min_words`` words selects its
   minimum-hash n-gram as an anchor. Identical windows select the same anchor, and adjacent windows
   usually do, so about one word in seven starts an anchor. Only the anchors are shuffled.
2. *Seed.* An anchor that occurs more than once is a seed. Each occurrence is extracted with its
   context (the windows that selected it) and joined to the anchor's first occurrence. The first
   occurrence is identified before contexts are attached, so contexts are shuffled only once.
3. *Extend.* The two contexts are compared word by word in both directions. A match of at least
   ``min_words`` words is a repeat, and overlapping repeats are merged into maximal spans.
4. A window that doesn't match the first occurrence can only equal another unmatched window. These
   few are matched separately, which finds every repeat without an all-pairs comparison.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_size,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from vouchgraph.llm.batches import (
    split_bytes,
    flatten_strings,
    lengths_to_offsets,
    add_package_to_worker_path,
    slice_batches,
    find_word_boundaries,
)
from vouchgraph.llm.rows import (
    document_key,
    pack_columns,
    checkpoint_rows,
    unpack_columns,
    text_or_empty,
)
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import get_observed_metric, release

MIN_WORDS = 20
ANCHOR_WORDS = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OCCURRENCE_SCHEMA = "anchor long, doc_id long, text_hash long, place int"
_ANCHOR_SCHEMA = f"{_OCCURRENCE_SCHEMA}, known boolean, again boolean"
_SEED_SCHEMA = (
    f"{_OCCURRENCE_SCHEMA}, is_first boolean, lead int, size int, context string"
)
_DEDUPLICATED_TEXT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Remove repeated spans from ``text`` and add ``n_words``, ``n_removed`` and ``repeats``.

    A word is removed if it is part of a sequence of ``min_words`` words that also starts earlier in
    the input, either in a document with a smaller id or earlier in the same document. ``repeats``
    lists the maximal removed spans by word index, with ``end`` exclusive. Whitespace in the
    remaining text is preserved.

    Null, empty and short texts are unchanged. Null ids sort last, and duplicate rows count as one
    document rather than as repeats of each other. Other columns pass through unless an output
    column has the same name. Empty input produces empty output. ``anchor_words`` affects only
    performance.
    """
    if min(min_words, anchor_words) < 1:
        raise ValueError("min_words and anchor_words must be positive")
    add_package_to_worker_path(docs.sparkSession)
    seeds_df = _find_seeds(docs, min_words, min(anchor_words, min_words))
    extended_df = _extend_seeds(seeds_df, min_words)
    release(seeds_df)
    matches_df = extended_df.where(col("end") - col("start") >= min_words).drop(
        "unmatched"
    )
    spans_df = matches_df.unionByName(
        _find_repeats_among_unmatched(extended_df, min_words)
    )
    doc_spans_df = checkpoint_rows(
        spans_df.groupBy("document").agg(
            collect_set(array("start", "end")).alias("spans")
        )
    )
    release(extended_df)

    joined_df = skew_join(
        pack_columns(docs, document=document_key()), doc_spans_df, "document"
    )
    deduplicated_df = joined_df.withColumn(
        "cut",
        arrow_udf(_remove_spans_batch, _DEDUPLICATED_TEXT_SCHEMA)("row.text", "spans"),
    )
    return unpack_columns(
        deduplicated_df.select("row", "cut.*"),
        "text",
        "n_words",
        "n_removed",
        "repeats",
    )


class _Anchors:
    """Anchors selected by winnowing a batch of texts.

    Each anchor has a ``hash``, the index of its text (``row``) and its word offset in that text
    (``place``). Its context starts ``lead`` words before the anchor and spans ``size`` words.
    """

    def __init__(self, texts: pa.Array, min_words: int, anchor_words: int):
        self._data, byte_offsets = flatten_strings(texts)
        self._starts, self._ends, word_offsets = find_word_boundaries(
            self._data, byte_offsets
        )
        ngram_hashes = _rolling_hashes(self._word_hashes(), anchor_words)
        min_positions = _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)

        n_windows = np.maximum(np.diff(word_offsets) - min_words + 1, 0)
        n_skipped = word_offsets[:-1] - lengths_to_offsets(n_windows)[:-1]
        window_starts = np.arange(n_windows.sum()) + np.repeat(n_skipped, n_windows)
        window_anchors = min_positions.take(window_starts)
        first_windows = np.flatnonzero(np.diff(window_anchors, prepend=-1))
        self._first_word = window_starts.take(first_windows)
        positions = window_anchors.take(first_windows)

        self.hash = ngram_hashes.take(positions).view(np.int64)
        self.row = np.searchsorted(word_offsets, positions, "right") - 1
        self.place = (positions - word_offsets.take(self.row)).astype(np.int32)
        self.lead = (positions - self._first_word).astype(np.int32)
        self.size = np.diff(first_windows, append=len(window_starts)) + min_words - 1

    def _word_hashes(self) -> np.ndarray:
        bounds = np.append(np.column_stack([self._starts, self._ends]), len(self._data))
        words_and_gaps = split_bytes(self._data, bounds)
        words = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.uint64).take(words.indices.to_numpy())

    def lie_at(self, positions: pa.ListArray) -> np.ndarray:
        """Return a mask of anchors whose word offset is listed in ``positions`` for their text."""
        rows = np.repeat(
            np.arange(len(positions)), positions.value_lengths().to_numpy()
        )
        return np.isin(
            self.row << 32 | self.place, rows << 32 | positions.flatten().to_numpy()
        )

    def contexts(self, indices: np.ndarray) -> list[bytes]:
        """Return the space-separated context words for each anchor in ``indices``."""
        data = self._data.tobytes()
        first_words = self._first_word[indices]
        starts = self._starts[first_words]
        ends = self._ends[first_words + self.size[indices] - 1]
        return [
            b" ".join(data[a:b].split()) for a, b in zip(starts.tolist(), ends.tolist())
        ]


def _rolling_hashes(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - n_words + 1, 0), np.uint64)
    for offset in range(n_words):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each sliding window's minimum hash, comparing only the upper 32 bits."""
    minima = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & np.uint64(0xFFFFFFFF)).view(np.int64)


def _find_seeds(docs: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return each occurrence of a shared anchor with its ``context`` and an ``is_first`` flag."""
    winnow = partial(_Anchors, min_words=min_words, anchor_words=anchor_words)
    texts_df = docs.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    columns = ("document.doc_id", "document.text_hash", "text")
    anchors_df = texts_df.select(*columns).mapInArrow(
        partial(_extract_anchors, winnow=winnow), _ANCHOR_SCHEMA
    )
    positions_df = _find_shared_anchor_positions(anchors_df)
    candidates_df = skew_join(texts_df, positions_df, "document", "inner")
    if get_observed_metric(positions_df, "n_repeated"):
        candidates_df = candidates_df.dropDuplicates(["document"])
    extract_contexts = partial(_extract_contexts, winnow=winnow)
    seeds_df = checkpoint_rows(
        candidates_df.select(*columns, "places", "first_places").mapInArrow(
            extract_contexts, _SEED_SCHEMA
        )
    )
    release(positions_df)
    return seeds_df


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], winnow: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield all anchors, flagging duplicates within each batch.

    ``known`` marks every occurrence of a duplicated anchor; ``again`` marks all but the first.
    """
    for unsorted in slice_batches(batches):
        batch = unsorted.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
        anchors = winnow(batch["text"])
        hashes = pd.Series(anchors.hash)
        yield pa.record_batch(
            {
                "anchor": anchors.hash,
                "doc_id": batch["doc_id"].take(anchors.row),
                "text_hash": batch["text_hash"].take(anchors.row),
                "place": anchors.place,
                "known": hashes.duplicated(keep=False),
                "again": hashes.duplicated(),
            }
        )


def _find_shared_anchor_positions(anchors_df: DataFrame) -> DataFrame:
    """Collect shared anchor offsets (``places``) and first occurrences (``first_places``).

    Returns one row per ``document``. Only an anchor's first row in each batch needs comparing
    across batches, so the remaining rows are salted to avoid skew from frequent anchors.
    """
    salt = when(col("again"), xxhash64("doc_id", "text_hash", "place"))
    sort_keys = asc_nulls_last("doc_id"), "text_hash"
    anchor_window = Window.partitionBy("anchor", "spread").orderBy(*sort_keys)
    is_first = isnull("spread") & isnull(lag("place").over(anchor_window))
    is_followed = col("known") | isnotnull(F.lead("place").over(anchor_window))
    flagged_df = anchors_df.withColumn("spread", salt).withColumns(
        {"is_first": is_first, "is_followed": is_followed}
    )
    positions_df = (
        flagged_df.where(col("is_followed") | ~col("is_first"))
        .groupBy(document_key(col("text_hash")).alias("document"))
        .agg(
            collect_set("place").alias("places"),
            collect_set(when(col("is_first"), col("place"))).alias("first_places"),
            count("*").alias("n_listed"),
        )
    )
    return checkpoint_rows(
        positions_df, n_repeated=count_if(col("n_listed") > size("places"))
    )


def _extract_contexts(
    batches: Iterator[pa.RecordBatch], winnow: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        anchors = winnow(batch["text"])
        indices = np.flatnonzero(anchors.lie_at(batch["places"]))
        yield pa.record_batch(
            {
                "anchor": anchors.hash[indices],
                "doc_id": batch["doc_id"].take(anchors.row[indices]),
                "text_hash": batch["text_hash"].take(anchors.row[indices]),
                "place": anchors.place[indices],
                "is_first": anchors.lie_at(batch["first_places"])[indices],
                "lead": anchors.lead[indices],
                "size": anchors.size[indices].astype(np.int32),
                "context": pa.array(anchors.contexts(indices), pa.string()),
            }
        )


def _extend_seeds(seeds_df: DataFrame, min_words: int) -> DataFrame:
    """Extend each later occurrence of an anchor to its longest match with the first occurrence.

    Returns the ``document``, the match's ``start`` and ``end``, and ``unmatched``: the start and
    digest of each context window not fully contained in the match.
    """
    first_df = seeds_df.where("is_first").select("anchor", "lead", "context")
    first_df = first_df.toDF("anchor", "first_lead", "first_context")
    later_df = skew_join(seeds_df.where(~col("is_first")), first_df, "anchor", "inner")
    # Contexts inside a duplicated passage are identical and match in full, so skip splitting them.
    differs = (col("context") != col("first_context")) | (
        col("lead") != col("first_lead")
    )
    pairs_df = later_df.select(
        document_key(col("text_hash")).alias("document"),
        "place",
        "lead",
        "size",
        when(differs, split("context", " ")).alias("words"),
        "first_lead",
        when(differs, split("first_context", " ")).alias("first_words"),
    )
    contexts = [(col("words"), col("lead")), (col("first_words"), col("first_lead"))]
    left_length = _common_prefix_length(
        *(reverse(F.slice(words, 1, lead)) for words, lead in contexts)
    )
    right_length = _common_prefix_length(
        *(F.slice(words, lead + 1, col("size")) for words, lead in contexts)
    )
    context_start = col("place") - col("lead")
    matched_df = pairs_df.withColumns(
        {
            "start": coalesce(col("place") - left_length, context_start),
            "end": coalesce(col("place") + right_length, context_start + col("size")),
        }
    )

    def is_unmatched(start: Column) -> Column:
        return (start < col("start")) | (start + min_words > col("end"))

    def hash_window(start: Column) -> Column:
        window = concat_ws(" ", F.slice("words", start - context_start + 1, min_words))
        digest = substring(unhex(sha2(window, 256)), 1, 16)
        return struct(start.alias("start"), digest.alias("digest"))

    window_starts = sequence(
        context_start, context_start + array_size("words") - min_words
    )
    unmatched = transform(F.filter(window_starts, is_unmatched), hash_window).alias(
        "unmatched"
    )
    return checkpoint_rows(matched_df.select("document", "start", "end", unmatched))


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two word arrays."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(is_equal, False), False) - 1).cast("int")


def _find_repeats_among_unmatched(extended_df: DataFrame, min_words: int) -> DataFrame:
    windows_df = extended_df.select("document", inline("unmatched"))
    windows_df = windows_df.select("digest", struct("document", "start").alias("at"))
    groups_df = windows_df.groupBy("digest").agg(
        F.min("at").alias("first"), count("*").alias("n")
    )
    first_df = checkpoint_rows(groups_df.where(col("n") > 1).drop("n"))
    later_df = skew_join(windows_df, first_df, "digest", "inner").where(
        col("at") != col("first")
    )
    return later_df.select("at.*", (col("at.start") + min_words).alias("end"))


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts, n_words, repeats = [], [], []
    for scalar, doc_spans in zip(texts.cast(pa.large_binary()), spans):
        text, merged = scalar.as_py(), (
            _merge_spans(doc_spans.values) if doc_spans.is_valid else []
        )
        cleaned_texts.append(_remove_spans(text, merged) if merged else text)
        n_words.append(len((text or b"").split()))
        repeats.append(merged)
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    fields = {
        "text": pa.array(cleaned_texts, pa.string()),
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(
            [sum(b - a for a, b in merged) for merged in repeats], pa.int64()
        ),
        "repeats": pa.array(repeats, pa.list_(span_type)),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _merge_spans(spans: pa.ListArray) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans.flatten().to_numpy().reshape(-1, 2).tolist()):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the given word spans and their trailing whitespace from ``text``."""
    starts, _, _ = find_word_boundaries(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    bounds = [
        0,
        *np.append(starts, len(text)).take(np.ravel(spans)).tolist(),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
