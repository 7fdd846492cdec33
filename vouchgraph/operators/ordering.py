"""Skew-resistant running aggregates, rankings, as-of joins and range counts.

A window partitioned by account sorts all payments of the busiest account on one core. These
operators range-partition a hot key into *slices* of consecutive rows, using sampled boundaries.
Each slice is processed independently, and a small table carries the aggregates of earlier slices
into later ones. The results are identical to those of a regular window.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    isnotnull,
    isnull,
    last,
    lit,
    max_by,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import materialize, count_rows

SLICE_ROWS_SETTING = "spark.vouchgraph.sliceRows"

_MIN_SLICE_ROWS = 25_000
_MAX_SLICE_ROWS = 500_000
_SLICES_PER_CORE = 4
# Slice size grows to stay within this count, which bounds the size of each key's boundary array.
_MAX_SLICES = 200_000
_SAMPLES_PER_SLICE = 8
_MAX_WINDOW_GROUP_LIMIT = 1_000


class RunningAggregate(NamedTuple):
    """An aggregate over a key's preceding rows that can be computed per slice and merged."""

    value: Column
    of_slice: Callable[[Column, Column], Column]
    over_window: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def result(self, window: WindowSpec, prefix: Column) -> Column:
        """Combine the aggregate over ``window`` with ``prefix``, the aggregate of earlier slices."""
        return self.combine(self.over_window(self.value).over(window), prefix)


def total(value: Column) -> RunningAggregate:
    """Build a running sum of ``value`` over the preceding rows, 0 if there are none."""
    return RunningAggregate(
        value,
        of_slice=lambda value, _: F.sum(value),
        over_window=F.sum,
        combine=lambda local, prefix: coalesce(local, lit(0))
        + coalesce(prefix, lit(0)),
    )


def least(value: Column) -> RunningAggregate:
    """Build a running minimum of ``value`` over the preceding rows."""
    return RunningAggregate(value, lambda value, _: F.min(value), F.min, F.least)


def latest(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the last non-null ``value`` in the preceding rows."""
    return RunningAggregate(
        value,
        of_slice=lambda value, sort_key: max_by(
            value, when(value.isNotNull(), sort_key)
        ),
        over_window=partial(last, ignorenulls=True),
        combine=coalesce,
    )


def descending(number: Column | str) -> Column:
    """Reverse an integer's sort order with bitwise NOT. Unlike negation, this can't overflow."""
    return bitwise_not(number)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, excluding the current row.

    The ``order`` columns sort ascending and together must be unique within a key. ``df`` is read
    more than once, so it should be a scan or materialized.
    """
    sliced = _split_into_slices(df, by, order)
    if sliced is None:
        window = _preceding_rows_window(by, order)
        null_prefix = lit(None)
        window_columns = {
            name: agg.result(window, null_prefix) for name, agg in aggregates.items()
        }
        return df.withColumns(window_columns)

    slice_key = [*by, "slice_no"]
    slice_aggs, prefix_aggs, results = [], [], {}
    for name, agg in aggregates.items():
        slice_aggs.append(agg.of_slice(agg.value, struct(*order)).alias(name))
        prefix = agg.over_window(col(name)).over(
            _preceding_rows_window(by, ["slice_no"])
        )
        prefix_aggs.append(prefix.alias(name))
        results[name] = agg.result(
            _preceding_rows_window(slice_key, order), col("_carried")[name]
        )

    slice_prefixes = (
        sliced.filter("_is_cut")
        .groupBy(slice_key)
        .agg(*slice_aggs)
        .select(*slice_key, struct(*prefix_aggs).alias("_carried"))
    )
    joined = skew_join(sliced, materialize(slice_prefixes), slice_key)
    return joined.withColumns(results).select(*df.columns, *aggregates)


def with_slice_no(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``slice_no``, which increases with ``order`` and splits a hot key into bounded ranges."""
    sliced = _split_into_slices(df, by, order)
    return (
        df.withColumn("slice_no", lit(0)) if sliced is None else sliced.drop("_is_cut")
    )


def _preceding_rows_window(by: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _split_into_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add ``slice_no`` and ``_is_cut``, or return None if ``df`` fits in a single slice."""
    n_rows = count_rows(df)
    rows_per_slice = _slice_rows(df, n_rows)
    if n_rows <= rows_per_slice:
        return None

    # Sample by hash so that slice boundaries are deterministic across task retries.
    sort_key = struct(*order)
    sample_hash = shiftrightunsigned(xxhash64(*by, *order), 32)
    sampled = df.filter(sample_hash < 2**32 * _SAMPLES_PER_SLICE // rows_per_slice)
    evenly_spaced = F.filter(
        sort_array(collect_set(sort_key)),
        lambda _, i: (i + 1) % _SAMPLES_PER_SLICE == 0,
    )
    boundaries = (
        sampled.groupBy(*by).agg(evenly_spaced.alias("_cuts")).filter(size("_cuts") > 0)
    )

    # Unroll the binary search so that it stays in generated code and never copies the array.
    sliced = skew_join(df, materialize(boundaries), by).withColumn("slice_no", lit(0))
    for power in reversed(range((2 * n_rows // rows_per_slice).bit_length())):
        candidate = col("slice_no") + 2**power
        reaches_boundary = get("_cuts", candidate - 1) <= sort_key
        sliced = sliced.withColumn(
            "slice_no", when(reaches_boundary, candidate).otherwise(col("slice_no"))
        )
    return sliced.withColumn("_is_cut", col("_cuts").isNotNull()).drop("_cuts")


def _slice_rows(df: DataFrame, n_rows: int) -> int:
    spark = df.sparkSession
    target_rows = n_rows // (_SLICES_PER_CORE * spark.sparkContext.defaultParallelism)
    default_rows = min(max(target_rows, _MIN_SLICE_ROWS), _MAX_SLICE_ROWS)
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(default_rows))),
        n_rows // _MAX_SLICES,
    )


def top_k_per_key(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each key, numbered from 1 in ``rank_no``.

    Spark applies a window group limit of up to 1,000 before the shuffle, so a hot key shuffles at
    most ``k`` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def limit_per_key(
    df: DataFrame, by: Sequence[str], order: Sequence[str], limit: int | None
) -> DataFrame:
    """Rank like :func:`top_k_per_key`, slicing keys if ``limit`` is None or too large to push down."""
    if limit is not None and limit <= _MAX_WINDOW_GROUP_LIMIT:
        return top_k_per_key(df, by, order, limit)
    zero_indexed = with_running_aggregates(df, by, order, rank_no=total(lit(1)))
    ranked = zero_indexed.withColumn("rank_no", col("rank_no") + 1)
    return ranked if limit is None else ranked.filter(col("rank_no") <= limit)


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    output_column: str,
    forward: bool = False,
) -> DataFrame:
    """Join each probe to the nearest earlier event with the same key, as struct ``output_column``.

    With ``forward``, match the nearest later event instead. Both inputs need a time ``at`` in
    microseconds and an integer ``id``, which breaks ties between events. Events at exactly the
    probe's time never match, and unmatched probes get null.
    """
    event = struct(*(column for column in events.columns if column not in by))
    timeline = probes.unionByName(
        events.select(*by, "at", "id", event.alias("_event")), allowMissingColumns=True
    )
    direction = descending if forward else col
    order = {
        "_at": direction("at"),
        "_is_event": isnotnull("_event"),
        "_id": direction("id"),
    }
    aggregates = {output_column: latest(col("_event"))}
    matched = with_running_aggregates(
        timeline.withColumns(order), by, list(order), **aggregates
    )
    return matched.filter(~col("_is_event")).select(*probes.columns, output_column)


def count_events(
    probes: DataFrame, events: DataFrame, by: Sequence[str], **spans: tuple[int, int]
) -> DataFrame:
    """Add one column per span, counting the events with the probe's key in that time range.

    A span ``(start, end)`` runs from ``at + start``, inclusive, to ``at + end``, exclusive. The
    inputs are as for :func:`asof_join`, and probe rows must be unique. Each count is the difference
    of two running totals, so the cost doesn't depend on the number of events in a span.
    """
    offsets = sorted({offset for span in spans.values() for offset in span})
    exploded_offsets = explode(
        array(*(lit(offset).cast("bigint") for offset in offsets))
    )
    bounds = probes.withColumn("_offset", exploded_offsets)
    timeline = bounds.unionByName(
        events.select(*by, "at", "id"), allowMissingColumns=True
    )
    order = {
        "_at": col("at") + coalesce("_offset", lit(0)),
        "_is_event": isnull("_offset"),
    }
    counted = with_running_aggregates(
        timeline.withColumns(order),
        by,
        [*order, "id"],
        _n_before=total(col("_is_event").cast("int")),
    )

    def count_before(offset: int) -> Column:
        return F.max(when(col("_offset") == offset, col("_n_before")))

    counts = [
        (count_before(end) - count_before(start)).alias(name)
        for name, (start, end) in spans.items()
    ]
    return counted.filter(~col("_is_event")).groupBy(probes.columns).agg(*counts)
