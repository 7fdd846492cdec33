"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is sampled from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of
the document. Documents are sampled independently, so a source of any size can be downsampled or
upsampled within its partitions, and the texts are shuffled only for the final sort.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from vouchgraph.llm.rows import (
    document_key,
    let,
    pack_columns,
    checkpoint_rows,
    unpack_columns,
)
from vouchgraph.operators.skew import skew_join, get_shuffle_partitions
from vouchgraph.sources.scratch import get_observed_metric

# Documents with more copies than this are replicated across several tasks.
_COPIES_PER_RUN = 32


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Return the sampled copies of each row with ``copy_no``, sorted by a new ``shuffle_key``.

    See :func:`compute_repetition_rates` for the targets. Rows with zero copies are dropped. Null
    ids and null or empty texts are sampled like any others; duplicate rows get the same copy count.
    Other columns pass through unless named like the two new ones. Empty input gives empty output.
    """
    rates = compute_repetition_rates(
        docs, weights, temperature=temperature, epochs=epochs, size=size, source=source
    )
    packed = pack_columns(
        docs,
        group=_null_safe_join_key(col(source)),
        draw=xxhash64(document_key(), lit(seed)),
    )
    with_rates = skew_join(
        packed,
        rates.select(_null_safe_join_key(col("source")).alias("group"), "rate"),
        "group",
    )
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / float(2**52)
    with_counts = with_rates.select(
        "row", "draw", poisson_quantile(col("rate"), uniform).alias("n_copies")
    )

    last_copy_no = col("n_copies") - 1
    run_starts = when(
        last_copy_no >= 0, sequence(lit(0), last_copy_no, lit(_COPIES_PER_RUN))
    )
    runs = with_counts.withColumn("run", explode(run_starts))
    if (get_observed_metric(rates, "top_rate") or 0) > _COPIES_PER_RUN:
        runs = runs.repartition(get_shuffle_partitions(docs))
    copy_numbers = sequence(
        "run", least(col("run") + _COPIES_PER_RUN - 1, last_copy_no)
    )
    copies = runs.withColumn("copy_no", explode(copy_numbers))
    mixed = unpack_columns(copies, "copy_no", shuffle_key=xxhash64("draw", "copy_no"))
    return mixed.orderBy("shuffle_key")


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    source: str = "source",
) -> DataFrame:
    """Compute the ``size``, target ``share`` and repetition ``rate`` of each ``source``.

    ``size`` is the size of a row, for example in tokens; by default rows are counted. Null or
    negative sizes count as zero. The mix is ``epochs`` times the size of the input. Shares are
    proportional to ``weights``, where unlisted sources get zero, or to ``size ** (1 / temperature)``
    if no weights are given. They sum to one over the sources with a positive size.
    Rows with a null source are treated as one source, keyed by ``None``.
    """
    if temperature <= 0:
        raise ValueError("temperature must be positive")
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("epochs and weights must be finite and not negative")
    row_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    row_sizes = docs.select(col(source).alias("source"), row_size.alias("size"))
    source_sizes = row_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weighted = checkpoint_rows(
        source_sizes.withColumn("weight", when(col("size") > 0, weight).otherwise(0.0)),
        all_sizes=F.sum("size"),
        all_weights=F.sum("weight"),
    )
    share = col("weight") / (get_observed_metric(weighted, "all_weights") or 1.0)
    target_size = share * epochs * (get_observed_metric(weighted, "all_sizes") or 0.0)
    rate = coalesce(try_divide(target_size, col("size")), lit(0.0))
    rates = weighted.select("source", "size", share.alias("share"), rate.alias("rate"))
    return checkpoint_rows(rates, top_rate=F.max("rate"))


def poisson_quantile(mean: Column, uniform: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with this ``mean`` reaches ``uniform``.

    Probabilities are summed relative to that of a count ten standard deviations below the mean,
    since ``exp(-mean)`` underflows for large means. The omitted tails are negligible at 52 bits.
    """
    half_width = 10 * sqrt(mean) + 15
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count, ceil(mean + half_width))

    def accumulate_until(target_mass: Column) -> Column:
        def make_state(count: Column, term: Column, mass: Column) -> Column:
            return struct(count.alias("count"), term.alias("term"), mass.alias("mass"))

        def add_term(acc: Column, count: Column) -> Column:
            term = acc["term"] * mean / (count + 1)
            next_state = make_state(count + 1, term, acc["mass"] + term)
            return when(acc["mass"] < target_mass, next_state).otherwise(acc)

        return aggregate(counts, make_state(min_count, lit(1.0), lit(1.0)), add_term)

    return let(uniform * accumulate_until(lit(math.inf))["mass"], accumulate_until)[
        "count"
    ]


def _null_safe_join_key(source: Column) -> Column:
    """Wrap the join key in a struct so that nulls match each other."""
    return struct(source.alias("source"))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    source_names = [name for name in weights if name is not None]
    weight_map = map_from_arrays(
        lit(source_names).cast("array<string>"),
        lit([float(weights[name]) for name in source_names]).cast("array<double>"),
    )
    fallback_weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(0.0)
    return coalesce(
        try_element_at(weight_map, col("source").cast("string")), fallback_weight
    )
