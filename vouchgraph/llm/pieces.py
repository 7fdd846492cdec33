"""SentencePiece encoding with several distinct sampled segmentations per text, and decoding.

Subword regularisation makes a model robust to how words are segmented (Kudo, ACL 2018). To get
unbiased estimates from a sample, correct for inclusion probability by weighting each segmentation
by ``exp(log_prob - log_inclusion)``. Encoding and decoding are both map-only, with no shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    isnotnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vouchgraph.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    add_package_to_worker_path,
    slice_batches,
)
from vouchgraph.llm.gumbel_search import sample_segmentations
from vouchgraph.llm.lattice import shared_model
from vouchgraph.llm.rows import text_or_empty

N_SAMPLES = 3
ALPHA = 0.5

# Larger batches would deduplicate more words, but the lattice would not fit in the CPU cache.
_LATTICE_TEXT_BYTES = 384 * 1024

_SAMPLE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "sample_no": pa.int32(),
        "ids": pa.list_(pa.int32()),
        "log_prob": pa.float64(),
        "perturbed": pa.float64(),
        "log_inclusion": pa.float64(),
        "round_trips": pa.bool_(),
    }
)


def sample_pieces(
    docs: DataFrame,
    model: bytes,
    k: int = N_SAMPLES,
    *,
    alpha: float = ALPHA,
    key: Column | str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` distinct segmentations of each row's full text, or all of them if fewer exist.

    Output rows have ``doc_id``, ``sample_no``, ``ids``, ``log_prob`` among the text's segmentations,
    the ``perturbed`` score that orders the sample, ``log_inclusion``, and ``round_trips`` (whether
    the ids decode to the exact text). A smaller ``alpha`` gives more varied segmentations.

    Sampling depends only on the text, ``key`` and ``seed``, so duplicate rows get the same samples.
    Null keys are treated like any other. A null or empty text has one segmentation, with no ids.
    Other columns are ignored. Empty input gives empty output.
    """
    if k < 1 or alpha < 0:
        raise ValueError("k must be positive, and alpha can't be negative")
    row_seed = shiftrightunsigned(xxhash64(key, lit(seed)), 1).alias("seed")
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), row_seed
    )
    sample_fn = partial(
        _sample_batches,
        model=_broadcast_model(docs.sparkSession, model),
        k=k,
        alpha=alpha,
    )
    return texts.mapInArrow(sample_fn, from_arrow_schema(_SAMPLE_SCHEMA))


def decode_pieces(df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one.

    Null ``ids`` give a null text. Control pieces and null elements are skipped, and invalid UTF-8
    bytes become U+FFFD. An id outside the vocabulary raises an error.
    """
    broadcast_model = _broadcast_model(df.sparkSession, model)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        text_bytes = shared_model(broadcast_model.value).decode(
            ids.flatten().to_numpy(), offsets
        )
        return pa.array(
            [text.as_py().decode(errors="replace") for text in text_bytes], pa.string()
        )

    return df.withColumn(
        "text", when(isnotnull("ids"), decode_ids(array_compact("ids")))
    )


def _broadcast_model(spark: SparkSession, model: bytes) -> Broadcast:
    """Validate the model on the driver, then broadcast it to the executors."""
    shared_model(model)
    add_package_to_worker_path(spark)
    return spark.sparkContext.broadcast(model)


def _sample_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, k: int, alpha: float
) -> Iterator[pa.RecordBatch]:
    for docs in slice_batches(batches, _LATTICE_TEXT_BYTES):
        piece_model = shared_model(model.value)
        samples_by_doc = sample_segmentations(
            piece_model, docs["text"], docs["seed"].to_pylist(), k, alpha
        )
        repeated_docs = docs.take(
            np.repeat(np.arange(len(docs)), list(map(len, samples_by_doc)))
        )
        sample_numbers = [
            number for samples in samples_by_doc for number in range(len(samples))
        ]
        paths, *scores = zip(
            *(sample for samples in samples_by_doc for sample in samples)
        )
        ids = np.concatenate(paths)
        offsets = lengths_to_offsets(list(map(len, paths)))
        columns = [
            repeated_docs["doc_id"],
            pa.array(sample_numbers, pa.int32()),
            to_list_array(ids, offsets),
            *(pa.array(values, pa.float64()) for values in scores),
            pc.equal(
                piece_model.decode(ids, offsets),
                repeated_docs["text"].cast(pa.large_binary()),
            ),
        ]
        yield pa.record_batch(columns, schema=_SAMPLE_SCHEMA)
