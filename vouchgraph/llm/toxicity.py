"""Toxicity scoring based on compression distance.

Each window of a text is compressed with two dictionaries, one trained on toxic text and one on
non-toxic text. A text's features are the numbers of windows for which the toxic dictionary saves at
least 1, 2, ... bytes, and a logistic regression calibrates these counts into a probability.

Texts are assigned to folds by hash, and each is compressed with dictionaries trained on the other
folds. This keeps a text from leaking into its own dictionaries, so a single pass over the corpus
serves both to calibrate on all labelled documents and to score the rest.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log1p,
    min_by,
    pmod,
    transform,
    xxhash64,
)

from vouchgraph.llm.batches import add_package_to_worker_path, slice_batches
from vouchgraph.llm.dictionaries import (
    Dictionaries,
    WindowCompressor,
    plain_words,
    train_dictionaries,
)
from vouchgraph.llm.rows import checkpoint_rows, text_or_empty
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import get_observed_metric, release, count_rows

WINDOW_WORDS = 8
MAX_TRAINING_DOCS = 20_000

_N_FOLDS = 5
_THRESHOLDS = np.arange(1, 9)

# Limits on dictionary candidates: words per class, and word length in bytes.
_MAX_CANDIDATES = 60_000
_MAX_WORD_LENGTH = 40


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Dictionaries are trained on at most
    ``max_training_docs`` documents per class; calibration uses all labelled documents. Label rows
    containing a null are ignored, and an id with conflicting labels is treated as toxic.

    Scores depend only on the text, so duplicate rows get the same score and ids may be null. Null
    and empty texts are scored as having zero windows. With few labels, a single class or no labels,
    scores are still defined but uninformative. Other columns are ignored, and empty input returns
    no rows.
    """
    if min(window_words, max_training_docs) < 1:
        raise ValueError("window_words and max_training_docs must be positive")
    spark = docs.sparkSession
    add_package_to_worker_path(spark)
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = checkpoint_rows(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    fold = pmod(xxhash64(text_or_empty()), lit(_N_FOLDS)).alias("fold")
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"), fold)

    dictionaries_bc = spark.sparkContext.broadcast(
        _train_fold_dictionaries(texts, doc_labels, max_training_docs)
    )
    count_windows = partial(
        _count_windows, dictionaries=dictionaries_bc, window_words=window_words
    )
    window_counts = checkpoint_rows(
        texts.mapInArrow(count_windows, "doc_id long, counts array<long>")
    )
    log_odds = _fit_calibrated_log_odds(
        skew_join(window_counts, doc_labels, "doc_id", "inner").select(
            "counts", "toxic"
        )
    )
    return window_counts.select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"))


def _train_fold_dictionaries(
    texts: DataFrame, labels: DataFrame, max_docs_per_class: int
) -> list[Dictionaries]:
    """Train each fold's dictionaries on documents sampled from the other folds."""
    classes = {"toxic": col("toxic"), "ordinary": ~col("toxic")}
    class_samples = [
        labels.filter(c).orderBy(xxhash64("doc_id")).limit(max_docs_per_class)
        for c in classes.values()
    ]
    sample = texts.join(
        broadcast(checkpoint_rows(class_samples[0].union(class_samples[1]))), "doc_id"
    )
    # Count each word once per context. Counting per document would overweight the rare words of a
    # toxic text that has many near-duplicates.
    word_contexts = sample.mapInArrow(
        _extract_word_contexts, "toxic boolean, fold long, word binary, context long"
    )
    any_fold = min_by("fold", F.hash("context", "fold")).alias("fold")
    distinct_contexts = word_contexts.groupBy("word", "context", "toxic").agg(any_fold)

    count_exprs = {
        f"{name}_{fold}": count_if(in_class & (col("fold") == fold))
        for name, in_class in classes.items()
        for fold in range(_N_FOLDS)
    }
    counts = distinct_contexts.groupBy("word").agg(
        *(count.alias(column) for column, count in count_exprs.items())
    )
    counts = checkpoint_rows(
        counts, **{column: coalesce(F.sum(column), lit(0)) for column in count_exprs}
    )
    totals = np.reshape(
        [get_observed_metric(counts, column) for column in count_exprs], (2, _N_FOLDS)
    )

    toxic, ordinary = (
        sum(col(f"{name}_{fold}") for fold in range(_N_FOLDS)) for name in classes
    )
    rankings = [
        counts.orderBy(score.desc(), "word")
        for score in (toxic / (ordinary + 1), ordinary)
    ]
    candidates = (
        rankings[0].limit(_MAX_CANDIDATES).union(rankings[1].limit(_MAX_CANDIDATES))
    )
    table = candidates.distinct().toArrow().sort_by("word")
    release(counts)

    words = table["word"].to_pylist()
    word_counts = np.reshape(
        [table[column].to_numpy() for column in count_exprs], (2, _N_FOLDS, len(words))
    )
    dictionaries = []
    for train_mask in ~np.eye(_N_FOLDS, dtype=bool):
        n_toxic, n_ordinary = totals[:, train_mask].sum(axis=1) + 1
        toxic_fraction = n_toxic / (n_toxic + n_ordinary)
        dictionaries.append(
            train_dictionaries(
                words, *word_counts[:, train_mask].sum(axis=1), toxic_fraction
            )
        )
    return dictionaries


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct words, each with a hash of its last occurrence's neighbours."""
    for docs in slice_batches(batches):
        distinct_words = []
        context_hashes = []
        words_per_doc = []
        for words in map(plain_words, docs["text"].to_pylist()):
            neighbours = dict(zip(words, zip([b"", *words], [*words[1:], b""])))
            distinct_words += neighbours
            context_hashes += map(zlib.crc32, map(b" ".join, neighbours.values()))
            words_per_doc.append(len(neighbours))
        word_contexts = docs.select(["toxic", "fold"]).take(
            np.repeat(np.arange(len(docs)), words_per_doc)
        )
        word_contexts = word_contexts.append_column(
            "word", pa.array(distinct_words, pa.binary())
        )
        word_contexts = word_contexts.append_column(
            "context", pa.array(context_hashes, pa.int64())
        )
        yield word_contexts.filter(
            pc.less_equal(pc.binary_length(word_contexts["word"]), _MAX_WORD_LENGTH)
        )


def _count_windows(
    batches: Iterator[pa.RecordBatch], dictionaries: Broadcast, window_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's total window count, followed by the count at each savings threshold."""
    compressors = [WindowCompressor(pair, window_words) for pair in dictionaries.value]
    for docs in slice_batches(batches):
        counts = []
        for text, fold in zip(docs["text"].to_pylist(), docs["fold"].to_pylist()):
            savings = compressors[fold].savings(text)
            counts.append(
                np.append(len(savings), (savings >= _THRESHOLDS[:, None]).sum(axis=1))
            )
        yield pa.record_batch({"doc_id": docs["doc_id"], "counts": counts})


def _fit_calibrated_log_odds(labelled: DataFrame) -> Column:
    """Fit on all labelled rows and return the toxicity log-odds as an expression of ``counts``."""
    # Two synthetic single-window texts act as the prior: one meets every threshold, the other none.
    is_toxic = col("id") == 1
    synthetic_counts = array(
        lit(1).cast("long"), *[is_toxic.cast("long")] * len(_THRESHOLDS)
    )
    prior = labelled.sparkSession.range(2, numPartitions=1).select(
        synthetic_counts, is_toxic
    )
    examples = checkpoint_rows(labelled.union(prior))
    features = array_to_vector(transform("counts", lambda count: log1p(count)))
    model = LogisticRegression(regParam=0.1 / count_rows(examples), tol=1e-4).fit(
        examples.select(
            features.alias("features"), col("toxic").cast("double").alias("label")
        )
    )
    release(examples)
    weights = enumerate(model.coefficients.toArray().tolist())
    return model.intercept + sum(w * log1p(col("counts")[i]) for i, w in weights)
