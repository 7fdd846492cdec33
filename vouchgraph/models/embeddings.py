"""User embeddings in which users who are close in the graph have high cosine similarity.

The vectors are learned by subspace iteration. They are initialized with random signs, and each step
replaces a user's vector with the weighted mean of their own and their neighbours'. This converges
to the directions that vary least along edges, the graph's leading eigenvectors. Whitening every few
steps prevents dimensional collapse. A step shuffles only the data exchanged between blocks of
users, and only a ``dimensions`` x ``dimensions`` matrix is collected to the driver.
"""

from collections.abc import Callable
from contextlib import closing

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from vouchgraph.functions.payments import PAIR, unordered_pair
from vouchgraph.graph.blocks import BlockedVectors
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import lasting, materialize, scratch_scope

DIMENSIONS = 32

_STEPS_PER_PASS = 5
_SELF_WEIGHT = 2.0
# Directions below this fraction of the largest variance have decayed; whitening keeps them small.
_VARIANCE_FLOOR = 0.05


def learn_embeddings(
    friendships: DataFrame,
    ledger: DataFrame,
    dimensions: int = DIMENSIONS,
    passes: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``(user_id, embedding)``, L2-normalized, for all users in either input."""
    sign = f"tinyint(signum(xxhash64({seed}, user_id, d)))"
    signs = expr(f"transform(sequence(1, {dimensions}), d -> {sign})")

    def normalize_rows(matrix: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix / np.maximum(norms, np.finfo(float).tiny)

    edges = _weighted_pairs(friendships, ledger)
    with scratch_scope(), closing(
        BlockedVectors(edges, signs, _SELF_WEIGHT)
    ) as vectors:
        for _ in range(passes):
            for _ in range(_STEPS_PER_PASS):
                vectors.average()
            vectors.transform(normalize_rows)
            vectors.transform(
                _fit_whitening_transform(vectors.second_moments(dimensions))
            )
        vectors.transform(normalize_rows)
        with lasting():
            return materialize(vectors.rows().withColumnRenamed("vector", "embedding"))


def with_closeness(pairs: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Add ``closeness``, the cosine similarity of the ``from_id`` and ``to_id`` embeddings.

    The value is null if either user has no embedding.
    """
    joined = pairs
    for side in ("from", "to"):
        joined = skew_join(
            joined, embeddings.toDF(f"{side}_id", f"_{side}_vector"), f"{side}_id"
        )
    return joined.select(
        *pairs.columns, _dot("_from_vector", "_to_vector").alias("closeness")
    )


def _weighted_pairs(friendships: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return undirected edges weighted by ``1 + log1p(payment count)``, or 0 for self-loops."""
    edges = friendships.select(*unordered_pair("src", "dst"), lit(0).alias("n")).union(
        ledger.select(*unordered_pair(), lit(1))
    )
    weight = expr("if(user_a = user_b, 0, 1 + log1p(sum(n)))")
    return edges.groupBy(PAIR).agg(weight.alias("weight"))


def _dot(left: str, right: str) -> Column:
    return expr(
        f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0d, (sum, x) -> sum + x)"
    )


def _fit_whitening_transform(moments: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a ZCA whitening function that decorrelates dimensions and equalizes their variance."""
    variances, eigenvectors = np.linalg.eigh(moments)
    min_variance = max(_VARIANCE_FLOOR * variances.max(), np.finfo(float).tiny)
    whitening = (
        eigenvectors / np.sqrt(np.maximum(variances, min_variance)) @ eigenvectors.T
    )
    return lambda matrix: matrix @ whitening
