"""Unsupervised models of account behaviour, based on log-transformed activity counts."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    covar_pop,
    expr,
    lit,
    log1p,
)

from vouchgraph.models.training import repartition_deterministically
from vouchgraph.operators.activity import ACTIVITY_COUNTS, user_activity
from vouchgraph.sources.scratch import materialize, count_rows

FEATURES = [name.replace("n_", "log_", 1) for name in ACTIVITY_COUNTS]

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
OUTLIER_SCORE = 20.5
_RIDGE = 0.001


def behaviour_features(ledger: DataFrame) -> DataFrame:
    """Return ``ln(1 + n)`` of each activity count per user."""
    log_counts = [
        log1p(count).alias(name) for count, name in zip(ACTIVITY_COUNTS, FEATURES)
    ]
    return user_activity(ledger).select("user_id", *log_counts)


def segment_users(ledger: DataFrame, n_segments: int = 6, seed: int = 0) -> DataFrame:
    """Return each user's k-means ``segment`` and ``distance`` from its centroid.

    Most users have the same counts as many others, so the model is fitted on the distinct feature
    vectors, weighted by user count.
    """
    users = materialize(behaviour_features(ledger))
    distinct_features = materialize(
        users.groupBy(FEATURES).agg(F.count("*").cast("double").alias("weight"))
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    if count_rows(distinct_features) < 2:
        return users.select(
            "user_id", lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    k_means = KMeans(
        k=n_segments, seed=seed, weightCol="weight", predictionCol="segment"
    )
    examples = assembler.transform(
        repartition_deterministically(distinct_features, *FEATURES)
    )
    model = k_means.setMaxIter(100).setTol(2e-3).fit(examples)
    # One row per segment.
    centroids = (
        model.transform(assembler.transform(distinct_features))
        .groupBy("segment")
        .agg(
            *(
                expr(f"sum({name} * weight) / sum(weight) AS mean_{name}")
                for name in FEATURES
            )
        )
    )
    squared_distance = " + ".join(f"pow({name} - mean_{name}, 2)" for name in FEATURES)
    assignments = model.transform(assembler.transform(users)).join(
        broadcast(centroids), "segment"
    )
    return assignments.selectExpr(
        "user_id", "segment", f"sqrt({squared_distance}) AS distance"
    )


def score_anomalies(
    ledger: DataFrame, outlier_threshold: float = OUTLIER_SCORE
) -> DataFrame:
    """Score each user by squared Mahalanobis distance from the global mean, and flag outliers."""
    users = materialize(behaviour_features(ledger))
    index_pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    means, covariances = users.select(
        array(*map(avg, FEATURES)),
        array(
            *(covar_pop(FEATURES[row], FEATURES[column]) for row, column in index_pairs)
        ),
    ).first()

    covariance = np.zeros((len(FEATURES), len(FEATURES)))
    for (row, column), value in zip(index_pairs, covariances):
        covariance[row, column] = covariance[column, row] = value or 0.0
    # In whitened coordinates the score is a sum of squares, so it is never negative.
    whitening = np.linalg.inv(
        np.linalg.cholesky(covariance + _RIDGE * np.eye(len(FEATURES)))
    )
    centred = [col(name) - (mean or 0.0) for name, mean in zip(FEATURES, means)]
    whitened = [
        sum(float(w) * x for w, x in zip(weights, centred)) for weights in whitening
    ]
    scored = users.select("user_id", sum(F.pow(z, 2) for z in whitened).alias("score"))
    return scored.withColumn("is_outlier", col("score") > outlier_threshold)
