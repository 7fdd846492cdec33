"""Shared model utilities: deterministic partitioning of training data and ROC AUC evaluation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from vouchgraph.operators.ordering import with_running_aggregates, total
from vouchgraph.sources.scratch import materialize, count_rows

_EXAMPLES_PER_TASK = 25_000


def repartition_deterministically(examples: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition and sort by ``key_cols``, so a fit doesn't depend on how the input was read."""
    n_partitions = max(1, math.ceil(count_rows(examples) / _EXAMPLES_PER_TASK))
    return examples.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)


def area_under_roc(examples: DataFrame, label_col: str, *score_cols: str) -> DataFrame:
    """Compute the exact ROC AUC for each score column, or null unless both classes are present."""
    unpivoted = examples.unpivot(
        label_col, [col(name).cast("double") for name in score_cols], "scorer", "score"
    )
    counts_by_score = unpivoted.groupBy("scorer", "score").agg(
        count_if(label_col).alias("n_true"), count_if(~col(label_col)).alias("n_false")
    )
    ranked = with_running_aggregates(
        materialize(counts_by_score),
        ["scorer"],
        ["score"],
        n_below=total(col("n_false")),
    )
    mann_whitney_u = F.sum(col("n_true") * (col("n_below") + col("n_false") / 2))
    return ranked.groupBy("scorer").agg(
        F.sum("n_true").alias("n_true"),
        F.sum("n_false").alias("n_false"),
        try_divide(
            mann_whitney_u, F.sum("n_true").cast("double") * F.sum("n_false")
        ).alias("auc"),
    )
