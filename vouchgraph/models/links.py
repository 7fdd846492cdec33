"""Link prediction for first-time payments between users.

A user's candidates are the users with whom they have a mutual contact. Every mutual contact
contributes, but a low-degree contact is a stronger signal than a hub, and a logistic regression
learns the weighting. Training features come from a snapshot of the graph one horizon before the
cutoff, and labels record which candidate pairs paid each other during that horizon.

A score is therefore a sum of positive weights over the mutual contacts, which lets
:class:`~vouchgraph.graph.suggestions.CandidateSearch` find each user's exact top-k candidates.
"""

import logging
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, floor, lit

from vouchgraph.functions.payments import PAIR, unordered_pair
from vouchgraph.functions.times import DAY, timestamp_lit
from vouchgraph.graph.index import FriendGraph, payment_links
from vouchgraph.graph.suggestions import HUB_DEGREE, CandidateSearch
from vouchgraph.models.training import repartition_deterministically
from vouchgraph.session import run_concurrently
from vouchgraph.sources.scratch import materialize, get_observed_metric, count_rows

HORIZON = 92 * DAY
EXAMPLES_PER_USER = 20

# Each feature sums the mutual contacts' degrees, each raised to this exponent.
FEATURES = {"n_mutual": 0.0, "root_intimacy": -0.5, "intimacy": -1.0}

# Weights are scaled to fixed-point integers so that sums don't depend on aggregation order.
_WEIGHT_SCALE = 1_000_000

_log = logging.getLogger(__name__)


def rank_candidates(
    ledger: DataFrame,
    cutoff: int,
    limit: int = 7,
    *,
    horizon: int = HORIZON,
    examples_per_user: int = EXAMPLES_PER_USER,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return each user's top ``limit`` candidates as of ``cutoff``, for each ``ranker``.

    The ``baseline`` ranks by mutual contact count. The ``model`` is trained on the outcomes of each
    user's top ``examples_per_user`` baseline candidates, and then ranks all candidates.
    """

    def build_graph_before(timestamp: int) -> FriendGraph:
        return FriendGraph.of(
            payment_links(ledger.filter(col("ts") < timestamp_lit(timestamp)))
        )

    def fit_coefficients() -> dict[str, float]:
        graph = build_graph_before(cutoff - horizon)
        candidates = CandidateSearch(graph, hub_degree).best(examples_per_user)
        outcomes = ledger.filter(
            col("ts").between(
                timestamp_lit(cutoff - horizon), timestamp_lit(cutoff - 1)
            )
        )
        return _fit(_with_outcome(_compute_features(candidates, graph), outcomes))

    spark = ledger.sparkSession
    coefficients, search = run_concurrently(
        spark,
        fit_coefficients,
        lambda: CandidateSearch(build_graph_before(cutoff), hub_degree),
    )

    def get_top_candidates(ranker: str, weights: dict[str, float]) -> DataFrame:
        top_candidates = search.best(limit, partial(_contact_weight, weights))
        return materialize(
            top_candidates.drop("score").withColumn("ranker", lit(ranker))
        )

    model_predictions, baseline_predictions = run_concurrently(
        spark,
        lambda: get_top_candidates("model", coefficients),
        lambda: get_top_candidates("baseline", {}),
    )
    return model_predictions.union(baseline_predictions)


def hit_counts(predictions: DataFrame, ledger: DataFrame, cutoff: int) -> DataFrame:
    """Count each ranker's predicted pairs, and those with a payment at or after ``cutoff``."""
    pairs = predictions.select("ranker", *unordered_pair("user_id", "candidate_id"))
    outcomes = _with_outcome(pairs, ledger.filter(col("ts") >= timestamp_lit(cutoff)))
    return outcomes.groupBy("ranker").agg(
        count("*").alias("n_picks"), count_if("paid").alias("n_hits")
    )


def _contact_weight(coefficients: dict[str, float], degree: Column) -> Column:
    """Return a mutual contact's weight in a score: at least 1, so every contact contributes."""
    terms = (
        coefficient * F.pow(degree, FEATURES[name])
        for name, coefficient in coefficients.items()
    )
    return floor(_WEIGHT_SCALE * sum(terms, lit(0.0))) + 1


def _compute_features(candidates: DataFrame, graph: FriendGraph) -> DataFrame:
    pairs = materialize(
        candidates.select(unordered_pair("user_id", "candidate_id")).distinct()
    )
    pairs_with_mutuals = graph.with_mutual_friends(graph.with_ends(pairs))
    contacts = pairs_with_mutuals.select(
        *PAIR, explode("mutual.degree").alias("degree")
    )
    sums = [
        (F.sum(_contact_weight({name: 1}, col("degree"))) / _WEIGHT_SCALE).alias(name)
        for name in FEATURES
    ]
    return contacts.groupBy(PAIR).agg(*sums)


def _with_outcome(pairs: DataFrame, payments: DataFrame) -> DataFrame:
    paid_pairs = (
        payments.select(unordered_pair()).distinct().withColumn("paid", lit(True))
    )
    return pairs.join(paid_pairs, PAIR, "left").fillna({"paid": False})


def _fit(labelled_pairs: DataFrame) -> dict[str, float]:
    """Return the fitted feature coefficients, or an empty dict unless both classes are present."""
    examples = materialize(labelled_pairs, n_paid=count_if("paid"))
    if get_observed_metric(examples, "n_paid") in (0, count_rows(examples)):
        _log.warning(
            "the training period shows only one outcome; common contacts count alike"
        )
        return {}

    repartitioned = repartition_deterministically(examples, *PAIR)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        repartitioned
    )
    regression = LogisticRegression(
        regParam=1 / count_rows(examples),
        tol=1e-8,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(FEATURES), [0.0] * len(FEATURES)
        ),
    )
    model = regression.fit(vectors.withColumn("label", col("paid").cast("double")))
    # Round to keep rankings deterministic, as the last digits depend on task completion order.
    return {
        name: round(float(weight), 3)
        for name, weight in zip(FEATURES, model.coefficients)
    }
