"""Jobs for model training, batch inference and evaluation."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vouchgraph.functions.times import timestamp_lit, to_micros
from vouchgraph.models import fraud, links
from vouchgraph.session import run_concurrently
from vouchgraph.sources.scratch import materialize
from vouchgraph.sources.tables import Table

_log = logging.getLogger(__name__)


def score_later_payments(
    ledger: DataFrame, labels: DataFrame, cutoff: datetime | str, output: str
) -> DataFrame:
    """Train on the data available before ``cutoff`` and score every payment at or after it.

    Writes to the new directory ``output``: the ``model``, the ``scores`` from the reloaded model,
    and ``quality`` metrics on the held-out labels.
    """
    cutoff_micros = to_micros(cutoff)
    payments_to_score = ledger.filter(col("ts") >= timestamp_lit(cutoff_micros)).select(
        fraud.FEATURE_SOURCES
    )

    def train_and_load_model() -> fraud.FraudModel:
        fraud.train(ledger, labels, f"{output}/model", cutoff_micros)
        return fraud.FraudModel(f"{output}/model")

    def build_scoring_features() -> DataFrame:
        return materialize(fraud.ledger_features(payments_to_score, ledger))

    model, features = run_concurrently(
        ledger.sparkSession, train_and_load_model, build_scoring_features
    )
    scored = model.score(features).select("payment_id", "verified", "score")
    scores = _publish(scored, f"{output}/scores")
    _report_comparison(fraud.evaluate_scores(scores, labels), f"{output}/quality")
    return scores.drop("verified")


def predict_links(
    ledger: DataFrame, cutoff: datetime | str, output: str, limit: int = 7
) -> DataFrame:
    """Predict each user's new counterparties at or after ``cutoff``.

    Writes the ``predictions``, and the ``hits`` of the model and the baseline, to ``output``.
    """
    cutoff_micros = to_micros(cutoff)
    ranked_candidates = links.rank_candidates(ledger, cutoff_micros, limit)
    predictions, _ = run_concurrently(
        ledger.sparkSession,
        lambda: _publish(
            ranked_candidates.filter("ranker = 'model'").drop("ranker"),
            f"{output}/predictions",
        ),
        lambda: _report_comparison(
            links.hit_counts(ranked_candidates, ledger, cutoff_micros), f"{output}/hits"
        ),
    )
    return predictions


def _publish(df: DataFrame, path: str) -> DataFrame:
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def _report_comparison(metrics: DataFrame, path: str) -> None:
    """Write and log evaluation metrics, with one row for the model and one for its baseline."""
    for row in _publish(metrics, path).collect():
        _log.info("%s: %s", path, row.asDict())
