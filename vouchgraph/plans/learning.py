"""Queries that train a model on the dataset and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from vouchgraph.functions.times import to_micros
from vouchgraph.graph.hops import verify_payments
from vouchgraph.jobs import scoring
from vouchgraph.models import behaviour, embeddings, forecast
from vouchgraph.plans.staging import load_backlog
from vouchgraph.sources.dataset import Dataset
from vouchgraph.sources.scratch import materialize, allocate_scratch_path

TRAINING_CUTOFF = "2015-10-01"
FORECAST_CUTOFF = "2015-12-01"


def fraud_scores(
    spark: SparkSession, folder: str, *, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Compute a fraud score for each payment after the training period."""
    dataset = Dataset(spark, folder)
    output_path = allocate_scratch_path(spark, "fraud-scores")
    return scoring.score_later_payments(
        dataset.ledger, dataset.fraud_labels, cutoff, output_path
    )


def link_prediction(
    spark: SparkSession, folder: str, *, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each user's seven most likely new counterparties."""
    output_path = allocate_scratch_path(spark, "link-prediction")
    return scoring.predict_links(Dataset(spark, folder).ledger, cutoff, output_path)


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster users into six segments by payment behaviour."""
    return behaviour.segment_users(Dataset(spark, folder).ledger)


def account_anomalies(
    spark: SparkSession, folder: str, *, outlier_score: float = behaviour.OUTLIER_SCORE
) -> DataFrame:
    """Compute an anomaly score for each account's activity."""
    return behaviour.score_anomalies(Dataset(spark, folder).ledger, outlier_score)


def review_load_forecast(
    spark: SparkSession, folder: str, *, cutoff: str = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast hourly unverified payment counts for the four weeks after ``cutoff``."""
    return forecast.forecast_unverified(
        Dataset(spark, folder).ledger, to_micros(cutoff)
    )


def user_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a unit-length embedding per user, so dot products give cosine similarity."""
    dataset = Dataset(spark, folder)
    return embeddings.learn_embeddings(dataset.friendships, dataset.ledger)


def unverified_closeness(spark: SparkSession, folder: str) -> DataFrame:
    """Return live feed pairs not connected within three hops, with their embedding similarity."""
    dataset = Dataset(spark, folder)
    unverified = verify_payments(
        *load_backlog(dataset.feed, dataset.friendships)
    ).filter("NOT verified")
    pairs = unverified.groupBy("from_id", "to_id").agg(count("*").alias("n_deliveries"))
    return embeddings.with_closeness(materialize(pairs), user_embeddings(spark, folder))
