"""Tests for model quality on held-out data and for data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from tests import brute_force
from tests.support import (
    START_TIME,
    connect_duckdb,
    create_df,
    make_ledger_row,
    collect_rows,
)
from vouchgraph import schemas
from vouchgraph.functions.times import HOUR, timestamp_lit, to_micros
from vouchgraph.graph.hops import verification_graph, verify_payments
from vouchgraph.graph.index import payment_links
from vouchgraph.jobs import scoring
from vouchgraph.models import behaviour, embeddings, forecast, links
from vouchgraph.models.training import area_under_roc
from vouchgraph.plans.analytics_sql import USER_PROFILES
from vouchgraph.plans.common_sql import FEED_VERDICTS
from vouchgraph.plans.learning import (
    FORECAST_CUTOFF,
    TRAINING_CUTOFF,
    unverified_closeness,
)
from vouchgraph.sources.dataset import Dataset


@pytest.fixture
def supplied(spark, datasets) -> Dataset:
    return Dataset(spark, str(datasets / "sf0.01"))


@pytest.fixture
def awkward(spark, awkward_dataset) -> Dataset:
    return Dataset(spark, awkward_dataset)


@pytest.fixture(params=["supplied", "awkward"])
def data(request) -> Dataset:
    return request.getfixturevalue(request.param)


def is_before(cutoff: str, column: str = "ts"):
    return col(column) < timestamp_lit(to_micros(cutoff))


def test_area_under_roc_counts_ties_as_half(spark):
    examples = [(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (False, 0.95)]
    df = create_df(spark, examples, "label boolean, guess double")
    assert collect_rows(area_under_roc(df, "label", "guess")) == {
        ("guess", 2, 3, 3.5 / 6): 1
    }


def test_fraud_model_outperforms_unverified_rule(spark, supplied, tmp_path):
    ledger = supplied.ledger
    output_dir = str(tmp_path)
    scores = scoring.score_later_payments(
        ledger, supplied.fraud_labels, TRAINING_CUTOFF, output_dir
    )
    n_holdout = ledger.where(~is_before(TRAINING_CUTOFF)).count()
    assert scores.count() == scores.where("score BETWEEN 0 AND 1").count() == n_holdout
    auc = dict(
        spark.read.parquet(f"{output_dir}/quality").select("scorer", "auc").collect()
    )
    assert auc["model"] > max(auc["unverified_rule"], 0.8)


def test_fraud_scores_ignore_future_labels_future_payments_and_amounts(
    awkward, tmp_path
):
    def compute_scores(name, ledger, labels) -> dict:
        output_dir = str(tmp_path / name)
        return dict(
            scoring.score_later_payments(
                ledger, labels, TRAINING_CUTOFF, output_dir
            ).collect()
        )

    original = compute_scores("original", awkward.ledger, awkward.fraud_labels)
    flipped_label = col("is_fraud") == is_before(TRAINING_CUTOFF, "reviewed_at")
    changed = compute_scores(
        "changed",
        awkward.ledger.where(is_before("2015-11-30 00:04")).withColumn(
            "amount", lit(70)
        ),
        awkward.fraud_labels.withColumn("is_fraud", flipped_label),
    )
    assert 1 < len(set(changed.values())) and len(changed) < len(original)
    assert changed.items() <= original.items()


def test_single_class_labels_produce_constant_score(awkward, tmp_path):
    labels = awkward.fraud_labels.where("is_fraud")
    scores = scoring.score_later_payments(
        awkward.ledger, labels, TRAINING_CUTOFF, str(tmp_path)
    )
    [(score,)] = collect_rows(scores, "score")
    assert 0 <= score <= 1


def test_link_predictions_are_comparable_to_baseline_without_leakage(
    spark, supplied, tmp_path
):
    def build_adjacency(payments):
        return brute_force.build_adjacency_sets(
            collect_rows(payments, "from_id", "to_id")
        )

    ledger = supplied.ledger
    is_train = is_before(TRAINING_CUTOFF)
    train_df = ledger.where(is_train)
    holdout_df = ledger.where(~is_train)
    predictions = collect_rows(
        scoring.predict_links(ledger, TRAINING_CUTOFF, f"{tmp_path}/all")
    )
    assert predictions == collect_rows(
        scoring.predict_links(train_df, TRAINING_CUTOFF, f"{tmp_path}/past")
    )

    train_adjacency = build_adjacency(train_df)
    holdout_adjacency = build_adjacency(holdout_df)
    for user, rank_no, candidate in predictions:
        assert (
            candidate in train_adjacency
            and candidate not in train_adjacency[user] | {user}
            and rank_no <= 7
        )
    hits = dict(
        spark.read.parquet(f"{tmp_path}/all/hits").select("ranker", "n_hits").collect()
    )
    assert hits["model"] == sum(
        candidate in holdout_adjacency.get(user, ())
        for user, _, candidate in predictions
    )
    assert hits["model"] >= 0.8 * hits["baseline"] >= 80


def test_link_predictions_are_independent_of_hub_degree_threshold(supplied):
    cutoff = to_micros(TRAINING_CUTOFF)
    low_threshold, typical_threshold, no_hubs = (
        collect_rows(links.rank_candidates(supplied.ledger, cutoff, hub_degree=degree))
        for degree in (2, 64, 2**62)
    )
    assert low_threshold == typical_threshold == no_hubs


def build_behaviour_matrix(data: Dataset) -> np.ndarray:
    count_columns = (
        "n_sent, n_received, n_unverified_sent, n_unverified_received, n_counterparties"
    )
    active_users_sql = f"""
        SELECT {count_columns} FROM ({USER_PROFILES}) WHERE n_sent + n_received > 0 ORDER BY user_id"""
    return np.log1p(
        np.array(
            connect_duckdb(data.folder).sql(active_users_sql).fetchall(), dtype=float
        )
    )


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(data):
    features = build_behaviour_matrix(data)
    users = behaviour.segment_users(data.ledger).orderBy("user_id").toPandas()
    assert set(users.segment) == set(range(6))
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        users.distance, distances[users.index, users.segment], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == users.segment) >= 0.95
    assert np.sum(users.distance**2) <= 0.45 * np.sum(
        (features - features.mean(axis=0)) ** 2
    )


def test_anomaly_scores_are_squared_mahalanobis_distances(data):
    features = build_behaviour_matrix(data)
    centred = features - features.mean(axis=0)
    inverse_covariance = np.linalg.inv(
        np.cov(features.T, bias=True) + 0.001 * np.eye(5)
    )
    expected = np.einsum("ij,jk,ik->i", centred, inverse_covariance, centred)
    users = behaviour.score_anomalies(data.ledger).orderBy("user_id").toPandas()
    np.testing.assert_allclose(users.score, expected, rtol=1e-9)
    assert list(users.is_outlier) == list(expected > 20.5)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, datasets, size):
    ledger = Dataset(spark, str(datasets / size)).ledger
    cutoff = to_micros(FORECAST_CUTOFF)
    timestamps = (
        ledger.where("NOT verified AND ts IS NOT NULL")
        .select(unix_micros("ts"))
        .toPandas()
    )
    hourly_counts, _ = np.histogram(
        (timestamps.to_numpy() - cutoff) // HOUR, np.arange(-168.5, 672)
    )
    last_week = hourly_counts[:168]
    actual = hourly_counts[168:]

    predicted = (
        forecast.forecast_unverified(ledger, cutoff).orderBy("hour_start").toPandas()
    )
    assert list(predicted.baseline) == list(last_week) * 4
    assert np.sum((predicted.forecast - actual) ** 2) < np.sum(
        (predicted.baseline - actual) ** 2
    )


def test_forecast_trend_weight_increases_with_history_length(spark):
    def compute_trend_adjustment(n_weeks: int) -> float:
        ages_in_weeks = [
            age for age in range(1, n_weeks + 1) for _ in range(100 - 10 * age)
        ]
        rows = [
            make_ledger_row(payment_id, 1, 2, -age * 604_800)
            for payment_id, age in enumerate(ages_in_weeks)
        ]
        ledger = create_df(spark, rows, schemas.LEDGER)
        hourly_forecast = forecast.forecast_unverified(
            ledger, to_micros(START_TIME), weeks=1
        )
        return (
            hourly_forecast.select(F.sum("forecast")).first()[0]
            - len(ages_in_weeks) / n_weeks
        )

    trend_adjustments = [compute_trend_adjustment(n_weeks) for n_weeks in (1, 2, 5, 6)]
    assert trend_adjustments[0] == pytest.approx(0) and np.all(
        np.diff(trend_adjustments) > 0
    )


@pytest.mark.parametrize("cutoff", ["2014-01-01", "2015-02-01", FORECAST_CUTOFF])
def test_forecast_ignores_future_data_and_handles_empty_history(awkward, cutoff):
    full_forecast, train_only_forecast = (
        forecast.forecast_unverified(ledger, to_micros(cutoff))
        .orderBy("hour_start")
        .toPandas()
        for ledger in (awkward.ledger, awkward.ledger.where(is_before(cutoff)))
    )
    assert (
        len(full_forecast) == 672
        and np.isfinite(full_forecast.forecast).all()
        and full_forecast.forecast.min() >= 0
    )
    assert full_forecast.equals(train_only_forecast)


def test_embeddings_predict_future_links_even_beyond_three_hops(spark, datasets):
    ledger = Dataset(spark, str(datasets / "sf0.1")).ledger.where("from_id <> to_id")
    train_df = ledger.where(is_before(TRAINING_CUTOFF))
    vectors = embeddings.learn_embeddings(payment_links(train_df), train_df)

    positives = (
        ledger.where(~is_before(TRAINING_CUTOFF))
        .select("from_id", "to_id")
        .distinct()
        .toPandas()
    )
    positives = positives.sort_values(["from_id", "to_id"])
    negatives = positives.assign(
        to_id=np.random.default_rng(0).permutation(positives.to_id)
    )
    pairs = spark.createDataFrame(positives.assign(paid=True)).union(
        spark.createDataFrame(negatives.assign(paid=False))
    )
    pairs_with_hops = verify_payments(
        pairs, verification_graph(payment_links(train_df))
    )
    scored = (
        embeddings.with_closeness(pairs_with_hops, vectors)
        .where("closeness IS NOT NULL")
        .cache()
    )
    for hops_filter, min_auc in (
        ("hops IS DISTINCT FROM 1", 0.75),
        ("hops IS NULL", 0.58),
    ):
        assert (
            area_under_roc(scored.where(hops_filter), "paid", "closeness").first().auc
            > min_auc
        )
    scored.unpersist()


def test_every_user_has_unit_norm_embedding(awkward):
    embeddings_df = embeddings.learn_embeddings(
        awkward.friendships, awkward.ledger, 8, passes=1
    )
    vectors = embeddings_df.collect()
    edges = collect_rows(awkward.friendships.union(payment_links(awkward.ledger)))
    assert sorted(row.user_id for row in vectors) == sorted(set().union(*edges))
    np.testing.assert_allclose(
        np.linalg.norm([row.embedding for row in vectors], axis=1), 1, 1e-5
    )


def test_every_unverified_pair_of_known_users_has_closeness_score(
    spark, awkward_dataset
):
    scored = collect_rows(unverified_closeness(spark, awkward_dataset))
    expected = connect_duckdb(awkward_dataset).sql(f"""WITH {FEED_VERDICTS},
            known AS (
                SELECT src FROM edges UNION SELECT unnest([from_id, to_id]) FROM payment_ledger
            )
            SELECT from_id, to_id, count(*), from_id IN (FROM known) AND to_id IN (FROM known)
            FROM judged WHERE NOT verified GROUP BY from_id, to_id""")
    assert sorted((*row[:3], row[3] is not None) for row in scored) == sorted(
        expected.fetchall()
    )
    for sender, receiver, _, closeness in scored:
        if closeness is not None:
            assert (
                closeness == pytest.approx(1)
                if sender == receiver
                else abs(closeness) <= 1.001
            )
