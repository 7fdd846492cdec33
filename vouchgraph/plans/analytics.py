"""Ledger analytics and fraud detection queries."""

from pyspark.sql import DataFrame, SparkSession

from vouchgraph.operators import activity, cycles, estimates, patterns, tracing
from vouchgraph.sources.dataset import Dataset


def verification_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payment volume, verified share and users to review by day, month and overall."""
    return activity.verification_rollup(Dataset(spark, folder).ledger)


def verification_vs_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the reviews that verification saves with the fraud it misses, per month."""
    dataset = Dataset(spark, folder)
    return activity.verification_vs_fraud(dataset.ledger, dataset.fraud_labels)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per user with payment activity, counterparty and friend counts."""
    dataset = Dataset(spark, folder)
    return activity.user_profiles(dataset.ledger, dataset.users, dataset.friendships)


def username_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's username history with validity intervals (SCD Type 2)."""
    return activity.username_history(Dataset(spark, folder).ledger)


def friendship_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frequency, time span and reciprocity of payments for each user pair."""
    return activity.friendship_strength(Dataset(spark, folder).ledger)


def graph_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new users and pairs that each day's payments add to the graph."""
    return activity.graph_growth(Dataset(spark, folder).ledger)


def cohort_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the verified share of payments by monthly user cohort and cohort age."""
    return activity.cohort_verification(Dataset(spark, folder).ledger)


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the friend graph's degree distribution and the verified share at each degree."""
    dataset = Dataset(spark, folder)
    return activity.degree_distribution(
        dataset.friendships, dataset.users, dataset.ledger
    )


def takeover_bursts(
    spark: SparkSession, folder: str, *, min_payments: int = 5
) -> DataFrame:
    """Find senders with at least ``min_payments`` unverified payments in a six-minute window."""
    return patterns.takeover_bursts(Dataset(spark, folder).ledger, min_payments)


def fan_in_collectors(
    spark: SparkSession, folder: str, *, min_senders: int = 3
) -> DataFrame:
    """Find accounts that received unverified payments from several first-time senders in a day."""
    return patterns.fan_in_collectors(Dataset(spark, folder).ledger, min_senders)


def pass_through_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments sent within an hour of receiving an unverified payment."""
    return patterns.pass_through_payments(Dataset(spark, folder).ledger)


def payment_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find three-account payment cycles completed within a day."""
    return cycles.payment_cycles(Dataset(spark, folder).ledger)


def dormant_reactivations(
    spark: SparkSession, folder: str, *, dormant_days: int = 90
) -> DataFrame:
    """Find unverified payments from accounts that sent nothing in the previous ``dormant_days``."""
    return patterns.dormant_reactivations(Dataset(spark, folder).ledger, dormant_days)


def trace_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Return confirmed fraud and all downstream payments that may have forwarded the funds."""
    dataset = Dataset(spark, folder)
    return tracing.trace_funds(dataset.ledger, dataset.fraud_labels)


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users."""
    return estimates.active_users(Dataset(spark, folder).ledger)


def approx_top_unverified(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters: accounts with at least 0.1% of all unverified payments."""
    return estimates.frequent_unverified(Dataset(spark, folder).ledger)


def review_sample(
    spark: SparkSession, folder: str, *, size: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of payments, stratified by month and verdict."""
    return estimates.review_sample(Dataset(spark, folder).ledger, size, seed)


def primed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs whose unverified first payment was followed by verified ones within a day."""
    return patterns.primed_pairs(Dataset(spark, folder).ledger)
