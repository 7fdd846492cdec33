"""Detect ledger patterns that indicate account takeovers, fan-in collectors and money mules.

These operators avoid pairwise self-joins of an account's payments. They use as-of joins and
running totals, which cost only a sort even for high-volume accounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lag,
    min_by,
    struct,
    timestamp_micros,
    when,
)

from vouchgraph.functions.payments import PAIR, unordered_pair
from vouchgraph.functions.times import DAY, HOUR, MINUTE, SECOND, floor_div, utc_date
from vouchgraph.operators.ordering import count_events, asof_join
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import materialize


def timed_payments(ledger: DataFrame, self_payments: bool = True) -> DataFrame:
    """Return payments with a non-null timestamp as ``(id, at, from_id, to_id, verified)``."""
    if not self_payments:
        ledger = ledger.filter(col("from_id") != col("to_id"))
    return ledger.filter(isnotnull("ts")).selectExpr(
        "payment_id AS id", "unix_micros(ts) AS at", "from_id", "to_id", "verified"
    )


def fraud_receivers(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Return accounts that received more payments labeled fraudulent than labeled genuine."""
    labeled = ledger.join(labels.filter(isnotnull("is_fraud")), "payment_id")
    net_fraud_count = F.sum(when(col("is_fraud"), 1).otherwise(-1)).alias("balance")
    accounts = labeled.groupBy(col("to_id").alias("user_id")).agg(net_fraud_count)
    return accounts.filter(col("balance") > 0).select("user_id")


def takeover_bursts(
    ledger: DataFrame, min_payments: int = 5, span: int = 6 * MINUTE
) -> DataFrame:
    """Find each sender's peak ``span`` of unverified payments, if it has ``min_payments`` or more."""
    sent = timed_payments(ledger.filter(~col("verified"))).withColumnRenamed(
        "from_id", "user_id"
    )

    # A qualifying window has at least half its payments in one of the two fixed periods it overlaps.
    # Few senders have such a period, so prefilter to those periods and the adjacent ones.
    with_period = sent.withColumn("period", floor_div(col("at"), span))
    busy_periods = (
        with_period.groupBy("user_id", "period")
        .count()
        .filter(2 * col("count") >= min_payments)
    )
    period_keys = busy_periods.selectExpr(
        "user_id", "explode(sequence(period - 1, period + 1)) AS period"
    )
    candidates = materialize(
        skew_join(with_period, period_keys.distinct(), period_keys.columns, "left_semi")
    )

    window_starts = candidates.select("user_id", "at", "id")
    window_counts = count_events(window_starts, window_starts, ["user_id"], n=(0, span))
    peak_start = min_by("at", struct(-col("n"), "at")).alias("start")
    peaks = (
        window_counts.filter(col("n") >= min_payments)
        .groupBy("user_id")
        .agg(peak_start)
    )
    elapsed = col("at") - col("start")
    return (
        skew_join(candidates, materialize(peaks), "user_id", "inner")
        .filter((elapsed >= 0) & (elapsed < span))
        .groupBy("user_id")
        .agg(
            timestamp_micros(F.min("at")).alias("burst_start"),
            timestamp_micros(F.max("at")).alias("burst_end"),
            count("*").alias("n_unverified"),
            count_distinct("to_id").alias("n_receivers"),
        )
    )


def fan_in_collectors(ledger: DataFrame, min_senders: int = 3) -> DataFrame:
    """Find days when at least ``min_senders`` new counterparties sent an account unverified payments."""
    daily_pair_counts = (
        ledger.filter(isnotnull("ts") & (col("from_id") != col("to_id")))
        .withColumns({"user_id": col("to_id"), "pay_date": utc_date("ts")})
        .groupBy(*unordered_pair(), "user_id", "pay_date")
        .agg(count_if(~col("verified")).alias("n"))
    )
    # Window partitions stay small because each pair has at most two rows per day.
    first_day = F.min("pay_date").over(Window.partitionBy(PAIR))
    return (
        daily_pair_counts.withColumn("is_first_time", col("pay_date") == first_day)
        .filter(col("n") > 0)
        .groupBy("user_id", "pay_date")
        .agg(
            F.sum("n").alias("n_unverified"),
            count("*").alias("n_senders"),
            count_if("is_first_time").alias("n_first_time"),
        )
        .filter(col("n_first_time") >= min_senders)
    )


def pass_through_payments(ledger: DataFrame, span: int = HOUR) -> DataFrame:
    """Find payments made within ``span`` after their sender received an unverified payment."""
    payments = timed_payments(ledger, self_payments=False)
    sent = payments.select(col("from_id").alias("user_id"), "at", "id", "to_id")
    received = payments.filter(~col("verified")).select(
        col("to_id").alias("user_id"), "at", "id", "from_id"
    )
    gap = col("at") - col("source.at")
    sent, received = filter_by_time_proximity(sent, received, ["user_id"], -span)
    forwarded = materialize(
        asof_join(sent, received, ["user_id"], "source").filter(gap <= span)
    )
    return count_events(forwarded, received, ["user_id"], n_sources=(-span, 0)).select(
        col("id").alias("payment_id"),
        "user_id",
        "to_id",
        "n_sources",
        col("source.id").alias("source_payment_id"),
        col("source.from_id").alias("source_from_id"),
        floor_div(gap, SECOND).alias("gap_seconds"),
    )


def filter_by_time_proximity(
    probes: DataFrame, events: DataFrame, by: list[str], tolerance: int
) -> tuple[DataFrame, DataFrame]:
    """Prefilter probes and events to possible matches within ``tolerance``, and materialize both.

    Probes look forward, or backward if ``tolerance`` is negative. An equi-join on fixed periods is
    much cheaper than sorting, and eliminates most of a ledger before the sort.
    """

    def filter_to_nearby_periods(
        df: DataFrame, other: DataFrame, step: int
    ) -> DataFrame:
        period = floor_div(col("at"), abs(tolerance))
        period_keys = other.select(
            *by, explode(array(period, period + step)).alias("_period")
        )
        with_period = df.withColumn("_period", period)
        candidates = skew_join(
            with_period, period_keys.distinct(), period_keys.columns, "left_semi"
        )
        return materialize(candidates.select(df.columns))

    direction = 1 if tolerance > 0 else -1
    probes = filter_to_nearby_periods(probes, events, -direction)
    return probes, filter_to_nearby_periods(events, probes, direction)


def dormant_reactivations(ledger: DataFrame, silent_days: int = 90) -> DataFrame:
    """Find unverified payments from senders who had sent nothing for at least ``silent_days``."""
    if silent_days < 1:
        raise ValueError(f"silent_days must be at least 1, not {silent_days}")
    sent = timed_payments(ledger).withColumnRenamed("from_id", "user_id")
    # Only a day's first payment can end a dormant period, so the window needs one row per day.
    daily_activity = sent.groupBy(
        "user_id", floor_div(col("at"), DAY).alias("day")
    ).agg(
        F.min(struct("at", "id", "verified")).alias("first"),
        F.max("at").alias("last_at"),
    )
    previous_at = lag("last_at").over(Window.partitionBy("user_id").orderBy("day"))
    gap = col("first.at") - previous_at
    reactivations = materialize(
        daily_activity.select(
            "user_id", "first.*", floor_div(gap, DAY).cast("int").alias("silent_days")
        ).filter(~col("verified") & (col("silent_days") >= silent_days))
    )
    reactivated_users = reactivations.select("user_id").distinct()
    unverified = skew_join(
        sent.filter(~col("verified")), reactivated_users, "user_id", "left_semi"
    )
    return count_events(
        reactivations, unverified, ["user_id"], n_unverified_next_day=(0, DAY)
    ).select(
        col("id").alias("payment_id"),
        "user_id",
        timestamp_micros("at").alias("ts"),
        "silent_days",
        "n_unverified_next_day",
    )


def primed_pairs(ledger: DataFrame, span: int = DAY) -> DataFrame:
    """Find pairs whose first payment is unverified and followed by verified ones within ``span``.

    One confirmed payment creates a friendship, so later payments need no confirmation. An attacker
    can exploit this to drain a compromised account.
    """
    payments = timed_payments(ledger, self_payments=False).select(
        "*", *unordered_pair()
    )
    first_payment = F.min(struct("at", "id", "from_id", "to_id", "verified")).alias(
        "first"
    )
    candidate_pairs = materialize(
        payments.groupBy(PAIR).agg(first_payment).filter(~col("first.verified"))
    )
    delay = col("at") - col("first.at")
    return (
        skew_join(payments.filter("verified"), candidate_pairs, PAIR, "inner")
        .filter(delay <= span)
        .groupBy(
            col("first.id").alias("payment_id"),
            col("first.from_id").alias("from_id"),
            col("first.to_id").alias("to_id"),
            timestamp_micros("first.at").alias("ts"),
        )
        .agg(
            count("*").alias("n_verified_after"),
            floor_div(F.min(delay), SECOND).alias("seconds_to_first"),
        )
    )
