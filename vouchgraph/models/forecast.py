"""Hourly forecast of unverified payments: a damped weekly trend times a weekly seasonal profile.

Spark aggregates the ledger to one count per calendar hour. The fit needs only the sums of those
counts by week and by hour of the week, with recent weeks weighted more heavily.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from vouchgraph.functions.times import HOUR, floor_div, timestamp_lit
from vouchgraph.sources.scratch import materialize

WEEK_HOURS = 7 * 24

_HALF_LIFE_WEEKS = 6
_PROFILE_HALF_LIFE_WEEKS = 26
_TREND_DAMPING = 0.9
# Shrinks the slope towards zero: by half with six weeks of history, and negligibly with a year.
_SLOPE_PENALTY = 12
# An hour of the week needs about this many payments to outweigh its weekday and time-of-day prior.
_PRIOR_PAYMENTS = 200


def forecast_unverified(ledger: DataFrame, cutoff: int, weeks: int = 4) -> DataFrame:
    """Forecast hourly unverified counts from ``cutoff`` on, with last week's as a ``baseline``."""
    if cutoff % HOUR:
        raise ValueError("the cutoff must be a whole hour")
    hour_offset = floor_div(unix_micros("ts") - cutoff, HOUR)
    hourly_counts = materialize(
        ledger.filter(~col("verified") & (col("ts") < timestamp_lit(cutoff)))
        .select(floor_div(hour_offset, WEEK_HOURS), pmod(hour_offset, WEEK_HOURS))
        .toDF("week", "slot")
        .groupBy("week", "slot")
        .agg(F.count("*").alias("n"))
    )
    totals = _weekly_totals(hourly_counts, weeks)
    shares = _weekly_profile(hourly_counts)

    future_hours = ledger.sparkSession.range(weeks * WEEK_HOURS, numPartitions=1)
    week = floor_div(col("id"), WEEK_HOURS)
    slot = pmod("id", WEEK_HOURS)
    return (
        future_hours.withColumn("slot", slot)
        .join(hourly_counts.filter(col("week") == -1), "slot", "left")
        .select(
            timestamp_micros(cutoff + col("id") * HOUR).alias("hour_start"),
            (lit(totals)[week] * lit(shares)[slot]).alias("forecast"),
            coalesce("n", lit(0)).alias("baseline"),
        )
    )


def _weekly_totals(hourly_counts: DataFrame, weeks: int) -> np.ndarray:
    """Forecast weekly totals with a damped linear trend. Past weeks are indexed back from -1."""
    totals_by_week = dict(hourly_counts.groupBy("week").agg(F.sum("n")).collect())
    past_weeks = np.arange(min(totals_by_week, default=-1), 0)
    totals = np.array([totals_by_week.get(week, 0) for week in past_weeks], dtype=float)
    weights = 0.5 ** (-past_weeks / _HALF_LIFE_WEEKS)
    mean_week, mean_total = (
        np.average(values, weights=weights) for values in (past_weeks, totals)
    )
    weighted_deviations = weights * (past_weeks - mean_week)
    slope = (
        weighted_deviations
        @ totals
        / (weighted_deviations @ past_weeks + _SLOPE_PENALTY)
    )
    level = mean_total + slope * (-1 - mean_week)
    damped_steps = np.cumsum(_TREND_DAMPING ** np.arange(1, weeks + 1))
    return np.maximum(level + slope * damped_steps, 0.0)


def _weekly_profile(hourly_counts: DataFrame) -> np.ndarray:
    """Return each hour's share of a week, shrunk towards weekday share times hour-of-day share."""
    weighted_count = col("n") * F.pow(0.5, -col("week") / _PROFILE_HALF_LIFE_WEEKS)
    counts = np.zeros(WEEK_HOURS)
    for slot, count in (
        hourly_counts.groupBy("slot").agg(F.sum(weighted_count)).collect()
    ):
        counts[slot] = count
    by_day = counts.reshape(7, 24)
    prior = np.outer(by_day.sum(axis=1) + 1, by_day.sum(axis=0) + 1).ravel()
    smoothed = counts + _PRIOR_PAYMENTS * WEEK_HOURS * prior / prior.sum()
    return smoothed / smoothed.sum()
