"""Detect patterns in delivery verdicts based on arrival time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lag,
    struct,
    unix_micros,
    when,
)

from vouchgraph.functions.times import MINUTE, period_index
from vouchgraph.operators.ordering import (
    descending,
    latest,
    with_running_aggregates,
    total,
)
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import materialize

BURST_SPAN = 6 * MINUTE
SESSION_GAP = MINUTE
FORWARDING_SPAN = 5 * MINUTE


def with_recent_count(deliveries: DataFrame, span: int = BURST_SPAN) -> DataFrame:
    """Add ``n_recent``, a rolling count of the sender's deliveries that are less than ``span`` old.

    The count includes the current delivery. It is a running sum in which each delivery contributes
    +1 on arrival and -1 once ``span`` has elapsed.
    """
    arrival = "unix_micros(arrived_at)"
    deltas = deliveries.selectExpr(
        "*", f"stack(2, {arrival}, 1, {arrival} + {span}, -1) AS (_at, _change)"
    )
    order = ["_at", "_change", "delivery_id"]
    counted = with_running_aggregates(
        deltas, ["from_id"], order, n_recent=total(col("_change"))
    )
    arrivals = counted.filter(col("_change") == 1)
    return arrivals.select(*deliveries.columns, (col("n_recent") + 1).alias("n_recent"))


def sender_sessions(verdicts: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each sender's deliveries, splitting on inactivity longer than ``gap``.

    Deliveries in the same fixed period of length ``gap`` always share a session, so the window
    only sorts periods. Each sender has few of those, regardless of delivery volume.
    """
    period_keys = ["user_id", "period"]
    deliveries = verdicts.withColumns(
        {"user_id": col("from_id"), "period": period_index("arrived_at", gap)}
    )
    period_bounds = deliveries.groupBy(period_keys).agg(
        F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    is_same_session = (
        unix_micros("first") - unix_micros(lag("last").over(user_window)) <= gap
    )
    with_starts = period_bounds.withColumn(
        "opens", when(is_same_session, None).otherwise(col("first"))
    )
    sessions = with_starts.select(
        *period_keys, F.max("opens").over(user_window).alias("session_start")
    )
    return (
        skew_join(deliveries, materialize(sessions), period_keys)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("arrived_at").alias("session_end"),
            count("*").alias("n_deliveries"),
            count_if(~col("verified")).alias("n_unverified"),
            count_distinct("to_id").alias("n_receivers"),
        )
    )


def forwarded_payments(verdicts: DataFrame, span: int = FORWARDING_SPAN) -> DataFrame:
    """Match unverified deliveries to the receiver's payment to a third account within ``span``.

    The forwarding payment is the receiver's next one, unless that goes back to the sender, in
    which case it is the first later payment to a different account. Both candidates are found in
    two reverse-chronological passes over each account's payments.
    """
    non_self_payments = verdicts.filter(col("from_id") != col("to_id")).withColumns(
        {
            "_age": descending(unix_micros("arrived_at")),
            "_id": descending("delivery_id"),
        }
    )
    payment = struct("arrived_at", "delivery_id", "to_id")
    sent = with_running_aggregates(
        non_self_payments, ["from_id"], ["_age", "_id"], following=latest(payment)
    ).select(
        col("from_id").alias("user_id"),
        "_age",
        "_id",
        payment.alias("sent"),
        when(col("following.to_id") != col("to_id"), col("following")).alias("switch"),
    )
    received = non_self_payments.filter(~col("verified")).withColumn(
        "user_id", col("to_id")
    )
    timeline = received.unionByName(sent, allowMissingColumns=True)
    matched = with_running_aggregates(
        materialize(timeline.withColumn("_is_sent", isnotnull("sent"))),
        ["user_id"],
        ["_age", "_is_sent", "_id"],
        next_sent=latest(col("sent")),
        next_switch=latest(col("switch")),
    )

    next_payment = expr("if(next_sent.to_id = from_id, next_switch, next_sent)")
    delay = unix_micros(next_payment["arrived_at"]) - unix_micros("arrived_at")
    return matched.filter(~col("_is_sent") & (delay <= span)).select(
        "delivery_id",
        "from_id",
        "to_id",
        *(
            next_payment[name].alias(f"next_{name}")
            for name in ("delivery_id", "to_id", "arrived_at")
        ),
    )
