"""Compute the rows that a load adds to the ledger, users and friendships tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    struct,
    unix_micros,
)

from vouchgraph.functions.payments import (
    PAIR,
    explode_usernames,
    explode_parties,
    unordered_pair,
)
from vouchgraph.functions.times import MAX_MICROS
from vouchgraph.graph.index import to_symmetric_edges
from vouchgraph.sources.keys import exclude_existing_keys


def flag_payments(
    payments: DataFrame, friendships: DataFrame, known_users: DataFrame | None = None
) -> DataFrame:
    """Add ``verified``: whether the pair has a stored friendship or an earlier payment in the batch.

    If ``known_users`` is given, the first payment involving each unknown user is marked ``gated``:
    it is unverified and doesn't count as an earlier payment of its pair. Payment ids must be unique.

    First payments are found by aggregation and joined back on payment id, so the rows of a hot
    account or pair are never shuffled into a single partition.
    """
    if known_users is None:
        payments = payments.withColumn("gated", lit(False))
    else:
        first_per_user = _first_payments(
            payments.select("*", explode_parties()), ["user_id"], known_users
        )
        payments = _add_membership_flag(payments, first_per_user.distinct(), "gated")

    by_pair = payments.filter(~col("gated")).select("*", *unordered_pair())
    first_per_pair = _first_payments(
        by_pair, PAIR, friendships.select(unordered_pair("src", "dst"))
    )
    flagged = _add_membership_flag(payments, first_per_pair, "opens_pair")
    return flagged.withColumn("verified", ~col("gated") & ~col("opens_pair")).drop(
        "opens_pair"
    )


def _first_payments(
    payments: DataFrame, keys: list[str], existing: DataFrame
) -> DataFrame:
    """Return the id of the earliest payment for each key that is not in ``existing``."""
    first_id = F.min(struct("ts", "payment_id"))["payment_id"].alias("payment_id")
    return exclude_existing_keys(
        payments.groupBy(keys).agg(first_id), existing, keys
    ).select("payment_id")


def _add_membership_flag(
    payments: DataFrame, payment_ids: DataFrame, flag_column: str
) -> DataFrame:
    joined = payments.join(
        payment_ids.withColumn(flag_column, lit(True)), "payment_id", "left"
    )
    return joined.withColumn(flag_column, isnotnull(flag_column))


def missing_users(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Return the parties missing from ``users``, each with the username from their first payment."""
    sort_time = coalesce(unix_micros("ts"), lit(MAX_MICROS)).alias("at")
    usernames = payments.select(sort_time, "payment_id", explode_usernames())
    first_username = F.min(struct("at", "payment_id", "side_no", "username"))[
        "username"
    ]
    return exclude_existing_keys(
        usernames.groupBy("user_id").agg(first_username.alias("username")),
        users,
        "user_id",
    )


def missing_friendships(payments: DataFrame, friendships: DataFrame) -> DataFrame:
    """Return directed edges missing from ``friendships``, with payment count and first timestamp."""
    pairs = payments.groupBy(unordered_pair()).agg(
        count("*").alias("n_payments"), F.min("ts").alias("first_ts")
    )
    return exclude_existing_keys(to_symmetric_edges(pairs), friendships, ["src", "dst"])
