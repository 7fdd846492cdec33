"""Per-user payment history, ordered newest first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from vouchgraph.functions.payments import display_name, explode_parties, verdict_label
from vouchgraph.functions.times import MIN_MICROS
from vouchgraph.operators.ordering import descending, limit_per_key
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.keys import KeySet
from vouchgraph.sources.scratch import materialize

PAGE_LENGTH = 20


def latest_payments(
    df: DataFrame, limit: int | None = PAGE_LENGTH, by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Rank each user's payments newest first, null timestamps last, and keep up to ``limit``."""
    sort_keys = {
        "_age": descending(coalesce(unix_micros("ts"), lit(MIN_MICROS))),
        "_id": descending("payment_id"),
    }
    return limit_per_key(df.withColumns(sort_keys), by, list(sort_keys), limit).drop(
        *sort_keys
    )


def payments_of(ledger: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per payment and party in ``users``, pushing the id filter down to the scan."""
    user_keys = KeySet(users, "user_id")
    candidates = ledger.filter(user_keys.cover("from_id") | user_keys.cover("to_id"))
    return user_keys.pick(candidates.select("*", explode_parties()))


def payment_history(
    ledger: DataFrame, limit: int | None = PAGE_LENGTH, only: DataFrame | None = None
) -> DataFrame:
    """Return the latest payments sent or received by each user, or by each user in ``only``.

    Pass ``limit=None`` for the full history.
    """
    user_payments = ledger.select("*", explode_parties())
    if only is not None:
        user_payments = materialize(payments_of(ledger, only))
    return latest_payments(user_payments, limit).select(
        "user_id",
        "rank_no",
        "payment_id",
        "ts",
        "from_username",
        "to_username",
        "message",
        "amount",
        verdict_label(col("verified")).alias("verdict"),
    )


def with_display_name(
    df: DataFrame,
    users: DataFrame,
    id_col: str = "user_id",
    name_col: str = "display_name",
) -> DataFrame:
    """Add the display name of the user in ``id_col`` as ``name_col``."""
    names = users.select("user_id", "username").toDF(id_col, name_col)
    return skew_join(df, names, id_col).select(
        *df.columns, display_name(name_col).alias(name_col)
    )
