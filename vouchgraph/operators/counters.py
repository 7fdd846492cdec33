"""Per-second and per-minute verifier counts, and the two dashboards built on them.

*Second counts* have the schema ``(second_start, n_all, n_verified)``. *Minute counts* have the
schema ``(minute_start, side, user_id, n_unverified)``. Both can be computed from verdicts or from
exported counter lists, which contain one text entry per payment.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    overlay,
    substring,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)

from vouchgraph.functions.payments import (
    RECEIVER,
    SENDER,
    UNVERIFIED_TOPIC,
    VERIFIED_TOPIC,
    explode_sides,
    parse_id,
)
from vouchgraph.functions.times import (
    MINUTE,
    SECOND,
    timestamp_lit,
    parse_timestamp,
    period_start,
    to_datetime,
    to_micros,
)
from vouchgraph.operators.history import with_display_name
from vouchgraph.operators.ordering import top_k_per_key

# Dashboard defaults: time series length, ranking window and ranking size.
SERIES_SECONDS = 21
RANKING_MINUTES = 6
RANKING_LENGTH = 20

# Store numbers and key formats of the counter lists.
VERDICT_STORE = 0
SENDER_STORE = 1
RECEIVER_STORE = 2
SECOND_KEY = "%Y-%m-%d %H:%M:%S"
MINUTE_KEY = "%Y-%m-%d %H:%M"


def second_counts(verdicts: DataFrame) -> DataFrame:
    """Count total and verified deliveries per second of arrival."""
    return verdicts.groupBy(
        period_start("arrived_at", SECOND).alias("second_start")
    ).agg(count("*").alias("n_all"), count_if("verified").alias("n_verified"))


def minute_counts(verdicts: DataFrame) -> DataFrame:
    """Count unverified deliveries per minute of arrival for each sender and receiver."""
    minute = period_start("arrived_at", MINUTE).alias("minute_start")
    return _count_unverified_by_minute(
        verdicts.filter(~col("verified")).select(minute, explode_sides())
    )


def _count_unverified_by_minute(df: DataFrame) -> DataFrame:
    return df.groupBy("minute_start", "side", "user_id").agg(
        count("*").alias("n_unverified")
    )


def trailing_periods(
    as_of: datetime | str, period_micros: int, n_periods: int
) -> tuple[int, int]:
    """Return the first and last start times of ``n_periods`` periods; the last covers ``as_of``."""
    last_start = to_micros(as_of) // period_micros * period_micros
    return last_start - (n_periods - 1) * period_micros, last_start


def volume_series(
    counts: DataFrame, as_of: datetime | str, seconds: int = SERIES_SECONDS
) -> DataFrame:
    """Return the trailing per-second counts up to ``as_of``, zero-filling missing seconds."""
    first, last = trailing_periods(as_of, SECOND, seconds)
    zero_counts = counts.sparkSession.range(
        first, last + 1, SECOND, numPartitions=1
    ).selectExpr(
        "timestamp_micros(id) AS second_start", "0L AS n_all", "0L AS n_verified"
    )
    return (
        counts.filter(
            col("second_start").between(timestamp_lit(first), timestamp_lit(last))
        )
        .select(zero_counts.columns)
        .unionByName(zero_counts)
        .groupBy("second_start", unix_millis("second_start").alias("epoch_ms"))
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_verified").alias("n_verified"))
    )


def top_unverified(
    counts: DataFrame,
    as_of: datetime | str,
    minutes: int = RANKING_MINUTES,
    limit: int = RANKING_LENGTH,
) -> DataFrame:
    """Return the top users per side by unverified payments in the ``minutes`` up to ``as_of``.

    The senders may be compromised accounts, and the receivers may be the attackers.
    """
    first, last = trailing_periods(as_of, MINUTE, minutes)
    recent = counts.filter(
        col("minute_start").between(timestamp_lit(first), timestamp_lit(last))
    )
    return _rank_users(recent, ["side"], limit)


def sliding_top_unverified(
    counts: DataFrame, minutes: int = RANKING_MINUTES, limit: int = RANKING_LENGTH
) -> DataFrame:
    """Compute :func:`top_unverified` over sliding windows with a one-minute slide."""
    minute = unix_micros("minute_start")
    window_starts = [
        timestamp_micros(minute - offset * MINUTE) for offset in range(minutes)
    ]
    windowed = counts.withColumn("window_start", explode(array(*window_starts)))
    return _rank_users(windowed, ["window_start", "side"], limit)


def _rank_users(counts: DataFrame, group_cols: list[str], limit: int) -> DataFrame:
    totals = counts.groupBy(*group_cols, "user_id").agg(
        F.sum("n_unverified").alias("n_unverified")
    )
    ranked = top_k_per_key(totals, group_cols, [desc("n_unverified"), "user_id"], limit)
    return ranked.select(*group_cols, "rank_no", "user_id", "n_unverified")


def possible_victims(
    verdicts: DataFrame, users: DataFrame, limit: int = RANKING_LENGTH
) -> DataFrame:
    """List the top receivers of unverified deliveries and their senders, with display names."""
    pairs = (
        verdicts.filter(~col("verified"))
        .groupBy("to_id", "from_id")
        .agg(
            count("*").alias("n_unverified"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )
    received = pairs.withColumns({"side": lit(RECEIVER), "user_id": col("to_id")})
    # At most ``limit`` rows, so this is safe to broadcast.
    top_receivers = _rank_users(received, ["side"], limit).selectExpr(
        "user_id AS to_id", "rank_no"
    )
    victims = pairs.join(broadcast(top_receivers), "to_id")
    for side in ("to", "from"):
        victims = with_display_name(victims, users, f"{side}_id", f"{side}_name")
    return victims.select(
        "to_id",
        "from_id",
        "rank_no",
        "to_name",
        "from_name",
        "n_unverified",
        "last_arrived_at",
    )


def parse_entries(entries: DataFrame) -> DataFrame:
    """Add ``bucket_start``, ``user_id`` and ``kind`` to counter-list entries.

    ``kind`` is ``verdict``, ``sender`` or ``receiver``, or null for an invalid key or entry.
    """
    store, entry = col("store_no"), col("entry")
    kind = (
        when(isnull("bucket_start"), None)
        .when(
            (store == VERDICT_STORE) & entry.isin(VERIFIED_TOPIC, UNVERIFIED_TOPIC),
            "verdict",
        )
        .when(isnull("user_id"), None)
        .when(store == SENDER_STORE, SENDER)
        .when(store == RECEIVER_STORE, RECEIVER)
    )
    parsed = entries.withColumns(
        {"bucket_start": _bucket_start(), "user_id": parse_id(entry)}
    )
    return parsed.withColumn("kind", kind)


def _bucket_start() -> Column:
    key = col("bucket_key")
    suffix = when(col("store_no") == VERDICT_STORE, "Z").otherwise(":00Z")
    iso_timestamp = concat(overlay(key, lit("T"), 11), suffix)
    return when(substring(key, 11, 1) == " ", parse_timestamp(iso_timestamp))


def entries_between(
    entries: DataFrame, time_range: tuple[int, int], key_format: str
) -> DataFrame:
    """Filter entries to keys within ``time_range``. The predicate is pushed down to the scan."""
    min_key, max_key = (to_datetime(bound).strftime(key_format) for bound in time_range)
    return entries.filter(col("bucket_key").between(min_key, max_key))


def second_counts_from_entries(parsed: DataFrame) -> DataFrame:
    """Aggregate parsed entries by second. Any entry in a second's list counts as a payment."""
    verdicts = parsed.filter(
        (col("store_no") == VERDICT_STORE) & isnotnull("bucket_start")
    )
    is_verified = col("entry") == VERIFIED_TOPIC
    delivery_cols = {"arrived_at": col("bucket_start"), "verified": is_verified}
    return second_counts(verdicts.withColumns(delivery_cols))


def minute_counts_from_entries(parsed: DataFrame) -> DataFrame:
    """Aggregate parsed sender and receiver entries into per-minute counts."""
    parties = parsed.filter(col("kind").isin(SENDER, RECEIVER))
    return _count_unverified_by_minute(
        parties.withColumnsRenamed({"bucket_start": "minute_start", "kind": "side"})
    )
