"""Publish and read reports for users and analysts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vouchgraph.functions.times import MINUTE, SECOND
from vouchgraph.operators import connections, counters, history
from vouchgraph.sources.keys import KeySet, filter_by_keys
from vouchgraph.sources.scratch import materialize
from vouchgraph.sources.store import open_minute_count_table, open_second_count_table
from vouchgraph.sources.tables import UserTable

HISTORY_PAGE_SCHEMA = (
    "user_id bigint, rank_no int, display_name string, payment_id bigint, ts timestamp, "
    "from_username string, to_username string, message string, amount int, verdict string"
)
CONNECTION_PAGE_SCHEMA = (
    "user_id bigint, friend_id bigint, display_name string, friend_name string, "
    "their_friends string"
)
FRIEND_LIST_CHUNK_SCHEMA = (
    "user_id bigint, slice_no int, n_friends bigint, piece string"
)


def publish_history(
    ledger: DataFrame,
    users: DataFrame,
    output: str,
    limit: int | None = history.PAGE_LENGTH,
    user_ids: DataFrame | None = None,
) -> UserTable:
    """Publish every user's latest payments and display name, or refresh only ``user_ids``."""
    table = UserTable(ledger.sparkSession, output, HISTORY_PAGE_SCHEMA)
    pages = history.payment_history(ledger, limit, user_ids)
    table.publish(
        history.with_display_name(pages, _filter_users(users, user_ids)), user_ids
    )
    return table


def _filter_users(users: DataFrame, user_ids: DataFrame | None) -> DataFrame:
    return (
        users
        if user_ids is None
        else materialize(filter_by_keys(users, user_ids, "user_id"))
    )


def read_history(spark: SparkSession, output: str, users: KeySet) -> DataFrame:
    """Read the published history pages for the given users, newest payment first."""
    return (
        UserTable(spark, output, HISTORY_PAGE_SCHEMA)
        .read_users(users)
        .orderBy("user_id", "rank_no")
    )


def publish_connections(
    friendships: DataFrame,
    users: DataFrame,
    output: str,
    limit: int | None = connections.FRIENDS_SHOWN,
    user_ids: DataFrame | None = None,
) -> UserTable:
    """Publish every user's friends and friend-of-friend names, or refresh only ``user_ids``."""
    table = UserTable(friendships.sparkSession, output, CONNECTION_PAGE_SCHEMA)
    pages = connections.connections(friendships, users, limit, user_ids)
    table.publish(
        history.with_display_name(pages, _filter_users(users, user_ids)), user_ids
    )
    return table


def read_connections(spark: SparkSession, output: str, users: KeySet) -> DataFrame:
    """Read the published connections pages for the given users."""
    pages = UserTable(spark, output, CONNECTION_PAGE_SCHEMA).read_users(users)
    return pages.orderBy("user_id", "friend_id")


def publish_friend_lists(friendships: DataFrame, output: str) -> None:
    """Publish every user's full list of friend ids. Very long lists are stored in chunks."""
    table = UserTable(friendships.sparkSession, output, FRIEND_LIST_CHUNK_SCHEMA)
    table.publish(connections.friend_list_chunks(friendships))


def read_friend_lists(
    spark: SparkSession, output: str, users: KeySet | None = None
) -> DataFrame:
    """Read the published friend lists for the given users, or for all users by default."""
    chunks = UserTable(spark, output, FRIEND_LIST_CHUNK_SCHEMA).read_users(users)
    return connections.concat_chunks(chunks, ",", "friend_ids")


def volume_report(
    spark: SparkSession, counts_dir: str, as_of: datetime | str
) -> DataFrame:
    """Compute the payment volume time series from the count tables in ``counts_dir``."""
    window_start, _ = counters.trailing_periods(as_of, SECOND, counters.SERIES_SECONDS)
    return counters.volume_series(
        open_second_count_table(spark, counts_dir).read(since=window_start), as_of
    )


def fraud_report(
    spark: SparkSession, counts_dir: str, as_of: datetime | str
) -> DataFrame:
    """Rank senders and receivers of unverified payments from the count tables in ``counts_dir``."""
    window_start, _ = counters.trailing_periods(as_of, MINUTE, counters.RANKING_MINUTES)
    return counters.top_unverified(
        open_minute_count_table(spark, counts_dir).read(since=window_start), as_of
    )


def volume_report_from_lists(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Compute the payment volume time series from exported counter lists."""
    time_range = counters.trailing_periods(as_of, SECOND, counters.SERIES_SECONDS)
    recent_entries = counters.parse_entries(
        counters.entries_between(entries, time_range, counters.SECOND_KEY)
    )
    return counters.volume_series(
        counters.second_counts_from_entries(recent_entries), as_of
    )


def fraud_report_from_lists(entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """Rank senders and receivers of unverified payments from exported counter lists."""
    time_range = counters.trailing_periods(as_of, MINUTE, counters.RANKING_MINUTES)
    recent_entries = counters.parse_entries(
        counters.entries_between(entries, time_range, counters.MINUTE_KEY)
    )
    return counters.top_unverified(
        counters.minute_counts_from_entries(recent_entries), as_of
    )
