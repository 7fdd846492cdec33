"""Maintenance jobs for the store and the counter tables, run between loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit

from vouchgraph import schemas
from vouchgraph.functions.payments import PAIR, unordered_pair
from vouchgraph.graph.index import FriendGraph
from vouchgraph.operators import counters, ingest, loading, verdicts
from vouchgraph.operators.skew import skew_join
from vouchgraph.session import run_concurrently
from vouchgraph.sources.scratch import materialize
from vouchgraph.sources.store import (
    Store,
    open_minute_count_table,
    open_second_count_table,
)
from vouchgraph.sources.tables import Table, generate_label


def reverify_ledger(store: Store) -> DataFrame:
    """Mark unverified payments as verified if their parties are now connected through other users.

    The ledger is replaced atomically, so an interrupted run changes nothing. Returns the ledger
    read back from storage, with ``changed`` flagging the newly verified rows.
    """
    graph = FriendGraph.of(store.friendships.read())
    updated = verdicts.verify_connected_payments(store.ledger.read(), graph)
    ledger_table = store.ledger_with("changed boolean")
    ledger_table.replace(updated, generate_label("reverify"))
    return ledger_table.read()


def refresh_graph_from_ledger(store: Store) -> DataFrame:
    """Backfill missing users and friendships from the ledger; the streaming path adds neither.

    Returns the inserted friendship rows, with ``src_is_new`` set where ``src`` is a new user.
    """
    ledger = store.ledger.read()
    label = generate_label("refresh")
    new_users, new_friendships = run_concurrently(
        store.spark,
        lambda: materialize(loading.missing_users(ledger, store.users.read())),
        lambda: materialize(loading.missing_friendships(ledger, store.settled_links())),
    )
    run_concurrently(
        store.spark,
        lambda: store.users.append(new_users, label),
        lambda: store.friendships.append(new_friendships, label),
    )
    new_user_flags = new_users.select(
        col("user_id").alias("src"), lit(True).alias("src_is_new")
    )
    return skew_join(new_friendships, new_user_flags, "src").fillna(
        {"src_is_new": False}
    )


def refresh_graph_from_archive(store: Store, lines: DataFrame) -> None:
    """Write a new friendships snapshot that includes the pairs from all complete archive lines."""
    new_friendships = loading.missing_friendships(
        ingest.parse_payments(lines), store.settled_links()
    )
    store.friendships.replace(
        store.friendships.read().unionByName(new_friendships.select("src", "dst"))
    )


def revoke_fraud_friendships(store: Store, labels: DataFrame) -> DataFrame:
    """Revoke the friendship of each user pair with more payments labelled fraudulent than genuine.

    A victim's friends then no longer vouch for the attacker, and later loads don't restore the edge.
    Revoked rows are recorded before deletion, so an interrupted run loses none. Returns every
    distinct row, active or ``revoked``, with its pair's ``n_fraud`` and ``n_cleared``.
    """
    labelled_payments = store.ledger.read().join(
        labels.filter(isnotnull("is_fraud")), "payment_id"
    )
    count_exprs = expr("count_if(is_fraud) AS n_fraud"), expr(
        "count_if(NOT is_fraud) AS n_cleared"
    )
    label_counts = materialize(
        labelled_payments.groupBy(unordered_pair()).agg(*count_exprs)
    )

    def read_friendships_with_counts() -> DataFrame:
        pairs = store.friendships.read().select("*", *unordered_pair("src", "dst"))
        return skew_join(pairs, label_counts, PAIR).drop(*PAIR).fillna(0)

    friendships = read_friendships_with_counts()
    is_revoked = expr("src <> dst AND n_fraud > n_cleared")
    if store.revoked.append(
        friendships.filter(is_revoked).distinct(), generate_label("revoke")
    ):
        store.friendships.replace(friendships.filter(~is_revoked))
    active_friendships = (
        read_friendships_with_counts().distinct().withColumn("revoked", lit(False))
    )
    return active_friendships.unionByName(
        store.revoked.read().withColumn("revoked", lit(True))
    )


def compact_counter_lists(entries: DataFrame, counts_dir: str) -> None:
    """Rebuild the count tables in ``counts_dir`` from counter lists and quarantine invalid entries."""
    spark = entries.sparkSession
    parsed = counters.parse_entries(entries)
    valid_entries = parsed.filter(isnotnull("kind"))
    quarantine_table = Table(
        spark, f"{counts_dir}/stray_entries", schemas.COUNTER_ENTRIES
    )
    run_concurrently(
        spark,
        lambda: open_second_count_table(spark, counts_dir).replace(
            counters.second_counts_from_entries(valid_entries)
        ),
        lambda: open_minute_count_table(spark, counts_dir).replace(
            counters.minute_counts_from_entries(valid_entries)
        ),
        lambda: quarantine_table.replace(parsed.filter(isnull("kind"))),
    )
