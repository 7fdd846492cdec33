"""Batch jobs that load archive files into the store."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when

from vouchgraph.functions.payments import placeholder_amount
from vouchgraph.operators import ingest, loading
from vouchgraph.operators.skew import skew_join
from vouchgraph.session import run_concurrently
from vouchgraph.sources.archive import read_lines
from vouchgraph.sources.keys import exclude_existing_keys
from vouchgraph.sources.scratch import (
    materialize,
    get_observed_metric,
    count_rows,
    scratch_scope,
)
from vouchgraph.sources.store import Store
from vouchgraph.sources.tables import Table, generate_label

_LOAD_LABEL_PREFIX = "load"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSummary:
    """Row counts read and written by a load. ``label`` identifies its part in each table."""

    label: str
    n_lines: int
    n_rejected: int
    n_written: int
    n_verified: int
    n_new_users: int
    n_new_friendships: int


def load_archive(
    store: Store, pattern: str, require_known_users: bool = False
) -> LoadSummary:
    """Merge the JSON-lines files that match ``pattern`` into the store; see :func:`load_lines`."""
    return load_lines(store, read_lines(store.spark, pattern), require_known_users)


def load_lines(
    store: Store, lines: DataFrame, require_known_users: bool = False
) -> LoadSummary:
    """Insert new payments with their users and friendships, and quarantine invalid lines.

    Existing rows are never overwritten. A payment is verified if its sender and receiver are stored
    friends or share an earlier payment in this load. With ``require_known_users``, a payment that
    introduces a new user is unverified and creates no friendship.

    The ledger is written first, and users and friendships are derived from the written rows. An
    interrupted load therefore commits all of its flags or none, and the next load completes it.
    """
    _finish_last_load(store)
    label = generate_label(_LOAD_LABEL_PREFIX)
    with scratch_scope():
        rejected_payload = when(isnotnull("reason"), col("payload"))
        classified = materialize(
            ingest.classify_lines(lines).withColumn("payload", rejected_payload),
            n_rejected=count("reason"),
        )
        n_written, _ = run_concurrently(
            store.spark,
            lambda: _write_ledger(
                store, ingest.filter_complete(classified), require_known_users, label
            ),
            lambda: quarantine(store.rejected, ingest.rejected(classified), label),
        )
    derived_counts = _derive_from_ledger(store, label) if n_written else (0, 0, 0)
    summary = LoadSummary(
        label,
        count_rows(classified),
        get_observed_metric(classified, "n_rejected"),
        n_written,
        *derived_counts
    )
    _log.info("%s", summary)
    return summary


def quarantine(table: Table, rejected: DataFrame, label: str | None = None) -> int:
    """Append rejected lines to a quarantine table, skipping those written by an earlier run."""
    if table.current_parts():
        join_keys = ["source_file", "payload"]
        rejected = skew_join(
            rejected, table.read().select(join_keys).distinct(), join_keys, "left_anti"
        )
    return table.append(rejected, label or generate_label("quarantine"))


def flatten_lines(lines: DataFrame, output: str) -> Table:
    """Overwrite the table at ``output`` with the typed payments parsed from all complete lines."""
    payments = ingest.parse_payments(lines)
    table = Table(lines.sparkSession, output, payments.schema)
    table.replace(payments)
    return table


def get_loaded_payments_table(store: Store) -> Table:
    """Return the ledger table with the ``gated`` column, which only batch loads write."""
    return store.ledger_with("gated boolean")


def _write_ledger(
    store: Store, payments: DataFrame, require_known_users: bool, label: str
) -> int:
    deduplicated = ingest.deduplicate_payments(ingest.with_clean_messages(payments))
    new_payments = materialize(
        exclude_existing_keys(deduplicated, store.ledger.read(), "payment_id")
    )
    known_users = store.users.read() if require_known_users else None
    flagged = loading.flag_payments(new_payments, store.friendships.read(), known_users)
    return get_loaded_payments_table(store).append(
        flagged.withColumn("amount", placeholder_amount()), label
    )


def _derive_from_ledger(store: Store, label: str) -> list[int]:
    """Write a load's users and friendships. Return its verified payment count and both row counts."""
    payments = get_loaded_payments_table(store).read_part(label)
    new_users = loading.missing_users(payments, store.users.read())
    new_friendships = loading.missing_friendships(
        payments.filter(~col("gated")), store.settled_links()
    )
    return run_concurrently(
        store.spark,
        payments.filter("verified").count,
        lambda: store.users.append(new_users, label),
        lambda: store.friendships.append(new_friendships, label),
    )


def _finish_last_load(store: Store) -> None:
    load_labels = [
        part.label
        for part in store.ledger.parts()
        if part.label.startswith(_LOAD_LABEL_PREFIX)
    ]
    derived_labels = [
        {part.label for part in table.parts()}
        for table in (store.users, store.friendships)
    ]
    if load_labels and load_labels[-1] not in set.intersection(*derived_labels):
        _derive_from_ledger(store, load_labels[-1])
