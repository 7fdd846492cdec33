"""Point-in-time lookups of user pages by user id, including streamed payments.

The ledger is sorted by payment, so finding one user's payments requires a full scan. A page
store maintains a copy sorted by user, which the streaming path appends to on each batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from vouchgraph import schemas
from vouchgraph.functions.payments import explode_parties, verdict_label
from vouchgraph.jobs.reports import CONNECTION_PAGE_SCHEMA, publish_connections
from vouchgraph.operators import history
from vouchgraph.operators.connections import FRIENDS_SHOWN
from vouchgraph.operators.ordering import top_k_per_key
from vouchgraph.operators.skew import skew_join
from vouchgraph.session import run_concurrently
from vouchgraph.sources.keys import KeySet
from vouchgraph.sources.scratch import materialize
from vouchgraph.sources.store import Store
from vouchgraph.sources.tables import Table, UserTable
from vouchgraph.streaming.routing import LedgerWriter
from vouchgraph.streaming.runner import Batch

_REQUEST_COLUMNS = ["user_id", "asked_at"]
_PAYMENT_COLUMNS = [
    "payment_id",
    "ts",
    "from_username",
    "to_username",
    "message",
    "amount",
    "verdict",
]
_FRIEND_COLUMNS = ["friend_id", "friend_name", "their_friends"]


class PageStore(LedgerWriter):
    """A ledger writer that also indexes each new payment by sender and receiver, in ``base_dir``."""

    def __init__(self, store: Store, base_dir: str):
        super().__init__(store)
        self._store = store
        schema = f"user_id bigint, {schemas.LEDGER}, arrived_at timestamp"
        sort_columns = ["user_id", "payment_id"]
        self.payments = Table(
            store.spark, f"{base_dir}/payments_by_user", schema, sort_by=sort_columns
        )
        self._friends = UserTable(
            store.spark, f"{base_dir}/friends_by_user", CONNECTION_PAGE_SCHEMA
        )

    def fill(self) -> "PageStore":
        """Backfill payments and friendships from the store, skipping tables already populated."""
        store = self._store

        def backfill_payments() -> None:
            if not self.payments.current_parts():
                payments_by_user = self.ledger.read().select("*", explode_parties())
                self.payments.replace(
                    payments_by_user.repartitionByRange(*self.payments.sort_by)
                )

        def backfill_friends() -> None:
            if not self._friends.current_parts():
                tables = store.friendships.read(), store.users.read()
                publish_connections(*tables, self._friends.path)

        run_concurrently(store.spark, backfill_payments, backfill_friends)
        return self

    def write(self, batch: Batch) -> None:
        super().write(batch)
        self.payments.append(
            self.added_by(batch).select("*", explode_parties()), batch.label
        )

    def has_written(self, label: str) -> bool:
        return super().has_written(label) and self.payments.has(label)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the user's page rows as of each distinct ``(user_id, asked_at)`` request.

        The ``payment`` section holds the user's latest payments among those batch-loaded or
        streamed in by ``asked_at``. The ``friend`` section holds the friends to display.
        """
        requests = materialize(requests.select(_REQUEST_COLUMNS).distinct())
        user_keys = KeySet(requests, "user_id")
        user_payments = user_keys.pick(self.payments.read())
        historical_payments = history.latest_payments(
            user_payments.filter("arrived_at IS NULL")
        ).drop("rank_no")
        candidate_payments = historical_payments.unionByName(
            user_payments.filter("arrived_at IS NOT NULL")
        )
        visible_payments = skew_join(
            candidate_payments, requests, "user_id", "inner"
        ).filter("arrived_at IS NULL OR arrived_at <= asked_at")
        payments = history.latest_payments(
            visible_payments, by=_REQUEST_COLUMNS
        ).withColumns(
            {"section": lit("payment"), "verdict": verdict_label(col("verified"))}
        )

        user_friends = skew_join(
            self._friends.read_users(user_keys), requests, "user_id", "inner"
        )
        friends = top_k_per_key(
            user_friends.drop("display_name"),
            _REQUEST_COLUMNS,
            ["friend_id"],
            FRIENDS_SHOWN,
        )
        friends = friends.withColumn("section", lit("friend"))

        page_rows = materialize(payments.unionByName(friends, allowMissingColumns=True))
        with_names = history.with_display_name(
            page_rows, materialize(user_keys.pick(self._store.users.read()))
        )
        return with_names.select(
            *_REQUEST_COLUMNS,
            "section",
            "rank_no",
            "display_name",
            *_PAYMENT_COLUMNS,
            *_FRIEND_COLUMNS,
        )
