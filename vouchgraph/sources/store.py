"""System-of-record tables and the related counter tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vouchgraph import schemas
from vouchgraph.session import run_concurrently
from vouchgraph.sources.tables import SNAPSHOT, CountTable, KeyedTable, Table


class Store:
    """User, friendship and ledger tables in one directory. A missing directory is an empty store."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.users = Table(
            spark, f"{base_dir}/users", schemas.USERS, sort_by=["user_id"]
        )
        self.friendships = Table(
            spark,
            f"{base_dir}/friendships",
            schemas.FRIENDSHIPS,
            sort_by=["src", "dst"],
        )
        self.ledger = Table(
            spark, f"{base_dir}/ledger", schemas.LEDGER, sort_by=["payment_id"]
        )
        self.rejected = open_quarantine_table(spark, f"{base_dir}/rejected")
        revoked_schema = f"{schemas.FRIENDSHIPS}, n_fraud bigint, n_cleared bigint"
        self.revoked = KeyedTable(
            spark, f"{base_dir}/revoked", revoked_schema, keys=["src", "dst"]
        )

    def settled_links(self) -> DataFrame:
        """Return the existing and revoked friendship edges, which a payment must not add again."""
        existing_df = self.friendships.read()
        if not self.revoked.current_parts():
            return existing_df
        return existing_df.union(self.revoked.read().select(existing_df.columns))

    def ledger_with(self, extra_columns: str) -> Table:
        """Return the ledger with extra columns, which are null in rows from other writers."""
        schema = f"{schemas.LEDGER}, {extra_columns}"
        return Table(self.spark, self.ledger.path, schema, sort_by=self.ledger.sort_by)

    def import_tables(
        self,
        users: DataFrame | None = None,
        friendships: DataFrame | None = None,
        ledger: DataFrame | None = None,
    ) -> "Store":
        """Load the given DataFrames into empty tables, skipping tables that already have data."""
        sources = [
            (self.users, users),
            (self.friendships, friendships),
            (self.ledger, ledger),
        ]
        import_tasks = [
            partial(table.append, df, "import")
            for table, df in sources
            if df is not None and not table.current_parts()
        ]
        run_concurrently(self.spark, *import_tasks)
        return self

    def graph_version(self) -> int:
        """Return the graph version, starting at 1 and incremented by each friendships snapshot."""
        return 1 + sum(
            part.label.startswith(SNAPSHOT) for part in self.friendships.parts()
        )


def open_quarantine_table(spark: SparkSession, path: str) -> Table:
    """Open the table of archive lines rejected during a load, partitioned by reason."""
    return Table(spark, path, schemas.REJECTED_LINES, partition_by=["reason"])


def open_second_count_table(spark: SparkSession, base_dir: str) -> CountTable:
    """Open the table of total and verified payment counts per second."""
    keys = "second_start timestamp"
    return CountTable(
        spark, f"{base_dir}/second_counts", keys, ["n_all", "n_verified"], by_date=True
    )


def open_minute_count_table(spark: SparkSession, base_dir: str) -> CountTable:
    """Open the table of unverified payment counts per minute, side and user."""
    keys = "minute_start timestamp, side string, user_id bigint"
    return CountTable(
        spark, f"{base_dir}/minute_counts", keys, ["n_unverified"], by_date=True
    )
