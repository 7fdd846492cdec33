"""Read-only access to a dataset directory that stores each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from vouchgraph import schemas


class Dataset:
    """Reader that loads each table in a dataset directory with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def archive(self) -> DataFrame:
        """Raw lines from the daily archive files."""
        return self._read("payment_archive", schemas.ARCHIVE_LINES)

    @property
    def feed(self) -> DataFrame:
        """Messages recorded from the live payments topic."""
        return self._read("payment_feed", schemas.DELIVERIES)

    @property
    def verdict_feed(self) -> DataFrame:
        """Messages recorded from the two verdict topics."""
        return self._read("verdict_feed", schemas.ROUTED_DELIVERIES)

    @property
    def ledger(self) -> DataFrame:
        """The payment ledger table."""
        return self._read("payment_ledger", schemas.LEDGER)

    @property
    def friendships(self) -> DataFrame:
        """The friendship edge list. It may contain duplicates or lack reverse edges."""
        return self._read("friendships", schemas.FRIENDSHIPS)

    @property
    def users(self) -> DataFrame:
        """The users table."""
        return self._read("app_users", schemas.USERS)

    @property
    def counter_entries(self) -> DataFrame:
        """An export of counter lists, one row per pushed entry."""
        return self._read("counter_entries", schemas.COUNTER_ENTRIES)

    @property
    def fraud_labels(self) -> DataFrame:
        """Fraud labels that analysts assigned to ledger payments."""
        return self._read("fraud_labels", schemas.FRAUD_LABELS)

    @property
    def watchlist(self) -> DataFrame:
        """The users that analysts have asked to look up."""
        return self._read("watchlist", schemas.WATCHLIST)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
