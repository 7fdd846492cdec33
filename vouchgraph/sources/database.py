"""JDBC access to a relational database that serves per-user point lookups."""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from vouchgraph.sources.scratch import (
    materialize,
    release,
    count_rows,
    allocate_scratch_path,
)

SETTINGS_PREFIX = "spark.vouchgraph.jdbc."

_MAX_WRITE_ATTEMPTS = 3
_log = logging.getLogger(__name__)


class Database:
    """JDBC database client. ``options`` are Spark's JDBC options, such as ``user``."""

    def __init__(self, spark: SparkSession, url: str, **options: str):
        self.spark = spark
        self.url = url
        self.n_connections = int(options.pop("numPartitions", 8))
        self.options = {"batchsize": "10000", "fetchsize": "10000", **options}
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, allow_embedded: bool = False
    ) -> "Database":
        """The database of ``spark.vouchgraph.jdbc.url``, ``.user``, ``.password`` and so on."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None) or (
            _create_embedded_db_url(spark) if allow_embedded else None
        )
        if url is None:
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls(spark, url, **options)

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect.quoteIdentifier(column)

    def query(self, sql: str, predicates: list[str] | None = None) -> DataFrame:
        """Read the result of a SQL query, with one partition per predicate."""
        return self.spark.read.jdbc(
            self.url, f"({sql}) q", predicates=predicates, properties=self.options
        )

    def ranges(self, df: DataFrame, column: str) -> list[str]:
        """Build range predicates that cover all ``column`` values and split ``df`` about evenly."""
        probabilities = [i / self.n_connections for i in range(1, self.n_connections)]
        quantiles = df.approxQuantile(column, probabilities, 0.01)
        bounds = sorted({min(int(quantile), 2**63 - 1) for quantile in quantiles})
        if not bounds:
            return ["1 = 1"]
        quoted = self.quote(column)
        inner_ranges = [
            f"{quoted} >= {low} AND {quoted} < {high}" for low, high in pairwise(bounds)
        ]
        return [f"{quoted} < {bounds[0]}", *inner_ranges, f"{quoted} >= {bounds[-1]}"]

    def publish(
        self, table: str, df: DataFrame, key: Sequence[str], indexed: Sequence[str] = ()
    ) -> None:
        """Create the table if needed and bulk insert the rows whose ``key`` is not yet present.

        ``df`` must be unique on ``key``. This reads all existing keys, so it suits inputs
        comparable in size to the table. For small inputs, use :meth:`add`.
        """
        self._insert(df.limit(0), table)
        self._ensure_index(table, key, unique=True)
        keys_sql = f"SELECT {', '.join(map(self.quote, key))} FROM {table}"
        read_existing = partial(self.query, keys_sql, self.ranges(df, key[0]))
        self._insert_missing(table, df, key, read_existing)
        for column in indexed:
            self._ensure_index(table, [column], unique=False)

    def add(self, table: str, df: DataFrame, key: str) -> None:
        """Insert rows with a new ``key`` into a published table, looking up only the input keys."""
        quoted = self.quote(key)
        with self.staged(df.select(key)) as staging:
            keys_sql = f"SELECT k.{quoted} FROM {staging} k JOIN {table} t ON t.{quoted} = k.{quoted}"
            read_existing = partial(self.query, keys_sql, self.ranges(df, key))
            self._insert_missing(table, df, [key], read_existing)

    @contextmanager
    def staged(self, keys_df: DataFrame) -> Iterator[str]:
        """Load distinct keys into a staging table for joins, yield its name, then drop it."""
        table = f"keys_{uuid.uuid4().hex[:12]}"
        self._insert(keys_df.limit(0), table)
        try:
            # With a unique index, a task retried after its commit fails instead of duplicating keys.
            self._ensure_index(table, keys_df.columns, unique=True)
            self._insert(keys_df.coalesce(self.n_connections), table)
            yield table
        finally:
            with self._connect() as connection:
                connection.createStatement().executeUpdate(f"DROP TABLE {table}")

    def _insert_missing(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        read_existing: Callable[[], DataFrame],
    ) -> None:
        """Insert the rows whose key is not returned by ``read_existing``.

        Each partition is one transaction. If an executor is lost after committing, the retried task
        violates the unique index, and the write is retried with the keys that are still missing.
        The error is re-raised once all attempts are exhausted.
        """
        for attempts_left in reversed(range(_MAX_WRITE_ATTEMPTS)):
            new_df = materialize(
                df.join(read_existing(), list(key), "left_anti").select(df.columns)
            )
            try:
                if count_rows(new_df):
                    partitioned_df = new_df.repartitionByRange(self.n_connections, *key)
                    self._insert(partitioned_df.sortWithinPartitions(*key), table)
                break
            except Py4JJavaError:
                if not attempts_left:
                    raise
                _log.warning(
                    "writing %s failed; trying again with the missing keys", table
                )
            finally:
                release(new_df)

    def _insert(self, df: DataFrame, table: str) -> None:
        df.write.jdbc(self.url, table, mode="append", properties=self.options)

    def _ensure_index(self, table: str, columns: Sequence[str], unique: bool) -> None:
        index_name = "_".join([table, "by", *columns])
        with self._connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            with closing(
                metadata.getIndexInfo(None, None, stored_name, False, True)
            ) as indexes:
                while indexes.next():
                    if (indexes.getString("INDEX_NAME") or "").lower() == index_name:
                        return
            index_type = "UNIQUE INDEX" if unique else "INDEX"
            connection.createStatement().executeUpdate(
                f"CREATE {index_type} {index_name} ON {table} ({', '.join(map(self.quote, columns))})"
            )

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _create_embedded_db_url(spark: SparkSession) -> str | None:
    """Return the JDBC URL of a new temporary database backed by Spark's bundled Derby library.

    An embedded database is visible only to this process, so this returns None unless Spark runs in
    local mode with a local scratch directory.
    """
    master = spark.sparkContext.master
    db_uri = urlparse(allocate_scratch_path(spark, "database"))
    if master.partition("[")[0] != "local" or db_uri.scheme not in ("", "file"):
        return None
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_uri.path}.log")
    return f"jdbc:derby:directory:{db_uri.path};create=true"
