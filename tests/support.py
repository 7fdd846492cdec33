"""Helpers for building small inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vouchgraph import schemas

START_TIME = datetime(2016, 3, 1, tzinfo=timezone.utc)

TABLE_SCHEMAS = {
    "payment_archive": schemas.ARCHIVE_LINES,
    "payment_feed": schemas.DELIVERIES,
    "verdict_feed": schemas.ROUTED_DELIVERIES,
    "payment_ledger": schemas.LEDGER,
    "friendships": schemas.FRIENDSHIPS,
    "app_users": schemas.USERS,
    "counter_entries": schemas.COUNTER_ENTRIES,
    "fraud_labels": schemas.FRAUD_LABELS,
    "watchlist": schemas.WATCHLIST,
}


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


# All users and payments below are synthetic test data.
def make_person(user_id, **overrides) -> dict:
    fields = {
        "id": str(user_id),
        "username": f"u{user_id}",
        "picture": "p",
        "is_business": False,
    }
    return fields | overrides


def make_record(
    payment_id=1, sender=1, receiver=2, made=START_TIME, **overrides
) -> dict:
    return {
        "payment_id": payment_id,
        "created_time": made.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "message": "lunch",
        "actor": make_person(sender),
        "transactions": [{"target": make_person(receiver)}],
    } | overrides


def make_payload(*args, **overrides) -> str:
    return json.dumps(make_record(*args, **overrides))


def without_key(fields: dict, key: str) -> dict:
    return {name: value for name, value in fields.items() if name != key}


def make_ledger_row(
    payment_id, sender, receiver, seconds, verified=False, message="lunch"
) -> tuple:
    ts = None if seconds is None else timestamp_at(seconds)
    return (
        payment_id,
        sender,
        f"u{sender}",
        receiver,
        f"u{receiver}",
        ts,
        message,
        10,
        verified,
    )


def create_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(session: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so Spark can read it without starting Python workers."""
    return session.createDataFrame(create_arrow_table(rows, ddl))


def collect_rows(df, *columns) -> Counter:
    """Collect rows as a multiset of tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(tuple(row.values()) for row in table.to_pylist())


def get_formatted_plan(df: DataFrame) -> str:
    jvm = df.sparkSession._jvm
    plan = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return plan.replace("`", "")


def connect_duckdb(dataset_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(dataset_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    If ``expected`` omits ``amount``, that column is checked only for its range and null count.
    """
    if "amount" in set(actual.column_names) - set(expected.column_names):
        payment_amounts = actual["amount"].filter(actual["payment_id"].is_valid())
        assert all(5 <= amount <= 75 for amount in payment_amounts.to_pylist())
        assert actual["amount"].null_count == actual["payment_id"].null_count
        actual = actual.drop_columns("amount")
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"

    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    differences = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not differences
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}; first differences: {differences[:2]}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-15)
    return one == other
