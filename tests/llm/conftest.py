import duckdb
import pytest

from vouchgraph.llm.queries import BYTE_VOCABULARY, PIECE_MODEL
from vouchgraph.llm.vocabularies import read_vocabulary


@pytest.fixture(scope="session")
def byte_vocabulary() -> bytes:
    return read_vocabulary(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def piece_model() -> bytes:
    return read_vocabulary(PIECE_MODEL)


@pytest.fixture(scope="session")
def dataset(datasets) -> str:
    return str(datasets / "sf0.001")


@pytest.fixture(scope="session")
def sql(dataset):
    """Return a function that runs DuckDB SQL against the dataset's documents table."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{dataset}/documents.parquet'")
    return lambda statement: connection.sql(statement).to_arrow_table()
