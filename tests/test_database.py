"""Tests for publishing over JDBC, using an embedded in-process database."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import connect_duckdb
from vouchgraph.sources.database import Database


@pytest.fixture
def database(spark):
    return Database.from_settings(spark, allow_embedded=True)


def test_publish_raises_on_duplicate_key(spark, database):
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.publish("numbers", spark.range(2).union(spark.range(1)), key=["id"])


def test_jdbc_settings_are_read_from_spark_conf(spark, database):
    with pytest.raises(ValueError, match="spark.vouchgraph.jdbc.url"):
        Database.from_settings(spark)
    session = spark.newSession()
    session.conf.set("spark.vouchgraph.jdbc.url", database.url)
    # Dummy username for this test.
    session.conf.set("spark.vouchgraph.jdbc.user", "analyst")
    configured_db = Database.from_settings(session)
    assert (configured_db.url, configured_db.options["user"]) == (
        database.url,
        "analyst",
    )
