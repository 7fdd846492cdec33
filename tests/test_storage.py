"""Tests for tables, scratch storage and archive files."""

from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from tests.support import timestamp_at, create_df, get_formatted_plan, collect_rows
from vouchgraph import schemas
from vouchgraph.functions.times import to_micros
from vouchgraph.sources import archive, scratch, tables
from vouchgraph.sources.keys import KeySet
from vouchgraph.sources.tables import CountTable, KeyedTable, Table, UserTable


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), "id bigint")


def test_append_is_idempotent_per_label(spark, table):
    assert ids(table.read()) == []
    assert [table.append(spark.range(2), label) for label in ("a", "a", "b")] == [
        2,
        0,
        2,
    ]
    assert ids(table.read()) == [0, 0, 1, 1]
    assert ids(table.read_part("b")) == [0, 1]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2), "good")
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('stop'), id) AS id"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "second")
    assert ids(table.read()) == [0, 1]
    assert table.replace(spark.range(1), "second") == 1


def test_append_remains_idempotent_after_compaction(spark, table):
    table.append(spark.range(2), "a")
    table.append(spark.range(2, 3), "b")
    table.compact()
    assert len(table.current_parts()) == 1
    assert table.append(spark.range(2, 3), "b") == 0
    assert ids(table.read()) == [0, 1, 2]


def test_read_since_prunes_older_parts(spark, table):
    for i, until in enumerate([10, 20, None]):
        table.append(spark.range(i, i + 1), f"part-{i}", until)
    assert ids(table.read(since=20)) == [1, 2]


def test_append_rejects_path_traversal_in_label(spark, table):
    with pytest.raises(ValueError):
        table.append(spark.range(1), "../elsewhere")


def test_count_table_sums_and_keyed_table_upserts(spark, tmp_path):
    count_table = CountTable(spark, str(tmp_path / "counts"), "id bigint", ["n"])
    keyed_table = KeyedTable(
        spark, str(tmp_path / "newest"), "id bigint, n bigint", ["id"]
    )
    for label, rows in {"first": [(1, 5), (2, 5)], "again": [(2, 3)]}.items():
        for table in (count_table, keyed_table):
            table.append(create_df(spark, rows, "id bigint, n bigint"), label)
    assert sorted(collect_rows(count_table.read())) == [(1, 5), (2, 8)]
    assert sorted(collect_rows(keyed_table.read())) == [(1, 5), (2, 3)]


def test_compacted_files_have_disjoint_key_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = Table(session, str(tmp_path), "id bigint", sort_by=["id"])
    for start in range(3):
        table.append(session.range(start, 3_000, 3).repartition(2), f"load-{start}")
    table.compact()
    file_stats = table.read().groupBy(input_file_name()).agg(F.min("id"), F.max("id"))
    ranges = sorted(row[1:] for row in file_stats.collect())
    assert len(ranges) > 2 and all(
        previous[1] < current[0] for previous, current in pairwise(ranges)
    )


def test_many_appends_keep_active_parts_and_directory_listings_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_PARTS_PER_BLOCK", 4)
    monkeypatch.setattr(tables, "_PARTS_PER_MERGE", 3)
    table = KeyedTable(spark, str(tmp_path), "id bigint, n bigint", ["id"])
    for batch_id in [*range(29), 28]:
        batch_df = spark.range(1, numPartitions=1).selectExpr(
            f"{batch_id % 5} AS id", f"{batch_id} AS n"
        )
        table.append(batch_df, f"batch-{batch_id}")
    assert len(table.parts()) == 29 + 9 + 3 + 1 and len(table.current_parts()) == 3

    listed_dirs = set()
    original_list_names = tables.list_names
    monkeypatch.setattr(
        tables,
        "list_names",
        lambda *args: listed_dirs.add(args[1]) or original_list_names(*args),
    )
    assert sorted(collect_rows(table.read())) == [
        (0, 25),
        (1, 26),
        (2, 27),
        (3, 28),
        (4, 24),
    ]
    assert len(listed_dirs) == 3


def test_compacted_counters_are_pruned_by_date_and_time(spark, tmp_path):
    count_table = CountTable(
        spark, str(tmp_path), "start timestamp", ["n"], by_date=True
    )
    for second in (0, 90_000, 90_005):
        count_table.append(
            create_df(spark, [(timestamp_at(second), 1)], "start timestamp, n bigint"),
            f"s{second}",
        )
    count_table.compact()
    recent = count_table.read(since=to_micros(timestamp_at(90_001)))
    assert collect_rows(recent, "start") == {(timestamp_at(90_005),): 1}
    assert ">= 2016-03-02)]" in get_formatted_plan(
        recent
    ) and "GreaterThanOrEqual(start," in get_formatted_plan(recent)


def test_report_is_read_and_refreshed_by_user(spark, tmp_path):
    def create_users_df(*user_ids):
        return create_df(spark, zip(user_ids), "user_id bigint")

    report = UserTable(spark, str(tmp_path), "user_id bigint, version int")
    report.publish(spark.range(500).selectExpr("id AS user_id", "1 AS version"))
    report.publish(
        create_users_df(3, 4, 4).withColumn("version", lit(2)),
        only=create_users_df(3, 4, 5),
    )
    report.publish(
        create_users_df(3).withColumn("version", lit(3)), only=create_users_df(3)
    )
    for _ in ("as refreshed", "as compacted"):
        result = report.read_users(
            KeySet(create_users_df(3, 4, 5, 499, 777), "user_id")
        )
        assert collect_rows(result) == {(3, 3): 1, (4, 2): 2, (499, 1): 1}
        assert (
            "In(user_id, [" in get_formatted_plan(result)
            and report.read_users().count() == 500
        )
        report.compact()


def test_refreshed_report_is_single_parquet_snapshot(spark, tmp_path):
    schema = "user_id bigint, version int"
    report = UserTable(spark, str(tmp_path), schema)
    report.publish(create_df(spark, [(1, 1), (2, 1), (3, 1)], schema))
    report.publish(
        create_df(spark, [(2, 2)], schema), only=spark.range(2, 4).toDF("user_id")
    )
    [part] = report.current_parts()
    assert collect_rows(spark.read.parquet(f"{tmp_path}/{part.folder}")) == {
        (1, 1): 1,
        (2, 2): 1,
    }

    report.append(create_df(spark, [(1, 2)], schema), "refresh-0")
    with pytest.raises(ValueError, match="publish it in full"):
        report.read_users()


def test_scratch_tables_use_shared_folder_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    unrelated_file = tmp_path / "bystander"
    unrelated_file.touch()
    with scratch.scratch_scope():
        df = scratch.materialize(session.range(5), top=F.max("id"))
        scratch_file = Path(urlparse(df.inputFiles()[0]).path)
        assert scratch_file.is_relative_to(tmp_path) and scratch_file.exists()
    assert (scratch.count_rows(df), scratch.get_observed_metric(df, "top")) == (5, 4)
    assert unrelated_file.exists() and not scratch_file.exists()


def test_shared_folder_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_archive_export_round_trip(spark, tmp_path):
    lines = [("2016_01/a.json", text) for text in ("", "", " x ", "é\U0001f355")]
    lines += [("2016 odd+name%2F:1", "y"), ("2017_01/b.json", "z")]
    archive_dir = str(tmp_path / "archive")
    archive.export_lines(create_df(spark, lines, schemas.ARCHIVE_LINES), archive_dir)
    result = archive.read_lines(spark, archive.get_export_pattern(archive_dir, "2016"))
    assert sorted(collect_rows(result).elements()) == sorted(lines[:-1])
