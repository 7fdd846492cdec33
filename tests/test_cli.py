"""End-to-end CLI tests, from archive files and a topic directory to reports."""

import json

import pytest

from tests.support import (
    timestamp_at,
    create_df,
    make_ledger_row,
    make_payload,
    collect_rows,
)
from vouchgraph import schemas
from vouchgraph.cli import main
from vouchgraph.sources.store import Store


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that returns stdout. ``@name`` expands to ``tmp_path/name``."""

    def run_command(command: str) -> str:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def inputs(spark, tmp_path):
    """Write an archive linking users 1-2-3 and a feed where 1 pays 3, then 9 pays 3 twice."""
    month_dir = tmp_path / "archive" / "2016_03"
    month_dir.mkdir(parents=True)
    (month_dir / "payments_2016_03_01.json").write_text(
        f"{make_payload(1, 1, 2)}\n\n{make_payload(2, 2, 3)}\n"
    )
    payloads = [
        make_payload(3, 1, 3),
        make_payload(4, 9, 3),
        make_payload(4, 9, 3),
        None,
    ]
    deliveries = [(i, timestamp_at(i), payload) for i, payload in enumerate(payloads)]
    create_df(spark, deliveries, schemas.DELIVERIES).write.parquet(f"{tmp_path}/feed")


def parse_output_rows(output: str) -> list[list[str]]:
    return [line.split("\t") for line in output.splitlines()[1:]]


def test_pipeline_from_archive_to_reports(spark, run, inputs, tmp_path):
    summary = json.loads(run("load @archive/2016* @store"))
    assert (summary["n_written"], summary["n_rejected"]) == (2, 1)

    options = "--until-caught-up --dashboards --pages --monitor sessions"
    run(f"live @feed @store @live @progress {options}")
    run("compact @store @live")
    page = parse_output_rows(
        run("user-page @store @live 3 --as-of 2016-03-01T00:00:00")
    )
    assert [f"{row[2]} {row[5]}" for row in page] == [
        "friend ",
        "payment 3",
        "payment 2",
    ]
    ledger = Store(spark, f"{tmp_path}/store").ledger.read()
    expected_flags = {(1, False): 1, (2, False): 1, (3, True): 1, (4, False): 1}
    assert collect_rows(ledger, "payment_id", "verified") == expected_flags

    suspects = parse_output_rows(run("fraud @live --as-of 2016-03-01T00:05:59"))
    assert suspects == [["receiver", "1", "3", "2"], ["sender", "1", "9", "2"]]
    assert parse_output_rows(run("fraud @live --as-of 2016-03-01T00:06:00")) == []
    series = parse_output_rows(run("volume @live --as-of 2016-03-01T00:00:20"))
    assert [row[2:] for row in series] == [["1", "1"], ["1", "0"], ["1", "0"]] + [
        ["0", "0"]
    ] * 18

    run("refresh-graph @store")
    run("history @store @history --limit 2 --users 3")
    pages = parse_output_rows(run("page history @history 2 3"))
    assert [row[:4] for row in pages] == [["3", "1", "u3", "4"], ["3", "2", "u3", "3"]]
    run("connections @store @connections --limit 0 --users 9")
    pages = parse_output_rows(run("page connections @connections 3 9"))
    assert pages == [["9", "3", "u9", "u3", "u1, u2, u9"]]
    run("friend-lists @store @lists")
    assert parse_output_rows(run("page friend-lists @lists 3")) == [["3", "3", "1,2,9"]]


def test_long_pages_are_not_truncated_and_refresh_preserves_other_users(
    spark, run, tmp_path
):
    store = Store(spark, f"{tmp_path}/store")
    payments = [make_ledger_row(i, 1, 2, i) for i in range(120)]
    store.import_tables(ledger=create_df(spark, payments, schemas.LEDGER))
    run("history @store @history --limit 0")
    run("history @store @history --limit 3 --users 2")
    assert [row[0] for row in parse_output_rows(run("page history @history 1 2"))] == [
        *"1" * 120,
        *"222",
    ]
    run("page history @history 1 --output @page")
    assert spark.read.parquet(f"{tmp_path}/page").count() == 120


def test_run_all(run, inputs):
    suspects = parse_output_rows(
        run("run-all @archive/2016* @feed @store @live @progress")
    )
    assert suspects == [["receiver", "1", "3", "2"], ["sender", "1", "9", "2"]]
