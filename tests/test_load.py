"""Tests for archive loading: verified flags, idempotency and recovery from failed loads."""

import pytest

from tests.support import (
    timestamp_at,
    create_df,
    make_ledger_row,
    make_payload,
    collect_rows,
)
from vouchgraph import schemas
from vouchgraph.jobs import maintenance
from vouchgraph.jobs.load import load_archive, load_lines
from vouchgraph.plans.staging import write_archive_files
from vouchgraph.sources.dataset import Dataset
from vouchgraph.sources.store import (
    Store,
    open_minute_count_table,
    open_second_count_table,
)
from vouchgraph.sources.tables import Table

PAIRS = [(1, 2), (2, 1), (1, 2), (1, 3), (2, 3), (3, 2)]


@pytest.fixture
def lines(spark):
    payloads = [
        make_payload(payment_id, *pair, made=timestamp_at(payment_id))
        for payment_id, pair in enumerate(PAIRS, start=1)
    ]
    rows = [("day", payload) for payload in [*payloads, "", ""]]
    return create_df(spark, rows, schemas.ARCHIVE_LINES)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def get_verified_flags(store) -> list[bool]:
    return [row.verified for row in store.ledger.read().orderBy("payment_id").collect()]


def parts(store) -> list:
    tables = (store.users, store.friendships, store.ledger, store.rejected)
    return [table.parts() for table in tables]


@pytest.mark.parametrize(
    "require_known_users, expected_flags, n_friendships",
    [
        (False, [False, True, True, False, False, True], 6),
        (True, [False, False, True, False, False, True], 4),
    ],
)
def test_load_sets_verified_flags_and_is_idempotent(
    store, lines, require_known_users, expected_flags, n_friendships
):
    summary = load_lines(store, lines, require_known_users)
    assert get_verified_flags(store) == expected_flags
    assert (summary.n_lines, summary.n_rejected, summary.n_written) == (8, 2, 6)
    assert summary.n_verified == sum(expected_flags)
    assert (summary.n_new_users, summary.n_new_friendships) == (3, n_friendships)

    parts_before = parts(store)
    assert load_lines(store, lines, require_known_users).n_written == 0
    assert parts(store) == parts_before


@pytest.mark.parametrize("failing", ["ledger", "users", "friendships", "rejected"])
def test_retry_completes_failed_load(store, lines, monkeypatch, failing):
    original_append = Table.append

    def append_or_fail(table, *args):
        if table.path.endswith(failing):
            raise OSError("stopped")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "append", append_or_fail)
        load_lines(store, lines)
    load_lines(store, lines)

    assert get_verified_flags(store) == [False, True, True, False, False, True]
    row_counts = [
        table.read().count()
        for table in (store.users, store.friendships, store.rejected)
    ]
    assert row_counts == [3, 6, 2]


def test_graph_refresh_is_idempotent(spark, store):
    null_ts_row = (1, 1, "later name", 2, "u2", None, "", 5, False)
    ledger = create_df(
        spark, [null_ts_row, make_ledger_row(2, 1, 1, 0)], schemas.LEDGER
    )
    store.import_tables(ledger=ledger)
    assert maintenance.refresh_graph_from_ledger(store).count() == 3
    assert maintenance.refresh_graph_from_ledger(store).count() == 0
    assert sorted(collect_rows(store.users.read()).elements()) == [(1, "u1"), (2, "u2")]


def test_reverify_updates_only_flags_and_is_idempotent(spark, store):
    ledger = create_df(
        spark,
        [make_ledger_row(1, 1, 2, 0), make_ledger_row(2, 1, 4, 0)],
        schemas.LEDGER,
    )
    chain = create_df(spark, [(1, 2), (2, 3), (3, 4)], schemas.FRIENDSHIPS)
    store.import_tables(friendships=chain, ledger=ledger)
    for n_changed in (1, 0):
        assert maintenance.reverify_ledger(store).filter("changed").count() == n_changed
        assert get_verified_flags(store) == [False, True]
        assert collect_rows(store.ledger.read().drop("verified")) == collect_rows(
            ledger.drop("verified")
        )


def test_counter_compaction_counts_each_entry_once(spark, awkward_dataset, tmp_path):
    entries = Dataset(spark, awkward_dataset).counter_entries
    output_dir = str(tmp_path)
    for _ in range(2):
        maintenance.compact_counter_lists(entries, output_dir)
    n_verdicts = (
        open_second_count_table(spark, output_dir)
        .read()
        .groupBy()
        .sum("n_all")
        .first()[0]
    )
    n_unverified = (
        open_minute_count_table(spark, output_dir)
        .read()
        .groupBy()
        .sum("n_unverified")
        .first()[0]
    )
    n_unmatched = (
        Table(spark, f"{output_dir}/stray_entries", schemas.COUNTER_ENTRIES)
        .read()
        .count()
    )
    assert n_verdicts + n_unverified + n_unmatched == entries.count()


def test_rejected_lines_preserve_source_file(spark, store, awkward_dataset):
    data = Dataset(spark, awkward_dataset)
    load_archive(store, write_archive_files(data))
    rejected = collect_rows(store.rejected.read(), "source_file")
    assert (
        rejected and rejected.keys() <= collect_rows(data.archive, "source_file").keys()
    )


def test_revocation_is_idempotent_and_survives_graph_refresh(spark, store, lines):
    load_lines(store, lines)
    labels = create_df(spark, [(4, True, timestamp_at(0))], schemas.FRAUD_LABELS)
    first_result = collect_rows(maintenance.revoke_fraud_friendships(store, labels))
    maintenance.refresh_graph_from_ledger(store)
    assert sorted(collect_rows(store.friendships.read())) == [
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 2),
    ]
    assert (
        collect_rows(maintenance.revoke_fraud_friendships(store, labels))
        == first_result
    )
    assert collect_rows(store.revoked.read()) == {(1, 3, 1, 0): 1, (3, 1, 1, 0): 1}
