"""Queries that load the archive into the store and audit the archive, feeds and store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vouchgraph.jobs import load, maintenance
from vouchgraph.operators import audits, ingest
from vouchgraph.plans.staging import (
    ALL_TABLES,
    write_archive_files,
    read_archive_lines,
    create_writable_store,
)
from vouchgraph.session import run_concurrently
from vouchgraph.sources.dataset import Dataset
from vouchgraph.sources.scratch import allocate_scratch_path
from vouchgraph.sources.store import Store, open_quarantine_table
from vouchgraph.sources.tables import Table


def _merge_year(spark: SparkSession, folder: str, **options) -> tuple[Store, str]:
    dataset = Dataset(spark, folder)
    store = create_writable_store(dataset, *ALL_TABLES)
    return store, load.load_lines(store, read_archive_lines(dataset), **options).label


def _with_is_new(table: Table, label: str) -> DataFrame:
    existing = table.read_part("import").withColumn("is_new", lit(False))
    return existing.unionByName(table.read_part(label).withColumn("is_new", lit(True)))


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load a year of archive files into an empty store and return the ledger."""
    dataset = Dataset(spark, folder)
    store = create_writable_store(dataset)
    load.load_archive(store, write_archive_files(dataset))
    return store.ledger.read()


def load_history_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a year of archive files into the existing ledger and return the inserted payments."""
    dataset = Dataset(spark, folder)
    store, archive_glob = run_concurrently(
        spark,
        lambda: create_writable_store(dataset, *ALL_TABLES),
        lambda: write_archive_files(dataset),
    )
    return store.ledger.read_part(load.load_archive(store, archive_glob).label)


def load_history_known_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incremental load's flags when payments that introduce a user stay unverified."""
    store, label = _merge_year(spark, folder, require_known_users=True)
    new_payments = load.get_loaded_payments_table(store).read_part(label)
    return new_payments.select(
        "payment_id", "from_id", "to_id", "ts", "gated", "verified"
    )


def merge_users(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a year of archive files and return all users with an ``is_new`` flag."""
    store, label = _merge_year(spark, folder)
    return _with_is_new(store.users, label)


def merge_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a year of archive files and return distinct friendship rows with an ``is_new`` flag."""
    store, label = _merge_year(spark, folder)
    return _with_is_new(store.friendships, label).distinct()


def refresh_graph_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill friendships for ledger payments missing from the graph and return the new rows."""
    store = create_writable_store(Dataset(spark, folder), *ALL_TABLES)
    return maintenance.refresh_graph_from_ledger(store)


def revoke_fraud_friendships(spark: SparkSession, folder: str) -> DataFrame:
    """Return each friendship row with its fraud and cleared counts and a ``revoked`` flag."""
    dataset = Dataset(spark, folder)
    store = create_writable_store(dataset, "friendships", "ledger")
    return maintenance.revoke_fraud_friendships(store, dataset.fraud_labels)


def parse_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write one typed payment row per complete archive line to a table and read it back."""
    output_path = allocate_scratch_path(spark, "payments")
    return load.flatten_lines(Dataset(spark, folder).archive, output_path).read()


def parse_feed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the sender and receiver ids from each routable delivery in the live feed."""
    return ingest.parse_parties(Dataset(spark, folder).feed)


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return quarantined archive lines with their ledger and routing rejection reasons."""
    table = open_quarantine_table(spark, allocate_scratch_path(spark, "quarantine"))
    load.quarantine(
        table, ingest.rejected(ingest.classify_lines(Dataset(spark, folder).archive))
    )
    return table.read()


def payment_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Explode archived payments into legs, swapping payer and payee for charges."""
    return ingest.payment_legs(Dataset(spark, folder).archive)


def duplicate_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate payment ids in the archive and the version that deduplication retains."""
    return audits.duplicate_payments(
        ingest.parse_payments(Dataset(spark, folder).archive)
    )


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rejected, already stored, duplicate and new lines in each archive file."""
    dataset = Dataset(spark, folder)
    return audits.count_line_outcomes(dataset.archive, dataset.ledger)


def reconcile_archive_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the archive with the ledger, returning a match status per payment id."""
    dataset = Dataset(spark, folder)
    return audits.reconcile(ingest.parse_payments(dataset.archive), dataset.ledger)


def archive_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON keys and value types in each month of the archive."""
    return audits.key_profile(Dataset(spark, folder).archive)


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find integrity violations across the users, friendships and ledger tables."""
    dataset = Dataset(spark, folder)
    return audits.integrity_findings(dataset.users, dataset.friendships, dataset.ledger)


def verdict_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments routed to both verdict topics, with their ledger verdict."""
    dataset = Dataset(spark, folder)
    return audits.verdict_conflicts(
        ingest.parse_payments(dataset.verdict_feed), dataset.ledger
    )


def feed_stalls(spark: SparkSession, folder: str, *, min_seconds: int = 5) -> DataFrame:
    """Find live feed stalls, with their duration and the delivery count in the following second."""
    return audits.feed_stalls(Dataset(spark, folder).feed, min_seconds)
