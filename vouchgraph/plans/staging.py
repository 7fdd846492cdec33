"""Stage temporary copies of a dataset as job inputs: a store, archive files or a backlog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vouchgraph.graph.index import FriendGraph
from vouchgraph.operators import ingest
from vouchgraph.session import run_concurrently
from vouchgraph.sources import archive
from vouchgraph.sources.dataset import Dataset
from vouchgraph.sources.scratch import materialize, allocate_scratch_path
from vouchgraph.sources.store import Store

LOAD_YEAR = "2016"
ALL_TABLES = ("users", "friendships", "ledger")


def create_writable_store(dataset: Dataset, *table_names: str) -> Store:
    """Create a store with copies of the named dataset tables, leaving the other tables empty."""
    tables = {name: getattr(dataset, name) for name in table_names}
    return Store(
        dataset.spark, allocate_scratch_path(dataset.spark, "store")
    ).import_tables(**tables)


def read_archive_lines(dataset: Dataset, period: str = LOAD_YEAR) -> DataFrame:
    """Return the archive lines for the given year or month."""
    return dataset.archive.filter(col("source_file").startswith(period))


def write_archive_files(dataset: Dataset, year: str = LOAD_YEAR) -> str:
    """Export one year of the archive as daily files and return their glob pattern."""
    output_dir = allocate_scratch_path(dataset.spark, "archive")
    archive.export_lines(read_archive_lines(dataset, year), output_dir)
    return archive.get_export_pattern(output_dir, year)


def load_backlog(
    feed: DataFrame, friendships: DataFrame, self_loops: bool = True
) -> tuple[DataFrame, FriendGraph]:
    """Parse and materialize a feed's routable deliveries, and build the verification graph."""
    deliveries, graph = run_concurrently(
        feed.sparkSession,
        lambda: materialize(ingest.parse_parties(feed)),
        lambda: FriendGraph.of(friendships, self_loops),
    )
    return deliveries, graph
