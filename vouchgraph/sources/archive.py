"""Archive source: one JSON Lines file per day, such as ``2016_03/payments_2016_03_07.json``.

An archive stored as a ``(source_file, payload)`` table can be exported to files. Each daily file
then becomes a ``source_file=<name>`` partition directory, so that multiple tasks can write a large
day in parallel. The readers support both layouts.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
    when,
)

from vouchgraph import schemas
from vouchgraph.session import overridden
from vouchgraph.sources.files import has_glob_matches
from vouchgraph.sources.topics import Source

DAILY_FILE = "{month}/payments_{month}_{day:02d}.json"

_LINE_SCHEMA = "payload string"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_log = logging.getLogger(__name__)


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the paths matching a glob pattern as one ``(source_file, payload)`` row per line."""
    if not has_glob_matches(spark, pattern):
        _log.warning("no archive file matches %s", pattern)
        return spark.read.schema(schemas.ARCHIVE_LINES).parquet()
    # Cap listing parallelism; Spark would otherwise launch one task per matching path.
    with overridden(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    ):
        lines_df = spark.read.schema(_LINE_SCHEMA).text(
            pattern, recursiveFileLookup=True
        )
    return lines_df.select(_source_file(), "payload")


def _source_file() -> Column:
    """Derive ``source_file`` from the export partition value, or else as ``<month>/<file>``."""

    def percent_decode(encoded: Column) -> Column:
        return url_decode(replace(encoded, lit("+"), lit("%2B")))

    path = percent_decode(col("_metadata.file_path"))
    exported_name = percent_decode(
        regexp_extract(path, "/source_file=([^/]+)/[^/]+$", 1)
    )
    name = when(exported_name != "", exported_name).otherwise(
        substring_index(path, "/", -2)
    )
    return name.alias("source_file")


def export_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write an archive table to a new directory as JSON Lines, partitioned by ``source_file``.

    Line breaks within a payload are replaced with tabs, which JSON treats as equivalent whitespace.
    """
    one_line = replace(replace("payload", lit("\n"), lit("\t")), lit("\r"), lit("\t"))
    rebalanced_df = lines_df.withColumn("payload", one_line).hint(
        "rebalance", "source_file"
    )
    rebalanced_df.write.partitionBy("source_file").text(output_dir)


def get_export_pattern(export_dir: str, prefix: str = "") -> str:
    """Return the glob pattern for exported files whose names start with ``prefix``."""
    return f"{export_dir}/source_file={prefix.replace('/', '%2F')}*"


@dataclass
class DailyFiles(Source):
    """Streaming source that reads archive files as they arrive, for a range of days in one month.

    ``arrived_at`` is the file's modification time. ``month`` is formatted like ``2017_01``.
    """

    spark: SparkSession
    folder: str
    month: str
    first_day: int = 1
    last_day: int = 31
    max_files_per_batch: int | None = None
    interval: str | None = None

    def stream(self) -> DataFrame:
        days = range(self.first_day, self.last_day + 1)
        file_names = [DAILY_FILE.format(month=self.month, day=day) for day in days]
        reader = self.spark.readStream.schema(_LINE_SCHEMA)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        arrived_at = col("_metadata.file_modification_time").alias("arrived_at")
        raw_df = reader.text(f"{self.folder}/*{self.month}*/*")
        lines_df = raw_df.select(_source_file(), arrived_at, "payload")
        return lines_df.filter(col("source_file").isin(file_names))
