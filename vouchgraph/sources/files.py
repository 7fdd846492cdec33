"""Directory utilities built on the Hadoop FileSystem API, for any file system Spark uses."""

import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

_WRITE_SUCCESS_FILE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM: one Py4J call per entry is slow for a table with thousands of parts.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def has_glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


class ManagedFolder:
    """A directory with a unique random name. Only these directories are ever moved or deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:16]}"

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
    ) -> dict[str, Any]:
        """Write ``df`` as Parquet and return the observed ``metrics`` along with ``n_rows``."""
        observation = Observation()
        aggs = [
            metric.alias(name)
            for name, metric in {"n_rows": count("*"), **metrics}.items()
        ]
        writer = df.observe(observation, *aggs).write.option(_WRITE_SUCCESS_FILE, False)
        writer.parquet(self.path, partitionBy=list(partition_by) or None)
        return observation.get

    def publish(self, destination: str, child: str = "") -> None:
        """Rename the directory, or its ``child``, to ``destination``, which must not exist."""
        fs, source = _resolve_hadoop_path(self._spark, f"{self.path}/{child}")
        _, target = _resolve_hadoop_path(self._spark, destination)
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(f"could not publish {source.toString()} as {destination}")

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def create_until_exit(self) -> None:
        """Create the directory and mark it for deletion when the application exits."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
