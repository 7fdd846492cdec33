"""Materialize intermediate DataFrames in the shared directory set by ``spark.checkpoint.dir``.

Materializing a result truncates its lineage and lets it survive executor loss. Parquet also allows
column pruning and gives Spark accurate size statistics for choosing a join strategy.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from vouchgraph.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class _Materialization(NamedTuple):
    folder: ManagedFolder
    metrics: dict[str, Any]


_lock = threading.Lock()
_roots: dict[tuple[str, str], ManagedFolder] = {}
_materializations: WeakKeyDictionary[DataFrame, _Materialization] = WeakKeyDictionary()
_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _allocate_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    with _lock:
        shared_dir = get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, shared_dir)
        if key not in _roots:
            _roots[key] = ManagedFolder(spark, shared_dir, "vouchgraph")
            _roots[key].create_until_exit()
        return ManagedFolder(spark, _roots[key].path, prefix)


def allocate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return _allocate_scratch_folder(spark, prefix).path


def materialize(rows: DataFrame, **metrics: Column) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame that reads them back.

    The same job computes the ``metrics`` aggregates; retrieve them with :func:`get_observed_metric`.
    """
    spark = rows.sparkSession
    folder = _allocate_scratch_folder(spark, "rows")
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    observed_metrics = folder.write(rows, **metrics)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materializations[materialized_df] = _Materialization(folder, observed_metrics)
    return materialized_df


def get_observed_metric(rows: DataFrame, metric: str) -> Any:
    """Return a metric observed when ``rows`` was materialized."""
    return _materializations[rows].metrics[metric]


def count_rows(rows: DataFrame) -> int:
    """Return the row count, without triggering a job if ``rows`` was materialized."""
    return (
        get_observed_metric(rows, "n_rows")
        if rows in _materializations
        else rows.count()
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed. Others are ignored."""
    for df in dfs:
        if materialization := _materializations.pop(df, None):
            materialization.folder.remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything materialized in the block to limit a stream's scratch usage."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def lasting() -> Iterator[None]:
    """Exempt data materialized in the block from cleanup by an enclosing :func:`scratch_scope`."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)
