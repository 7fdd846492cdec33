"""Integer key lookups on large tables using predicate pushdown.

The keys are turned into a predicate that Parquet checks against its statistics, skipping files and
pages of a table sorted by that key. An exact join is then applied to the remaining rows.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from vouchgraph.operators.skew import fits_broadcast, skew_join
from vouchgraph.sources.scratch import materialize, get_observed_metric, count_rows

# Use an IN list for up to this many keys, and range predicates for more.
_MAX_IN_LIST_VALUES = 1_000
_MAX_RANGES = 48
_NUM_RANGE_BUCKETS = 4_096


class KeySet:
    """A set of distinct join keys, with a pushdown predicate on the first key column.

    ``listed`` holds that column's values if the keys fit in an IN list, and is None otherwise.
    """

    def __init__(self, df: DataFrame, on: str | Sequence[str]):
        self.names = [on] if isinstance(on, str) else list(on)
        first_key = self.names[0]
        distinct_df = df.select(self.names).filter(isnotnull(first_key)).distinct()
        self.rows = materialize(
            distinct_df, low=F.min(first_key), high=F.max(first_key)
        )
        self.listed, self._ranges = None, []
        if count_rows(self.rows) <= _MAX_IN_LIST_VALUES:
            self.listed = sorted({row[first_key] for row in self.rows.collect()})
        else:
            self._ranges = self._between_widest_gaps()

    def cover(self, column: str | None = None) -> Column:
        """Build a predicate on ``column`` that matches every key, possibly with false positives."""
        column = column or self.names[0]
        if self.listed is None:
            key, ranges = col(column), self._ranges
            return key.between(ranges[0][0], ranges[-1][1]) & _build_range_filter(
                key, ranges
            )
        in_list = ", ".join(f"{key}L" for key in self.listed)
        return expr(f"{column} IN ({in_list})" if in_list else "false")

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in this set."""
        pruned_df = df.filter(self.cover())
        if self.listed is not None and len(self.names) == 1:
            return pruned_df
        return skew_join(pruned_df, self.rows, self.names, "left_semi").select(
            df.columns
        )

    def _between_widest_gaps(self) -> list[tuple[int, int]]:
        key = self.names[0]
        width = (
            get_observed_metric(self.rows, "high")
            - get_observed_metric(self.rows, "low")
        ) // _NUM_RANGE_BUCKETS + 1
        buckets_df = self.rows.groupBy(expr(f"{key} div {width}")).agg(
            F.min(key), F.max(key)
        )
        _, lows, highs = zip(*sorted(buckets_df.collect()))
        indices_by_gap = sorted(
            range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i]
        )
        split_points = [0, *sorted(indices_by_gap[: _MAX_RANGES - 1]), len(lows)]
        return [(lows[start], highs[end - 1]) for start, end in pairwise(split_points)]


def _build_range_filter(key: Column, ranges: list[tuple[int, int]]) -> Column:
    """Build a binary-search predicate that excludes the gaps between ascending ranges."""
    if len(ranges) == 1:
        return lit(True)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower = (key <= lower[-1][1]) & _build_range_filter(key, lower)
    return in_lower | (key >= upper[0][0]) & _build_range_filter(key, upper)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``keys_df``."""
    return KeySet(keys_df, on).pick(df)


def exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Anti-join ``df`` against ``existing_df``. Assumes ``df`` has few rows per key.

    If the existing keys are too large to broadcast, only the key ranges of ``df`` are scanned. The
    scanned rows are shuffled only if the keys of ``df`` are also too large to broadcast.
    """
    existing_keys_df = existing_df.select(on)
    if not fits_broadcast(existing_keys_df):
        existing_keys_df = filter_by_keys(existing_keys_df, df, on).distinct()
    return df.join(existing_keys_df, on, "left_anti")
