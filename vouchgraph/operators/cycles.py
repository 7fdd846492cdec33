"""Detect time-ordered payment cycles (A -> B -> C -> A) that complete within a time span.

Triangles are enumerated once over the distinct pairs, then filtered to the periods in which all
three edges are active. For each first payment, two forward as-of joins find the earliest second and
third payments, which determine whether the cycle closes in time. If the first edge is hot (it has
far more payments than the second), its payments are not fanned out to each of its triangles.
Instead, the search starts from the second edge and matching first payments are counted by range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, timestamp_micros

from vouchgraph.functions.payments import unordered_pair
from vouchgraph.functions.times import DAY, floor_div
from vouchgraph.graph.index import FriendGraph, payment_links
from vouchgraph.operators.ordering import (
    latest,
    asof_join,
    with_running_aggregates,
    total,
)
from vouchgraph.operators.patterns import timed_payments
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import materialize, get_observed_metric

_CYCLE_COLUMNS = ["user_a", "user_b", "user_c"]
_FIRST = ["user_a", "user_b"]
_SECOND = ["user_b", "user_c"]
_THIRD = ["user_c", "user_a"]


def payment_cycles(
    ledger: DataFrame, span: int = DAY, busy_ratio: float = 32
) -> DataFrame:
    """Return each ordered cycle's count of starting payments, earliest start and earliest close.

    Payments on the first edge are counted by range when they outnumber those on the second edge by
    more than a factor of ``busy_ratio``. This affects performance only, not the result.
    """
    payments = timed_payments(ledger, self_payments=False).select(
        "from_id", "to_id", floor_div(col("at"), span).alias("period"), "at", "id"
    )
    candidates = materialize(
        _active_triangles(payments).withColumn(
            "is_busy", expr(f"n > {busy_ratio} * n_second")
        ),
        n_busy=count_if("is_busy"),
    )

    paths = _build_probes(candidates, payments)
    for edge, name in ((_SECOND, "middle"), (_THIRD, "close")):
        paths = materialize(paths)
        joined = asof_join(
            paths,
            _get_payments_on_edge(edge, paths, payments),
            edge,
            "next",
            forward=True,
        )
        in_span = joined.filter(col("next.at") - col("start") <= span)
        paths = in_span.withColumns({"at": col("next.at"), name: col("next.at")}).drop(
            "next"
        )

    starts = paths.filter("NOT is_busy").selectExpr(
        *_CYCLE_COLUMNS, "1L AS n", "start", "close"
    )
    if get_observed_metric(candidates, "n_busy"):
        starts = starts.unionByName(
            _count_starts_by_range(paths.filter("is_busy"), payments, span)
        )
    return starts.groupBy(_CYCLE_COLUMNS).agg(
        F.sum("n").alias("n_starts"),
        timestamp_micros(F.min("start")).alias("first_start"),
        timestamp_micros(F.min("close")).alias("first_close"),
    )


def _active_triangles(payments: DataFrame) -> DataFrame:
    """Find candidate cycles with ``n`` payments on the first edge in a ``period``.

    The other two edges must be active in the same period or the next.
    """
    edge_counts = materialize(payments.groupBy("from_id", "to_id", "period").count())
    graph = FriendGraph.of(payment_links(edge_counts))
    edges = graph.with_ends(
        edge_counts.select("from_id", "to_id", *unordered_pair()).distinct()
    )
    triangles = graph.with_mutual_friends(edges).selectExpr(
        "from_id AS user_a", "to_id AS user_b", "explode(mutual.id) AS user_c"
    )
    lookahead = edge_counts.selectExpr(
        "from_id", "to_id", "explode(array(period, period - 1))", "count"
    )
    return (
        skew_join(
            materialize(triangles),
            edge_counts.toDF(*_FIRST, "period", "n"),
            _FIRST,
            "inner",
        )
        .join(
            lookahead.toDF(*_THIRD, "period", "n_third"),
            [*_THIRD, "period"],
            "left_semi",
        )
        .join(lookahead.toDF(*_SECOND, "period", "n_second"), [*_SECOND, "period"])
        .groupBy(*_CYCLE_COLUMNS, "period", "n")
        .agg(F.sum("n_second").alias("n_second"))
    )


def _build_probes(candidates: DataFrame, payments: DataFrame) -> DataFrame:
    """Build the probe rows for the as-of join that finds the second payment.

    Probes are placed at each first payment or, for a hot edge, just before each second payment.
    """
    probe_keys = candidates.selectExpr(
        *_CYCLE_COLUMNS,
        "is_busy",
        "period AS opening",
        "if(is_busy, user_b, user_a) AS from_id",
        "if(is_busy, user_c, user_b) AS to_id",
        "explode(if(is_busy, array(period, period + 1), array(period))) AS period",
    )
    probes = skew_join(payments, probe_keys, ["from_id", "to_id", "period"], "inner")
    start_sql = "at - int(is_busy)"
    return probes.selectExpr(
        *_CYCLE_COLUMNS,
        "is_busy",
        "opening",
        "id",
        f"{start_sql} AS at",
        f"{start_sql} AS start",
    )


def _get_payments_on_edge(
    edge: list[str], paths: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the payments whose sender and receiver match the ``edge`` columns of ``paths``."""
    renamed = payments.select("from_id", "to_id", "at", "id").toDF(*edge, "at", "id")
    return skew_join(renamed, paths.select(edge).distinct(), edge, "left_semi")


def _count_starts_by_range(
    paths: DataFrame, payments: DataFrame, span: int
) -> DataFrame:
    """For each second payment, count the cycle-starting payments whose next match it is.

    Only first payments in the ``opening`` period are counted.
    """
    ordered = with_running_aggregates(
        materialize(paths),
        [*_CYCLE_COLUMNS, "opening"],
        ["middle", "id"],
        last=latest(col("middle")),
    )
    ranges = materialize(
        ordered.selectExpr(
            *_CYCLE_COLUMNS,
            "id",
            "close",
            f"greatest(close - {span}, last, opening * {span}) - 1 AS at",
            f"least(middle, (opening + 1) * {span}) AS end",
        )
    )
    starts = _get_payments_on_edge(_FIRST, ranges, payments)
    starts = materialize(
        with_running_aggregates(starts, _FIRST, ["at", "id"], place=total(lit(1)))
    )
    with_lower_bound = asof_join(ranges, starts, _FIRST, "earliest", forward=True)
    end_probes = materialize(with_lower_bound.withColumn("at", col("end")))
    with_bounds = asof_join(end_probes, starts, _FIRST, "last")
    range_counts = with_bounds.selectExpr(
        *_CYCLE_COLUMNS,
        "last.place - earliest.place + 1 AS n",
        "earliest.at AS start",
        "close",
    )
    return range_counts.filter(col("n") > 0)
