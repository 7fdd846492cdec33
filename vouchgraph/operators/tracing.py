"""Trace funds from confirmed fraud through the downstream payments that may have forwarded them.

An account's incoming and outgoing payments are never joined pairwise. Each iteration sorts the
frontier of newly traced payments together with their candidate successors, and a running minimum
propagates the smallest ``(depth, origin_id)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, pmod, struct

from vouchgraph.functions.times import DAY, floor_div
from vouchgraph.graph.nearest import update_search_state
from vouchgraph.operators.ordering import least, asof_join, with_running_aggregates
from vouchgraph.operators.patterns import timed_payments
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.keys import filter_by_keys
from vouchgraph.sources.scratch import (
    materialize,
    get_observed_metric,
    release,
    count_rows,
)

_PAYMENT_COLUMNS = ["id", "at", "from_id", "to_id"]


def trace_funds(
    ledger: DataFrame, labels: DataFrame, span: int = DAY, plain_steps: int = 12
) -> DataFrame:
    """Return fraudulent payments and all payments reachable from them, at any depth.

    A payment is a successor of any payment its sender received at most ``span`` earlier. ``depth``
    is the minimum hop count and ``origin_id`` the smallest origin at that depth. After
    ``plain_steps`` iterations, the search also uses pointer jumping, with shortcuts that double in
    length on each iteration.
    """
    # Materialize once in time order so that each iteration reads only the frontier's periods.
    projected = timed_payments(ledger).select(
        *_PAYMENT_COLUMNS, floor_div(col("at"), span).alias("period")
    )
    by_period = materialize(projected.orderBy("period", "from_id", "id"))
    payments = by_period.drop("period")
    fraud_ids = labels.filter("is_fraud").select(col("payment_id").alias("id"))
    origins = payments.join(fraud_ids, "id", "left_semi")
    traced = update_search_state(
        None,
        origins.selectExpr("*", "0L AS depth", "id AS origin_id"),
        _PAYMENT_COLUMNS,
    )

    shortcuts: list[DataFrame] = []
    n_steps = 0
    while get_observed_metric(traced, "n_new"):
        n_steps += 1
        if n_steps > plain_steps and (not shortcuts or count_rows(shortcuts[-1])):
            longest = (
                shortcuts[-1]
                if shortcuts
                else materialize(_build_latest_successor_shortcuts(payments, span))
            )
            shortcuts.append(materialize(_double_shortcuts(longest)))

        frontier = traced.filter("is_new")
        timeline = materialize(_build_timeline(frontier, by_period, span))
        candidates = _find_successors(timeline)
        for shortcut_edges in shortcuts:
            targets = frontier.join(shortcut_edges, "id").selectExpr(
                "end.*", "depth + length", "origin_id"
            )
            candidates = candidates.union(targets)
        traced = update_search_state(traced, candidates, _PAYMENT_COLUMNS)
        release(timeline)
    return traced.selectExpr(
        "id AS payment_id", "from_id", "to_id", "int(depth) AS depth", "origin_id"
    )


def _build_timeline(frontier: DataFrame, by_period: DataFrame, span: int) -> DataFrame:
    """Union the frontier with its candidate successors, adding the keys for a running minimum.

    With time bucketed into periods of length ``span``, a payment's lookback window covers the start
    of its own period and the end of the previous one. Each part gets a ``lane``, the second sorted
    in reverse, so in both a payment's predecessors are exactly the frontier rows sorted before it.
    """
    period = floor_div(col("at"), span)
    offset = pmod("at", lit(span))

    def explode_window_keys(
        user_column: str, backward_period: Column, is_traced: bool
    ) -> Column:
        # At equal offsets the gap is 0 in lane 0 (excluded) and ``span`` in lane 1 (included).
        forward = (period, 2 * offset + int(is_traced))
        backward = (backward_period, -2 * offset - int(is_traced))
        window_keys = [
            struct(
                col(user_column).alias("user_id"),
                lit(lane).alias("lane"),
                lane_period.alias("period"),
                sort_key.alias("place"),
            )
            for lane, (lane_period, sort_key) in enumerate((forward, backward))
        ]
        return inline(array(*window_keys))

    successor_state = expr("struct(depth + 1 AS depth, origin_id) AS offer")
    incoming = frontier.select(
        "id", successor_state, explode_window_keys("to_id", period + 1, is_traced=True)
    )
    lookup_keys = incoming.select("period", col("user_id").alias("from_id"))
    candidates = filter_by_keys(by_period, lookup_keys, lookup_keys.columns)
    outgoing = candidates.select(
        *_PAYMENT_COLUMNS, explode_window_keys("from_id", period, is_traced=False)
    )
    return outgoing.unionByName(incoming, allowMissingColumns=True)


def _find_successors(timeline: DataFrame) -> DataFrame:
    by = ["user_id", "period", "lane"]
    order = ["place", "id"]
    reached = with_running_aggregates(timeline, by, order, best=least(col("offer")))
    return reached.filter("offer IS NULL AND best IS NOT NULL").select(
        *_PAYMENT_COLUMNS, "best.*"
    )


def _build_latest_successor_shortcuts(payments: DataFrame, span: int) -> DataFrame:
    """Return one-hop ``(id, end, length)`` shortcuts from each payment to its latest successor."""
    exclusive_end = f"at + {span + 1} AS at"
    probes = payments.selectExpr("to_id AS user_id", "id", exclusive_end, "at AS made")
    sent = payments.withColumn("user_id", col("from_id"))
    matched = asof_join(probes, sent, ["user_id"], "end").filter("end.at > made")
    return matched.selectExpr("id", "end", "1L AS length")


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    midpoints = shortcuts.selectExpr("id AS start", "end.id AS id")
    joined = skew_join(midpoints, shortcuts, "id", "inner")
    return joined.selectExpr("start AS id", "end", "2 * length AS length")
