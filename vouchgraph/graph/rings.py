"""Detect rings: the strongly connected components of each day's unverified payments.

All days are processed together. Each pass trims the edges of source and sink nodes, then gives every
account two labels: the minimum account that reaches it and the minimum account it reaches. An account
whose two labels are equal belongs to that label's ring. An edge whose endpoints have different labels
cannot be in a ring and is dropped, which splits the remaining graph for the next pass.

Accounts are compared by a one-to-one hash of their ids. This pseudorandom order, combined with
pointer jumping, makes even a very long cycle converge in a few iterations.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from vouchgraph.functions.times import utc_date
from vouchgraph.operators.skew import skew_join
from vouchgraph.sources.scratch import (
    materialize,
    get_observed_metric,
    release,
    count_rows,
)

# Trimming repeats while each pass retains at most this fraction of the edges.
_RETRIM_THRESHOLD = 0.7
_ACCOUNT_KEYS = ["pay_date", "forward", "account"]


def find_unverified_rings(ledger: DataFrame, min_size: int = 3) -> DataFrame:
    """Return one row per day and ring member, for rings of at least ``min_size`` accounts."""
    unverified = ledger.filter("NOT verified AND ts IS NOT NULL AND from_id <> to_id")
    edges = unverified.groupBy(
        utc_date("ts").alias("pay_date"),
        col("from_id").alias("user_id"),
        xxhash64("to_id").alias("dst"),
    ).agg(count("*").alias("n_sent"))
    ring_edges = _find_ring_edges(edges.withColumn("src", xxhash64("user_id")))

    ring_keys = ["pay_date", "ring"]
    members = materialize(
        ring_edges.groupBy(*ring_keys, "user_id").agg(F.sum("n_sent").alias("n_sent"))
    )
    rings = members.groupBy(ring_keys).agg(
        F.min("user_id").alias("ring_id"),
        count("*").alias("ring_size"),
        F.sum("n_sent").alias("n_payments"),
    )
    return skew_join(
        members, rings.filter(col("ring_size") >= min_size), ring_keys, "inner"
    ).select("pay_date", "user_id", "ring_id", "ring_size", "n_payments")


def _find_ring_edges(edges: DataFrame) -> DataFrame:
    """Return the edges within each strongly connected component, with its label in ``ring``."""
    ring_edge_dfs = []
    edges = _trim_sources_and_sinks(materialize(edges))
    while count_rows(edges) or not ring_edge_dfs:
        labels = _label_accounts(edges)
        labelled = edges
        for endpoint in ("src", "dst"):
            endpoint_labels = labels.toDF("pay_date", endpoint, f"{endpoint}_labels")
            labelled = skew_join(labelled, endpoint_labels, ["pay_date", endpoint])
        upstream = col("src_labels.upstream")
        downstream = col("src_labels.downstream")
        ring = when(upstream == downstream, upstream)
        same_label_edges = labelled.filter(col("src_labels") == col("dst_labels"))
        candidate_edges = materialize(
            same_label_edges.select(*edges.columns, ring.alias("ring")),
            n_open=count_if(isnull("ring")),
        )
        release(edges)
        ring_edge_dfs.append(candidate_edges.filter(isnotnull("ring")))
        if not get_observed_metric(candidate_edges, "n_open"):
            break
        edges = _trim_sources_and_sinks(
            candidate_edges.filter(isnull("ring")).drop("ring")
        )
    return reduce(DataFrame.unionByName, ring_edge_dfs)


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges from accounts with zero in-degree and to accounts with zero out-degree."""
    while True:
        n_before, trimmed = count_rows(edges), edges
        for endpoint, opposite in (("src", "dst"), ("dst", "src")):
            accounts = edges.select(
                "pay_date", col(opposite).alias(endpoint)
            ).distinct()
            trimmed = skew_join(trimmed, accounts, ["pay_date", endpoint], "left_semi")
        previous_edges = edges
        edges = materialize(trimmed)
        release(previous_edges)
        if not 0 < count_rows(edges) <= _RETRIM_THRESHOLD * n_before:
            return edges


def _label_accounts(edges: DataFrame) -> DataFrame:
    """Return ``(pay_date, account, labels)`` with the minimum ``upstream`` and ``downstream`` account."""
    directed_edges = edges.selectExpr(
        "pay_date",
        "stack(2, true, src, dst, false, dst, src) AS (forward, account, next)",
    )
    accounts = directed_edges.selectExpr(
        "pay_date", "forward", "explode(array(account, next)) AS account"
    )
    state = labels = accounts.distinct().withColumn("label", col("account"))
    while True:
        neighbour_labels = skew_join(directed_edges, labels, _ACCOUNT_KEYS).withColumn(
            "account", col("next")
        )
        label_keys = ["pay_date", "forward", "label"]
        pointer_jumps = skew_join(
            labels, labels.toDF(*label_keys, "its_label"), label_keys
        )
        jump_labels = pointer_jumps.withColumn("label", col("its_label"))
        candidates = neighbour_labels.select(labels.columns).unionByName(
            jump_labels.select(labels.columns)
        )
        previous_state = state
        state = materialize(
            labels.withColumn("before", col("label"))
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy(_ACCOUNT_KEYS)
            .agg(F.min("label").alias("label"), F.min("before").alias("before")),
            n_changed=count_if(col("label") != col("before")),
        )
        release(previous_state)
        labels = state.drop("before")
        if not get_observed_metric(state, "n_changed"):
            break
    label_struct = struct(
        F.min(when(col("forward"), col("label"))).alias("upstream"),
        F.min(when(~col("forward"), col("label"))).alias("downstream"),
    )
    return labels.groupBy("pay_date", "account").agg(label_struct.alias("labels"))
