"""Approximate metrics from sketches and samples, trading exactness for a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from vouchgraph.functions.payments import explode_sides, explode_parties
from vouchgraph.functions.times import utc_date, utc_month
from vouchgraph.operators.ordering import limit_per_key

ACTIVE_SPANS = (1, 7, 30)

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
# A frequent-items sketch that tracks m items has a maximum error of 3.5 / m of the row count.
_ITEMS_PER_SHARE = 16
_MERGE_GROUPS = 64


def active_users(ledger: DataFrame, spans: tuple[int, ...] = ACTIVE_SPANS) -> DataFrame:
    """Estimate distinct active users over the trailing ``spans`` days, for each day with a payment.

    Both senders and receivers count as active. The ledger is scanned once to build one HyperLogLog
    sketch per day; longer windows only merge those sketches.
    """
    daily_sketches = (
        ledger.filter(isnotnull("ts"))
        .select(utc_date("ts").alias("day"), "from_id", explode_parties())
        .groupBy("day")
        .agg(
            count_if(col("user_id") == col("from_id")).alias("n"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    age = col("age")
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(if(age < {span}, sketch, null))) active_{span}"
        )
        for span in spans
    ]
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(max(spans) - 1))))
        .groupBy(date_add("day", age).alias("pay_date"))
        .agg(F.sum(when(age == 0, col("n"))).alias("n_payments"), *estimates)
        .filter(isnotnull("n_payments"))
    )


def frequent_unverified(ledger: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the senders and receivers with at least ``min_share`` of all unverified payments.

    Every user at or above the threshold is returned, and none below half of it. The error in
    ``n_estimate`` is at most a quarter of the threshold. Only sketches are shuffled, and they are
    merged in two stages.
    """
    n_tracked = int(_ITEMS_PER_SHARE / min_share)
    sketches = (
        ledger.filter(~col("verified"))
        .withColumn("merger", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .select("merger", explode_sides())
        .groupBy("side", "merger")
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {n_tracked})").alias("sketch"),
            count("*").alias("n"),
        )
        .groupBy("side")
        .agg(
            expr(f"approx_top_k_combine(sketch, {n_tracked})").alias("sketch"),
            F.sum("n").alias("n_total"),
        )
    )
    heavy_hitters = inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})"))
    return sketches.select(
        "side", heavy_hitters.alias("user_id", "n_estimate"), "n_total"
    ).filter(col("n_estimate") >= 0.75 * min_share * col("n_total"))


def review_sample(ledger: DataFrame, sample_size: int = 50, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of ``sample_size`` payments per month and verdict, with weights.

    Payments with the lowest hashes are selected, so a seed gives the same sample in any row order.
    """
    strata_cols = ["month_start", "verified"]
    payments = ledger.filter(isnotnull("ts")).select(
        "payment_id",
        utc_month("ts").alias("month_start"),
        "verified",
        xxhash64(lit(seed), "payment_id").alias("lot"),
    )
    strata_sizes = payments.groupBy(strata_cols).agg(count("*").alias("group_size"))
    weight = col("group_size") / least("group_size", lit(sample_size))
    sampled = limit_per_key(payments, strata_cols, ["lot", "payment_id"], sample_size)
    weighted = sampled.join(strata_sizes, strata_cols).withColumn("weight", weight)
    return weighted.select("payment_id", *strata_cols, "group_size", "weight")
