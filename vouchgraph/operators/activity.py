"""Descriptive ledger reports aggregated by period, user and user pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    month,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    year,
)

from vouchgraph.functions.payments import (
    PAIR,
    explode_usernames,
    display_name,
    explode_parties,
    unordered_pair,
)
from vouchgraph.functions.times import DAY, SECOND, floor_div, utc_date, utc_month
from vouchgraph.graph.index import friend_edges
from vouchgraph.operators.ordering import latest, with_running_aggregates, total
from vouchgraph.operators.skew import has_hot_key, choose_partition_count
from vouchgraph.sources.scratch import materialize

ACTIVITY_COUNTS = [
    "n_sent",
    "n_received",
    "n_unverified_sent",
    "n_unverified_received",
    "n_counterparties",
]


def _explode_by_party(ledger: DataFrame) -> DataFrame:
    """Return one row per payment and distinct party, with ``sent`` and ``received`` flags."""
    role_flags = {
        "sent": col("user_id") == col("from_id"),
        "received": col("user_id") == col("to_id"),
    }
    return ledger.select("*", explode_parties()).withColumns(role_flags)


def _role_counts() -> list[Column]:
    return [
        count_if("sent").alias("n_sent"),
        count_if("received").alias("n_received"),
        count_if(col("sent") & ~col("verified")).alias("n_unverified_sent"),
        count_if(col("received") & ~col("verified")).alias("n_unverified_received"),
    ]


def _sums(*columns: str) -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in columns]


def _friend_counts(friendships: DataFrame) -> DataFrame:
    return friend_edges(friendships).groupBy("src").count().toDF("user_id", "n_friends")


def user_activity(ledger: DataFrame) -> DataFrame:
    """Compute each user's :data:`ACTIVITY_COUNTS` and first and last payment timestamps."""
    other_id = (
        when(col("sent"), col("to_id")).otherwise(col("from_id")).alias("other_id")
    )
    counterparty_stats = (
        _explode_by_party(ledger)
        .groupBy("user_id", other_id)
        .agg(
            *_role_counts(), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        )
    )
    return counterparty_stats.groupBy("user_id").agg(
        *_sums(*ACTIVITY_COUNTS[:-1]),
        count_if(col("other_id") != col("user_id")).alias("n_counterparties"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def user_profiles(
    ledger: DataFrame, users: DataFrame, friendships: DataFrame
) -> DataFrame:
    """Return the name, activity and friend count of every user in ``users`` or the ledger."""
    count_cols = [*ACTIVITY_COUNTS, "n_friends"]
    return (
        user_activity(ledger)
        .join(users, "user_id", "full")
        .join(_friend_counts(friendships), "user_id", "left")
        .fillna(0, count_cols)
        .select(
            "user_id",
            display_name().alias("display_name"),
            *count_cols,
            "first_ts",
            "last_ts",
        )
    )


def verification_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up volume, verified share and exact distinct user counts by day, month and overall.

    Rows are repartitioned by user, so one task aggregates each user at all three grains. The
    partition count scales with the ledger size, and hot keys are pre-aggregated to one row per day.
    """
    conditions = {
        "n_sent": "sent",
        "n_unverified_sent": "sent AND NOT verified",
        "n_unverified_received": "received AND NOT verified",
    }
    count_cols = [
        expr(f"if({cond}, 1L, 0L) AS {name}") for name, cond in conditions.items()
    ]
    activity = _explode_by_party(ledger).select(
        "user_id", utc_date("ts").alias("day"), *count_cols
    )
    is_hot = has_hot_key(activity, ["user_id"])
    hot_key_totals = (
        activity.filter(is_hot).groupBy("user_id", "day").agg(*_sums(*conditions))
    )
    n_partitions = choose_partition_count(ledger, 2 * ledger.count())
    by_user = (
        activity.filter(~is_hot)
        .unionByName(hot_key_totals)
        .repartition(n_partitions, "user_id")
    )
    periods = by_user.selectExpr(
        "*",
        "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL) AS (grain, start)",
    ).filter("grain = 'all' OR start IS NOT NULL")
    user_totals = periods.groupBy("grain", "start", "user_id").agg(*_sums(*conditions))
    default_total_row = ledger.sparkSession.sql("SELECT 'all' AS grain")
    totals = (
        user_totals.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("grain", "start")
        .agg(
            *_sums("n_sent", "n_unverified_sent"),
            count_if(col("n_sent") > 0).alias("n_senders"),
            count_if(col("n_unverified_sent") > 0).alias("n_unverified_senders"),
            count_if(col("n_unverified_received") > 0).alias("n_unverified_receivers"),
        )
    )
    n_verified = col("n_sent") - col("n_unverified_sent")
    period = "if(grain = 'month', substr(string(start), 1, 7), coalesce(string(start), 'all'))"
    return totals.select(
        "grain",
        expr(period).alias("period"),
        col("n_sent").alias("n_payments"),
        n_verified.alias("n_verified"),
        try_divide(n_verified, "n_sent").alias("verified_share"),
        "n_senders",
        "n_unverified_senders",
        "n_unverified_receivers",
    )


def verification_vs_fraud(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the monthly share of checks that verification saves and of known fraud it misses."""
    monthly_counts = (
        ledger.filter(isnotnull("ts"))
        .join(labels, "payment_id", "left")
        .groupBy(utc_month("ts").alias("month_start"))
        .agg(
            count("*").alias("n_payments"),
            count_if("verified").alias("n_verified"),
            count("is_fraud").alias("n_labelled"),
            count_if("is_fraud").alias("n_fraud"),
            count_if(col("is_fraud") & col("verified")).alias("n_fraud_verified"),
        )
    )
    return monthly_counts.withColumns(
        {
            "saved_share": try_divide("n_verified", "n_payments"),
            "missed_share": try_divide("n_fraud_verified", "n_fraud"),
        }
    )


def friendship_strength(ledger: DataFrame) -> DataFrame:
    """Compute each pair's payment counts, reciprocity, time range, active days and longest gap."""
    payments = ledger.filter(col("from_id") != col("to_id")).select(
        *unordered_pair(),
        (col("from_id") < col("to_id")).alias("a_pays"),
        unix_micros("ts").alias("at"),
        "payment_id",
    )
    ts, prev_ts = col("at"), col("previous")
    is_new_day = ts.isNotNull() & ~floor_div(ts, DAY).eqNullSafe(
        floor_div(prev_ts, DAY)
    )
    return (
        with_running_aggregates(
            payments, PAIR, ["at", "payment_id"], previous=latest(ts)
        )
        .groupBy(PAIR)
        .agg(
            count_if("a_pays").alias("n_a_to_b"),
            count_if(~col("a_pays")).alias("n_b_to_a"),
            (bool_or("a_pays") & ~bool_and("a_pays")).alias("is_mutual"),
            timestamp_micros(F.min(ts)).alias("first_ts"),
            timestamp_micros(F.max(ts)).alias("last_ts"),
            count_if(is_new_day).alias("n_days"),
            floor_div(F.max(ts - prev_ts), SECOND).alias("longest_gap_seconds"),
        )
    )


def graph_growth(ledger: DataFrame) -> DataFrame:
    """Count the new users and new pairs per day, with running totals."""
    payments = ledger.filter(isnotnull("ts")).withColumn("pay_date", utc_date("ts"))
    first_day = F.min("pay_date").alias("pay_date")
    pairs = payments.groupBy(unordered_pair()).agg(first_day)
    users = (
        pairs.select("pay_date", explode_parties(*PAIR))
        .groupBy("user_id")
        .agg(first_day)
    )

    def count_daily(df: DataFrame, output_col: str, condition: Column) -> DataFrame:
        return df.groupBy("pay_date").agg(count_if(condition).alias(output_col))

    active_days = (
        count_daily(payments, "n_payments", lit(True))
        .join(count_daily(users, "new_users", lit(True)), "pay_date", "left")
        .join(
            count_daily(pairs, "new_pairs", col("user_a") != col("user_b")),
            "pay_date",
            "left",
        )
    )

    # An unpartitioned window is safe: there is one row per day, regardless of the ledger size.
    date_window = Window.orderBy("pay_date")
    fill_end_date = coalesce(
        date_sub(lead("pay_date").over(date_window), 1), "pay_date"
    )
    totals = active_days.select(
        "*",
        F.sum(coalesce("new_users", lit(0))).over(date_window).alias("total_users"),
        F.sum(coalesce("new_pairs", lit(0))).over(date_window).alias("total_pairs"),
        sequence("pay_date", fill_end_date).alias("days"),
    )
    is_active = col("day") == col("pay_date")
    daily_count_cols = [
        coalesce(when(is_active, col(name)), lit(0)).alias(name)
        for name in ("n_payments", "new_users", "new_pairs")
    ]
    return totals.withColumn("day", explode("days")).select(
        col("day").alias("pay_date"), *daily_count_cols, "total_users", "total_pairs"
    )


def cohort_verification(ledger: DataFrame) -> DataFrame:
    """Compute the verified share by sender cohort (first active month) and cohort age in months."""
    user_months = (
        _explode_by_party(ledger.filter(isnotnull("ts")))
        .groupBy("user_id", utc_month("ts").alias("month"))
        .agg(*_role_counts())
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    month_no, cohort_no = (
        12 * year(name) + month(name) for name in ("month", "cohort_month")
    )
    cohorts = user_months.groupBy(
        "cohort_month", (month_no - cohort_no).alias("age_months")
    ).agg(
        count("*").alias("n_active"),
        count_if(col("n_sent") > 0).alias("n_senders"),
        F.sum("n_sent").alias("n_payments"),
        F.sum(col("n_sent") - col("n_unverified_sent")).alias("n_verified"),
    )
    # Every user in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return (
        cohorts.withColumn("cohort_size", cohort_size)
        .filter(col("n_payments") > 0)
        .select(
            "cohort_month",
            "age_months",
            "cohort_size",
            "n_senders",
            "n_payments",
            (col("n_verified") / col("n_payments")).alias("verified_share"),
        )
    )


def degree_distribution(
    friendships: DataFrame, users: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Compute the user count and verified share of sent payments per degree (friend count)."""
    sent_payments = ledger.select(
        col("from_id").alias("user_id"),
        lit(1).alias("n_sent"),
        col("verified").cast("int").alias("n_verified"),
    )
    degrees = (
        _friend_counts(friendships)
        .unionByName(users.select("user_id"), allowMissingColumns=True)
        .unionByName(sent_payments, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*_sums("n_friends", "n_sent", "n_verified"))
        .groupBy("n_friends")
        .agg(count("*").alias("n_users"), *_sums("n_sent", "n_verified"))
    )
    # An unpartitioned window is safe: m edges give at most 2 * sqrt(m) + 1 distinct degrees.
    running_window = Window.orderBy(desc("n_friends"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share_at_least = F.sum("n_users").over(running_window) / F.sum("n_users").over(
        full_window
    )
    return degrees.select(
        "n_friends",
        "n_users",
        share_at_least.alias("share_at_least"),
        "n_sent",
        try_divide("n_verified", "n_sent").alias("verified_share"),
    )


def username_history(ledger: DataFrame) -> DataFrame:
    """Build an SCD Type 2 username history, with one row per user and consecutive run of a name."""
    observations = ledger.select("ts", "payment_id", explode_usernames()).filter(
        isnotnull("ts") & isnotnull("username")
    )
    numbered = with_running_aggregates(
        observations,
        ["user_id"],
        ["ts", "payment_id", "side_no"],
        place=total(lit(1)),
        previous_name=latest(col("username")),
    )
    changes = numbered.filter(~col("username").eqNullSafe(col("previous_name")))
    end_markers = observations.groupBy("user_id").agg(count("*").alias("place"))
    run_starts = changes.select("user_id", "place", "username", "ts")
    bounds = materialize(run_starts.unionByName(end_markers, allowMissingColumns=True))

    # Each boundary row ends the run that started at the previous boundary.
    prev_run = latest(struct("place", "username", "ts"))
    runs = with_running_aggregates(
        bounds, ["user_id"], ["place"], version_no=total(lit(1)), run=prev_run
    )
    return runs.filter(isnotnull("run")).select(
        "user_id",
        col("version_no").cast("int"),
        "run.username",
        col("run.ts").alias("valid_from"),
        col("ts").alias("valid_to"),
        (col("place") - col("run.place")).alias("n_sightings"),
    )
