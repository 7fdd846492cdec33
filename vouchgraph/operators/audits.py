"""Audit the archive, feeds and stored tables for duplicate, missing, changed or orphaned rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    substring_index,
    when,
)

from vouchgraph.functions import records
from vouchgraph.functions.payments import (
    PAIR,
    UNVERIFIED_TOPIC,
    VERIFIED_TOPIC,
    explode_parties,
    unordered_pair,
)
from vouchgraph.functions.times import SECOND, period_index
from vouchgraph.operators.ingest import (
    VERSION_COLUMNS,
    classify_lines,
    with_clean_messages,
)
from vouchgraph.operators.ordering import latest, with_running_aggregates
from vouchgraph.operators.skew import ensure_parallelism
from vouchgraph.sources.keys import filter_by_keys
from vouchgraph.sources.scratch import materialize

_PROFILED_OBJECTS = {
    "record": "record",
    "actor": f"try_variant_get(record.actor, '$', '{records.VARIANT_MAP_SCHEMA}')",
    "target": f"try_variant_get(record.transactions, '$[0].target', '{records.VARIANT_MAP_SCHEMA}')",
}


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Report duplicate payment ids in the archive, their counts and the version that is kept."""
    versions = with_clean_messages(payments).select(
        "payment_id", "source_file", struct(*VERSION_COLUMNS).alias("version")
    )
    payment_stats = versions.groupBy("payment_id").agg(
        count("*").alias("n_lines"),
        count_distinct("source_file").alias("n_files"),
        count_distinct("version").alias("n_versions"),
        F.min("version").alias("winner"),
    )
    winner_cols = [f"winner.{field}" for field in ("ts", "from_id", "to_id", "message")]
    duplicates = payment_stats.filter(col("n_lines") > 1)
    return duplicates.select(
        "payment_id", "n_lines", "n_files", "n_versions", *winner_cols
    )


def count_line_outcomes(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count the lines per archive file a load would treat as rejected, stored, duplicate or new."""
    payment_id = when(isnull("reason"), col("payment_id")).alias("payment_id")
    # Pre-aggregate so each id has at most one row per file, however many duplicates it has.
    counts = (
        classify_lines(lines)
        .groupBy("source_file", payment_id)
        .agg(count("*").alias("n"))
    )
    first_file = F.min("source_file").over(Window.partitionBy("payment_id"))
    stored_ids = ledger.select("payment_id", lit(True).alias("is_stored"))
    joined = counts.withColumn("first_file", first_file).join(
        stored_ids, "payment_id", "left"
    )

    is_rejected = isnull("payment_id")
    is_stored = isnotnull("is_stored")
    is_new_id = ~is_rejected & ~is_stored
    n_new = count_if(is_new_id & (col("source_file") == col("first_file")))
    return joined.groupBy("source_file").agg(
        F.sum("n").alias("n_lines"),
        _sum_if(is_rejected, "n").alias("n_rejected"),
        _sum_if(is_stored, "n").alias("n_stored"),
        (_sum_if(is_new_id, "n") - n_new).alias("n_repeated"),
        n_new.alias("n_new"),
    )


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def reconcile(archived: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile the archive and ledger by payment id. A match on any archived version counts."""
    columns = ["payment_id", *VERSION_COLUMNS]
    combined = archived.select(*columns, lit(False).alias("is_stored")).unionByName(
        ledger.select(*columns, lit(True).alias("is_stored"))
    )
    versions = (
        with_clean_messages(combined)
        .groupBy(columns)
        .agg(
            count_if(~col("is_stored")).alias("n"),
            bool_or("is_stored").alias("is_stored"),
        )
    )
    status = (
        when(~bool_or("is_stored"), "archive_only")
        .when(F.sum("n") == 0, "ledger_only")
        .when(bool_or(col("is_stored") & (col("n") > 0)), "same")
        .otherwise("different")
    )
    return versions.groupBy("payment_id").agg(
        F.sum("n").alias("n_lines"), status.alias("status")
    )


def verdict_conflicts(routed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find payments routed to both verdict topics and resolve their final ``ledger_verdict``.

    Payments that are ``already_stored`` keep their stored flag; the rest use ``first_verdict``.
    ``same_parties`` distinguishes a graph change between deliveries from a change to the record.
    """
    verdicts = routed.filter(col("topic").isin(VERIFIED_TOPIC, UNVERIFIED_TOPIC))
    is_verified = col("topic") == VERIFIED_TOPIC
    parties = struct("from_id", "to_id")
    payments = verdicts.groupBy("payment_id").agg(
        count_if(is_verified).alias("n_verified"),
        count_if(~is_verified).alias("n_unverified"),
        min_by(is_verified, struct("arrived_at", "delivery_id")).alias("first_verdict"),
        (F.min(parties) == F.max(parties)).alias("same_parties"),
    )
    conflicts = materialize(payments.filter("n_verified > 0 AND n_unverified > 0"))
    stored = filter_by_keys(ledger, conflicts, "payment_id").select(
        "payment_id", "verified"
    )
    return conflicts.join(stored, "payment_id", "left").select(
        *conflicts.columns,
        isnotnull("verified").alias("already_stored"),
        coalesce("verified", "first_verdict").alias("ledger_verdict"),
    )


def feed_stalls(deliveries: DataFrame, min_seconds: int = 5) -> DataFrame:
    """Find feed gaps of at least ``min_seconds``, with the delivery count of the next second."""
    group_cols = [
        lit("all").alias("feed"),
        period_index("arrived_at", SECOND).alias("second"),
    ]
    counts = materialize(
        deliveries.groupBy(group_cols).agg(count("*").alias("n_in_next_second"))
    )
    gaps = with_running_aggregates(
        counts, ["feed"], ["second"], previous=latest(col("second"))
    ).selectExpr(
        "timestamp_seconds(previous + 1) AS stall_start",
        "second - previous - 1 AS n_seconds",
        "n_in_next_second",
    )
    return gaps.filter(col("n_seconds") >= min_seconds)


def key_profile(lines: DataFrame) -> DataFrame:
    """Count the JSON types of each record, actor and target key, per archive folder."""
    folder = substring_index("source_file", "/", 1).alias("folder")
    objects = [
        struct(lit(scope).alias("scope"), expr(members_sql).alias("members"))
        for scope, members_sql in _PROFILED_OBJECTS.items()
    ]
    envelope = records.parse_lenient("payload", records.VARIANT_MAP_SCHEMA)
    return (
        ensure_parallelism(lines)
        .select(folder, envelope.alias("envelope"))
        .select("folder", records.unwrap_envelope("envelope").alias("record"))
        .select("folder", inline(array(*objects)))
        .select("folder", "scope", explode("members").alias("key_name", "value"))
        .groupBy(
            "folder", "scope", "key_name", records.json_type("value").alias("json_type")
        )
        .agg(count("*").alias("n_lines"))
    )


def integrity_findings(
    users: DataFrame, friendships: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Report issues from concurrent or failed writes as ``(issue, user_id, other_id, n_rows)``."""
    pair_rows = friendships.select(*unordered_pair("src", "dst"), "src").unionByName(
        ledger.select(unordered_pair()), allowMissingColumns=True
    )
    pairs = pair_rows.groupBy(PAIR).agg(
        count_if(col("src") == col("user_a")).alias("n_a_to_b"),
        count_if(col("src") != col("user_a")).alias("n_b_to_a"),
        count_if(isnull("src")).alias("n_payments"),
    )

    a, b = col("user_a"), col("user_b")
    a_to_b = col("n_a_to_b")
    b_to_a = col("n_b_to_a")
    n_payments = col("n_payments")
    pair_checks = [
        _finding("payment_without_friendship", a, b, n_payments, a_to_b + b_to_a == 0)
    ]
    for src, dst, n_rows, n_reverse in ((a, b, a_to_b, b_to_a), (b, a, b_to_a, a_to_b)):
        pair_checks.append(
            _finding("repeated_friendship", src, dst, n_rows, n_rows > 1)
        )
        lacks_reverse = (a != b) & (n_reverse == 0)
        pair_checks.append(
            _finding("one_way_friendship", src, dst, n_rows, lacks_reverse)
        )

    missing_users = (
        pairs.select("*", explode_parties(*PAIR))
        .groupBy("user_id")
        .agg(
            F.sum(a_to_b + b_to_a).alias("n_links"),
            F.sum(n_payments).alias("n_payments"),
        )
        .join(users, "user_id", "left_anti")
    )
    user_id = col("user_id")
    always_true = lit(True)
    missing_user_checks = [
        _finding("friend_without_user", user_id, user_id, col("n_links"), always_true),
        _finding("ledger_id_without_user", user_id, user_id, n_payments, always_true),
    ]
    findings = pairs.select(inline(array(*pair_checks))).unionByName(
        missing_users.select(inline(array(*missing_user_checks)))
    )
    return findings.filter(col("n_rows") > 0)


def _finding(
    issue: str, user: Column, other: Column, n_rows: Column, condition: Column
) -> Column:
    return struct(
        lit(issue).alias("issue"),
        user.alias("user_id"),
        other.alias("other_id"),
        when(condition, n_rows).alias("n_rows"),
    )
