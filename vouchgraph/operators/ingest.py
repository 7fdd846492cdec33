"""Parse raw JSON lines in a ``payload`` column into typed payments, in batch or streaming mode.

A record is *routable* if the verifier can use it: both parties have valid ids and neither is a
business. It is *complete* if it also has the fields required by the ledger.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    posexplode,
    struct,
    when,
)

from vouchgraph.functions import records
from vouchgraph.functions.payments import clean_message
from vouchgraph.operators.skew import ensure_parallelism

# Columns that may differ between records with the same payment id, in deduplication sort order.
VERSION_COLUMNS = ["ts", "from_id", "from_username", "to_id", "to_username", "message"]
PAYMENT_COLUMNS = [
    "payment_id",
    "from_id",
    "from_username",
    "to_id",
    "to_username",
    "ts",
    "message",
]


def classify_lines(lines: DataFrame, **extra_fields: Column) -> DataFrame:
    """Return every line with its parsed payment fields and rejection reasons.

    ``reason`` is null for a complete record and ``routing_reason`` is null for a routable one.
    Expressions in ``extra_fields`` may reference the ``record`` column.
    """
    decoded = _decode(
        lines,
        records.FULL_SCHEMA,
        payment_id=records.as_id("record.payment_id"),
        from_username=records.as_text("actor.username"),
        to_username=records.as_text("target.username"),
        ts=records.as_timestamp("record.created_time"),
        message=records.as_text("record.message"),
        lacks_ledger_key=records.has_missing_keys(records.LEDGER_RECORD_KEYS, "record")
        | records.has_missing_keys(records.LEDGER_PERSON_KEYS, "actor", "target"),
        **extra_fields,
    )
    reason = _first_rejection_reason(
        lacks_key="lacks_routing_key OR lacks_ledger_key",
        further_faults={"payment_id IS NULL": "bad_id", "ts IS NULL": "bad_timestamp"},
    )
    reasons = {"reason": reason, "routing_reason": _first_rejection_reason()}
    return decoded.withColumns(reasons).selectExpr(
        *lines.columns, *PAYMENT_COLUMNS, *extra_fields, *reasons
    )


def _decode(lines: DataFrame, schema: str, **fields: Column) -> DataFrame:
    """Parse each payload and add the routing columns and ``fields``.

    Expressions in ``fields`` may reference ``record``, ``actor`` and ``target``. They are emitted
    through a single-row generator to block predicate pushdown, because each filter pushed through
    a projection would parse the line again.
    """
    fields |= {
        "is_object": isnotnull("record"),
        "lacks_routing_key": records.has_missing_keys(
            records.ROUTING_PERSON_KEYS, "actor", "target"
        ),
        "has_business": records.is_business("actor") | records.is_business("target"),
        "from_id": records.as_id("actor.id"),
        "to_id": records.as_id("target.id"),
    }
    envelope = when(
        isnull("quick.misfit"), col("quick").dropFields("misfit")
    ).otherwise(records.parse_lenient("payload", schema))
    decoded = struct(*(field.alias(name) for name, field in fields.items()))
    return (
        ensure_parallelism(lines)
        .withColumn("quick", records.parse_fast("payload", schema))
        .withColumn("envelope", envelope)
        .withColumn("record", records.unwrap_envelope("envelope"))
        .selectExpr("*", "record.actor", "get(record.transactions, 0).target AS target")
        .select(*lines.columns, inline(array(decoded)))
    )


def _first_rejection_reason(
    lacks_key: str = "lacks_routing_key", further_faults: dict[str, str] | None = None
) -> Column:
    """Return the reason for a decoded line's first failed check. Defaults to the routing checks."""
    rejection_rules = {
        "NOT is_object": "bad_json",
        lacks_key: "missing_field",
        "has_business": "business",
        "from_id IS NULL OR to_id IS NULL": "bad_id",
        **(further_faults or {}),
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for condition, reason in rejection_rules.items()
    )
    return expr(f"CASE {cases} END")


def filter_complete(classified: DataFrame) -> DataFrame:
    """Return the complete records, dropping the payload and rejection reason columns."""
    return classified.filter(isnull("reason")).drop(
        "payload", "reason", "routing_reason"
    )


def rejected(classified: DataFrame) -> DataFrame:
    """Return the incomplete lines with their original columns and rejection reasons."""
    return classified.filter(isnotnull("reason")).drop(*PAYMENT_COLUMNS)


def parse_payments(lines: DataFrame) -> DataFrame:
    """Parse each complete line into a typed payment, preserving columns other than ``payload``."""
    return filter_complete(classify_lines(lines))


def filter_routable(lines: DataFrame) -> DataFrame:
    """Return the routable lines with ``from_id`` and ``to_id``, parsing only the routing fields."""
    decoded = _decode(lines, records.ROUTING_SCHEMA)
    return decoded.filter(_first_rejection_reason().isNull()).select(
        *lines.columns, "from_id", "to_id"
    )


def parse_parties(lines: DataFrame) -> DataFrame:
    """Return the routable lines with ``from_id`` and ``to_id`` in place of the payload."""
    return filter_routable(lines).drop("payload")


def with_clean_messages(payments: DataFrame) -> DataFrame:
    """Normalize payment messages to the format stored by a load."""
    return payments.withColumn("message", clean_message("message"))


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Keep the version of each payment id that sorts first, so input order doesn't matter."""
    deduplicated = payments.groupBy("payment_id").agg(
        F.min(struct(*VERSION_COLUMNS)).alias("winner")
    )
    return deduplicated.select("payment_id", "winner.*")


def first_deliveries(payments: DataFrame) -> DataFrame:
    """Deduplicate by payment id, keeping the earliest delivery."""
    order = ["arrived_at", "delivery_id"]
    other_columns = [
        column for column in payments.columns if column not in ("payment_id", *order)
    ]
    earliest = payments.groupBy("payment_id").agg(
        F.min(struct(*order, *other_columns)).alias("first")
    )
    return earliest.select("payment_id", "first.*")


def payment_legs(lines: DataFrame) -> DataFrame:
    """Explode each complete record into one row per leg, with its payer and payee.

    The ledger keeps only the first target and always treats the actor as the sender. This includes
    every non-business target with a valid id, and treats the target as the payer of a charge.
    """
    classified = classify_lines(
        lines.select("payload"),
        is_charge=records.as_text("record.type").eqNullSafe("charge"),
        targets=col("record.transactions.target"),
    )
    legs = filter_complete(classified).select(
        "*", posexplode("targets").alias("position", "target")
    )
    actor_id = col("from_id")
    target_id = records.as_id("target.id")
    return (
        legs.filter(target_id.isNotNull() & ~records.is_business("target"))
        .select(
            "payment_id",
            (col("position") + 1).alias("leg_no"),
            when(col("is_charge"), target_id).otherwise(actor_id).alias("payer_id"),
            when(col("is_charge"), actor_id).otherwise(target_id).alias("payee_id"),
            "is_charge",
        )
        .distinct()
    )
