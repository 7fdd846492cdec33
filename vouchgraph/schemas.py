"""Explicit schemas for the stored tables and feeds. The library never uses schema inference."""

ARCHIVE_LINES = "source_file string, payload string"
DELIVERIES = "delivery_id bigint, arrived_at timestamp, payload string"
ROUTED_DELIVERIES = (
    "delivery_id bigint, arrived_at timestamp, topic string, payload string"
)
REJECTED_LINES = (
    "source_file string, payload string, reason string, routing_reason string"
)

LEDGER = (
    "payment_id bigint, from_id bigint, from_username string, to_id bigint, to_username string, "
    "ts timestamp, message string, amount int, verified boolean"
)
FRIENDSHIPS = "src bigint, dst bigint"
USERS = "user_id bigint, username string"

COUNTER_ENTRIES = "store_no int, bucket_key string, entry string"
FRAUD_LABELS = "payment_id bigint, is_fraud boolean, reviewed_at timestamp"
WATCHLIST = "user_id bigint, asked_at timestamp"
