"""Column expressions for payment rows, which have ``from_id`` and ``to_id`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    pmod,
    regexp_replace,
    regexp_substr,
    substring,
    when,
    xxhash64,
)

# Names, labels and limits that consumers of the ledger, topics and reports rely on.
VERIFIED_TOPIC, UNVERIFIED_TOPIC = "True", "False"
VERIFIED_LABEL = "Verified"
UNVERIFIED_LABEL = "Not verified"
SENDER, RECEIVER = "sender", "receiver"
DEFAULT_DISPLAY_NAME = "user"
MESSAGE_LENGTH = 250
LEAST_AMOUNT, GREATEST_AMOUNT = 5, 75

PAIR = ["user_a", "user_b"]


def unordered_pair(from_col: str = "from_id", to_col: str = "to_id") -> list[Column]:
    """Normalize two ids to ``user_a`` <= ``user_b``, regardless of payment direction."""
    id_cols = f"{from_col}, {to_col}"
    return [expr(f"least({id_cols}) AS user_a"), expr(f"greatest({id_cols}) AS user_b")]


def explode_directions(from_col: str = "from_id", to_col: str = "to_id") -> Column:
    """Explode an id pair into two ``(src, dst)`` rows, one for each direction."""
    return expr(f"stack(2, {from_col}, {to_col}, {to_col}, {from_col}) AS (src, dst)")


def explode_sides() -> Column:
    """Explode a payment into two ``(side, user_id)`` rows, even for a self-payment."""
    return expr(
        f"stack(2, '{SENDER}', from_id, '{RECEIVER}', to_id) AS (side, user_id)"
    )


def explode_usernames() -> Column:
    """Explode a payment into two ``(side_no, user_id, username)`` rows; the sender is side 0."""
    stack_args = "0, from_id, from_username, 1, to_id, to_username"
    return expr(f"stack(2, {stack_args}) AS (side_no, user_id, username)")


def explode_parties(from_col: str = "from_id", to_col: str = "to_id") -> Column:
    """Explode a payment into one ``user_id`` row per party; a self-payment yields a single row."""
    return expr(
        f"explode(if({from_col} = {to_col}, array({from_col}), array({from_col}, {to_col}))) AS user_id"
    )


def parse_id(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint, returning null for other input or on overflow."""
    return regexp_substr(text, lit(r"^[0-9]+\z")).try_cast("bigint")


def clean_message(message: Column | str) -> Column:
    """Strip non-ASCII characters, then truncate to ``MESSAGE_LENGTH`` for storage."""
    return substring(regexp_replace(message, r"[^\x00-\x7F]+", ""), 1, MESSAGE_LENGTH)


def placeholder_amount(payment_id: Column | str = "payment_id") -> Column:
    """Hash the id to a placeholder amount, as raw records have none. Stable across task retries."""
    range_size = GREATEST_AMOUNT - LEAST_AMOUNT + 1
    return (LEAST_AMOUNT + pmod(xxhash64(payment_id), lit(range_size))).cast("int")


def verdict_topic(verified: Column) -> Column:
    """Return the output topic for a verdict."""
    return when(verified, VERIFIED_TOPIC).otherwise(UNVERIFIED_TOPIC)


def verdict_label(verified: Column) -> Column:
    """Return the verdict label displayed on history pages."""
    return when(verified, VERIFIED_LABEL).otherwise(UNVERIFIED_LABEL)


def display_name(username: Column | str = "username") -> Column:
    """Return the username, or ``DEFAULT_DISPLAY_NAME`` if it is null."""
    return coalesce(username, lit(DEFAULT_DISPLAY_NAME))
