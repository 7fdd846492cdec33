"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinel bounds that sort before and after every timestamp.
MIN_MICROS = -(2**63)
MAX_MICROS = 2**63 - 1

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def to_micros(ts: datetime | str) -> int:
    """Convert a datetime or ISO string to epoch microseconds, treating naive values as UTC."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return (ts - _EPOCH) // timedelta(microseconds=1)


def to_datetime(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def timestamp_lit(micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return timestamp_micros(lit(micros))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(ts: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``ts``."""
    return floor_div(unix_micros(ts), period_micros)


def period_start(ts: Column | str, period_micros: int) -> Column:
    """Truncate ``ts`` to the start of its period, such as a second, minute, hour or day."""
    return timestamp_micros(period_index(ts, period_micros) * period_micros)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict ``YYYY-MM-DDThh:mm:ssZ`` format, returning null if invalid."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
