"""Column expressions for parsing raw JSON payment records.

Records are parsed with an explicit schema whose leaf fields are ``variant``. This preserves
distinctions that concrete types would lose: a missing key (SQL null) versus an explicit JSON null,
and the JSON boolean ``true`` versus the string ``"true"``.

Spark's parsers stop after the first JSON value and ignore whatever follows. To detect trailing text
and concatenated records, each line is wrapped in an envelope: an array with the line between two
sentinels. The sentinel is random, so input data cannot forge the envelope.

The functions take column names or nested field paths such as ``actor.id``.
"""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, try_parse_json, try_variant_get, when

from vouchgraph.functions.payments import parse_id
from vouchgraph.functions.times import parse_timestamp

# Person keys required by the verifier, and the additional keys required by the ledger.
ROUTING_PERSON_KEYS = ("id", "is_business")
LEDGER_PERSON_KEYS = ("username", "picture")
LEDGER_RECORD_KEYS = ("payment_id", "message", "created_time")

_SENTINEL = secrets.token_hex(12)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def _build_record_schema(record_keys: Iterable[str], person_keys: Iterable[str]) -> str:
    person_schema = f"struct<{', '.join(f'{key}: variant' for key in person_keys)}>"
    fields = ["mark: string", *(f"{key}: variant" for key in record_keys)]
    fields += [
        f"actor: {person_schema}",
        f"transactions: array<struct<target: {person_schema}>>",
    ]
    return f"struct<{', '.join(fields)}>"


ROUTING_SCHEMA = _build_record_schema((), ROUTING_PERSON_KEYS)
FULL_SCHEMA = _build_record_schema(
    (*LEDGER_RECORD_KEYS, "type"), ROUTING_PERSON_KEYS + LEDGER_PERSON_KEYS
)
VARIANT_MAP_SCHEMA = "map<string, variant>"


def _wrap_in_envelope(payload_col: str) -> Column:
    sentinel_json = f'{{"mark":"{_SENTINEL}"}}'
    return F.expr(
        f"""concat('{{"line":[{sentinel_json},', {payload_col}, ',{sentinel_json}]}}')"""
    )


def parse_fast(payload_col: str, record_schema: str) -> Column:
    """Parse a payload into an envelope, reading only the fields in ``record_schema``.

    The corrupt record field ``misfit`` is set if the line is malformed or does not match the
    schema. The record may then be incomplete and must be reparsed with :func:`parse_lenient`.
    """
    envelope_schema = f"line array<{record_schema}>, misfit string"
    return from_json(
        _wrap_in_envelope(payload_col), envelope_schema, _STRICT_JSON_OPTIONS
    )


def parse_lenient(payload_col: str, record_schema: str) -> Column:
    """Parse a payload into an envelope, nulling only the values that do not match the schema.

    About three times slower than :func:`parse_fast`.
    """
    envelope_schema = f"struct<line: array<{record_schema}>>"
    return try_variant_get(
        try_parse_json(_wrap_in_envelope(payload_col)), "$", envelope_schema
    )


def unwrap_envelope(envelope_col: str) -> Column:
    """Extract the record from an envelope; null unless the line is exactly one valid JSON value."""
    start_sentinel, end_sentinel = (
        _cast_to_string_sql(f"get({envelope_col}.line, {index})['mark']")
        for index in (0, 2)
    )
    is_single_value = f"size({envelope_col}.line) = 3 AND {start_sentinel} = '{_SENTINEL}' AND {end_sentinel} = '{_SENTINEL}'"
    return F.expr(f"CASE WHEN {is_single_value} THEN get({envelope_col}.line, 1) END")


def has_missing_keys(keys: Iterable[str], *object_cols: str) -> Column:
    """Check whether any of the objects is null or lacks any of ``keys``."""
    return F.expr(
        " OR ".join(
            f"{object_col}.{key} IS NULL" for key in keys for object_col in object_cols
        )
    )


def as_text(variant_col: str) -> Column:
    """Cast a variant to a string, mapping JSON null to SQL null."""
    return F.expr(_cast_to_string_sql(variant_col))


def as_id(variant_col: str) -> Column:
    """Parse an id from a non-negative integer or digit string, returning null otherwise."""
    is_string_or_int = F.expr(
        f"schema_of_variant({variant_col}) IN ('STRING', 'BIGINT')"
    )
    return parse_id(when(is_string_or_int, as_text(variant_col)))


def as_timestamp(variant_col: str) -> Column:
    """Parse a variant as a ``YYYY-MM-DDThh:mm:ssZ`` timestamp, returning null if invalid."""
    return parse_timestamp(as_text(variant_col))


def is_business(person_col: str) -> Column:
    """Check whether the business flag is the JSON boolean ``true``; false for nulls and strings."""
    flag_col = f"{person_col}.is_business"
    return F.expr(
        f"if({_cast_to_string_sql(flag_col)} = 'true', schema_of_variant({flag_col}) = 'BOOLEAN', false)"
    )


def json_type(variant_col: str) -> Column:
    """Return the JSON type name of a variant."""
    map_entries = ", ".join(
        f"'{variant_name}', '{json_name}'"
        for variant_name, json_name in _JSON_TYPES.items()
    )
    variant_type = f"substring_index(schema_of_variant({variant_col}), '<', 1)"
    return F.expr(
        f"coalesce(try_element_at(map({map_entries}), {variant_type}), 'number')"
    )


def _cast_to_string_sql(expr: str) -> str:
    return f"try_cast({expr} AS STRING)"
