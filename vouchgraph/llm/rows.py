"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    xxhash64,
)

from vouchgraph.session import overridden
from vouchgraph.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each whitespace run into a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def document_key(text_hash: Column | None = None) -> Column:
    """Build a sortable key that identifies a document even if its id is null or duplicated.

    If the ``text`` column has been dropped, pass the ``text_hash`` from the original key.
    """
    text_hash = xxhash64(text_or_empty()) if text_hash is None else text_hash
    fields = struct(isnull("doc_id"), "doc_id", text_hash)
    return fields.cast("struct<no_id: boolean, doc_id: long, text_hash: long>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a higher-order function's lambda for every array
    element, which makes the cost quadratic in the text length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def pack_columns(docs: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name clashes."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return docs.select(struct("*").alias("row"), *aliased)


def unpack_columns(packed_df: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding the temporary columns in ``names`` and ``results``."""
    added = {name: col(name) for name in names} | results
    columns = {}
    for name in packed_df.schema["row"].dataType.names:
        columns[name.lower() if name.lower() in added else name] = col("row")[name]
    return packed_df.select(
        [column.alias(name) for name, column in (columns | added).items()]
    )


def deduplicate_by_key(packed_df: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Keep one packed row per ``key``. Each task shuffles at most one row per key."""
    row_hash = xxhash64(col("row").cast("string"))
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*order_by, row_hash)
    )
    return (
        packed_df.withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place")
    )


def checkpoint_rows(df: DataFrame, **metrics: Column) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up upstream shuffle files."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, **metrics)
