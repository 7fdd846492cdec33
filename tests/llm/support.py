"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus some edge-case names.
CONFLICTING_COLUMNS = "row key digest document place group draw run rate tag cut spans edits _salt a.b".split()


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words without digits. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "anetosiclu")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition corpus from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    document_rows = [
        (
            doc_id,
            text,
            None,
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return create_df(spark, document_rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns])
    )


def collect_records(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def by_id(frame: DataFrame) -> dict[int | None, dict]:
    return {row["doc_id"]: row for row in collect_records(frame)}


def get_executed_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Tabs\tand\r\nbreaks, no-break spaces  \n\n  and a \x00 zero. It's 3.14!  ",
    "Ünïcödé İstanbul Привет 你好，世界。 🙂🙂 ▁marks <|endoftext|> <s> \U0010fffd",
    "again " * 60,
    "x" * 3000,
]
