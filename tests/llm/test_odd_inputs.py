"""Test every operator on nulls, long texts, duplicates, column name conflicts and empty input."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    prose,
    collect_records,
    with_conflicting_columns,
)
from tests.support import create_df
from vouchgraph.llm.exact_dedup import copy_groups, drop_copies
from vouchgraph.llm.mixing import mix_sources
from vouchgraph.llm.pieces import sample_pieces
from vouchgraph.llm.quality import apply_quality_rules
from vouchgraph.llm.queries import BYTE_VOCABULARY, PIECE_MODEL
from vouchgraph.llm.sharding import assign_shards
from vouchgraph.llm.simhash import drop_near_duplicates, near_duplicate_groups
from vouchgraph.llm.substrings import remove_repeats
from vouchgraph.llm.surrogates import replace_personal_data
from vouchgraph.llm.token_files import read_token_files, write_token_files
from vouchgraph.llm.toxicity import score_toxicity
from vouchgraph.llm.vocabularies import read_vocabulary
from vouchgraph.sources.scratch import allocate_scratch_path

ROWS = [
    *(
        (doc_id, text, None if doc_id % 2 else "web")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (20, "\n".join(prose(seed, 12) for seed in range(4000))),
    *[(21, prose(-1, 30) + " twice")] * 2,
    (21, "another text under the same id"),
    (None, "a text without an id"),
    (None, None, None),
]
ALL_IDS = Counter(row[0] for row in ROWS)


def through_token_files(docs: DataFrame) -> DataFrame:
    output_dir = allocate_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, output_dir, read_vocabulary(BYTE_VOCABULARY))
    return read_token_files(docs.sparkSession, output_dir)


def toxicity(docs: DataFrame) -> DataFrame:
    labels_df = create_df(
        docs.sparkSession, [(0, 0), (20, 0), (21, 1)], "doc_id long, toxic int"
    )
    return score_toxicity(docs, labels_df)


def first_copies(docs: DataFrame) -> DataFrame:
    return mix_sources(docs, epochs=20).filter("copy_no = 0")


def first_samples(docs: DataFrame) -> DataFrame:
    return sample_pieces(docs, read_vocabulary(PIECE_MODEL)).filter(
        "sample_no = 0 AND round_trips"
    )


# Name -> (operator, an added column, whether other columns are preserved, dropped IDs).
OPERATORS = {
    "mixing": (first_copies, "copy_no", True, []),
    "token_files": (through_token_files, "start", False, []),
    "near_duplicate_groups": (near_duplicate_groups, "fingerprint", False, []),
    "drop_near_duplicates": (drop_near_duplicates, None, True, [1, 2, 21, None]),
    "sharding": (lambda docs: assign_shards(docs, 3, table_size=31), "shard", True, []),
    "pieces": (first_samples, "ids", False, []),
    "substrings": (remove_repeats, "n_removed", True, []),
    "surrogates": (lambda docs: replace_personal_data(docs, "key"), "kinds", True, []),
    "quality": (apply_quality_rules, "kept", True, []),
    "toxicity": (toxicity, "score", False, []),
    "copy_groups": (copy_groups, "kept", False, []),
    "drop_copies": (drop_copies, None, True, [1, 21, None]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_cases_column_conflicts_and_empty_input(spark, name):
    operator, output_column, preserves_columns, dropped_ids = OPERATORS[name]
    extra_columns = [output_column.upper()] if output_column else []
    result_df = operator(
        with_conflicting_columns(create_corpus_df(spark, ROWS), *extra_columns)
    )
    rows = collect_records(result_df)
    assert Counter(row["doc_id"] for row in rows) == ALL_IDS - Counter(dropped_ids)
    if output_column:
        assert extra_columns[0] not in result_df.columns
        assert all(row[output_column] not in (None, "mine") for row in rows)
    if preserves_columns:
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }

    empty_result_df = operator(
        with_conflicting_columns(create_corpus_df(spark, []), *extra_columns)
    )
    assert (
        empty_result_df.dtypes == result_df.dtypes
        and collect_records(empty_result_df) == []
    )
