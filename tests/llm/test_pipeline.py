from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    create_corpus_df,
    prose,
    collect_records,
    with_conflicting_columns,
)
from tests.support import collect_rows
from vouchgraph.llm.pieces import decode_pieces
from vouchgraph.llm.rows import checkpoint_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path, piece_model):
    clean_texts = {doc_id: prose(doc_id, 40) for doc_id in range(30)} | {
        30: prose(30, 3000)
    }
    rows = [
        (doc_id, f"{text}\nAll rights reserved", f"site{doc_id % 2}")
        for doc_id, text in clean_texts.items()
    ]
    rows += [(40, "too short"), (41, "again " * 50), (42, None)]
    rows += [
        (50, clean_texts[3].replace(" ", "  ")),
        (51, clean_texts[30].upper() + " more"),
    ]
    create_corpus_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        outputs.append(
            checkpoint_rows(
                stage(spark, outputs[-1] if outputs else docs, str(tmp_path))
            )
        )
        assert outputs[-1].dtypes == docs.dtypes
    cleaned, exact_deduped, simhash_deduped, mixed = map(by_id, outputs)
    assert cleaned.keys() == {*clean_texts, 50, 51}
    assert (cleaned[0]["text"], cleaned[0]["n_chars"]) == (
        clean_texts[0],
        len(clean_texts[0]),
    )
    assert (
        exact_deduped.keys() == {*clean_texts, 51}
        and simhash_deduped.keys() == clean_texts.keys() > mixed.keys()
    )

    decoded_df = decode_pieces(corpus_pipeline.run(spark, str(tmp_path)), piece_model)
    copy_counts = collect_rows(outputs[-1], "doc_id", "text")
    assert collect_rows(decoded_df, "doc_id", "text") == Counter(
        {row: 3 * n for row, n in copy_counts.items()}
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_column_conflicts(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(9, prose(1, 9000), None), (None, prose(2, 30))] * 2,
    ]
    docs = with_conflicting_columns(create_corpus_df(spark, rows), "kept", "ids")
    output_rows = collect_records(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))
    assert output_rows and {row["doc_id"] for row in output_rows} <= {
        row[0] for row in rows
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_corpus_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
