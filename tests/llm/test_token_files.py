import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, prose, collect_records
from tests.support import collect_rows
from vouchgraph.llm import queries
from vouchgraph.llm.grammar import compress
from vouchgraph.llm.token_files import read_token_files, write_token_files
from vouchgraph.llm.vocabularies import BatchEncoder, read_vocabulary, shared_encoder

FRAGMENTS = [*"ab1 .,'\n\t\r\x1cé \u0085 　你", "'s", "'ll", "  ", "<|endoftext|>"]
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@pytest.fixture(scope="module")
def plain_ids(byte_vocabulary):
    tokenizer = Tokenizer.from_buffer(byte_vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@HYPOTHESIS_SETTINGS
@given(
    ids=st.lists(st.integers(0, 2), max_size=300),
    cut=st.tuples(*[st.integers(0, 900)] * 2),
)
def test_grammar_expands_any_slice_to_original_ids(ids, cut):
    grammar = compress(np.array(ids * 5))
    assert grammar.expand().tolist() == ids * 5
    assert grammar.expand(*cut).tolist() == (ids * 5)[slice(*cut)]


@pytest.mark.parametrize("period", [[7], [3, 1, 4, 1, 5], list(range(200))])
def test_repeated_sequences_compress_into_nested_rules(period):
    ids = np.tile(period, 40_000 // len(period))
    grammar = compress(ids)
    assert len(grammar.sequence) + 3 * len(grammar.lengths) < len(ids) / 40
    assert grammar.lengths.max() > 1000 and np.array_equal(grammar.expand(), ids)


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=8
    )
)
def test_chunked_encoding_preserves_token_ids(byte_vocabulary, plain_ids, texts):
    ids, offsets = shared_encoder(byte_vocabulary).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_encode_without_chunking():
    definition = read_vocabulary("word_bpe_49k.json")
    text = "It's 3.14, isn't it?"
    ids, _ = BatchEncoder(definition).encode(pa.array([text]))
    expected = Tokenizer.from_buffer(definition).encode(text, add_special_tokens=False)
    assert ids.tolist() == expected.ids


def test_token_files_support_full_and_id_range_reads(
    cramped, tmp_path, byte_vocabulary, plain_ids
):
    texts = [*EDGE_CASE_TEXTS, *(prose(i, 60, vocabulary=30) for i in range(40))]
    rows = [(3 * i - 9, text) for i, text in enumerate(texts)]
    rows += [(500, "twice"), (500, "twice"), (None, "no id")]
    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append(
            {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": bytes(ids)}
        )
        start += len(ids)

    output_dir = str(tmp_path / "tokens")
    session = cramped.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_files(
        create_corpus_df(session, rows[::-1]),
        output_dir,
        byte_vocabulary,
        shard_text_bytes=500,
    )
    assert session.read.parquet(f"{output_dir}/parts").count() > 1
    assert (
        collect_records(read_token_files(cramped, output_dir).orderBy("start"))
        == expected
    )
    subset_df = read_token_files(cramped, output_dir, between=(31, 60))
    assert collect_records(subset_df.orderBy("start")) == expected[14:24]
    assert (
        collect_records(read_token_files(cramped, output_dir, between=(31, 32))) == []
    )


def test_token_file_index_matches_tokenizer(spark, dataset, sql, plain_ids):
    expected, start = Counter(), 0
    for row in sql("FROM documents ORDER BY doc_id").to_pylist():
        ids = np.array([*plain_ids(row["text"]), 0], "<u4")
        expected[row["doc_id"], start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert collect_rows(queries.token_file_index(spark, dataset)) == expected
