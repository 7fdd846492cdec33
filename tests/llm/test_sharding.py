from collections import Counter

import pytest
import xxhash

from tests.llm.support import create_corpus_df, get_executed_plan
from tests.support import collect_rows
from vouchgraph.llm import queries
from vouchgraph.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)


@pytest.mark.parametrize("n_shards", [1, 7, 256])
def test_slots_are_balanced_across_shards(n_shards):
    slot_counts = Counter(build_lookup_table(shard_names(n_shards)))
    assert (
        len(slot_counts) == n_shards
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_shard_reassigns_few_slots_of_remaining_shards():
    names = shard_names(50)
    remaining_names = names[:20] + names[21:]
    before, after = (
        [shards[index] for index in build_lookup_table(shards)]
        for shards in (names, remaining_names)
    )
    n_reassigned = sum(
        old != new and old != names[20] for old, new in zip(before, after)
    )
    assert n_reassigned < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, table_size", [(3, 100), (9, 7), (0, 7), (["a", "a"], 7)]
)
def test_rejects_invalid_lookup_table_config(shards, table_size):
    with pytest.raises(ValueError):
        build_lookup_table(shard_names(shards), table_size)


def test_rows_are_written_to_shard_for_their_hash_slot(spark, tmp_path):
    names = ["east", "north", "west"]
    doc_ids = [*range(-5, 60), 7]
    lookup_table = build_lookup_table(names, 101)

    def get_expected_shard(doc_id: int) -> str:
        digest = xxhash.xxh64_digest(doc_id.to_bytes(8, "little", signed=True), seed=42)
        return names[lookup_table[int.from_bytes(digest, signed=True) % 101]]

    docs = create_corpus_df(spark, [(doc_id, "text") for doc_id in doc_ids])
    write_shards(
        assign_shards(docs, names[::-1], table_size=101), str(tmp_path / "shards")
    )
    written_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard"
    )
    assert written_rows == Counter(
        (doc_id, get_expected_shard(doc_id)) for doc_id in doc_ids
    )


def test_shard_assignment_does_not_shuffle(cramped, dataset):
    plan = get_executed_plan(
        assign_shards(queries.read_documents(cramped, dataset), 256)
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize("doc_ids", [[*range(40), 7, None], []])
def test_query_reads_every_row_from_its_shard(spark, tmp_path, doc_ids):
    docs = create_corpus_df(
        spark, [(doc_id, "text" if doc_id else None) for doc_id in doc_ids]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual_df = queries.shard_placement(spark, str(tmp_path), n_shards=3)
    expected_df = assign_shards(docs, 3)
    assert actual_df.dtypes == expected_df.dtypes and collect_rows(
        actual_df
    ) == collect_rows(expected_df)
    files = collect_rows(actual_df.selectExpr("shard", "input_file_name() AS file"))
    assert all(f"/shard={shard}/" in file for shard, file in files)
