import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    create_corpus_df,
    prose,
    collect_records,
    words_of,
)
from tests.support import assert_same_rows
from vouchgraph.llm import queries, queries_sql
from vouchgraph.llm.substrings import remove_repeats


def reference_kept_words(texts: list[str | None], ngram_size: int) -> list[list[str]]:
    seen_ngrams, retained_words = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen_ngrams:
                removed_positions.update(range(start, start + ngram_size))
            seen_ngrams.add(ngram)
        retained_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return retained_words


def test_query_matches_reference_sql(spark, dataset, sql):
    actual = queries.repeated_passages(spark, dataset).toArrow()
    assert_same_rows(actual, sql(queries_sql.REPEATED_PASSAGES))


@pytest.mark.parametrize(
    "size, anchor, vocabulary", [(20, 8, 2), (6, 2, 4), (3, 5, 12)]
)
def test_overlapping_repeats_match_brute_force(cramped, size, anchor, vocabulary):
    rng = random.Random(size)
    passages = [prose(seed, 60, vocabulary).split() for seed in range(6)]

    def generate_overlapping_text() -> str:
        fragments = [
            rng.choice(passages)[rng.randrange(30) :][: rng.randrange(45)]
            for _ in "abc"
        ]
        return "".join(
            word + rng.choice([" ", " ", "\n", " \t"]) for word in sum(fragments, [])
        )

    texts = [*EDGE_CASE_TEXTS, *(generate_overlapping_text() for _ in range(120))]
    actual = by_id(
        remove_repeats(create_corpus_df(cramped, enumerate(texts)), size, anchor)
    )
    for doc_id, expected_words in enumerate(reference_kept_words(texts, size)):
        assert words_of(actual[doc_id]["text"]) == expected_words
        assert actual[doc_id]["n_words"] == len(words_of(texts[doc_id]))
        assert actual[doc_id]["n_removed"] == actual[doc_id]["n_words"] - len(
            expected_words
        )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    passage = prose(1, 55)
    short_passage = prose(2, 19)
    first_row = (1, f"{passage} - {short_passage}")
    rows = [
        (None, passage),
        first_row,
        first_row,
        (2, f"Title\n\n{passage}\n  then\t{short_passage}"),
        (3, None),
    ]
    actual = collect_records(
        remove_repeats(create_corpus_df(spark, rows)).orderBy("doc_id")
    )
    assert [(row["text"], row["repeats"]) for row in actual] == [
        ("", [{"start": 0, "end": 55}]),
        (first_row[1], []),
        (first_row[1], []),
        (f"Title\n\nthen\t{short_passage}", [{"start": 1, "end": 56}]),
        (None, []),
    ]


def test_duplicate_rows_of_first_occurrence_do_not_multiply_seed_matches(
    cramped, rows_written
):
    passage = prose(1, 20)
    rows = [*[(0, passage)] * 100, *((doc_id, passage) for doc_id in range(1, 101))]
    actual = collect_records(
        remove_repeats(create_corpus_df(cramped, rows)).orderBy("doc_id")
    )
    assert [row["n_removed"] for row in actual] == [0] * 100 + [20] * 100
    assert max(rows_written) <= 101
