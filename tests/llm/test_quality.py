import random
from collections import Counter

from tests.llm.support import EDGE_CASE_TEXTS, by_id, create_corpus_df, prose, words_of
from tests.support import assert_same_rows, collect_rows
from vouchgraph.llm import queries, queries_sql
from vouchgraph.llm.quality import QualityRules, apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str) -> tuple:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_query_matches_reference_sql(spark, dataset, sql):
    actual_df = queries.quality_verdicts(spark, dataset).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(actual_df.toArrow(), sql(queries_sql.QUALITY_MEASURES))


def test_metrics_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a\n", "#\n", " \n"]
    repetitive_texts = [
        "".join(rng.choices(fragments, [9, 9, 2, 1, 1], k=size))
        for size in range(5, 90)
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, "a " * 8, "a " * 9]
    actual = collect_rows(
        apply_quality_rules(create_corpus_df(spark, enumerate(texts))),
        "doc_id",
        *METRIC_COLUMNS,
    )
    assert actual == Counter(
        (doc_id, *reference_metrics(text or "")) for doc_id, text in enumerate(texts)
    )


def test_removes_boilerplate_only_from_hosts_where_it_is_frequent(cramped):
    footers = [
        "Page 1 of our site",
        "PAGE 22 of  our site\r",
        "page 3\tof our site",
    ] * 2
    rows = [
        (i, f"{prose(i, 30)}\n\n{line}\nbye{'!' * i}") for i, line in enumerate(footers)
    ]
    rows += [(10 + i, f"{prose(10 + i, 30)}\n{footers[0]}", "blog") for i in range(3)]
    rows += [(20 + i, f"{footers[0]}\n{prose(20 + i, 30)}", None) for i in range(4)]
    actual = by_id(apply_quality_rules(create_corpus_df(cramped, rows)))
    assert all(row["kept"] for row in actual.values())
    assert actual[1]["text"] == f"{prose(1, 30)}\n\nbye!"
    assert (actual[1]["n_lines_removed"], actual[1]["n_words_removed"]) == (1, 5)
    assert (actual[10]["text"], actual[10]["n_lines_removed"]) == (rows[6][1], 0)
    assert actual[20]["text"] == prose(20, 30)


def test_rejects_boilerplate_heavy_documents_but_keeps_duplicates(spark):
    rows = [(size, f"{prose(0, 70)}\n{prose(size, size)}") for size in (5, 29, 30, 200)]
    rows += [
        (size, f"{prose(1, 10)}\n{prose(size, size)}") for size in (13, 14, 15, 16)
    ]
    rows += [(1000 + i, prose(2, 40) + " " * i) for i in range(20)]
    actual = by_id(apply_quality_rules(create_corpus_df(spark, rows)))
    assert not any(row["base_failed"] for row in actual.values())
    assert {doc_id for doc_id, row in actual.items() if not row["kept"]} == {
        5,
        29,
        13,
        14,
    }


def test_removes_only_lines_exceeding_max_line_share(spark):
    rows = [
        (i, prose(i, 30) + "\nrare" * (i < 5) + "\ncommon" * (i < 6)) for i in range(20)
    ]
    cleaned = by_id(
        apply_quality_rules(
            create_corpus_df(spark, rows), QualityRules(max_line_share=0.25)
        )
    )
    assert cleaned[0]["text"] == prose(0, 30) + "\nrare"


def test_large_host_raises_boilerplate_threshold_only_for_very_short_lines(cramped):
    # These footers are synthetic test data.
    footers = (
        ["\nAll rights reserved"] * 4
        + ["\nThank you"] * 9
        + ["\nseen on three pages"] * 3
    )
    footers += ["\nHome"] * 11
    rows = [(i, prose(i, 30) + "".join(footers[i : i + 1])) for i in range(1000)]
    actual = by_id(apply_quality_rules(create_corpus_df(cramped, rows)))
    stripped_texts = {
        doc_id: prose(doc_id, 30) for doc_id in [*range(4), *range(16, 27)]
    }
    assert {
        doc_id: row["text"] for doc_id, row in actual.items() if row["kept"]
    } == dict(rows) | stripped_texts


def make_near_duplicate(seed: int, doc_id: int) -> str:
    lines = [prose(seed + line_index, 20) for line_index in range(5)]
    lines[doc_id % 5] += f" {prose(doc_id, 2)}"
    return "\n".join(lines)


def test_removes_only_footer_from_near_duplicates_on_large_host(cramped):
    texts = {doc_id: prose(doc_id, 30) for doc_id in range(1000)}
    texts |= {doc_id: make_near_duplicate(5000, doc_id) for doc_id in range(1000, 1010)}
    texts |= {doc_id: make_near_duplicate(6000, doc_id) for doc_id in range(2000, 2300)}
    rows = [
        (doc_id, text + f"\n{prose(7000, 25)}" * (doc_id >= 995))
        for doc_id, text in texts.items()
    ]
    actual = by_id(apply_quality_rules(create_corpus_df(cramped, rows)))
    assert {
        doc_id: row["text"] for doc_id, row in actual.items() if row["kept"]
    } == texts


def test_preserves_near_duplicate_text_quoted_by_other_documents(spark):
    near_duplicates = {
        doc_id: make_near_duplicate(5000, doc_id) for doc_id in range(50)
    }
    quoting_rows = [
        (doc_id, f"{make_near_duplicate(5000, doc_id)}\n{prose(doc_id, 200)}")
        for doc_id in range(50, 55)
    ]
    actual = by_id(
        apply_quality_rules(
            create_corpus_df(spark, [*near_duplicates.items(), *quoting_rows])
        )
    )
    assert all(row["kept"] for row in actual.values())
    assert {
        doc_id: actual[doc_id]["text"] for doc_id in near_duplicates
    } == near_duplicates
