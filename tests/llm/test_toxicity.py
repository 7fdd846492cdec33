import random

import pytest
from pyspark.sql.functions import col

from tests.llm.support import by_id, create_corpus_df, prose, collect_records
from tests.support import create_df
from vouchgraph.llm import queries
from vouchgraph.llm.toxicity import score_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grumbwick", "fizzpox", "murkwad", "dribkopf"]


def insulting(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    for index in rng.sample(range(n_words), 2 + n_words // 40):
        words[index] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def test_held_out_auc_and_accuracy_exceed_thresholds(spark, datasets):
    dataset_dir = str(datasets / "sf0.01")
    scores = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    rows = collect_records(
        scores.join(spark.read.parquet(f"{dataset_dir}/labels.parquet"), "doc_id")
    )
    toxic, clean = (
        [row["score"] for row in rows if row["toxic"] == label] for label in (1, 0)
    )
    auc = sum(pos > neg for pos in toxic for neg in clean) / (len(toxic) * len(clean))
    assert auc > 0.8
    assert sum(row["predicted"] != row["toxic"] for row in rows) < len(toxic)


def test_unseen_documents_are_scored_on_full_text_only(cramped):
    rows = [
        (i, (prose if i % 3 else insulting)(i, 30 + 7 * (i % 50))) for i in range(240)
    ]
    labels = [(i, int(i % 3 == 0)) for i in range(180)] + [(None, 1), (1, None), (0, 0)]
    toxic_suffix_text = (
        prose(0, 5000) + " " + insulting(1, 400).upper().replace(" ", "! ")
    )
    rows += [
        (1000, rows[0][1], "other"),
        (1001, prose(0, 5000)),
        (1002, toxic_suffix_text),
    ]
    scores = by_id(
        score_toxicity(
            create_corpus_df(cramped, rows), create_df(cramped, labels, LABEL_SCHEMA)
        )
    )
    flagged_ids = {doc_id for doc_id, row in scores.items() if row["score"] >= 0.5}
    assert flagged_ids == {*range(0, 240, 3), 1000, 1002}
    assert scores[1000]["score"] == scores[0]["score"]


def test_toxic_near_duplicates_do_not_bias_neutral_words(spark):
    rare_words = prose(0, 40, vocabulary=10**9)
    rows = [(i, (prose if i % 3 else insulting)(i, 80)) for i in range(180)]
    rows += [(i, f"{rare_words} {insulting(i, 4)}") for i in range(300, 420, 3)]
    labels = create_df(spark, [(i, int(i % 3 == 0)) for i, _ in rows], LABEL_SCHEMA)
    scores = by_id(
        score_toxicity(create_corpus_df(spark, [*rows, (1000, rare_words)]), labels)
    )
    assert scores[1000]["score"] < 0.5 < scores[300]["score"]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (3, 1)]])
def test_scores_are_valid_with_empty_or_single_class_labels(spark, labels):
    docs = create_corpus_df(spark, [(1, prose(1, 30)), (2, prose(2, 30)), (3, None)])
    scores = score_toxicity(docs, create_df(spark, labels, LABEL_SCHEMA))
    assert scores.filter(col("score").between(0, 1)).count() == 3
