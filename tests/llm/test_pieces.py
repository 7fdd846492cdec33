import math
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, prose, collect_records
from tests.support import create_df
from vouchgraph.llm.gumbel_search import sample_segmentations
from vouchgraph.llm.lattice import shared_model
from vouchgraph.llm.pieces import decode_pieces, sample_pieces


def enumerate_segmentations(
    model_proto: bytes, text: str, alpha: float
) -> dict[tuple, float]:
    """Map every segmentation of an ASCII text to its probability."""
    processor = SentencePieceProcessor(model_proto=model_proto)

    def enumerate_paths(suffix: str) -> list[tuple]:
        prefix_ids = {
            length: processor.piece_to_id(suffix[:length])
            for length in range(1, len(suffix) + 1)
        }
        known_ids = {
            length: id_
            for length, id_ in prefix_ids.items()
            if id_ != processor.unk_id()
        }
        return [
            (id_, *tail)
            for length, id_ in known_ids.items()
            for tail in enumerate_paths(suffix[length:])
        ] or [()]

    scores = shared_model(model_proto).scores
    paths = enumerate_paths(f" {text}".replace(" ", "▁"))
    weights = [math.exp(alpha * scores[list(path)].sum()) for path in paths]
    return {path: weight / sum(weights) for path, weight in zip(paths, weights)}


def draw_samples(model_proto: bytes, text: str, n_trials: int, k: int, alpha: float):
    texts = pa.array([text] * n_trials)
    return sample_segmentations(
        shared_model(model_proto), texts, range(n_trials), k, alpha
    )


def test_returns_each_segmentation_once_when_k_exceeds_total(piece_model):
    expected = enumerate_segmentations(piece_model, "the  cat.", 0.5)
    for samples in draw_samples(piece_model, "the  cat.", 3, len(expected) + 2, 0.5):
        assert len(samples) == len(expected) > 50
        actual = {tuple(sample.ids): math.exp(sample.log_prob) for sample in samples}
        assert actual == pytest.approx(expected)
        assert all(sample.log_inclusion == pytest.approx(0) for sample in samples)
        assert [s.perturbed for s in samples] == sorted((s.perturbed for s in samples))[
            ::-1
        ]


def test_samples_without_replacement_with_unbiased_weights(piece_model):
    probabilities = enumerate_segmentations(piece_model, "to a", 0.1)
    n_trials = 6000
    expected = Counter()
    for permutation in permutations(probabilities, 3):
        p, q, r = map(probabilities.get, permutation)
        for rank, path in enumerate(permutation):
            expected[rank, path] += p * q / (1 - p) * r / (1 - p - q)

    observed, estimates = Counter(), Counter()
    for samples in draw_samples(piece_model, "to a", n_trials, 3, 0.1):
        for rank, (ids, log_prob, _, log_inclusion) in enumerate(samples):
            observed[rank, tuple(ids)] += 1 / n_trials
            estimates[tuple(ids)] += math.exp(log_prob - log_inclusion) / n_trials
    assert dict(observed) == pytest.approx(dict(expected), abs=0.02)
    assert dict(estimates) == pytest.approx(probabilities, abs=0.02)


@pytest.mark.parametrize("alpha", [0, 0.5, 3])
def test_long_texts_get_distinct_samples_regardless_of_alpha(piece_model, alpha):
    text = "\n" * 5000 + prose(1, 20_000) + "=" * 2000
    [samples] = draw_samples(piece_model, text, 1, 6, alpha)
    paths = {tuple(sample.ids.tolist()) for sample in samples}
    processor = SentencePieceProcessor(model_proto=piece_model)
    assert [processor.decode(list(path)) for path in paths] == [text] * 6
    assert all(-math.inf < sample.log_inclusion <= 0 for sample in samples)


def test_edge_case_texts_get_distinct_samples_that_round_trip(spark, piece_model):
    processor = SentencePieceProcessor(model_proto=piece_model)
    samples_df = sample_pieces(
        create_corpus_df(spark, enumerate(EDGE_CASE_TEXTS)), piece_model, k=2
    )
    rows = collect_records(decode_pieces(samples_df, piece_model))
    for row in rows:
        text = EDGE_CASE_TEXTS[row["doc_id"]] or ""
        assert (
            row["round_trips"] and row["text"] == processor.decode(row["ids"]) == text
        )
    distinct_counts = Counter(
        doc_id for doc_id, _ in {(r["doc_id"], tuple(r["ids"])) for r in rows}
    )
    assert distinct_counts == {
        doc_id: 2 if text else 1 for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_samples_depend_on_row_key_but_not_other_rows(spark, piece_model):
    def sample_token_ids(rows, **options):
        samples_df = sample_pieces(
            create_corpus_df(spark, rows).coalesce(1), piece_model, **options
        )
        return [
            row["ids"]
            for row in collect_records(samples_df.orderBy("doc_id", "sample_no"))
        ]

    text = prose(1, 80)
    batch_samples = sample_token_ids([(1, text), (2, text), (3, prose(2, 50))])
    assert batch_samples[:3] != batch_samples[3:6]
    assert (
        sample_token_ids([(2, text), (2, text)])[::2]
        == batch_samples[3:6]
        != sample_token_ids([(2, text)], seed=1)
    )


def test_decodes_ids_encoded_by_sentencepiece(spark, piece_model):
    reference_ids = SentencePieceProcessor(model_proto=piece_model).encode(
        " Grüße\n🙂", add_bos=True
    )
    rows = [(reference_ids,), (None,), ([],), ([None, 2],), ([258],)]
    decoded_df = decode_pieces(create_df(spark, rows, "ids array<int>"), piece_model)
    assert [row["text"] for row in collect_records(decoded_df)] == [
        " Grüße\n🙂",
        None,
        "",
        "",
        "�",
    ]
