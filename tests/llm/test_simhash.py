import random
import re
from collections import Counter

import pytest
import xxhash

from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, prose, words_of
from tests.support import create_df, collect_rows
from vouchgraph.llm import queries
from vouchgraph.llm.simhash import find_near_duplicate_pairs, drop_near_duplicates


def plain_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_query_matches_brute_force(cramped, tmp_path):
    near_duplicate_chain = [
        prose(1, 400) + " " + prose(2, size) for size in range(0, 30, 2)
    ]
    texts = [
        *near_duplicate_chain[::-1],
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\nwords",
        "É",
        "é",
        *[prose(3, 50)] * 9,
    ]
    create_corpus_df(cramped, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = groups(fingerprints, edges)
    assert any(
        distance(fingerprints[doc_id], fingerprints[min(group)]) > 2
        for doc_id, group in expected.items()
    )
    assert collect_rows(queries.near_duplicates(cramped, str(tmp_path))) == Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for doc_id, group in expected.items()
    )


@pytest.mark.parametrize("radius", range(5))
def test_meet_in_the_middle_components_match_brute_force(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(4):
            fingerprints.add(value - 2**63)
            value ^= sum(
                1 << bit for bit in rng.sample(range(56, 64), rng.randint(1, 6))
            )
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    actual_pairs = collect_rows(find_near_duplicate_pairs(fingerprints_df, radius))
    pairs_within_radius = [
        (a, b) for a in fingerprints for b in fingerprints if distance(a, b) <= radius
    ]
    assert actual_pairs <= Counter(pairs_within_radius)
    assert groups(fingerprints, actual_pairs) == groups(
        fingerprints, pairs_within_radius
    )


def test_keeps_one_row_per_near_duplicate_group(cramped):
    rows = [
        (5, prose(1, 2000) + " end"),
        (9, prose(1, 2000).upper()),
        (None, prose(1, 2000)),
    ]
    rows += [
        (2, prose(2, 40)),
        (2, prose(2, 40)),
        (2, prose(3, 40)),
        (8, None),
        (7, " "),
    ]
    deduplicated_rows = collect_rows(
        drop_near_duplicates(create_corpus_df(cramped, rows)), "doc_id", "text"
    )
    assert deduplicated_rows == Counter([rows[0], rows[3], rows[5], rows[7]])
