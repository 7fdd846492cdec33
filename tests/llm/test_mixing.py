import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, octet_length

from tests.llm.support import create_corpus_df, collect_records
from tests.support import create_df, collect_rows
from vouchgraph.llm.mixing import (
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
)

SOURCE_SIZES = {"web": 6000, "books": 900, "code": 10, None: 90}


def sources(spark):
    names = [name for name, size in SOURCE_SIZES.items() for _ in range(size)]
    return create_corpus_df(
        spark, [(doc_id, "text", name) for doc_id, name in enumerate(names)]
    )


def reference_poisson_quantile(mean: float, probability: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_poisson_quantile_matches_reference_including_large_means(spark):
    means = (0.0, 1e-9, 0.3, 1.0, 7.5, 120.0, 5000.0)
    probabilities = (1e-9, 0.2, 0.5, 0.9, 1 - 1e-7)
    cases = [(mean, probability) for mean in means for probability in probabilities]
    quantiles_df = create_df(spark, cases, "mean double, uniform double").withColumn(
        "count", poisson_quantile(col("mean"), col("uniform"))
    )
    assert collect_rows(quantiles_df) == Counter(
        (*case, reference_poisson_quantile(*case)) for case in cases
    )


def test_output_matches_source_weights_and_is_shuffled(cramped):
    weights = {"web": 2, "code": 5, None: 3, "absent": 4}
    mixed = collect_records(mix_sources(sources(cramped), weights, epochs=2))
    for rows in (mixed, mixed[:2000]):
        counts = Counter(row["source"] for row in rows)
        shares = [counts[name] / len(rows) for name in SOURCE_SIZES]
        assert shares == pytest.approx([0.2, 0, 0.5, 0.3], abs=0.035)
    assert len(mixed) == pytest.approx(14000, rel=0.03)
    assert len({(row["doc_id"], row["copy_no"]) for row in mixed}) == len(mixed)
    assert mixed == sorted(mixed, key=lambda row: row["shuffle_key"])


def test_mixing_depends_on_seed_but_not_partitioning(spark, cramped):
    mixed = collect_records(mix_sources(sources(spark)))
    assert mixed == collect_records(mix_sources(sources(cramped).repartition(5)))
    assert mixed != collect_records(mix_sources(sources(spark), seed=1))


def test_default_shares_are_proportional_to_sqrt_of_size(spark):
    docs = create_corpus_df(
        spark, [(1, "x" * 900, "a"), (2, "x" * 100, "b"), (3, None, "c"), (4, "", "c")]
    )
    rates = collect_records(
        compute_repetition_rates(docs, size=octet_length("text")).orderBy("source")
    )
    assert [row["share"] for row in rates] == pytest.approx([0.75, 0.25, 0])
    assert [row["rate"] for row in rates] == pytest.approx([750 / 900, 2.5, 0])


def test_duplicate_rows_get_same_number_of_copies(spark):
    mixed_df = mix_sources(create_corpus_df(spark, [(1, "a"), (1, "a")]), epochs=9)
    assert set(collect_rows(mixed_df, "copy_no").values()) == {2}


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(create_corpus_df(spark, []), {"web": -1})
