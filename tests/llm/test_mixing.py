"""Test that temperature-based source mixing meets its entropy targets and token budgets."""

from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import Doc, make_docs_df
from tripmill.llm.mixing import MixTarget, mix_sources

SOURCE_SIZES = {"hot": 800, "mid": 150, None: 50}
TOKENS_PER_DOC = 10
DOCS = [
    Doc(doc_id, "word " * TOKENS_PER_DOC, source=source)
    for doc_id, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def sample_mixture(spark, target, partitions=3, **options):
    rows = mix_sources(
        make_docs_df(spark, DOCS, partitions), target, block_tokens=80, **options
    ).collect()
    (exponent,) = {row.exponent for row in rows}
    return rows, exponent, {row.source: row.weight for row in rows}


def test_meets_target_entropy_and_per_source_token_budgets(spark):
    rows, exponent, weights = sample_mixture(
        spark, MixTarget(entropy=0.9, max_epochs=50, budget=1.5)
    )
    total = sum(size**exponent for size in SOURCE_SIZES.values())
    assert weights == pytest.approx(
        {name: size**exponent / total for name, size in SOURCE_SIZES.items()}
    )
    entropy = -sum(weight * log(weight) for weight in weights.values())
    assert entropy == pytest.approx(0.9 * log(3), abs=1e-6)

    for source, weight in weights.items():
        stream = sorted(
            (row.token_offset, row.epoch) for row in rows if row.source == source
        )
        assert stream == [
            (TOKENS_PER_DOC * n, n // SOURCE_SIZES[source]) for n in range(len(stream))
        ]
        assert (
            -0.5
            <= TOKENS_PER_DOC * len(stream) - weight * 1.5 * TOKENS_PER_DOC * len(DOCS)
            < TOKENS_PER_DOC
        )
    assert max(Counter((row.doc_id, row.epoch) for row in rows).values()) == 1

    rare_source_rows = sorted(
        (row for row in rows if row.source is None), key=lambda row: row.token_offset
    )
    first_epoch_ids, second_epoch_ids = (
        [row.doc_id for row in rare_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    )


def test_max_epochs_caps_upsampling(spark):
    rows, _, weights = sample_mixture(spark, MixTarget(entropy=1.0, max_epochs=2))
    assert weights[None] == pytest.approx(2 * 50 / 1000, abs=1e-6)
    assert max(Counter(row.doc_id for row in rows).values()) == 2


def test_mixture_above_target_entropy_is_unchanged(spark):
    rows, exponent, _ = sample_mixture(spark, MixTarget(entropy=0.1))
    assert exponent == 1 and sorted(row.doc_id for row in rows) == list(
        range(len(DOCS))
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_samples(**options):
        return {
            (row.doc_id, row.token_offset)
            for row in sample_mixture(spark, MixTarget(), **options)[0]
        }

    assert (
        collect_samples(partitions=1)
        == collect_samples(partitions=7)
        != collect_samples(seed=1)
    )


def test_samples_duplicates_together_and_drops_rows_without_tokens(spark):
    docs = [Doc(None, "ab"), Doc(1, "abc"), Doc(1, "abc"), Doc(2, None), Doc(3, "")]
    rows = mix_sources(make_docs_df(spark, docs), tokens=F.length("text")).collect()
    assert Counter((row.doc_id, row.weight) for row in rows) == {
        (None, 1): 1,
        (1, 1): 2,
    }


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="budget"):
        mix_sources(make_docs_df(spark, DOCS), MixTarget(max_epochs=2, budget=3))
