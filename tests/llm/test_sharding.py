"""Test that interleaved shards are balanced, have contiguous slots and preserve source proportions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Doc, make_docs_df, collect_by_doc_id
from tripmill.llm.ordering import uniform
from tripmill.llm.sharding import interleave_shards, write_shards

SOURCES = ["hot"] * 700 + ["mid"] * 240 + [None] * 59 + ["rare"] * 4
DOCS = [Doc(doc_id, "same", source=source) for doc_id, source in enumerate(SOURCES)]


def test_shard_assignments_match_global_sort(spark):
    docs = make_docs_df(spark, DOCS)
    random_keys = collect_by_doc_id(
        docs.withColumn("draw", uniform(0, "doc_id", "text")), "draw"
    )
    source_sizes = Counter(SOURCES)
    source_ranks = Counter()
    sort_keys = []
    for doc in sorted(DOCS, key=lambda doc: random_keys[doc.doc_id]):
        sort_keys.append(
            (
                (source_ranks[doc.source] + 0.5) / source_sizes[doc.source],
                random_keys[doc.doc_id],
                doc.doc_id,
            )
        )
        source_ranks[doc.source] += 1
    shard_sizes, expected = Counter(), {}
    for rank, (*_, doc_id) in enumerate(sorted(sort_keys)):
        shard = rank * 7 // len(DOCS)
        expected[doc_id] = (shard, shard_sizes[shard])
        shard_sizes[shard] += 1
    assert collect_by_doc_id(interleave_shards(docs, 7), "shard", "slot") == expected


def test_each_shard_preserves_source_proportions(spark):
    rows = interleave_shards(make_docs_df(spark, DOCS), 24).collect()
    assert set(Counter(row.shard for row in rows).values()) == {41, 42}
    counts = Counter((row.shard, row.source) for row in rows)
    for source, size in Counter(SOURCES).items():
        assert all(abs(counts[shard, source] - size / 24) < 2 for shard in range(24))


def test_shard_assignments_depend_on_seed_but_not_input_order(spark):
    def get_assignments(docs, seed):
        return collect_by_doc_id(interleave_shards(docs, 5, seed), "shard", "slot")

    baseline = get_assignments(make_docs_df(spark, DOCS, 1), 1)
    assert (
        baseline
        == get_assignments(make_docs_df(spark, DOCS[::-1], 7), 1)
        != get_assignments(make_docs_df(spark, DOCS, 1), 2)
    )


@pytest.mark.parametrize("copies", [1, 20])
def test_duplicate_and_null_rows_get_unique_slots(spark, copies):
    docs = [Doc(None, None, None, None), Doc(1, "")] * copies
    rows = interleave_shards(make_docs_df(spark, docs), 6).collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        len(rows) == len(docs)
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    expected_slots = {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        interleave_shards(make_docs_df(spark, DOCS[:300]), 3), f"{tmp_path}/shards"
    )
    for shard in range(3):
        part_files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(100))
