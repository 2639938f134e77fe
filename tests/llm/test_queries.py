"""Test the predefined corpus queries and the end-to-end pipeline."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_as_arrow, run_sql
from tests.llm.corpora import (
    Doc,
    replace_random_words,
    make_docs_df,
    numbered,
    edge_case_texts,
    random_text,
    collect_by_doc_id,
    table,
)
from tripmill.llm import queries
from tripmill.sql_specs import load_sql_spec

RNG = random.Random(1)
BENCHMARK_ITEM = random_text(RNG, 40)
CLEAN_DOCS = [
    Doc(100 + n, random_text(RNG, 200), source="rare" if n < 20 else "web")
    for n in range(120)
]
INJECTED_DOCS = [
    Doc(300, CLEAN_DOCS[0].text),
    Doc(301, replace_random_words(RNG, CLEAN_DOCS[1].text, 2)),
    Doc(302, f"{random_text(RNG, 160)} {BENCHMARK_ITEM}"),
    Doc(303, "the same five words again " * 40),
    *numbered(edge_case_texts()[:-1]),
]


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("planted")
    make_docs_df(spark, CLEAN_DOCS + INJECTED_DOCS).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    benchmark_df = table(
        spark, [(1, BENCHMARK_ITEM), (2, "X!"), (3, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "planted_dir"])
@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.repeated_word_removal,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_sql_spec(spark, request, query, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(
        collect_as_arrow(query(spark, tables_dir)),
        run_sql(tables_dir, load_sql_spec(query.__name__)),
    )


def test_sizes_and_checksums_match_text_bytes(spark, planted_dir):
    contents = {
        doc.doc_id: (doc.text or "").encode() for doc in CLEAN_DOCS + INJECTED_DOCS
    }
    shards = collect_by_doc_id(
        queries.interleaved_shards(spark, planted_dir), "size", "text_crc32"
    )
    assert shards == {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in contents.items()
    }

    columns = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    dedup_stats = collect_by_doc_id(
        queries.repeated_byte_removal(spark, planted_dir), *columns
    )
    size = len(contents[100])
    empty_digest = hashlib.sha256().hexdigest()
    assert dedup_stats[100] == (size, 0, 0, hashlib.sha256(contents[100]).hexdigest())
    assert (dedup_stats[300], dedup_stats[0]) == (
        (size, size, 1, empty_digest),
        (0, 0, 0, empty_digest),
    )


@pytest.mark.parametrize(
    ("query", "absent"),
    [
        (queries.interleaved_shards, "Python|Arrow|Pandas|Cartesian|NestedLoop"),
        (queries.temperature_mixture, "Python|Arrow|Pandas|Cartesian|NestedLoop"),
        (queries.page_main_texts, "Exchange"),
        (queries.sentence_token_counts, "Exchange"),
        (queries.benchmark_contamination, "Exchange"),
    ],
)
def test_physical_plan_avoids_expensive_operators(
    spark, sample_dir, capsys, query, absent
):
    query(spark, sample_dir).explain()
    assert not re.search(absent, capsys.readouterr().out)


def test_filter_stages_drop_only_injected_documents(spark, planted_dir, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:3])
    assert (
        sorted(map(tuple, corpus_pipeline.run(spark, planted_dir).collect()))
        == CLEAN_DOCS
    )


def test_pipeline_writes_source_mixture_to_balanced_shards(
    spark, planted_dir, tmp_path
):
    corpus_pipeline.main([planted_dir, f"{tmp_path}/shards"])
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    sample_counts = Counter(row.doc_id for row in rows)
    assert sample_counts.keys() < {doc.doc_id for doc in CLEAN_DOCS}
    assert {
        sample_counts[doc.doc_id] for doc in CLEAN_DOCS if doc.source == "rare"
    } == {2}
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(24), 5)
