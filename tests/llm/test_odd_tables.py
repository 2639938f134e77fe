"""Test all operators and pipeline stages on empty input, edge-case rows and column name collisions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.llm.corpora import (
    Doc,
    make_docs_df,
    numbered,
    edge_case_texts,
    random_text,
    table,
)
from tripmill.llm.decontamination import find_contamination
from tripmill.llm.lm_scoring import score_documents, train_language_model
from tripmill.llm.mixing import MixTarget, mix_sources
from tripmill.llm.near_dedup import group_near_duplicates
from tripmill.llm.quality_rules import judge_quality
from tripmill.llm.run_length_dedup import remove_repeated_bytes
from tripmill.llm.sharding import interleave_shards
from tripmill.llm.substring_dedup import remove_repeated_words
from tripmill.llm.token_counts import count_tokens, split_sentences

TEXT = random_text(random.Random(1), 60)
DOCS = (
    numbered(edge_case_texts())
    + [Doc(None, None, None, None), Doc(None, TEXT, None, None)] * 2
)
DOCS += [Doc(3, TEXT), Doc(3, TEXT), Doc(-1, TEXT[::-1])]

INTERNAL_COLUMN_NAMES = (
    "key _key _KEY_ _fields _findings _placement _slice _origin row place content group node other"
    " size count value rank draw block tokens budget start end word measures dotted.name"
).split()


def decontaminate(docs):
    benchmark_df = table(docs.sparkSession, [(1, TEXT)], "item_id int, text string")
    return find_contamination(docs, benchmark_df)


# Operators keyed by one of their output columns. Each is configured to return every input row once.
OPERATORS = {
    "slot": lambda docs: interleave_shards(docs, 3),
    "removed_spans": remove_repeated_bytes,
    "score": lambda docs: score_documents(docs, train_language_model(docs)),
    "n_shingles": group_near_duplicates,
    "kept": judge_quality,
    "epoch": lambda docs: mix_sources(docs, MixTarget(entropy=0), F.lit(1)),
    "kept_text": remove_repeated_words,
    "sections": lambda docs: count_tokens(docs, split_sentences()),
    "item_ids": decontaminate,
}

EXPECTED_ROW_COUNTS = {
    "quality_rules": 6,
    "near_dedup": 11,
    "decontamination": 15,
    "mixing": 12,
    "sharding": 15,
}


def with_extra_columns(docs, names):
    extra_columns = [
        F.create_map(F.lit("own"), F.lit(name)).alias(name) for name in names
    ]
    return docs.select("*", *extra_columns)


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_preserves_edge_case_rows_and_extra_columns(spark, result):
    rows = OPERATORS[result](
        with_extra_columns(make_docs_df(spark, DOCS), [*INTERNAL_COLUMN_NAMES, result])
    )
    assert len(set(rows.columns)) == len(rows.columns)
    rows = rows.collect()
    assert Counter(
        Doc(*(row[name] for name in Doc._fields)) for row in rows
    ) == Counter(DOCS)
    assert all(
        row[name] == {"own": name} for row in rows for name in INTERNAL_COLUMN_NAMES
    )
    assert all(row[result] not in (None, {"own": result}) for row in rows)


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, result):
    assert OPERATORS[result](make_docs_df(spark, [])).select(result).collect() == []


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, sample_dir, name
):
    stage = dict(STAGES)[name]
    extra_columns = [*INTERNAL_COLUMN_NAMES, "kept", "contaminated", "n_words", "epoch"]
    docs = with_extra_columns(make_docs_df(spark, DOCS), extra_columns)
    result_df = stage(spark, docs, sample_dir)
    assert result_df.drop("shard", "slot").dtypes == docs.dtypes
    rows = result_df.collect()
    assert len(rows) == EXPECTED_ROW_COUNTS[name]
    assert all(
        row[column] == {"own": column} for row in rows for column in extra_columns
    )
    assert stage(spark, make_docs_df(spark, []), sample_dir).collect() == []
