"""Test benchmark contamination detection against a brute-force search."""

import random
import re

import pytest

from tests.llm.corpora import (
    make_docs_df,
    lower,
    numbered,
    edge_case_texts,
    random_text,
    collect_by_doc_id,
    positions_to_spans,
    table,
)
from tripmill.llm.decontamination import find_contamination

ITEM_SCHEMA = "item_id long, text string"


def reference_contamination(docs, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_id_str = "" if item_id is None else str(item_id)
            ids_by_ngram.setdefault(words[start : start + 13], set()).add(item_id_str)

    results = {}
    for doc in docs:
        words = tokenize(doc.text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids_by_ngram[words[start : start + length]]
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results[doc.doc_id] = (
            len(words),
            len(hit_positions),
            positions_to_spans(hit_positions),
            sorted(matched_ids),
            contaminated,
        )
    return results


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_bytes": 500}, {"block_bytes": 300}],
    ids=["whole", "shards", "blocks"],
)
def test_hits_match_brute_force_search(spark, options):
    rng = random.Random(1)
    long_item = random_text(rng, 40)
    short_item = random_text(rng, 13)
    long_item_words = long_item.split()
    items = [(2, long_item), (10, long_item), (3, short_item), (3, "Who? Me!")]
    items += [(None, "ha ha"), (4, None), (5, "?")]
    docs = numbered(
        [
            f"{random_text(rng, 30)}. {long_item.upper()}!",
            "-".join(long_item_words[5:18]),
            " ".join(long_item_words[:12]),
            " ".join(long_item_words[12:24]),
            f"{short_item} {random_text(rng, 247)}",
            f"{short_item} {random_text(rng, 248)}",
            "who me who me, and who",
            "me",
            *edge_case_texts(),
        ]
    )
    result_df = find_contamination(
        make_docs_df(spark, docs, 1), table(spark, items, ITEM_SCHEMA), **options
    )
    columns = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
    assert collect_by_doc_id(result_df, *columns) == reference_contamination(
        docs, items
    )


def test_removes_matched_spans_from_original_text(spark):
    docs_df = make_docs_df(spark, numbered(["Größe: One, two;three - é four one two."]))
    items_df = table(spark, [(1, "one two"), (2, "two three")], ITEM_SCHEMA)
    (row,) = find_contamination(docs_df, items_df).collect()
    assert (row.removed_spans, row.kept_text) == (
        [(9, 23), (34, 41)],
        "Größe:  - é four .",
    )


def test_empty_benchmark_flags_no_documents(spark):
    docs_df = make_docs_df(spark, numbered(["a b", None]))
    result_df = find_contamination(docs_df, table(spark, [], ITEM_SCHEMA))
    assert collect_by_doc_id(result_df, "n_words", "contaminated") == {
        0: (2, False),
        1: (0, False),
    }
