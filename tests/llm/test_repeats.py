"""Test byte-level and word-level substring deduplication against brute-force implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    Doc,
    replace_random_words,
    make_docs_df,
    numbered,
    edge_case_texts,
    random_text,
    collect_by_doc_id,
    positions_to_spans,
    split_words,
)
from tripmill.llm.corpus import document_key, text_bytes
from tripmill.llm.minimisers import RoutingConfig, find_candidate_passages
from tripmill.llm.queries import read_table
from tripmill.llm.run_length_dedup import remove_repeated_bytes
from tripmill.llm.substring_dedup import remove_repeated_words
from tripmill.llm.units import ByteSequences


def make_repetitive_corpus():
    rng = random.Random(1)
    original = random_text(rng, 300)
    passage = random_text(rng, 45) + " é漢"
    texts = [original] * 3 + [
        replace_random_words(rng, original, i % 6) for i in range(30)
    ]
    texts += [
        f"{random_text(rng, 20)} {passage}\n{random_text(rng, 20)}" for _ in range(40)
    ]
    texts += [
        f"{passage} {random_text(rng, 5)} {passage}",
        passage.replace(" ", " \t"),
        passage.upper(),
    ]
    texts += [random_text(rng, 60) for _ in range(20)] + edge_case_texts()
    rng.shuffle(texts)
    return numbered(texts)


def reference_byte_dedup(docs, min_length):
    seen, results = set(), {}
    for doc in sorted(docs):
        content, removed_positions = (doc.text or "").encode(), set()
        for start in range(len(content) - min_length + 1):
            if content[start : start + min_length] in seen:
                removed_positions.update(range(start, start + min_length))
            seen.add(content[start : start + min_length])
        kept_bytes = bytes(
            byte for pos, byte in enumerate(content) if pos not in removed_positions
        )
        results[doc.doc_id] = (positions_to_spans(removed_positions), kept_bytes)
    return results


def reference_window_dedup(docs, window_size):
    def get_ngrams(words):
        return list(zip(*(words[offset:] for offset in range(window_size))))

    ngram_counts = Counter(
        ngram for doc in docs for ngram in get_ngrams(split_words(doc.text))
    )
    results = {}
    for doc in docs:
        words = split_words(doc.text)
        starts = [
            pos
            for pos, ngram in enumerate(get_ngrams(words))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc.doc_id] = (
            positions_to_spans(removed_positions),
            len(words),
            len(removed_positions),
            kept_text,
        )
    return results


@pytest.mark.parametrize(
    "options", [(100, 32, 256), (100, 32, 4), (9, 3, 16), (400, 20, 256)]
)
def test_byte_dedup_matches_reference(spark, options):
    docs = make_repetitive_corpus()
    result_df = remove_repeated_bytes(make_docs_df(spark, docs), *options)
    expected = reference_byte_dedup(docs, options[0])
    assert collect_by_doc_id(result_df, "removed_spans", "kept_bytes") == expected


def test_byte_dedup_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir)
    expected = reference_byte_dedup(docs.collect(), 100)
    assert (
        collect_by_doc_id(remove_repeated_bytes(docs), "removed_spans", "kept_bytes")
        == expected
    )


@pytest.mark.parametrize("options", [(35, 8, 256), (35, 8, 4), (3, 1, 16)])
def test_word_dedup_matches_reference(spark, options):
    docs = make_repetitive_corpus()
    result_df = remove_repeated_words(make_docs_df(spark, docs), *options)
    columns = ("removed_spans", "n_words", "n_removed", "kept_text")
    assert collect_by_doc_id(result_df, *columns) == reference_window_dedup(
        docs, options[0]
    )


def test_match_requires_min_length_within_single_document(spark):
    text = random_text(random.Random(2), 100)
    docs = numbered([text, text[:99], text[200:300], text[300:360], text[360:420]])
    spans_by_doc = collect_by_doc_id(
        remove_repeated_bytes(make_docs_df(spark, docs, 1)), "removed_spans"
    )
    assert {doc_id: spans for doc_id, (spans,) in spans_by_doc.items() if spans} == {
        2: [(0, 100)]
    }


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text, other_text = (random_text(random.Random(seed), 50) for seed in (3, 4))
    docs = make_docs_df(
        spark,
        [
            Doc(None, text),
            Doc(7, text),
            Doc(7, text),
            Doc(8, other_text),
            Doc(8, other_text),
        ],
    )
    deduped_df = remove_repeated_bytes(docs).select(
        "doc_id", F.col("kept_bytes").cast("string")
    )
    assert Counter(map(tuple, deduped_df.collect())) == {
        (None, ""): 1,
        (7, text): 2,
        (8, other_text): 2,
    }
    assert collect_by_doc_id(remove_repeated_words(docs), "n_removed") == {
        None: (50,),
        7: (50,),
        8: (0,),
    }


def test_candidate_passages_cover_only_duplicated_text_with_little_overlap(spark):
    rng = random.Random(5)
    shared_text = random_text(rng, 2000)
    docs = make_docs_df(
        spark,
        numbered(
            [shared_text, shared_text, *(random_text(rng, 2000) for _ in range(10))]
        ),
    )
    location = document_key().withField("start", F.lit(0))
    passages = docs.select(location.alias("place"), text_bytes().alias("content"))
    candidates = find_candidate_passages(
        passages, 10**5, RoutingConfig(ByteSequences, 100, 32, 256, chained=True)
    ).collect()
    assert {row.place.id for row in candidates} == {0, 1}
    assert sum(len(row.content) for row in candidates) < 2.3 * len(shared_text)


def test_minimiser_must_be_shorter_than_window(spark):
    with pytest.raises(ValueError, match="minimiser"):
        remove_repeated_words(make_docs_df(spark, []), window=5)
