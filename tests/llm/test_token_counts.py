"""Test token allocation against Hugging Face tokenizer offsets for the same vocabulary."""

import os
import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_docs_df,
    numbered,
    edge_case_texts,
    random_text,
    collect_by_doc_id,
    table,
)
from tripmill.llm.token_counts import ALLOCATION_RULES, count_tokens, split_sentences


def reference_token_allocation(sections, rule, tokenizer):
    texts = [text or "" for text in sections or []]
    spans = list(pairwise(accumulate(map(len, texts), initial=0)))
    offsets = tokenizer.encode("".join(texts), add_special_tokens=False).offsets
    counts = [[0, 0] for _ in spans]
    for start, end in offsets:
        overlaps = [
            min(end, span_end) - max(start, span_start)
            for span_start, span_end in spans
        ]
        overlapping_sections = [
            index for index, overlap in enumerate(overlaps) if overlap > 0
        ]
        majority_section = overlaps.index(max(overlaps))
        section_by_rule = {
            "first": overlapping_sections[0],
            "last": overlapping_sections[-1],
            "majority": majority_section,
        }
        counts[section_by_rule[rule]][0] += 1
        counts[section_by_rule[rule]][1] += len(overlapping_sections) > 1
    return len(offsets), [(*span, *count) for span, count in zip(spans, counts)]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocation_matches_per_token_reference(spark, rule):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    rng = random.Random(1)
    documents = [None, [], [None, ""], ["i", "nform", "", "at", "ion"]]
    documents.append(["🙂", "漢", "<|endoftext|>"])
    for text in [random_text(rng, 30), *edge_case_texts()[1:]]:
        split_points = sorted(rng.choices(range(len(text) + 1), k=12))
        documents.append(
            [text[start:end] for start, end in pairwise([0, *split_points, None])]
        )

    docs = table(spark, list(enumerate(documents)), "doc_id long, fields array<string>")
    token_counts_df = count_tokens(docs, F.col("fields"), rule=rule)
    expected = [
        reference_token_allocation(sections, rule, tokenizer) for sections in documents
    ]
    assert collect_by_doc_id(token_counts_df, "n_tokens", "sections") == dict(
        enumerate(expected)
    )


def test_sentence_splitting_is_lossless(spark):
    texts = ["One. Two!  3.5? \n\nEnd.\nlast.", "a.b" * 100_000, *edge_case_texts()[1:]]
    sentences = collect_by_doc_id(
        make_docs_df(spark, numbered(texts)).withColumn("parts", split_sentences()),
        "parts",
    )
    assert sentences[0] == (
        ["One. ", "Two! ", " 3.5? ", "\n", "\n", "End.\n", "last."],
    )
    assert ["".join(sentences[doc_id][0]) for doc_id in range(len(texts))] == texts


def test_counts_tokens_in_very_long_whitespace_run(spark):
    docs = make_docs_df(spark, numbered([" " * 1_200_000 + "x"]))
    (row,) = count_tokens(docs, F.array("text")).collect()
    assert row.n_tokens == row.sections[0].n_tokens == 1_200_000


def test_rejects_unknown_allocation_rule(spark):
    with pytest.raises(ValueError, match="rule"):
        count_tokens(make_docs_df(spark, []), split_sentences(), rule="nearest")
