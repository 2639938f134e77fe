"""Test text metrics against reference implementations, and quality rules on synthetic and labelled data."""

import os
import random
from collections import Counter
from math import log2

import pytest
import sentencepiece

from tests.llm.corpora import (
    Doc,
    make_docs_df,
    numbered,
    edge_case_texts,
    random_text,
    collect_by_doc_id,
    split_words,
)
from tripmill.llm.quality_rules import QualityRules, drop_low_quality, judge_quality
from tripmill.llm.queries import read_table, quality_verdicts
from tripmill.llm.text_measures import FERTILITY_METRICS

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
QUOTATION = (
    "Independent researchers frequently recommend comparing different translations because"
    " historical documents sometimes contain important information about international agreements"
    " which professional organizations eventually published throughout several neighboring"
    " countries without providing additional explanation"
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def reference_fertility(text, model):
    words = split_words(text)
    tokens = model.encode(" ".join(words))
    n_tokens = max(len(tokens), 1)
    entropy = -sum(
        count / n_tokens * log2(count / n_tokens) for count in Counter(tokens).values()
    )
    return (
        sum(map(len, words)) / n_tokens,
        sum(map(model.is_byte, tokens)) / n_tokens,
        entropy,
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(1)
    repeated_phrase = "a b c d e a b c d e"
    texts = [
        f"{repeated_phrase} {random_text(rng, 40)}",
        f"{repeated_phrase} {random_text(rng, 39)}",
    ]
    texts += [random_text(rng, 9), random_text(rng, 10)]
    docs = numbered(
        [*texts, "x\n\n \n \nx\nx \nx\r\n<a|b> #1 *$%& \nx", *edge_case_texts()]
    )
    quality_df = judge_quality(
        make_docs_df(spark, docs), QualityRules(vocabularies=[SENTENCEPIECE_MODEL])
    )
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_by_doc_id(quality_df, *base_columns, *FERTILITY_METRICS)
    model = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)
    )
    for doc in docs:
        assert actual[doc.doc_id][:6] == reference_counts(doc.text)
        assert actual[doc.doc_id][6:] == pytest.approx(
            reference_fertility(doc.text, model)
        )


def test_quality_is_evaluated_per_language_or_script(spark):
    rng = random.Random(2)

    def make_text_in_script(first_code_point):
        return random_text(rng, 200).translate(
            {97 + n: first_code_point + n for n in range(26)}
        )

    georgian_texts = [make_text_in_script(0x10D0) for _ in range(41)]
    clean_docs = [Doc(1, random_text(rng, 200)) for _ in range(60)] + [
        Doc(2, t, "ka") for t in georgian_texts[1:]
    ]
    clean_docs += [
        Doc(3, georgian_texts[0], None),
        Doc(None, make_text_in_script(0x430), "ru"),
    ]
    clean_docs.append(Doc(5, f"{random_text(rng, 170)} {QUOTATION}"))
    # Deliberately corrupted texts. Many duplicates of one text must not skew the fitted bands.
    hex_noise = " ".join(rng.randbytes(4).hex() for _ in range(200))
    garbled_text = random_text(rng, 200).replace("e", "\U0001f0a1")
    bad_docs = [Doc(doc_id, hex_noise) for doc_id in range(100, 300)] + [
        Doc(4, garbled_text, None)
    ]

    docs = make_docs_df(spark, clean_docs + bad_docs)
    assert Counter(map(tuple, drop_low_quality(docs).collect())) == Counter(clean_docs)
    results = collect_by_doc_id(judge_quality(docs), "script", "out_of_band")
    assert results[3] == ("GEORGIAN", []) and results[None] == ("CYRILLIC", [])
    assert "chars_per_token" in results[100][1] and "fallback_share" in results[4][1]


@pytest.mark.parametrize("rows", [200, 10_000])
def test_length_outliers_are_classified_consistently_across_table_sizes(spark, rows):
    rng = random.Random(3)
    clean_texts = [random_text(rng, 5_000), random_text(rng, 12)]
    # Synthetic low-quality texts: long and short ones with symbol runs, a small vocabulary, no letters.
    bad_texts = [
        " ".join(f"{word}%$&" for word in split_words(random_text(rng, n)))
        for n in (5_000, 30)
    ]
    bad_texts.append(" ".join(rng.choices(split_words(QUOTATION)[:20], k=5_000)))
    bad_texts.append(" ".join(str(rng.randrange(10**6)) for _ in range(5_000)))
    filler_texts = [
        random_text(rng, int(2 ** rng.uniform(6, 9)))
        for _ in range(rows - len(clean_texts + bad_texts))
    ]

    quality_df = judge_quality(
        make_docs_df(spark, numbered(clean_texts + bad_texts + filler_texts))
    )
    results = collect_by_doc_id(quality_df, "base_failed", "kept", "out_of_band")
    assert [results[n][:2] for n in range(6)] == [(False, True)] * 2 + [
        (False, False)
    ] * 4
    assert "chars_per_token" in results[2][2] and results[4][2] == ["token_entropy"]
    assert all(results[n][1] for n in range(6, rows))


def test_bands_are_fitted_for_script_with_few_documents(spark):
    rng = random.Random(4)
    clean_docs = numbered([random_text(rng, int(20 * 1.3**n)) for n in range(20)])
    # Synthetic low-quality texts: a corrupted encoding and a small vocabulary.
    bad_docs = [Doc(100, random_text(rng, 300).replace("e", "\U0001f0a1"))]
    bad_docs.append(Doc(101, " ".join(rng.choices(split_words(QUOTATION)[:20], k=300))))
    results = collect_by_doc_id(
        judge_quality(make_docs_df(spark, clean_docs + bad_docs)), "kept", "out_of_band"
    )
    assert all(results[doc.doc_id] == (True, []) for doc in clean_docs)
    assert "fallback_share" in results[100][1] and results[101] == (
        False,
        ["token_entropy"],
    )


def test_bands_keep_good_sample_docs_and_drop_bad_docs_missed_by_base_rules(
    spark, sample_dir
):
    base_passed_df = quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labelled_df = base_passed_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    counts = Counter(map(tuple, labelled_df.select("quality", "kept").collect()))
    assert counts[1, False] < 0.02 * counts[1, True] and counts[0, False] > 0


def test_rejects_unknown_vocabulary_format(spark):
    with pytest.raises(ValueError, match="neither"):
        judge_quality(make_docs_df(spark, []), QualityRules(vocabularies=["words.txt"]))
