"""Test the GRU's numerical correctness and language model scoring on held-out text."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.llm.corpora import (
    Doc,
    make_docs_df,
    numbered,
    edge_case_texts,
    random_text,
    collect_by_doc_id,
    split_words,
)
from tripmill.llm import gru
from tripmill.llm.lm_scoring import Architecture, score_documents, train_language_model
from tripmill.llm.queries import language_model_scores


@pytest.fixture
def weights():
    rng = np.random.default_rng(1)
    initial_weights = gru.init_weights(np.ones((3, 4)), 5, seed=1)
    return {
        name: rng.normal(0, 0.6, values.shape)
        for name, values in initial_weights.items()
    }


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 6, (7, 4))
    mask = rng.random((7, 4)) < 0.8
    args = rng.normal(size=(5, 4)), inputs, rng.integers(0, 12, mask.sum()), mask
    for name, gradient in gru.Window(weights, *args).gradients().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        log_probs_plus, log_probs_minus = (
            gru.Window(
                weights | {name: weights[name] + sign * step}, *args
            ).log_probabilities
            for sign in (1, -1)
        )
        assert (gradient * step).sum() == pytest.approx(
            (log_probs_minus - log_probs_plus).mean() / 2, rel=1e-5
        ), name


def test_next_symbol_probabilities_sum_to_one(weights):
    streams = [np.array([3, 7, symbol, gru.EOS_SYMBOL]) for symbol in range(12)]
    assert sum(
        np.exp(gru.log_probabilities(weights, s, 2)[2]) for s in streams
    ) == pytest.approx(1)


def test_state_is_carried_across_windows_but_not_across_documents(weights):
    rng = np.random.default_rng(3)
    documents = [
        np.append(rng.integers(1, 12, size % 40), gru.EOS_SYMBOL)
        for size in range(1500)
    ]
    batched = gru.log_probabilities(weights, np.concatenate(documents), steps=3)
    per_document = [
        gru.log_probabilities(weights, symbols, len(symbols)) for symbols in documents
    ]
    np.testing.assert_allclose(batched, np.concatenate(per_document), rtol=1e-5)


@pytest.fixture(scope="module")
def training_docs():
    rng = random.Random(1)
    phrases = ["the cat sat down", "a dog ran off", "The bird flew by"]
    texts = [
        " ".join(rng.choices(phrases, k=25) + [random_text(rng, 2)]) for _ in range(300)
    ]
    return numbered(texts + edge_case_texts()[:-1]) + [
        Doc(None, texts[0]),
        Doc(0, texts[0]),
    ]


@pytest.fixture(scope="module")
def model(spark, training_docs):
    return train_language_model(
        make_docs_df(spark, training_docs, 2), Architecture(8, 6, 6), epochs=2
    )


def test_base_scores_are_exact_for_any_shared_vocabulary_size(
    spark, training_docs, model
):
    def tokenize(doc):
        return [*split_words(doc.text, lowered=True), None]

    counts = Counter(token for doc in training_docs for token in tokenize(doc))
    smoothed_total = counts.total() + len(counts) + 1
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    docs = numbered([doc.text for doc in training_docs[:20]] + edge_case_texts())
    columns = ("n_tokens", "n_known", "base_score", "score")
    unshared_scores, shared_scores = (
        collect_by_doc_id(
            score_documents(make_docs_df(spark, docs), model, n_shared_words), *columns
        )
        for n_shared_words in (0, 10**6)
    )
    for doc in docs:
        token_counts = [counts[token] for token in tokenize(doc)]
        base_score = sum(log10((count + 1) / smoothed_total) for count in token_counts)
        assert unshared_scores[doc.doc_id][:3] == pytest.approx(
            (len(token_counts), np.count_nonzero(token_counts), base_score)
        )
        assert (
            unshared_scores[doc.doc_id] == pytest.approx(shared_scores[doc.doc_id])
            and unshared_scores[doc.doc_id][3] < 0
        )


def test_model_learns_word_order(spark, model):
    words = ("a dog ran off the cat sat down " * 10).split()
    docs = numbered([" ".join(words), " ".join(reversed(words))])
    scores = collect_by_doc_id(
        score_documents(make_docs_df(spark, docs), model), "base_score", "score"
    )
    (base_score, forward_score), (_, reversed_score) = scores[0], scores[1]
    assert reversed_score < base_score < 2 * forward_score < 0


def test_empty_training_set_yields_no_known_tokens(spark):
    untrained = train_language_model(make_docs_df(spark, []))
    (row,) = score_documents(
        make_docs_df(spark, numbered(["a b"])), untrained
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0)
    assert row.score == pytest.approx(-3 * log10(len(untrained.mass)))


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out").collect()
    assert 100 < len(held_out) < 200
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
