"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpora import (
    Doc,
    replace_random_words,
    make_docs_df,
    numbered,
    edge_case_texts,
    random_text,
    collect_by_doc_id,
    split_words,
)
from tripmill.llm import near_dedup
from tripmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def brute_force_groups(docs, threshold_pct):
    def make_shingles(words):
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = {
        doc.doc_id: make_shingles(split_words(doc.text, lowered=True)) for doc in docs
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {doc_id: (len(shingle_sets[doc_id]), root) for doc_id, root in roots.items()}


def make_near_threshold_corpus():
    rng = random.Random(1)
    edit_chain = [random_text(rng, 120)]
    for _ in range(20):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], rng.randint(1, 2)))
    excluded_original = random_text(rng, 200)
    passage = random_text(rng, 90)
    variants = [
        replace_random_words(rng, excluded_original, rng.randint(1, 5))
        for _ in range(90)
    ]
    shared_prefix_texts = [
        f"{passage} {random_text(rng, rng.randint(0, 60))}" for _ in range(60)
    ]
    short_texts = ["a b", "A  B", "a b c", "É", "é", "a b c d e", "a b c d e f"]
    texts = (
        edit_chain
        + variants
        + shared_prefix_texts
        + short_texts
        + edge_case_texts() * 2
    )
    rng.shuffle(texts)
    return numbered(texts)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(85),
        SimilarityConfig(80, long_list=1),
        SimilarityConfig(80, long_list=1000),
    ],
    ids=["both kinds of list", "only long lists", "only short lists"],
)
def test_groups_match_brute_force_comparison(spark, similarity):
    docs = make_near_threshold_corpus()
    groups_df = group_near_duplicates(make_docs_df(spark, docs), similarity)
    expected = brute_force_groups(docs, similarity.percent)
    assert collect_by_doc_id(groups_df, "n_shingles", "component_id") == expected


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{index}" for index in range(n_shingles + 4))

    docs = numbered(
        [
            make_text("a", 200),
            make_text("a", 170),
            make_text("b", 200),
            make_text("b", 169),
        ]
    )
    groups_df = group_near_duplicates(make_docs_df(spark, docs), SimilarityConfig(85))
    assert collect_by_doc_id(groups_df, "component_id") == {
        0: (0,),
        1: (0,),
        2: (2,),
        3: (3,),
    }


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (random_text(random.Random(seed), 80) for seed in range(3))
    expected = [
        Doc(5, text_a),
        Doc(None, text_b),
        Doc(5, text_c),
        Doc(1, None),
        Doc(2, None),
    ]
    duplicates = [
        Doc(5, text_a),
        Doc(None, text_a),
        Doc(6, text_a + " more"),
        Doc(None, text_b),
    ]
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, duplicates + expected))
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


def test_large_group_avoids_quadratic_comparisons(spark, monkeypatch):
    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    pair_counts = []
    original_verify = near_dedup._verify
    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    rng = random.Random(2)
    original = random_text(rng, 150)
    near_duplicates = numbered(
        [replace_random_words(rng, original, 1) for _ in range(1500)]
    )
    assert drop_near_duplicates(make_docs_df(spark, near_duplicates)).count() == 1
    assert sum(pair_counts) < 10 * len(near_duplicates)


def test_long_posting_lists_are_counted_without_exploding(spark, capsys):
    large_group = [(node, [1, 2, 3, 4, 100 + node]) for node in range(50)]
    similar_pair = [(50, [1, 2, 3, 20, 21]), (51, [1, 2, 3, 20, 22])]
    below_threshold = [(52, [1, 2, 30, 31, 32]), (53, [1, 2, 30, 33, 34]), (54, [])]
    sketches = [*large_group, *similar_pair, *below_threshold, (55, [1, 2])]
    nodes_df = spark.createDataFrame(sketches, "node long, hashes array<long>")
    candidates_df = near_dedup._find_candidate_pairs(nodes_df, SimilarityConfig(80))
    long_list_rows = [(node, None) for node in (*range(50), 55)]
    assert Counter(map(tuple, candidates_df.collect())) == Counter(
        [*long_list_rows, (51, 50)]
    )
    candidates_df.explain()
    assert "Join" not in capsys.readouterr().out
