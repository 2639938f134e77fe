"""The structures that tasks build, against their definitions."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmill.llm.arrays import concat_ranges
from tripmill.llm.fm_index import FmIndex
from tripmill.llm.run_length_dedup import RunLengthIndex
from tripmill.llm.suffixes import build_suffix_array, rank_windows
from tripmill.llm.units import WordSequences

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
sequences = st.lists(st.integers(2, 4), max_size=80)


@deterministic_settings
@given(sequences)
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, int)).tolist() == expected


@deterministic_settings
@given(sequences, st.integers(1, 40), st.sampled_from([1, 2**28]))
def test_a_rank_counts_the_smaller_windows(symbols, width, scale):
    windows = [symbols[start : start + width] for start in range(len(symbols))]
    expected = [1 + sum(other < window for other in windows) for window in windows]
    assert rank_windows(np.array(symbols, int) * scale, width).tolist() == expected


@deterministic_settings
@given(
    sequences, st.lists(st.integers(2, 9), min_size=1, max_size=4), st.integers(1, 9)
)
def test_an_fm_index_locates_every_occurrence(symbols, phrase, sample_step):
    index = FmIndex(np.array(symbols, int), sample_step)
    rows, counts = index.search(
        np.array(phrase), np.array([0]), np.array([len(phrase)])
    )
    expected = [
        at for at in range(len(symbols)) if symbols[at : at + len(phrase)] == phrase
    ]
    assert sorted(index.locate(concat_ranges(rows, counts))) == expected


@deterministic_settings
@given(sequences, st.integers(1, 12))
def test_matching_statistics_follow_from_the_run_ends(symbols, limit):
    text = [*symbols, 9]
    order = sorted(range(len(text)), key=lambda start: text[start:])
    index = RunLengthIndex.build(np.array(text))
    assert np.repeat(index.symbols, index.lengths).tolist() == [
        text[at - 1] for at in order
    ]

    partners, lengths = index.matching_statistics(np.array(text), limit)
    assert lengths[order[0]] == 0
    for smaller, start in zip(order, order[1:]):
        common = len(commonprefix([text[smaller:], text[start:]]))
        assert (partners[start], lengths[start]) == (smaller, min(common, limit))


def test_copies_add_hardly_any_runs():
    passage = np.random.default_rng(1).integers(1, 27, 500)
    once, often = (
        RunLengthIndex.build(np.append(np.tile(passage, n), 99)) for n in (1, 100)
    )
    assert len(often.symbols) <= len(once.symbols) + 3


@deterministic_settings
@given(st.lists(st.text("ab\0é \t\n\x0b\x1c", max_size=60), min_size=1, max_size=5))
def test_words_are_split_numbered_and_hashed_alike(texts):
    expected = [text.encode().split() for text in texts]
    words = WordSequences(pa.array(["skipped", *texts])[1:])
    numbers, distinct = words.numbered()
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    assert distinct.take(numbers).to_pylist() == [
        word for text in expected for word in text
    ]
    assert (
        len(set(zip(numbers, words.hashes())))
        == len(set(words.hashes()))
        == len(distinct)
    )
    assert words.joined(np.ones(len(words), bool)).to_pylist() == list(
        map(b" ".join, expected)
    )
