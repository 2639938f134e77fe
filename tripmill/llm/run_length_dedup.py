"""Deduplicate long byte substrings with a run-length index, keeping the first occurrence.

Candidate passages are grouped into small, highly repetitive collections. Each is indexed by its
run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled only at run
boundaries (Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text
Searching in BWT-Runs Bounded Space", 2020). Its matching statistics then give the long matches.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.arrays import run_offsets
from tripmill.llm.corpus import (
    join_doc_results,
    spans_or_empty,
    text_bytes,
    remove_spans,
)
from tripmill.llm.minimisers import RoutingConfig
from tripmill.llm.repeats import find_repeated_spans
from tripmill.llm.suffixes import build_suffix_array
from tripmill.llm.units import ByteSequences


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, minimiser: int = 32, crowd: int = 256
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring with an earlier occurrence.

    Occurrences are ordered by document id, then by offset. Substrings are matched against the
    original input, may overlap, and never cross documents. Adds ``removed_spans`` (merged ranges
    of byte offsets into the UTF-8 text) and ``kept_bytes``, which is binary because a span may
    end inside a character. ``minimiser`` and ``crowd`` only affect performance.

    A null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    """
    routing = RoutingConfig(ByteSequences, min_length, minimiser, crowd, chained=True)
    joined_df = join_doc_results(
        docs, find_repeated_spans(docs, routing, _mark_long_matches)
    )
    return joined_df.withColumns(
        {"removed_spans": spans_or_empty("removed_spans"), "kept_bytes": text_bytes()}
    ).withColumn(
        "kept_bytes", remove_spans(F.col("kept_bytes"), F.col("removed_spans"))
    )


class RunLengthIndex(NamedTuple):
    """Run-length encoded BWT: each run's symbol, length, and first and last suffix array entry."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray) -> "RunLengthIndex":
        """Build the index. ``text`` must contain positive symbols and end in a unique sentinel."""
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        offsets = run_offsets(bwt)
        first_rows = offsets[:-1]
        last_rows = offsets[1:] - 1
        return cls(
            bwt[first_rows],
            np.diff(offsets),
            suffix_array[first_rows],
            suffix_array[last_rows],
        )

    def matching_statistics(
        self, text: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each indexed suffix's lexicographic predecessor and their common prefix length.

        Scanning right to left, a match grows by one symbol with each step that stays inside a run.
        From a run's first row it jumps to the last row of the previous run of that symbol. Text is
        only compared at these jumps, so comparisons scale with the number of runs. Lengths are
        capped at ``max_length``.
        """
        size = int(self.lengths.sum())
        symbol_order = np.argsort(self.symbols, kind="stable")
        predecessor_at = np.full(size, -1)
        predecessors = (np.roll(self.last_suffixes[symbol_order], 1) - 1) % size
        predecessor_at[self.first_suffixes[symbol_order] - 1] = predecessors

        jump_positions = np.flatnonzero(predecessor_at >= 0)
        predecessors = predecessor_at[jump_positions]
        gaps = np.diff(jump_positions, prepend=-1)
        match_ends = jump_positions + _common_prefix_lengths(
            text, jump_positions, predecessors, max_length
        )
        positions = np.arange(size)
        lengths = np.minimum(np.repeat(match_ends, gaps) - positions, max_length)
        return np.repeat(predecessors - jump_positions, gaps) + positions, lengths


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    matching = np.flatnonzero(left != right)
    for length in range(max_length):
        shifted = text[length:]
        matching = matching.compress(
            shifted[left[matching]] == shifted[right[matching]]
        )
        lengths[matching] = length + 1
    return lengths


def _mark_long_matches(
    passages: ByteSequences, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link equal substrings into chains and return masks of duplicates and first occurrences."""
    n_passages = len(passages.bounds) - 1
    symbols = passages.data.astype(np.min_scalar_type(256 + n_passages)) + 1
    text = np.insert(symbols, passages.bounds[1:], np.arange(257, 257 + n_passages))
    predecessors, lengths = RunLengthIndex.build(text).matching_statistics(
        text, min_length
    )

    positions = np.arange(len(text))
    roots = np.where(lengths == min_length, predecessors, positions)
    while not np.array_equal(next_roots := roots[roots], roots):
        roots = next_roots
    first_positions = positions.copy()
    np.minimum.at(first_positions, roots, positions)
    is_first = (first_positions[roots] == positions)[text <= 256]
    return ~is_first, is_first
