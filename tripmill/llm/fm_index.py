"""An FM-index with vectorised search over a batch of phrases.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications", 2000. The wavelet
tree is laid out level by level, as in Claude and Navarro, "The Wavelet Matrix", 2012.
"""

import numpy as np

from tripmill.llm.arrays import lengths_to_offsets
from tripmill.llm.suffixes import build_suffix_array

_LOW_BIT_MASKS = np.array([2**bit - 1 for bit in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._bytes = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed = np.packbits(bits, bitorder="little")
        self._bytes[: len(packed)] = packed
        self._words = self._bytes.view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._bytes[positions >> 3] >> (positions & 7)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        lower_bits = self._words[word_idx] & _LOW_BIT_MASKS[positions & 63]
        return self._before[word_idx] + np.bitwise_count(lower_bits)


class WaveletTree:
    """A symbol sequence stored as one bit vector per symbol bit.

    Symbols are partitioned on the least significant bit first, so the leaves are in symbol order.
    A descent therefore ends at the number of smaller symbols plus the symbol's rank, which is the
    FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaf level, following ``symbols`` or, by default, those stored."""
        for bit, level in enumerate(self._levels):
            is_set = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(is_set, level.zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An FM-index over symbols >= 2 that samples every ``sample_step``-th suffix position."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        text = np.append(symbols.astype(np.int32), np.int32(1))
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_step == 0
        self._size = len(text)
        self._top_symbol = text.max()
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for phrases given as ranges of ``symbols``.

        Returns each phrase's first suffix array row and its number of matches.
        """
        symbols = np.where(symbols > self._top_symbol, 0, symbols)
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active, suffix_length = np.flatnonzero(lengths), 0
        while len(active):
            suffix_length += 1
            prev_symbols = symbols[starts[active] + lengths[active] - suffix_length]
            low[active] = self._transform.descend(low[active], prev_symbols)
            high[active] = self._transform.descend(high[active], prev_symbols)
            active = active[
                (low[active] < high[active]) & (lengths[active] > suffix_length)
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(rows):
            sampled = self._sampled.get(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._transform.descend(rows[~sampled])
            steps += 1
        return positions
