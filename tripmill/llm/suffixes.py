"""Exact sorting of the windows and suffixes of a sequence, by prefix doubling.

See Manber and Myers, "Suffix Arrays: A New Method for On-Line String Searches", 1993.
"""

import numpy as np


def rank_windows(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Return the 1-based lexicographic rank of the window at each position. Ties share a rank.

    Symbols must be positive. Windows that extend past the end are zero-padded.
    """
    size = len(symbols)
    ranks = np.append(symbols.astype(np.int64), 0).view(np.uint64)
    tied_positions = np.arange(size)
    row_numbers = np.arange(1, size + 1, dtype=np.uint64)
    prefix_len = 1
    while len(tied_positions):
        tied_positions, keys, prefix_len = _extend_prefix_sort(
            ranks, tied_positions, prefix_len, window_size
        )
        is_run_start = np.ones(len(keys) + 1, bool)
        is_run_start[1:-1] = keys[1:] != keys[:-1]
        ranks[tied_positions] = np.maximum.accumulate(row_numbers * is_run_start[:-1])
        if prefix_len >= window_size:
            break
        still_tied = np.flatnonzero(~(is_run_start[:-1] & is_run_start[1:]))
        tied_positions = tied_positions[still_tied]
        row_numbers = row_numbers[still_tied]
    return ranks[:size].view(np.int64)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be positive."""
    positions = np.empty(len(symbols), np.int64)
    positions[rank_windows(symbols, len(symbols)) - 1] = np.arange(len(symbols))
    return positions


def _extend_prefix_sort(
    ranks: np.ndarray, positions: np.ndarray, prefix_len: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort positions by a longer prefix, packing ranks of ``prefix_len`` symbols into 64-bit keys.

    Returns the sorted positions, their keys, and the new prefix length.
    """
    rank_bits = int(ranks.max()).bit_length()
    position_bits = (len(ranks) - 1).bit_length()
    ranks_per_key = max((64 - position_bits) // rank_bits, 2)
    new_prefix_len = min(ranks_per_key * prefix_len, window_size)
    keys = ranks[positions]
    for offset in range(prefix_len, new_prefix_len, prefix_len):
        keys <<= rank_bits
        keys |= ranks.take(
            positions + min(offset, new_prefix_len - prefix_len), mode="clip"
        )
    if ranks_per_key * rank_bits + position_bits > 64:
        order = np.argsort(keys)
        return positions[order], keys[order], new_prefix_len
    # Packing the position into the key and sorting in place is several times faster than argsort.
    keys <<= position_bits
    keys |= positions.view(np.uint64)
    keys.sort()
    return (
        (keys & (2**position_bits - 1)).view(np.int64),
        keys >> position_bits,
        new_prefix_len,
    )
