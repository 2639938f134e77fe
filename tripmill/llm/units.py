"""Represent a chunk of texts as a flat sequence of bytes or words."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    mix64,
    concat_ranges,
    find_true_runs,
)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    return re.sub(separator_pattern, b" ", bytes(range(256)))


# Byte translation tables that map separators to spaces. The LOWERED variants also lowercase A-Z.
BY_SPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
BY_SPACE_LOWERED = BY_SPACE.lower()
BY_PUNCTUATION_LOWERED = _build_translation_table(rb"[^0-9A-Za-z\x80-\xFF]").lower()

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class ByteSequences:
    """The concatenated bytes of a chunk of texts. ``bounds`` holds each text's byte offsets."""

    TYPICAL_SIZE = 1

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = to_byte_buffer(texts)

    def hashes(self) -> np.ndarray:
        return self.data.astype(np.uint64)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return _slice_bytes(self.data, starts, ends)


class WordSequences:
    """The words in a chunk of texts. ``bounds`` holds each text's word offsets.

    Words are stored in a packed buffer, each followed by exactly one space.
    """

    TYPICAL_SIZE = 6

    def __init__(self, texts: pa.Array, translation_table: bytes = BY_SPACE):
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b" "
        )
        data, self._text_bounds = to_byte_buffer(space_terminated)
        data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        keep_mask = data != ord(" ")
        self._starts, self._ends = find_true_runs(keep_mask)
        keep_mask[self._ends] = True
        self._packed = data[keep_mask]
        self._offsets = lengths_to_offsets(self._ends - self._starts + 1)
        self.bounds = np.searchsorted(self._starts, self._text_bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their indices and the distinct words."""
        encoded = to_binary_array(self._packed, self._offsets).dictionary_encode()
        return encoded.indices.to_numpy(), pc.binary_slice(encoded.dictionary, 0, -1)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Unlike a dictionary index, it is stable across chunks."""
        padded = np.concatenate((self._packed, np.zeros(8, np.uint8)))
        uint64_windows = np.ndarray(len(self._packed), "<u8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
            )

        starts = self._offsets[:-1]
        lengths = self._ends - self._starts
        hashes = hash_blocks(starts, lengths) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        block_offsets = 8 * concat_ranges(1, n_extra_blocks)
        block_hashes = hash_blocks(
            starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        )
        np.add.at(hashes, word_idx, mix64(block_hashes + block_offsets.view(np.uint64)))
        return hashes

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each range, joined by single spaces."""
        byte_starts = self._offsets[starts]
        return _slice_bytes(
            self._packed, byte_starts, np.maximum(self._offsets[ends] - 1, byte_starts)
        )

    def joined(self, word_mask: np.ndarray) -> pa.Array:
        """Return each text's words selected by ``word_mask``, joined by single spaces."""
        sizes = np.diff(self._offsets)
        bounds = lengths_to_offsets(sizes * word_mask)[self.bounds]
        return pc.binary_slice(
            to_binary_array(self._packed[np.repeat(word_mask, sizes)], bounds), 0, -1
        )

    def byte_spans(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word range within its source text."""
        text_starts = self._text_bounds[text_indices]
        return self._starts[starts] - text_starts, self._ends[ends - 1] - text_starts


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    content = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array([content[start:end] for start, end in spans], pa.binary())
