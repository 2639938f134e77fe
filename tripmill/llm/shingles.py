"""Column expressions over the word shingles of texts.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
yields a single shingle of all its words, and a text with no words yields none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.corpus import apply_arrow_udf
from tripmill.llm.suffixes import rank_windows
from tripmill.llm.units import BY_SPACE_LOWERED, WordSequences

_CHUNK_BYTES = 2**18


def bottom_k_sketch(text: Column, shingle_size: int, k: int | None = None) -> Column:
    """Return the ``size`` of a text's shingle set and its ``k`` smallest 64-bit ``hashes``, sorted."""

    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in arrays.split_batches(batches, _CHUNK_BYTES):
            words = WordSequences(texts, BY_SPACE_LOWERED)
            padded, starts, counts = _pad_for_shingling(
                words.hashes(), words.bounds, shingle_size
            )
            hashes = arrays.rolling_hashes(padded, shingle_size).view(np.int64)
            hash_sets = [
                _deduplicate_sorted(hashes[start:end])
                for start, end in zip(starts, starts + counts)
            ]
            sketches = [values[:k] for values in hash_sets]
            yield arrays.to_struct_array(
                size=np.array([len(values) for values in hash_sets]),
                hashes=arrays.to_list_array(
                    np.concatenate(sketches),
                    arrays.lengths_to_offsets(list(map(len, sketches))),
                ),
            )

    return apply_arrow_udf(compute_sketches, "size long, hashes array<long>", text)


def count_common_shingles(left: Column, right: Column, shingle_size: int) -> Column:
    """Count the distinct shingles shared by two texts, using exact word comparison."""

    def count_intersections(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            left_texts, right_texts = batch.flatten()
            offsets = (
                arrays.to_byte_buffer(left_texts)[1]
                + arrays.to_byte_buffer(right_texts)[1]
            )
            for chunk in arrays.iter_chunk_slices(offsets, _CHUNK_BYTES):
                yield pa.array(
                    _count_common(left_texts[chunk], right_texts[chunk], shingle_size)
                )

    return apply_arrow_udf(
        count_intersections, "long", F.struct(left.alias("left"), right.alias("right"))
    )


def _count_common(
    left_texts: pa.Array, right_texts: pa.Array, shingle_size: int
) -> np.ndarray:
    words = WordSequences(pa.concat_arrays([left_texts, right_texts]), BY_SPACE_LOWERED)
    padded, starts, counts = _pad_for_shingling(
        words.numbered()[0] + 2, words.bounds, shingle_size
    )
    ranks = rank_windows(padded, shingle_size)[arrays.concat_ranges(starts, counts)]
    sides, pair_ids = np.divmod(arrays.segment_ids(counts), len(left_texts))
    keys = np.sort(pair_ids << 33 | ranks << 1 | sides)
    is_common = keys[1:] ^ keys[:-1] == 1
    return np.bincount(keys[1:][is_common] >> 33, minlength=len(left_texts))


def _pad_for_shingling(
    symbols: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Right-pad each text and return the padded symbols, start offsets and shingle counts."""
    padded = np.insert(symbols, np.repeat(offsets[1:], shingle_size - 1), 1)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + (shingle_size - 1) * np.arange(len(lengths))
    return padded, starts, np.maximum(lengths - shingle_size + 1, lengths > 0)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[arrays.run_offsets(values)[:-1]]
