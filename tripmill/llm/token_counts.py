"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately changes the tokens at their boundaries, so the counts would not sum to
the document total. Instead, token character spans are joined with section spans.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.corpus import apply_arrow_udf, with_struct_fields
from tripmill.llm.vocabularies import ByteBPEVocabulary, BroadcastVocabulary

ALLOCATION_RULES = ("first", "last", "majority")

_CHUNK_BYTES = 2**18
_SECTION_TYPE = "struct<start: long, end: long, n_tokens: long, n_crossing: long>"
_COUNTS_TYPE = f"n_tokens long, sections array<{_SECTION_TYPE}>"


def split_sentences(text_col: str = "text") -> Column:
    """Split text after each newline and after each space that follows '.', '!' or '?'."""
    return F.regexp_extract_all(
        text_col, F.lit(r"(?s)(?=.)(?:[^.!?\n]++|[.!?](?! ))*+(?:. |\n)?"), 0
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary_path: str = "byte_bpe_50k.tiktoken",
    rule: str = "majority",
) -> DataFrame:
    """Add each document's ``n_tokens`` and a per-section breakdown in ``sections``.

    A document is the concatenation of an array of strings, such as ``split_sentences()`` or
    ``F.array("title", "body")``. Each section gets ``start`` and ``end`` character offsets,
    ``n_tokens``, and the number of those tokens that overlap another section (``n_crossing``).
    ``rule`` assigns such a token to the section containing its ``first`` character, its ``last``
    character, or the ``majority`` of its characters (ties go to the earliest section). Section
    counts sum to the document total.

    Null sections are treated as empty, and a null array has no sections or tokens. Special tokens
    are encoded as plain text, and invalid UTF-8 is replaced with U+FFFD. Rows are counted
    independently.
    """
    broadcast_vocab = BroadcastVocabulary(docs.sparkSession, vocabulary_path)
    if rule not in ALLOCATION_RULES or broadcast_vocab.kind is not ByteBPEVocabulary:
        raise ValueError(
            f"Need a .tiktoken vocabulary and a rule from {ALLOCATION_RULES}"
        )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = broadcast_vocab.open()
        for batch in batches:
            doc_offsets = arrays.lengths_to_offsets(batch.value_lengths().to_numpy())
            byte_bounds = arrays.to_byte_buffer(batch.flatten())[1][doc_offsets]
            for chunk_slice in arrays.iter_chunk_slices(byte_bounds, _CHUNK_BYTES):
                yield _count_chunk(batch[chunk_slice], vocabulary, rule)

    texts = F.coalesce(sections, F.array().cast("array<string>"))
    valid_texts = F.transform(
        texts, lambda text: F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )
    return with_struct_fields(
        docs, apply_arrow_udf(count_batch_tokens, _COUNTS_TYPE, valid_texts)
    )


def _count_chunk(
    documents: pa.Array, vocabulary: ByteBPEVocabulary, rule: str
) -> pa.Array:
    """Count a chunk's tokens using chunk-relative offsets. Tokens never span documents."""
    sections = documents.flatten()
    tokens = [
        vocabulary.encode(text) for text in pc.binary_join(documents, "").to_pylist()
    ]
    token_bounds = arrays.lengths_to_offsets(
        vocabulary.token_bytes[np.concatenate(tokens)]
    )
    # A token containing part of a multi-byte character spans that whole character.
    cumulative_chars = np.cumsum(
        arrays.to_byte_buffer(sections)[0] & 0xC0 != 0x80, dtype=np.int32
    )
    starts = cumulative_chars[token_bounds[:-1]] - 1
    ends = cumulative_chars[token_bounds[1:] - 1]

    section_bounds = arrays.lengths_to_offsets(pc.utf8_length(sections).to_numpy())
    section_ids, crossing = _allocate_tokens(starts, ends, section_bounds, rule)

    section_counts = documents.value_lengths().to_numpy()
    doc_offsets = arrays.lengths_to_offsets(section_counts)
    doc_starts = np.repeat(section_bounds[doc_offsets[:-1]], section_counts)
    section_stats = arrays.to_struct_array(
        start=section_bounds[:-1] - doc_starts,
        end=section_bounds[1:] - doc_starts,
        n_tokens=np.bincount(section_ids, minlength=len(sections)),
        n_crossing=np.bincount(section_ids[crossing], minlength=len(sections)),
    )
    return arrays.to_struct_array(
        n_tokens=np.array(list(map(len, tokens))),
        sections=arrays.to_list_array(section_stats, doc_offsets),
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, section_bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of tokens that cross a section boundary."""
    section_by_char = arrays.segment_ids(np.diff(section_bounds))
    first = section_by_char[starts]
    last = section_by_char[ends - 1]
    crossing = np.flatnonzero(first != last)
    if rule != "majority":
        return (first if rule == "first" else last), crossing

    n_spanned = last[crossing] - first[crossing] + 1
    token_idx = np.repeat(crossing, n_spanned)
    section_idx = arrays.concat_ranges(first[crossing], n_spanned)
    overlap = np.minimum(ends[token_idx], section_bounds[section_idx + 1])
    overlap -= np.maximum(starts[token_idx], section_bounds[section_idx])
    overlap_order = np.lexsort((-overlap, token_idx))
    first[crossing] = section_idx[
        overlap_order[arrays.lengths_to_offsets(n_spanned)[:-1]]
    ]
    return first, crossing
