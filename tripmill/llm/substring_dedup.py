"""Remove long repeated word sequences using super-k-mer partitioning.

Consecutive windows that share a minimiser are packed into one string and shuffled to that
minimiser's bucket, where they are sorted and counted exactly (Deorowicz et al., "KMC 2: Fast and
Resource-Frugal k-mer Counting", 2015).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.corpus import (
    join_doc_results,
    apply_arrow_udf,
    spans_or_empty,
    text_bytes,
    with_struct_fields,
)
from tripmill.llm.minimisers import RoutingConfig
from tripmill.llm.repeats import find_repeated_spans
from tripmill.llm.suffixes import rank_windows
from tripmill.llm.units import WordSequences

_CHUNK_BYTES = 2**20


def remove_repeated_words(
    docs: DataFrame, window: int = 35, minimiser: int = 8, crowd: int = 256
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that occurs more than once.

    All occurrences are removed, including the first and those within the same document. Words are
    split on ASCII whitespace and compared without normalisation. Adds ``removed_spans`` (merged
    ranges of word offsets), ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words
    joined by single spaces). ``minimiser`` and ``crowd`` only affect performance.

    A null text has no words. Ids may be null or duplicated. Rows with the same id and text count
    as one document: they get the same result and are not treated as repeats of each other.
    """
    routing = RoutingConfig(WordSequences, window, minimiser, crowd, chained=False)
    joined_df = join_doc_results(
        docs, find_repeated_spans(docs, routing, _count_windows)
    )
    joined_df = joined_df.withColumn("removed_spans", spans_or_empty("removed_spans"))
    dedup_result = apply_arrow_udf(
        _remove_word_spans,
        "n_words long, n_removed long, kept_text binary",
        F.struct(text_bytes().alias("text"), "removed_spans"),
    )
    return with_struct_fields(joined_df, dedup_result).withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )


def _count_windows(
    super_kmers: WordSequences, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort a bucket's windows and return masks of repeated windows and first occurrences."""
    ranks = rank_windows(super_kmers.numbered()[0] + 1, window)
    window_counts = np.diff(super_kmers.bounds) - window + 1
    starts = arrays.concat_ranges(super_kmers.bounds[:-1], window_counts)
    frequencies = np.bincount(ranks[starts], minlength=len(ranks) + 1)
    first_positions = np.full(len(ranks) + 1, len(ranks))
    np.minimum.at(first_positions, ranks[starts], starts)
    return frequencies[ranks] > 1, first_positions[ranks] == np.arange(len(ranks))


def _remove_word_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        texts, spans = batch.flatten()
        for chunk in arrays.iter_chunk_slices(
            arrays.to_byte_buffer(texts)[1], _CHUNK_BYTES
        ):
            words = WordSequences(texts[chunk])
            doc_offsets = np.repeat(
                words.bounds[:-1], spans[chunk].value_lengths().to_numpy()
            )
            starts, ends = (
                doc_offsets + field.to_numpy()
                for field in spans[chunk].flatten().flatten()
            )
            is_removed = arrays.coverage_mask(starts, ends, len(words))
            yield arrays.to_struct_array(
                n_words=np.diff(words.bounds),
                n_removed=arrays.segment_sums(is_removed, words.bounds),
                kept_text=words.joined(~is_removed),
            )
