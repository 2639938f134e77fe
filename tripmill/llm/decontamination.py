"""Find benchmark passages in training documents with an FM-index per shard.

Each task splits its documents into shards, indexes the words of each shard and searches the index
for benchmark phrases. The documents are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.corpus import (
    SPANS_TYPE,
    apply_arrow_udf,
    text_bytes,
    with_struct_fields,
    remove_spans,
)
from tripmill.llm.fm_index import FmIndex
from tripmill.llm.ordering import with_running_total, uniform
from tripmill.llm.units import BY_PUNCTUATION_LOWERED, WordSequences
from tripmill.storage.workspace import materialize

_HITS_TYPE = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, removed_spans {SPANS_TYPE},"
    " item_ids array<string>"
)
_ABSENT, _SEPARATOR, _FIRST_WORD = 0, 2, 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = 2**21,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Flag the words in each document that are part of a benchmark phrase match.

    A phrase is ``window`` consecutive words of an item (item_id, text), or all words of a shorter
    item. Words are runs of ASCII letters, digits and other scripts' characters; A-Z is lowercased.
    Adds ``n_words``, ``n_hit``, the merged ``hit_spans`` (word offsets) and ``removed_spans`` (byte
    offsets), ``kept_text`` with those spans removed, the sorted ``item_ids`` as strings, and
    ``contaminated``: true if at least one word and at least ``min_hit_percent`` of words match.

    The benchmark's size is computed eagerly, and it is broadcast in blocks of ``block_bytes``. Each
    block requires a pass over the documents. A document is never split, so one may exceed
    ``shard_bytes``.

    Each row's result depends only on its own text, and null text has no words. Benchmark rows with
    the same id count as one item, and a null id is treated as the empty string.
    """
    no_hits = {
        "hit_spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    hits = docs.withColumns(no_hits)
    broadcast_items = None
    for block in _split_benchmark(benchmark, block_bytes):
        if broadcast_items:
            hits = materialize(hits)
            broadcast_items.destroy()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(block.toArrow())
        hits = _merge_block_hits(hits, broadcast_items, window, shard_bytes)
    n_hit = F.col("n_hit")
    return hits.withColumns(
        {
            "kept_text": remove_spans(text_bytes(), F.col("removed_spans")).cast(
                "string"
            ),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * F.col("n_words")),
        }
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks that may exceed ``block_bytes`` by less than one item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), text_bytes().alias("text"))
    size = F.octet_length("item_id") + F.octet_length("text") + 8
    count, total_bytes = items.agg(F.count("*"), F.sum(size)).first()
    if not count or total_bytes <= block_bytes:
        return [items]
    offsets_df = with_running_total(
        items, "before", count, uniform(0, "item_id", "text"), weight=size
    )
    blocks_df = materialize(
        offsets_df.withColumn("block", F.floor(F.col("before") / block_bytes))
    )
    block_ids = range((total_bytes - 1) // block_bytes + 1)
    return [
        blocks_df.filter(F.col("block") == block).select(items.columns)
        for block in block_ids
    ]


def _merge_block_hits(
    docs: DataFrame, items: Broadcast, window: int, shard_bytes: int
) -> DataFrame:
    """Search for one block of benchmark items and merge its hits with the existing ones."""

    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        phrases = _BenchmarkPhrases(items.value, window)
        for batch in batches:
            for shard in arrays.iter_chunk_slices(
                arrays.to_byte_buffer(batch.field("text"))[1], shard_bytes
            ):
                yield _search_shard(phrases, *batch[shard].flatten())

    udf_input = F.struct(text_bytes().alias("text"), "hit_spans", "item_ids")
    return with_struct_fields(
        docs, apply_arrow_udf(search_batches, _HITS_TYPE, udf_input)
    )


class _BenchmarkPhrases:
    """Benchmark phrases, stored as ranges over the items' words."""

    def __init__(self, items: pa.Table, window: int):
        words = WordSequences(items["text"].combine_chunks(), BY_PUNCTUATION_LOWERED)
        self._words, self._vocabulary = words.numbered()
        word_counts = np.diff(words.bounds)
        phrase_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        self.starts = arrays.concat_ranges(words.bounds[:-1], phrase_counts)
        self.lengths = np.repeat(np.minimum(word_counts, window), phrase_counts)
        self.item_ids = items["item_id"].take(arrays.segment_ids(phrase_counts))

    def search(self, index: FmIndex, vocabulary: pa.Array) -> pa.Table:
        """Return each distinct matching phrase's first index row, count, length and item ids."""
        word_to_symbol = pc.add(pc.index_in(self._vocabulary, vocabulary), _FIRST_WORD)
        symbols = word_to_symbol.fill_null(_ABSENT).to_numpy()[self._words]
        cum_oov = arrays.lengths_to_offsets(symbols == _ABSENT)
        in_vocab = np.flatnonzero(
            cum_oov[self.starts] == cum_oov[self.starts + self.lengths]
        )
        lengths = self.lengths[in_vocab]
        rows, counts = index.search(symbols, self.starts[in_vocab], lengths)
        results = pa.table(
            {
                "row": rows,
                "count": counts,
                "length": lengths,
                "item": self.item_ids.take(in_vocab),
            }
        )
        grouped = results.filter(counts > 0).group_by(
            ["row", "count", "length"], use_threads=False
        )
        return grouped.aggregate([("item", "distinct")])


def _search_shard(
    phrases: _BenchmarkPhrases,
    texts: pa.Array,
    prev_spans: pa.Array,
    prev_item_ids: pa.Array,
) -> pa.Array:
    words = WordSequences(texts, BY_PUNCTUATION_LOWERED)
    word_ids, vocabulary = words.numbered()
    index = FmIndex(np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _SEPARATOR))
    matches = phrases.search(index, vocabulary)

    counts = matches["count"].to_numpy()
    phrase_idx = arrays.segment_ids(counts)
    positions = index.locate(arrays.concat_ranges(matches["row"].to_numpy(), counts))
    doc_idx = arrays.segment_ids_at(words.bounds + np.arange(len(texts) + 1), positions)
    starts = positions - doc_idx
    hit_mask = arrays.coverage_mask(
        starts, starts + matches["length"].to_numpy()[phrase_idx], len(words)
    )

    doc_starts = np.repeat(words.bounds[:-1], prev_spans.value_lengths().to_numpy())
    prev_starts, prev_ends = (
        field.to_numpy() for field in prev_spans.flatten().flatten()
    )
    hit_mask[
        arrays.concat_ranges(doc_starts + prev_starts, prev_ends - prev_starts)
    ] = True

    item_ids = [set(ids) for ids in prev_item_ids.to_pylist()]
    phrase_item_ids = matches["item_distinct"].to_pylist()
    for doc, phrase in set(zip(doc_idx.tolist(), phrase_idx.tolist())):
        item_ids[doc].update(phrase_item_ids[phrase])
    return arrays.to_struct_array(
        n_words=np.diff(words.bounds),
        n_hit=arrays.segment_sums(hit_mask, words.bounds),
        **_merge_hit_spans(words, hit_mask),
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
    )


def _merge_hit_spans(words: WordSequences, hit_mask: np.ndarray) -> dict[str, pa.Array]:
    """Merge each document's consecutive matched words into spans, as word and byte offsets."""
    padded_offsets = words.bounds + np.arange(len(words.bounds))
    starts, ends = arrays.find_true_runs(np.insert(hit_mask, words.bounds[1:], False))
    doc_idx = arrays.segment_ids_at(padded_offsets, starts)
    list_offsets = np.searchsorted(starts, padded_offsets)

    def to_span_lists(start: np.ndarray, end: np.ndarray) -> pa.Array:
        spans = arrays.to_struct_array(
            start=start.astype(np.int32), end=end.astype(np.int32)
        )
        return arrays.to_list_array(spans, list_offsets)

    doc_starts = padded_offsets[doc_idx]
    return {
        "hit_spans": to_span_lists(starts - doc_starts, ends - doc_starts),
        "removed_spans": to_span_lists(
            *words.byte_spans(doc_idx, starts - doc_idx, ends - doc_idx)
        ),
    }
