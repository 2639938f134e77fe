"""Search a corpus for repeated windows, one block of passages at a time.

``minimisers`` routes all copies of a window to the same group, and a block holds whole groups. Only
skewed (``crowded``) groups are split across blocks. Each such block forwards one copy of every
window, and the search is rerun on the forwarded passages with longer minimisers until no group is
skewed. The result is exact: hashes are only used for partitioning, never to test equality.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.corpus import document_key, text_bytes
from tripmill.llm.minimisers import (
    LOCATION_TYPE,
    RoutingConfig,
    shift_locations,
    find_candidate_passages,
)
from tripmill.llm.units import ByteSequences, WordSequences
from tripmill.storage.workspace import materialize

# Takes a block's passages and the window size. Returns two boolean masks over the units: whether
# the window starting there should be removed, and whether it is the first occurrence in the block.
BlockSearch = Callable[
    [ByteSequences | WordSequences, int], tuple[np.ndarray, np.ndarray]
]

# Small blocks stay in the CPU cache, and three of their ranks can be packed into one sort key.
_BLOCK_UNITS = 60_000

_CORPUS_ORDER = [(field, "ascending") for field in ("id", "hash", "start")]


def find_repeated_spans(
    docs: DataFrame, routing: RoutingConfig, search_fn: BlockSearch
) -> DataFrame:
    """Return the ``key`` and sorted, merged ``removed_spans`` of each document with repeats.

    Spans are unit offsets. ``search_fn`` receives each block's passages in corpus order.
    """
    if not 1 <= routing.minimiser < routing.window or routing.crowd < 2:
        raise ValueError("Need 1 <= minimiser < window and a crowd of at least 2")
    location = document_key().withField("start", F.lit(0)).cast(LOCATION_TYPE)
    passages_df = docs.select(location.alias("place"), text_bytes().alias("content"))
    total_bytes = _total_bytes(passages_df)
    passages_df = passages_df.dropDuplicates(["place"])

    span_dfs = []
    longer_minimiser = (routing.minimiser + 3 * routing.window) // 4
    for minimiser in chain(
        (routing.minimiser, longer_minimiser), repeat(routing.window)
    ):
        candidates_df = find_candidate_passages(
            passages_df, total_bytes, routing._replace(minimiser=minimiser)
        )
        results_df = materialize(_search_blocks(candidates_df, routing, search_fn))
        span_dfs.append(
            results_df.filter(F.isnull("content")).select("place", "length")
        )
        passages_df = results_df.filter(F.isnotnull("content")).select(
            "place", "content"
        )
        total_bytes = _total_bytes(passages_df)
        if not total_bytes:
            break
    return _merge_spans(reduce(DataFrame.union, span_dfs))


def _total_bytes(passages_df: DataFrame) -> int:
    return passages_df.agg(F.sum(F.octet_length("content"))).first()[0] or 0


def _search_blocks(
    candidates_df: DataFrame, routing: RoutingConfig, search_fn: BlockSearch
) -> DataFrame:
    """Return spans to remove (null ``content``) and passages forwarded from skewed groups."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_into_blocks(batches, routing):
            yield from _search_block(block, routing, search_fn)

    sorted_df = candidates_df.repartition("group").sortWithinPartitions(
        "crowded", "group", "place"
    )
    return sorted_df.mapInArrow(
        search_partition, f"place {LOCATION_TYPE}, length int, content binary"
    )


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], routing: RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Split sorted passages into blocks at group boundaries, or every ``crowd`` rows if skewed."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        is_skewed = batch["crowded"].to_numpy(zero_copy_only=False)
        index_in_group = arrays.concat_ranges(
            0, np.diff(arrays.run_offsets(batch["group"].to_numpy()))
        )
        can_split = (
            np.where(is_skewed, index_in_group % routing.crowd, index_in_group) == 0
        )
        split_points = np.flatnonzero(np.append(can_split, True))
        byte_offsets = arrays.to_byte_buffer(batch["content"])[1][split_points]
        chunks = arrays.iter_chunk_slices(
            byte_offsets, _BLOCK_UNITS * routing.units.TYPICAL_SIZE
        )
        blocks = [
            batch[split_points[chunk.start] : split_points[chunk.stop]]
            for chunk in chunks
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _search_block(
    block: pa.RecordBatch, routing: RoutingConfig, search_fn: BlockSearch
) -> Iterator[pa.RecordBatch]:
    block = block.take(pc.sort_indices(block["place"], _CORPUS_ORDER))
    units = routing.units(block["content"])
    lengths = np.diff(units.bounds)
    is_full_window = np.arange(units.bounds[-1]) + routing.window <= np.repeat(
        units.bounds[1:], lengths
    )
    is_skewed = np.repeat(block["crowded"].to_numpy(zero_copy_only=False), lengths)
    is_removed, is_first = search_fn(units, routing.window)

    for window_mask, should_forward in (
        (is_removed, False),
        (is_first & is_skewed, True),
    ):
        starts, ends = arrays.find_true_runs(window_mask & is_full_window)
        ends = ends + routing.window - 1
        row_indices = arrays.segment_ids_at(units.bounds, starts)
        content = (
            units.cut(starts, ends)
            if should_forward
            else pa.nulls(len(row_indices), pa.binary())
        )
        yield pa.record_batch(
            {
                "place": shift_locations(
                    block["place"], row_indices, starts - units.bounds[row_indices]
                ),
                "length": (ends - starts).astype(np.int32),
                "content": content,
            }
        )


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    spans_df = matches_df.select(
        F.struct("place.id", "place.hash").alias("key"),
        "place.start",
        (F.col("place.start") + F.col("length")).alias("end"),
    )
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("removed_spans"))
    )
