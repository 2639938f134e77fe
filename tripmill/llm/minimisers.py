"""Co-locate identical windows of a corpus without shuffling one row per window.

A window's *minimiser* is the minimum hash of its shorter substrings, so identical windows share a
minimiser. Consecutive windows with the same minimiser form a *super-k-mer*. Minimisers are counted
first: a super-k-mer with a unique minimiser cannot contain a duplicate, so its text is dropped.

A minimiser with more than ``crowd`` super-k-mers is a *hot key*, flagged as ``crowded``. Its
records get their own groups wherever that threshold is exceeded, including before the shuffle, so
that no single task receives all records for a frequent minimiser.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm import arrays
from tripmill.llm.corpus import choose_bucket_count
from tripmill.llm.units import ByteSequences, WordSequences

# A passage's document key and its start offset, in units, within that document.
LOCATION_TYPE = "struct<id: long, hash: long, start: int>"

_PART_TYPE = (
    f"place {LOCATION_TYPE}, first int, windows int, group long, crowded boolean"
)

# A super-k-mer without its text. ``label`` holds the minimiser, then the group id once assigned.
_RECORD_DTYPE = np.dtype(
    [
        ("label", "u8"),
        ("hash", "i8"),
        ("id", "i8"),
        ("start", "i4"),
        ("state", "u1"),
        ("windows", "u1"),
        ("first", "i4"),
    ]
)
# Record states: unassigned, assigned to a group, and hot-key marker. A marker replaces assigned
# super-k-mers so that the remaining records with the same minimiser are also treated as hot.
_OPEN, _SETTLED, _NOTICE = range(3)

_MAX_WINDOWS = 255
_CHUNK_UNITS = 2**16
_RECORDS_PER_BATCH = 2**19
_RECORDS_PER_BUCKET = 2**17
_CHAIN_UNITS = 1024


class RoutingConfig(NamedTuple):
    """Settings for grouping windows of ``window`` units by substrings of ``minimiser`` units.

    With ``chained``, minimisers from the same document segment share a group. Duplicates of that
    segment are then shuffled as long passages instead of many overlapping super-k-mers.
    """

    units: type[ByteSequences] | type[WordSequences]
    window: int
    minimiser: int
    crowd: int
    chained: bool


def find_candidate_passages(
    passages: DataFrame, total_bytes: int, routing: RoutingConfig
) -> DataFrame:
    """Trim passages (place, content) to candidate duplicates, adding ``group`` and ``crowded``.

    All occurrences of a window share a group unless its minimiser is hot. ``place`` must be unique.
    """
    density = 2 / (routing.window - routing.minimiser + 2) / routing.units.TYPICAL_SIZE
    num_buckets = choose_bucket_count(
        passages.sparkSession, total_bytes * density, _RECORDS_PER_BUCKET
    )

    def map_to_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        super_kmers = (
            _extract_super_kmers(chunk, routing)
            for chunk in _split_batches(batches, routing)
        )
        for records in arrays.coalesce_arrays(super_kmers, _RECORDS_PER_BATCH):
            yield _pack_buckets(*_assign_hot_groups(records, routing), num_buckets)

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_bucket(batches, routing)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _slice_passages(chunk, routing)
            for chunk in _split_batches(batches, routing)
        )

    part = F.struct("first", "windows", "group", "crowded")
    parts = (
        # Sort deterministically so that a retried task assigns the same hot-key groups.
        passages.sortWithinPartitions("place")
        .mapInArrow(map_to_buckets, "bucket long, records binary")
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, _PART_TYPE)
        .groupBy("place")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
    )
    return passages.join(parts, "place").mapInArrow(
        extract_candidates,
        f"place {LOCATION_TYPE}, content binary, group long, crowded boolean",
    )


def shift_locations(
    locations: pa.StructArray, rows: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the locations at indices ``rows``, with ``start`` advanced by ``offsets`` units."""
    doc_id, text_hash, start = locations.take(rows).flatten()
    return arrays.to_struct_array(
        id=doc_id, hash=text_hash, start=(start.to_numpy() + offsets).astype(np.int32)
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], routing: RoutingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = arrays.to_byte_buffer(batch["content"])[1]
        for row_slice in arrays.iter_chunk_slices(
            offsets, _CHUNK_UNITS * routing.units.TYPICAL_SIZE
        ):
            yield batch[row_slice]


def _extract_super_kmers(
    passages: pa.RecordBatch, routing: RoutingConfig
) -> np.ndarray:
    """Return one record per super-k-mer. All windows within a super-k-mer are distinct."""
    units = routing.units(passages["content"])
    hashes = arrays.rolling_hashes(units.hashes(), routing.minimiser)
    minimisers = arrays.rolling_min(
        hashes, min(routing.window - routing.minimiser + 1, _MAX_WINDOWS)
    )
    max_ends = units.bounds[1:] - routing.window + 1

    # A super-k-mer also ends when its minimiser leaves the window, even if an equal hash follows.
    is_start = np.ones(len(minimisers), bool)
    is_start[1:] = (minimisers[1:] != minimisers[:-1]) | (
        hashes[: len(minimisers)] == minimisers
    )[:-1]
    is_start[units.bounds[units.bounds < len(minimisers)]] = True
    starts = np.flatnonzero(is_start)
    rows = arrays.segment_ids_at(units.bounds, starts)
    windows = (
        np.minimum(np.append(starts, len(minimisers))[1:], max_ends[rows]) - starts
    )
    starts = starts[windows > 0]
    rows = rows[windows > 0]
    windows = windows[windows > 0]

    records = np.zeros(len(starts), _RECORD_DTYPE)
    records["label"] = arrays.mix64(minimisers[starts])
    records["first"], records["windows"] = starts - units.bounds[rows], windows
    for field in ("id", "hash", "start"):
        records[field] = passages["place"].field(field).to_numpy()[rows]
    return records


def _assign_hot_groups(
    records: np.ndarray, routing: RoutingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Assign groups to hot-key records and return (assigned, pending).

    The pending records are sorted by minimiser and include one marker per hot key.
    """
    records = records.take(np.argsort(records["label"]))
    offsets = arrays.run_offsets(records["label"])
    sizes = np.diff(offsets)
    is_hot = np.repeat(sizes > routing.crowd, sizes)
    assigned = _assign_groups(records.compress(is_hot), routing)
    marker_indices = offsets[:-1][sizes > routing.crowd]
    records["state"][marker_indices], is_hot[marker_indices] = _NOTICE, False
    return assigned, records.compress(~is_hot)


def _assign_groups(records: np.ndarray, routing: RoutingConfig) -> np.ndarray:
    """Assign each minimiser's records a group id derived from their minimum document segment id.

    Very hot keys are salted by document into groups that still average at least ``crowd`` records.
    """
    records = records.compress(records["state"] == _OPEN)
    offsets = arrays.run_offsets(records["label"])
    sizes = np.diff(offsets)
    segment_ids = (
        records["hash"] + (records["start"] + records["first"]) // _CHAIN_UNITS
    )
    num_salts = 2 ** np.log2(np.maximum(sizes // routing.crowd, 1)).astype(np.int64)
    groups = np.repeat(np.minimum.reduceat(segment_ids, offsets[:-1]), sizes)
    groups = (groups + (records["hash"] % np.repeat(num_salts, sizes) << 32)).view(
        np.uint64
    )
    records["label"] = groups if routing.chained else groups ^ records["label"]
    records["state"] = _SETTLED
    return records


def _pack_buckets(
    assigned: np.ndarray, pending: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack records into one row per bucket.

    Assigned records do not need to be co-located, so they are bucketed by document.
    """
    bucket_ids = (
        np.concatenate((assigned["hash"].view(np.uint64), pending["label"]))
        % num_buckets
    )
    order = np.argsort(bucket_ids)
    records = np.concatenate((assigned, pending)).take(order)
    bucket_ids = bucket_ids[order]
    offsets = arrays.run_offsets(bucket_ids)
    packed = arrays.to_binary_array(
        records.view(np.uint8), offsets * _RECORD_DTYPE.itemsize
    )
    return pa.record_batch(
        {"bucket": bucket_ids[offsets[:-1]].view(np.int64), "records": packed}
    )


def _count_bucket(
    batches: Iterator[pa.RecordBatch], routing: RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Group super-k-mers that share a minimiser. Hot keys are flushed early to bound memory."""
    pending = np.empty(0, _RECORD_DTYPE)
    unpacked = (
        arrays.to_byte_buffer(batch["records"])[0].view(_RECORD_DTYPE)
        for batch in batches
    )
    for records in arrays.coalesce_arrays(unpacked, _RECORDS_PER_BATCH):
        has_group = records["state"] == _SETTLED
        assigned, pending = _assign_hot_groups(
            np.concatenate((pending, records.compress(~has_group))), routing
        )
        yield _to_parts_batch(
            np.concatenate((records.compress(has_group), assigned)), crowded=True
        )

    offsets = arrays.run_offsets(pending["label"])
    sizes = np.diff(offsets)
    has_marker = arrays.segment_sums(pending["state"] == _NOTICE, offsets) > 0
    for mask, crowded in ((has_marker, True), (~has_marker & (sizes > 1), False)):
        yield _to_parts_batch(
            _assign_groups(pending.compress(np.repeat(mask, sizes)), routing), crowded
        )


def _to_parts_batch(records: np.ndarray, crowded: bool) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "place": arrays.to_struct_array(
                id=records["id"], hash=records["hash"], start=records["start"]
            ),
            "first": records["first"],
            "windows": records["windows"].astype(np.int32),
            "group": records["label"].view(np.int64),
            "crowded": np.full(len(records), crowded),
        }
    )


def _slice_passages(passages: pa.RecordBatch, routing: RoutingConfig) -> pa.RecordBatch:
    """Extract the text of each assigned part, merging adjacent parts in the same group."""
    units = routing.units(passages["content"])
    parts = passages["parts"].flatten().flatten()
    first, windows, group, crowded = (
        field.to_numpy(zero_copy_only=False) for field in parts
    )
    rows = arrays.segment_ids(passages["parts"].value_lengths().to_numpy())
    starts = units.bounds[rows] + first
    ends = starts + windows

    is_boundary = (
        (starts[1:] != ends[:-1])
        | (group[1:] != group[:-1])
        | (crowded[1:] != crowded[:-1])
    )
    is_start = np.append(True, is_boundary)
    is_end = np.append(is_boundary, True)
    return pa.record_batch(
        {
            "place": shift_locations(
                passages["place"], rows[is_start], first[is_start]
            ),
            "content": units.cut(starts[is_start], ends[is_end] + routing.window - 1),
            "group": group[is_start],
            "crowded": crowded[is_start],
        }
    )
