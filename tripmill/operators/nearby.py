"""Aggregated range and as-of self-joins of each group's events, without materializing pairs.

With a tolerance of R seconds, two events are always in range if their timestamps, truncated to the
second, are less than R apart, and never if they are more. Sub-second precision only matters within
the same second and between seconds exactly R apart. Both operators therefore run in two stages:

1. Compare events within *lanes* (every R-th second of a time block), then aggregate per second.
2. Combine the per-second aggregates within each block.

A window partition therefore holds twelve seconds of a group's events, or one row per second of a
block, even if a large part of the table falls into one group within a few minutes.

The as-of join needs these stages only for such skewed blocks. It first resolves every other block
with a single window and reduces it to one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmill.functions.numbers import floor_to_multiple
from tripmill.functions.times import MICROS_PER_SECOND
from tripmill.operators.joins import split_hot_keys
from tripmill.session import get_shuffle_partitions

# Block length as a multiple of the tolerance, chosen so that few events lie near a boundary.
_WINDOWS_PER_BLOCK = 12


def count_close_pairs(
    df: DataFrame, keys: Sequence[str], time_col: str, seconds: int
) -> DataFrame:
    """Count the unordered pairs of a group's rows that are at most ``seconds`` apart.

    Returns partial sums per group: ``rows``, ``pairs`` and ``paired`` (rows in at least one pair).
    """
    tolerance = seconds * MICROS_PER_SECOND
    ts = F.col("at")
    second = F.col("second")
    row_count = F.col("rows")

    with_micros = df.select(*keys, F.unix_micros(time_col).alias("at"))
    lane_window = Window.partitionBy("lane", *keys).orderBy(ts)
    prior_in_lane = (
        F.row_number().over(lane_window)
        - 1
        - _running_sum(F.lit(1), lane_window, -tolerance - 1)
    )
    by_second = (
        _assign_lanes(
            _replicate_to_blocks(with_micros, tolerance, (-tolerance, tolerance)),
            tolerance,
        )
        .withColumns(
            {
                "earlier": prior_in_lane,
                "followed": F.lead(ts).over(lane_window) - ts <= tolerance,
            }
        )
        .groupBy("lane", *keys, "block", second)
        .agg(
            F.count("*").alias("rows"),
            F.sum("earlier").alias("pairs"),
            F.count_if((F.col("earlier") > 0) | F.col("followed")).alias("paired"),
        )
    )

    block_window = Window.partitionBy("block", *keys).orderBy(second)
    prior_count = _running_sum(row_count, block_window, -1) - _running_sum(
        row_count, block_window, -tolerance
    )
    has_neighbour = (prior_count > 0) | (
        F.lead(second).over(block_window) - second < tolerance
    )
    metrics = {
        "pairs": F.col("pairs") + row_count * prior_count,
        "paired": F.when(has_neighbour, row_count).otherwise(F.col("paired")),
    }
    return _drop_block_replicas(by_second.withColumns(metrics), tolerance).select(
        *keys, row_count, *metrics
    )


def match_next_target(events: DataFrame, key: str, max_seconds: int) -> DataFrame:
    """As-of join each non-target event (key, ``time``, ``is_target``) to the next target.

    The match is the group's first strictly later target, if it is within ``max_seconds``. Returns
    partial sums per group: ``waiting`` events, ``matched`` events, and total wait in ``seconds``.
    """
    tolerance = max_seconds * MICROS_PER_SECOND
    ts = F.col("at")
    waiting = F.col("waiting")
    target = F.col("next_target")
    second_end = F.col("second") + MICROS_PER_SECOND

    with_micros = events.select(key, F.unix_micros("time").alias("at"), "is_target")
    lane_window = Window.partitionBy("lane", key).orderBy(ts.desc())
    matched_in_lane = F.when(target - ts <= tolerance, waiting).otherwise(0)
    seconds_in_lane = _total_seconds(ts, target, matched_in_lane)
    by_second = (
        _assign_lanes(_match_sparse_blocks(with_micros, key, tolerance), tolerance)
        .withColumn("target", F.when(F.col("is_target"), ts))
        .withColumn("next_target", _next_target(lane_window))
        .groupBy("lane", key, "block", "second")
        .agg(
            F.min("target").alias("target"),
            F.sum(waiting).alias("waiting"),
            F.sum(F.col("matched") + matched_in_lane).alias("matched"),
            F.sum(F.coalesce("seconds", seconds_in_lane)).alias("seconds"),
            F.sum(F.when(target < second_end, 0).otherwise(waiting)).alias(
                "still_waiting"
            ),
            F.sum(_total_seconds(ts, F.least(target, second_end), waiting)).alias(
                "seconds_so_far"
            ),
        )
    )

    block_window = Window.partitionBy("block", key).orderBy(F.desc("second"))
    all_matched = target - F.col("second") < tolerance
    seconds = F.col("seconds_so_far") + _total_seconds(
        second_end, target, F.col("still_waiting")
    )
    return (
        _drop_block_replicas(
            by_second.withColumn("next_target", _next_target(block_window)), tolerance
        )
        .filter(waiting > 0)
        .select(
            key,
            waiting,
            F.when(all_matched, waiting).otherwise(F.col("matched")).alias("matched"),
            F.when(all_matched, seconds).otherwise(F.col("seconds")).alias("seconds"),
        )
    )


def _match_sparse_blocks(events: DataFrame, key: str, tolerance: int) -> DataFrame:
    """Match events per group and block, and aggregate them into one row at the block's start.

    Skewed blocks are salted and left unmatched, so no task receives a whole one. Their events are
    only aggregated per salt and timestamp.
    """
    ts = F.col("at")
    block = F.col("block")
    is_target = F.col("is_target")
    is_original = block == _block_of(ts, tolerance)
    is_sparse = F.isnull("piece")
    candidates = _replicate_to_blocks(events, tolerance, (-tolerance, 0)).filter(
        is_original | is_target
    )

    desc_window = Window.partitionBy("block", key, "piece").orderBy(ts.desc())
    is_matched = is_sparse & ~is_target & (F.col("wait") <= tolerance)
    return (
        split_hot_keys(candidates, ["block", key])
        # The rows compress so well that coalescing partitions by size would make sorts too large.
        .repartition(get_shuffle_partitions(events.sparkSession), "block", key, "piece")
        .withColumn("target", F.when(is_target, ts))
        .withColumn("wait", _next_target(desc_window) - ts)
        .groupBy(
            "block", key, "piece", F.when(is_sparse, block).otherwise(ts).alias("at")
        )
        .agg(
            F.bool_or(is_target).alias("is_target"),
            F.count_if(~is_target).alias("waiting"),
            F.count_if(is_matched).alias("matched"),
            F.sum(F.when(is_matched, F.col("wait") / MICROS_PER_SECOND)).alias(
                "seconds"
            ),
        )
        .drop("piece")
    )


def _replicate_to_blocks(
    events: DataFrame, tolerance: int, offsets: tuple[int, int]
) -> DataFrame:
    """Add ``block``, replicating each event to every block that its offset range overlaps."""
    if tolerance <= 0:
        raise ValueError("The reach must be at least one second")
    ts = F.col("at")
    first, last = (_block_of(ts + offset, tolerance) for offset in offsets)
    blocks = F.when(first == last, F.array(first)).otherwise(F.array(first, last))
    return events.withColumn("block", F.explode(blocks))


def _assign_lanes(events: DataFrame, tolerance: int) -> DataFrame:
    """Add ``second`` and ``lane``."""
    with_second = events.withColumn(
        "second", floor_to_multiple(F.col("at"), MICROS_PER_SECOND)
    )
    return with_second.withColumn(
        "lane", F.col("block") + F.pmod("second", F.lit(tolerance))
    )


def _drop_block_replicas(by_second: DataFrame, tolerance: int) -> DataFrame:
    """Drop the replicas that ``_replicate_to_blocks`` added to neighbouring blocks."""
    return by_second.filter(F.col("block") == _block_of(F.col("second"), tolerance))


def _block_of(micros: Column, tolerance: int) -> Column:
    return floor_to_multiple(micros, tolerance * _WINDOWS_PER_BLOCK)


def _running_sum(value: Column, window: WindowSpec, offset: int) -> Column:
    """Return a running sum. Avoids a sliding frame, which Spark would recompute for every row."""
    return F.zeroifnull(
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, offset))
    )


def _total_seconds(start: Column, end: Column, count: Column) -> Column:
    return (end - start) / MICROS_PER_SECOND * count


def _next_target(desc_window: WindowSpec) -> Column:
    return F.min("target").over(desc_window.rangeBetween(Window.unboundedPreceding, -1))
