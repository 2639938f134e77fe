"""Running aggregates over ordered rows, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmill.functions.times import time_bucket_start, utc_date

_SECONDS_PER_SLOT = 10


def daily_peak_overlap(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Compute the start count and peak concurrency for each UTC ``date`` on which intervals start.

    Returns (date, ``starts``, ``peak``, ``peak_at``), where the peak is taken over that date's
    start times. Intervals are half-open, [start, end), and must not be empty. Timestamps roll up
    into short buckets and then into days, so the final running sum sees one row per day.
    """
    deltas = F.array(
        F.struct(F.col(start_col).alias("span"), F.lit(1).alias("change")),
        F.struct(F.col(end_col).alias("span"), F.lit(-1).alias("change")),
    )
    by_timestamp = (
        intervals.select(F.inline(deltas))
        .groupBy("span")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
        .withColumns(
            {
                "peak": F.when(F.col("starts") > 0, F.col("net")),
                "peak_at": F.col("span"),
            }
        )
    )
    by_bucket = _roll_up_spans(
        by_timestamp, time_bucket_start("span", _SECONDS_PER_SLOT)
    )
    by_day = _roll_up_spans(by_bucket, utc_date("span"))
    peak = _open_count_before(Window.orderBy("span")) + F.col("peak")
    peaks = by_day.select(
        F.col("span").alias("date"), "starts", peak.alias("peak"), "peak_at"
    )
    return peaks.filter(F.col("starts") > 0)


def _open_count_before(window: WindowSpec) -> Column:
    return F.sum("net").over(window) - F.col("net")


def _roll_up_spans(spans: DataFrame, parent_span: Column) -> DataFrame:
    """Roll spans up to a coarser grain. Each peak is relative to the open count at span start."""
    peak = _open_count_before(Window.partitionBy("wider_span").orderBy("span")) + F.col(
        "peak"
    )
    highest_then_earliest = F.when(
        F.isnotnull("peak"), F.struct(-F.col("peak"), "peak_at")
    )
    return (
        spans.withColumn("wider_span", parent_span)
        .withColumn("peak", peak)
        .groupBy("wider_span")
        .agg(
            F.sum("net").alias("net"),
            F.sum("starts").alias("starts"),
            F.max("peak").alias("peak"),
            F.min_by("peak_at", highest_then_earliest).alias("peak_at"),
        )
        .withColumnRenamed("wider_span", "span")
    )


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    lookback: int,
) -> DataFrame:
    """Add ``preceding``: the non-null values of up to ``lookback`` previous rows, oldest first.

    ``order_by`` must be unique within a group. Range partitioning splits groups into evenly sized
    blocks. A second pass combines only the boundary rows, to complete each block's leading history.
    """
    block_window = Window.partitionBy("_block", *keys).orderBy(*order_by)
    history = F.collect_list(column).over(block_window.rowsBetween(-lookback, -1))
    is_head = F.row_number().over(block_window) <= lookback
    is_tail = F.lead("_block", lookback).over(block_window).isNull()
    boundary_block = -1
    return (
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_block", F.spark_partition_id())
        .withColumns(
            {"preceding": history, "_head": is_head, "_border": is_head | is_tail}
        )
        .withColumn(
            "_block",
            F.when(F.col("_border"), boundary_block).otherwise(F.col("_block")),
        )
        .withColumn(
            "preceding", F.when(F.col("_head"), history).otherwise(F.col("preceding"))
        )
        .drop("_block", "_head", "_border")
    )
