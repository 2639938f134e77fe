"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task's memory. Here each group starts
as a single value range. Each pass builds a histogram of every range and keeps only the buckets
that contain a target rank, until every range is small enough to sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.operators.joins import broadcast_if_small, join_null_safe
from tripmill.storage.workspace import checkpoint

BUCKETS_PER_RANGE = 4096
MAX_SORTED_VALUES = 20_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
    max_sorted: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Return ``value_count`` and one column per named quantile of each group's finite values.

    Quantile p is at zero-based position p(n-1). Fractional positions use linear interpolation, or
    the lower value if ``interpolate`` is false. No task sorts more than ``max_sorted`` values of a
    range. The input is scanned several times, so materialize it first if it is expensive.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    values = df.select(*keys, F.col(column).alias("value")).filter(is_finite(value))
    group_ranges = values.groupBy(*keys).agg(*_range_aggregates())
    ranges = checkpoint(
        group_ranges.withColumns({"value_count": F.col("size"), "below": F.lit(0)})
    )

    too_large = (F.col("size") > max_sorted) & (low < high)
    while not ranges.filter(too_large).isEmpty():
        # Use log-scale buckets so extreme outliers do not push all other values into one bucket.
        fraction = F.try_divide(F.log1p(value - low), F.log1p(high - low))
        bucket_id = F.when(value < high, F.rint(fraction * BUCKETS_PER_RANGE))
        ranges = checkpoint(_refine_ranges(values, ranges, keys, bucket_id, quantiles))

    ranked_values = _refine_ranges(values, ranges, keys, value, quantiles)
    agg = _interpolated_quantile if interpolate else _lower_quantile
    return ranked_values.groupBy(*keys, "value_count").agg(
        *[
            agg(_position(probability)).alias(name)
            for name, probability in quantiles.items()
        ]
    )


def _range_aggregates() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    ]


def _refine_ranges(
    values: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    bucket_id: Column,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Split each range into buckets, and return those containing a target rank as new ranges."""
    in_range = join_null_safe(values, broadcast_if_small(ranges), keys).filter(
        F.col("value").between(F.col("low"), F.col("high"))
    )
    buckets = in_range.groupBy(
        *keys, "value_count", "below", bucket_id.alias("slice_no")
    ).agg(*_range_aggregates())
    cumulative_window = Window.partitionBy(*keys, "below").orderBy("low")
    rank_offset = F.col("below") + F.sum("size").over(cumulative_window) - F.col("size")
    has_target_rank = F.lit(False)
    for probability in quantiles.values():
        has_target_rank |= _contains_rank(
            F.floor(_position(probability))
        ) | _contains_rank(F.ceil(_position(probability)))
    return (
        buckets.withColumn("below", rank_offset)
        .filter(has_target_rank)
        .drop("slice_no")
    )


def _position(probability: float) -> Column:
    return (F.col("value_count") - 1) * float(probability)


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("size"))


def _value_at(rank: Column) -> Column:
    return F.max(F.when(_contains_rank(rank), F.col("low")))


def _lower_quantile(position: Column) -> Column:
    return _value_at(F.floor(position))


def _interpolated_quantile(position: Column) -> Column:
    lower = _lower_quantile(position)
    upper = _value_at(F.ceil(position))
    return lower + (upper - lower) * (position - F.floor(position))
