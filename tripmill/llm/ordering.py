"""Seeded random ordering, with distributed ranks and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tripmill.llm.corpus import choose_bucket_count

_ROWS_PER_SLICE = 20_000


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def with_running_total(
    df: DataFrame,
    output_col: str,
    row_count: int,
    sort_key: Column,
    within: Sequence[str] = (),
    ties: Sequence[str] = (),
    weight: Column | None = None,
    group_total: str | None = None,
) -> DataFrame:
    """Add the exclusive running total of ``weight`` per group, or a zero-based rank if unweighted.

    Rows are ordered by ``sort_key``, which must be uniform over [0, 1), and then by ``ties``. They
    are range-partitioned into slices of bounded size, sorted only within a slice, and offset by the
    total of the preceding slices, so a group may hold any share of the ``row_count`` rows.
    If ``group_total`` is set, each group's total weight is also added under that column name.
    """
    num_slices = choose_bucket_count(df.sparkSession, row_count, _ROWS_PER_SLICE)
    weight = F.lit(1) if weight is None else weight
    slice_index = F.floor(sort_key * num_slices).alias("_number")
    # Wrap the join keys in a struct to make the join null-safe.
    sliced = df.withColumn("_slice", F.struct(*within, slice_index))

    slice_totals = sliced.groupBy("_slice").agg(F.sum(weight).alias("_total"))
    group_window = Window.partitionBy(*(F.col("_slice")[column] for column in within))
    offset = exclusive_prefix_sum(
        F.col("_total"), group_window.orderBy("_slice._number")
    )
    slice_offsets = slice_totals.select("_slice", offset.alias("_origin"), "_total")
    if group_total:
        slice_offsets = slice_offsets.withColumn(
            group_total, F.sum("_total").over(group_window)
        )

    slice_window = Window.partitionBy("_slice").orderBy(sort_key, *ties)
    running_total = F.col("_origin") + exclusive_prefix_sum(weight, slice_window)
    result = sliced.join(slice_offsets, "_slice").withColumn(output_col, running_total)
    return result.drop("_slice", "_origin", "_total")


def exclusive_prefix_sum(weight: Column, window: WindowSpec) -> Column:
    """Sum ``weight`` over the preceding rows of an ordered window, excluding the current row."""
    return F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0)) - weight
