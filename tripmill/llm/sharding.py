"""Split a corpus into shards stratified by source, using proportional interleaving.

Only built-in DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import flatten_struct, unique_column_name
from tripmill.llm.ordering import with_running_total, uniform
from tripmill.storage.sinks import write_parquet


def interleave_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    source_col: str = "source",
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Each source is shuffled by a seeded hash of the ``identity`` columns, and its row ``r`` of ``n``
    gets the relative rank (r + 1/2) / n. All rows are sorted by that rank and split evenly. Shard
    sizes therefore differ by at most one row, and any contiguous range of a shard preserves the
    overall source proportions, up to rounding. The result does not depend on input order.

    Null is treated as a separate source, and identity columns may be null. Every row gets a unique
    slot; ties on source and identity are broken arbitrarily. Empty input produces no shards.
    """
    if n_shards < 1:
        raise ValueError("Need at least one shard")
    n_rows = max(df.count(), 1)
    hashed_df = df.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        uniform(seed, *identity).alias("draw"),
    )
    ranked_df = with_running_total(
        hashed_df, "rank", n_rows, F.col("draw"), ["source"], group_total="size"
    )
    relative_rank = (F.col("rank") + 0.5) / F.col("size")
    indexed_df = with_running_total(
        ranked_df, "place", n_rows, relative_rank, ties=["draw", "source"]
    )

    shard = _integer_divide(F.col("place") * n_shards, n_rows)
    slot = F.col("place") - _integer_divide(shard * n_rows + n_shards - 1, n_shards)
    temp_col = unique_column_name(df, "_placement")
    assignment = F.struct(shard.cast("int").alias("shard"), slot.alias("slot"))
    return flatten_struct(
        indexed_df.select("row.*", assignment.alias(temp_col)), temp_col
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(sorted_df, output_dir, partition_by="shard")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide using integer arithmetic to avoid floating-point rounding."""
    return F.call_function("div", dividend, F.lit(divisor))
