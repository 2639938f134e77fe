"""Compare the contents of two tables by checksum, without joining or shuffling their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.dedup import key_hash


def compare_contents(
    current: DataFrame, candidate: DataFrame, group_key: Column
) -> DataFrame:
    """Return both row counts and ``parity`` per group: 'match', 'other_count' or 'other_values'.

    Each side's 64-bit row hashes are summed, so row order is ignored but duplicates count. The
    probability of missing a difference is about 2^-64. Column names and types must match.
    """
    if dict(current.dtypes) != dict(candidate.dtypes):
        schema_diff = sorted(set(current.dtypes) ^ set(candidate.dtypes))
        raise ValueError(f"The tables differ in their columns: {schema_diff}")
    side = F.col("_side")
    combined = current.withColumn("_side", F.lit(1)).unionByName(
        candidate.withColumn("_side", F.lit(-1))
    )
    signed_hash = key_hash(current.columns).cast("decimal(20,0)") * side
    parity = (
        F.when(F.sum(side) != 0, "other_count")
        .when(F.sum(signed_hash) != 0, "other_values")
        .otherwise("match")
    )
    return combined.groupBy(group_key).agg(
        F.count_if(side > 0).alias("current_rows"),
        F.count_if(side < 0).alias("candidate_rows"),
        parity.alias("parity"),
    )
