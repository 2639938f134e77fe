"""Deduplicate by full row or by key. Nulls compare equal, and so do NaNs.

Deduplication uses aggregations. Each task aggregates partially before the shuffle, so even a
heavily skewed key reaches its reducer as one row per task.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    MAX_HOT_KEYS,
    join_salted,
    size_in_bytes,
)
from tripmill.session import SMALL_SCAN_SETTINGS, apply_default_settings
from tripmill.storage.workspace import checkpoint

# A key is hot at roughly 1,000 rows or more, estimated by sampling this fraction of the rows.
_SAMPLED_SHARE, _HOT_SAMPLES = 0.01, 10


def with_small_scan_partitions(df: DataFrame) -> DataFrame:
    """Configure small scan partitions to limit aggregation memory, and return ``df`` unchanged.

    Spark plans file splits lazily, so the setting is left in place on the session.
    A ``spark.sql.files.maxPartitionBytes`` already set on the session is not overridden.
    """
    apply_default_settings(df.sparkSession, SMALL_SCAN_SETTINGS)
    return df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows."""
    return with_small_scan_partitions(df).distinct()


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by ``order_by``.

    Nulls sort first and NaN last. The remaining columns break ties.
    """
    return _select_row_per_key(df, keys, order_by, F.min)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``.

    Nulls sort lowest. The remaining columns break ties.
    """
    return _select_row_per_key(df, keys, order_by, F.max)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg: Callable[[Column], Column],
) -> DataFrame:
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    selected = df.groupBy(*keys).agg(
        agg(F.struct(*order_by, *tiebreakers)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*df.columns)


def any_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one arbitrary whole row per key, with the key's row count in ``copies``."""
    values = [F.first(name).alias(name) for name in df.columns if name not in keys]
    deduped = (
        with_small_scan_partitions(df)
        .groupBy(*keys)
        .agg(F.count("*").alias("copies"), *values)
    )
    return deduped.select(*df.columns, "copies")


def distinct_within_batches(
    df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by full row, or by ``keys``, within each Arrow batch and without a shuffle.

    Every distinct row or key is kept, but duplicates across batches may remain.
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` sets how many rows are compared at a time.
    """
    # Arrow distinguishes -0.0 from 0.0. Adding zero normalizes -0.0 to match Spark's grouping.
    key_columns = [
        F.col(f"`{name}`") + 0.0 if dtype == "double" else F.col(f"`{name}`")
        for name, dtype in df.dtypes
        if keys is None or name in keys
    ]
    return df.filter(
        F.arrow_udf(_is_first_occurrence, "boolean").asNondeterministic()(*key_columns)
    )


def _is_first_occurrence(*columns: pa.Array) -> pa.Array:
    """Return a mask of first occurrences in a batch. Only the mask is sent back to the JVM."""
    names = [str(i) for i in range(len(columns))]
    indices = np.arange(len(columns[0]))
    grouped = pa.table([*columns, indices], [*names, "place"]).group_by(
        names, use_threads=False
    )
    return pa.array(
        np.isin(indices, grouped.aggregate([("place", "min")])["place_min"])
    )


def flag_min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag: str
) -> DataFrame:
    """Keep all rows, and set ``flag`` on exactly one per key: the minimum by ``order_by``.

    Hot keys are ranked in two stages, within each input partition and then across the partition
    minimums, so no task receives all of a hot key's rows. Other rows are shuffled once. Hot keys
    are detected by sampling, which does not affect the result.
    """
    hashed = df.withColumn("_key_hash", key_hash(keys))
    sample_counts = hashed.sample(_SAMPLED_SHARE, seed=0).groupBy("_key_hash").count()
    frequent_keys = sample_counts.filter(F.col("count") >= _HOT_SAMPLES)
    hot_keys = F.broadcast(
        checkpoint(frequent_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS))
    )

    def is_first_row(*extra_keys: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(*keys, *extra_keys).orderBy(*order_by)
            )
            == 1
        )

    final_bucket = -1
    hot_rows = (
        hashed.join(hot_keys, "_key_hash", "left_semi")
        .withColumn("_heat", F.spark_partition_id())
        .withColumn(
            "_heat",
            F.when(is_first_row("_heat"), final_bucket).otherwise(F.col("_heat")),
        )
        .withColumn(flag, is_first_row("_heat") & (F.col("_heat") == final_bucket))
    )
    other_rows = hashed.join(hot_keys, "_key_hash", "left_anti").withColumn(
        flag, is_first_row()
    )
    return other_rows.unionByName(hot_rows.drop("_heat")).drop("_key_hash")


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit key hash. Null indicators are included because Spark's hashes skip nulls."""
    return F.xxhash64(*keys, *[F.isnull(name) for name in keys])


def find_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Return all rows whose key hash occurs more than once.

    Hash collisions may let a few rows with unique keys through. This is a prefilter for expensive
    comparisons between duplicates, which such false positives do not affect. If the duplicate
    hashes are small enough to broadcast, the rows themselves are not shuffled.
    """
    hashed = df.withColumn("_key_hash", key_hash(keys))
    counts = hashed.groupBy("_key_hash").agg(F.count("*").alias("_copies"))
    duplicate_hashes = checkpoint(counts.filter(F.col("_copies") > 1))
    if size_in_bytes(duplicate_hashes) <= limit_bytes:
        candidates = hashed.join(
            F.broadcast(duplicate_hashes), "_key_hash", "left_semi"
        )
    else:
        candidates = join_salted(hashed, duplicate_hashes, "_key_hash", "_copies")
    return candidates.select(*df.columns)
