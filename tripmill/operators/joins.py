"""Skew-aware joins: check a side's size before broadcasting it, and salt hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from tripmill.session import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 250_000

# Maximum number of keys to salt. Any remaining key holds under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000

# Splits of a hot key are sized so that about this many fill a shuffle partition.
_SPLITS_PER_PARTITION = 4

# Key sizes are estimated from this sample fraction. Keys of up to about 1,000 rows are not split.
_SAMPLED_SHARE, _LEAST_SAMPLES = 0.01, 10

_BYTES_PER_FIELD = 8


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the DataFrame's size in bytes with a single aggregation."""
    ((size,),) = df.agg(F.sum(_row_size(df.schema))).collect()
    return size or 0


def size_in_bytes_by(df: DataFrame, group_key: Column) -> dict[str, int]:
    """Return ``size_in_bytes`` for each value of a low-cardinality key, such as the month."""
    return dict(df.groupBy(group_key).agg(F.sum(_row_size(df.schema))).collect())


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's size is at most ``limit_bytes``.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skew.
    """
    return F.broadcast(df) if size_in_bytes(df) <= limit_bytes else df


def join_salted(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    count_col: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join ``df`` to a summary with one row per key and its row count in ``count_col``.

    Hot keys are salted across several tasks, and their summary row is replicated for each salt.
    """
    num_salts = F.ceil(F.col(count_col) / rows_per_salt)
    hot_keys = summary.select(key, num_salts.alias("_salts")).filter(
        F.col("_salts") > 1
    )
    top_hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc("_salts"), key).limit(MAX_HOT_KEYS)
    )
    # The partition ID spreads exact duplicates. Unlike a random salt, it is stable on task retry.
    row_hash = F.xxhash64(*df.columns, F.spark_partition_id())
    salt = F.when(F.isnotnull("_salts"), F.pmod(row_hash, "_salts")).otherwise(0)
    salted = df.join(top_hot_keys, key, "left").withColumn("_salt", salt)
    replicated = summary.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "_salts")


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``piece``, a salt for keys that would skew a shuffle. It is null for all other keys.

    Hot keys are detected by sampling, so use this only to choose an execution strategy. The
    threshold scales with the table size, so at most ``MAX_HOT_KEYS`` keys are ever broadcast.
    """
    max_keys = min(
        _SPLITS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_HOT_KEYS
    )
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    counts = hashed.sample(_SAMPLED_SHARE, seed=0).groupBy("_key_hash").count()
    split_size = counts.agg(
        F.greatest(F.sum("count") / max_keys, F.lit(_LEAST_SAMPLES))
    ).scalar()
    splits = counts.select(
        "_key_hash", F.ceil(F.col("count") / split_size).alias("_pieces")
    )
    hot_keys = F.broadcast(splits.filter(F.col("_pieces") > 1))
    salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), "_pieces").alias(
        "piece"
    )
    return hashed.join(hot_keys, "_key_hash", "left").select(*df.columns, salt)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Key columns appear once in the output."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _row_size(schema: StructType) -> Column:
    """Estimate a row's size in bytes: one word per field, plus any variable-length data."""
    size = F.lit(_BYTES_PER_FIELD * (len(schema) + 1)).cast("long")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return size
