"""Parquet writers that create, append to or overwrite a folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.session import session_settings
from tripmill.storage import files

# Spark's default, INT96, is slower to write and has no statistics for row group pruning.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# For jobs that write all trips several times. Zstd produces smaller files than Snappy.
ZSTD_PARQUET_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

# Each open file buffers up to a row group. A task that needs more files sorts its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

PartitionColumns = str | list[str] | None


def write_parquet(
    df: DataFrame, folder: str, partition_by: PartitionColumns = None
) -> None:
    """Write to a new folder, partitioned by ``partition_by``. Fail if the folder exists."""
    _write(df, folder, "errorifexists", partition_by)


def write_unsorted(df: DataFrame, folder: str, partition_by: PartitionColumns) -> None:
    """Run ``write_parquet`` with concurrent file writers, for when row order does not matter.

    By default a task first sorts all its rows by the partition columns, which takes roughly ten
    times the size of its output files in memory.
    """
    with session_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        write_parquet(df, folder, partition_by)


def append_parquet(df: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Append rows to a folder, creating it if needed. Existing files are not modified."""
    _write(df, folder, "append", partition_by)


def replace_parquet(
    df: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Overwrite a folder's contents through a staging folder.

    Spark's overwrite mode deletes first, so a failed run would leave no output at all. Here the
    previous output stays until the new one is complete, and is then kept as a hidden backup.
    """
    spark = df.sparkSession
    if not files.exists(spark, folder):
        write_parquet(df, folder, partition_by)
        return
    staging_path = files.hidden_sibling_path(spark, folder, "draft")
    write_parquet(df, staging_path, partition_by)
    files.replace_with_backup(spark, staging_path, folder)


def filter_new_rows(
    df: DataFrame, folder: str, key: str, file_format: str = "parquet"
) -> DataFrame:
    """Return the rows whose key is not in the folder yet, so that an append is idempotent."""
    spark = df.sparkSession
    if not files.exists(spark, folder):
        return df
    existing_keys = spark.read.load(folder, file_format, df.select(key).schema)
    return df.join(existing_keys.distinct(), key, "left_anti").select(*df.columns)


def rebalance_for_write(df: DataFrame, *partition_by: str) -> DataFrame:
    """Even out the file sizes of a partitioned write, at the cost of a shuffle.

    A rare value gets one file instead of one per task; a frequent one is still split across tasks.
    """
    return df.hint("rebalance", *partition_by)


def in_files(
    df: DataFrame, partition_by: str, file_counts: Mapping[str, int]
) -> DataFrame:
    """Like ``rebalance_for_write``, but cap the file count per value. Does not require AQE."""
    multi_file_counts = {
        value: count for value, count in file_counts.items() if count > 1
    }
    num_files = F.lit(1)
    if multi_file_counts:
        count_map = F.map_from_arrays(
            F.lit(list(multi_file_counts)), F.lit(list(multi_file_counts.values()))
        )
        num_files = F.coalesce(
            F.try_element_at(count_map, F.col(partition_by)), num_files
        )
    # Hashing the partition ID spreads exact duplicates. Unlike a random salt, it is retry-safe.
    salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), num_files)
    # Two salts of a value that hash to the same task yield one file. Extra tasks make that rare.
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(4 * sum(multi_file_counts.values()), shuffle_partitions)
    return (
        df.withColumn("_file", salt)
        .repartition(num_tasks, partition_by, "_file")
        .drop("_file")
    )


def _write(
    df: DataFrame, folder: str, mode: str, partition_by: PartitionColumns
) -> None:
    with session_settings(df.sparkSession, PARQUET_SETTINGS):
        df.write.parquet(folder, mode=mode, partitionBy=partition_by)
