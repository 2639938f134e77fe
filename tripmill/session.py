"""SparkSession creation and default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from tripmill.storage import files

# These can only be set at application startup.
START_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults only: values set by the submitting environment take precedence.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Read nanosecond timestamps, as written by pandas, instead of rejecting the file.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Limit Arrow batches by row count only. Checking the size after each row halves throughput.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}

# This much Parquet holds about 1.5 million trips, which a task sorts in about 200 MB of memory.
INPUT_BYTES_PER_PARTITION = 32 * 1024 * 1024

# A deduplication task keeps every distinct row it scans in memory, at about ten times the
# Parquet size. With Spark's default of 128 MB per task, that exceeds a gigabyte.
SMALL_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

# Above this limit, the overhead of tracking more partitions outweighs the cost of spilling.
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    app_name: str = "tripmill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session as is, or create one. ``master`` defaults to the environment's."""
    if active := SparkSession.getActiveSession():
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**START_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, SQL_SETTINGS)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings without overriding values already set on the session."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def scale_shuffle_partitions(
    spark: SparkSession, *folders: str
) -> AbstractContextManager[None]:
    """Temporarily scale the initial shuffle partition count to the folders' Parquet data size.

    Adaptive query execution coalesces the partitions for smaller shuffles.
    """
    required_partitions = (
        files.usage(spark, *folders).bytes // INPUT_BYTES_PER_PARTITION
    )
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        min(required_partitions, MAX_SHUFFLE_PARTITIONS), default_partitions
    )
    return session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                num_partitions
            )
        },
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the SQL settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
