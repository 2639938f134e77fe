"""Append valid trips to a table load by load, and compact its files."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.file_names import folder_label
from tripmill.operators.cleanse import valid_trips
from tripmill.operators.conform import conform_to_schema
from tripmill.schema import DISTANCE, PICKUP_TIME, SOURCE_FILE, TRIP_SCHEMA
from tripmill.sources.tables import read_table
from tripmill.storage.stored_table import (
    TARGET_FILE_BYTES,
    StoredTable,
    month_partition,
    expire_unused,
)
from tripmill.storage.workspace import create_work_folder

logger = logging.getLogger(__name__)


def load_table(spark: SparkSession, table_folder: str) -> StoredTable:
    """Open the table written by ``append_loads``, partitioned by UTC pickup month."""
    return StoredTable(spark, table_folder, TRIP_SCHEMA, month_partition(PICKUP_TIME))


def append_loads(trips: DataFrame, table_folder: str) -> None:
    """Append valid trips without deduplicating. Each source file is a load with its own files."""
    conformed_df = conform_to_schema(
        trips, {field.name: field.dataType for field in TRIP_SCHEMA}
    )
    table = load_table(trips.sparkSession, table_folder)
    table.append(valid_trips(conformed_df), load=folder_label(SOURCE_FILE))


def compact_loads(
    spark: SparkSession, table_folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions with too many files, expire the old files, and return per-month stats.

    An interrupted run leaves the table on either the old or the new files, and a second run writes
    nothing. Superseded files from earlier runs are only logged; see ``expire_unused``.
    """
    table = load_table(spark, table_folder)
    usage_before = table.usage()
    table.compact(target_bytes)
    if superseded := expire_unused(spark, table_folder):
        logger.info(
            "%s has %d superseded folders of earlier runs",
            table_folder,
            len(superseded),
        )

    usage_after = table.usage()
    file_stats = {
        "pickup_month": pa.array(list(usage_before), pa.string()),
        "files_before": pa.array(
            [usage.files for usage in usage_before.values()], pa.int64()
        ),
        "bytes_before": pa.array(
            [usage.bytes for usage in usage_before.values()], pa.int64()
        ),
        "files_after": pa.array(
            [usage_after[month].files for month in usage_before], pa.int64()
        ),
    }
    by_pickup_month = table.read().groupBy(
        month_partition(PICKUP_TIME).alias("pickup_month")
    )
    return by_pickup_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(SOURCE_FILE).alias("load_count"),
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
        F.sum(DISTANCE).alias("total_distance"),
    ).join(spark.createDataFrame(pa.table(file_stats)), "pickup_month")


def output_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the valid trips load by load, compact the table, and summarise each partition."""
    table_folder = create_work_folder(spark, "loads")
    append_loads(read_table(spark, tables_dir, "trips"), table_folder)
    return compact_loads(spark, table_folder)
