"""Publish trips as Parquet, and verify an export by reading it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import format_month, utc_date
from tripmill.operators.cleanse import clean_trips, valid_trips
from tripmill.schema import DISTANCE, PICKUP_TIME, SOURCE_FILE
from tripmill.sources.deliveries import read_canonical
from tripmill.sources.layouts import ALL_PARQUET
from tripmill.sources.tables import CURRENT_TRIPS, LEGACY_TRIPS, read_table
from tripmill.storage.sinks import append_parquet, rebalance_for_write, replace_parquet
from tripmill.storage.workspace import create_work_folder


def publish_by_month(trips: DataFrame, output_folder: str) -> DataFrame:
    """Overwrite the folder with the trips, partitioned by UTC pickup month, and read it back.

    Each file is sorted by pickup time, so queries over a few days can skip most Parquet pages.
    """
    with_month_df = trips.withColumn(
        "pickup_month", format_month(utc_date(PICKUP_TIME))
    )
    sorted_df = rebalance_for_write(with_month_df, "pickup_month").sortWithinPartitions(
        "pickup_month", PICKUP_TIME
    )
    replace_parquet(sorted_df, output_folder, "pickup_month")
    return trips.sparkSession.read.schema(with_month_df.schema).parquet(output_folder)


def append_valid_trips(
    spark: SparkSession,
    trip_folder: str,
    output_folder: str,
    patterns: tuple[str, ...] = ALL_PARQUET,
) -> DataFrame:
    """Append valid trips from the matching deliveries to a folder and read back its full contents.

    The output has the canonical columns and source_file, regardless of the source schema.
    """
    valid_df = valid_trips(
        read_canonical(spark, trip_folder, patterns, with_source_file=True)
    )
    append_parquet(valid_df, output_folder)
    return spark.read.schema(valid_df.schema).parquet(output_folder)


def export_summary(df: DataFrame, group_column: str, count_alias: str) -> DataFrame:
    """Return control totals per group: row count, first and last pickup, and total distance."""
    return df.groupBy(group_column).agg(
        F.count("*").alias(count_alias),
        F.min(PICKUP_TIME).alias("first_pickup"),
        F.max(PICKUP_TIME).alias("last_pickup"),
        F.sum(DISTANCE).alias("total_distance"),
    )


def partitioned_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean trips partitioned by pickup month, and summarise each written partition."""
    clean_df = clean_trips(read_table(spark, tables_dir, "trips"))
    exported_df = publish_by_month(
        clean_df, f"{create_work_folder(spark, 'published')}/trips"
    )
    return export_summary(exported_df, "pickup_month", "trip_count")


def export_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the valid legacy trips, append the current ones, and summarise by source file."""
    output_folder = f"{create_work_folder(spark, 'appended')}/trips"
    append_valid_trips(spark, tables_dir, output_folder, LEGACY_TRIPS)
    exported_df = append_valid_trips(spark, tables_dir, output_folder, CURRENT_TRIPS)
    return export_summary(exported_df, SOURCE_FILE, "row_count")
