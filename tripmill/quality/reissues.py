"""Diff reissued files against the originals so changes can be reviewed before acceptance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.schema import SOURCE_FILE, TRIP_KEY
from tripmill.sources.deliveries import list_source_files
from tripmill.sources.tables import read_table


def diff_reissued_files(trips: DataFrame, reissued_trips: DataFrame) -> DataFrame:
    """Return the trip keys 'added', 'removed' or 'changed' in each reissued file.

    Each key's old and new raw rows are compared as multisets over all columns. The file name
    filter is pushed down to the scan, so rows from other files are not read.
    """
    original_trips = trips.filter(
        F.col(SOURCE_FILE).isin(list_source_files(reissued_trips))
    )
    combined_trips = original_trips.withColumn("is_new", F.lit(False)).unionByName(
        reissued_trips.withColumn("is_new", F.lit(True))
    )
    old_count = F.col("old_rows")
    new_count = F.col("new_rows")
    counts_by_row = combined_trips.groupBy(*trips.columns).agg(
        F.count_if(~F.col("is_new")).alias("old_rows"),
        F.count_if("is_new").alias("new_rows"),
    )
    counts_by_key = counts_by_row.groupBy(SOURCE_FILE, *TRIP_KEY).agg(
        F.sum(old_count).alias("old_rows"),
        F.sum(new_count).alias("new_rows"),
        F.bool_or(old_count != new_count).alias("differs"),
    )
    status = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return counts_by_key.filter("differs").drop("differs").withColumn("status", status)


def reissue_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the trips added, removed or changed by the reissued files."""
    reissued_trips = read_table(spark, tables_dir, "trips_reissued")
    return diff_reissued_files(read_table(spark, tables_dir, "trips"), reissued_trips)
