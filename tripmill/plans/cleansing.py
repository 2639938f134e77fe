"""Standalone cleansing and deduplication variants, and quarantining of rejected rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.trips import fractional_duration_seconds
from tripmill.operators.cleanse import clean_by_file, clean_trips, with_reject_reason
from tripmill.operators.dedup import (
    any_row_per_key,
    distinct_rows,
    distinct_within_batches,
)
from tripmill.schema import CANONICAL, KEY_BY_TIME
from tripmill.sources.tables import read_table
from tripmill.storage.sinks import write_parquet
from tripmill.storage.workspace import create_work_folder


@dataclass(frozen=True)
class CleansingResult:
    """The clean and quarantined rows from keyed cleansing, read back from storage."""

    clean: DataFrame
    quarantine: DataFrame


def clean_with_quarantine(trips: DataFrame, output_folder: str) -> CleansingResult:
    """Write the clean rows to ``outcome=clean`` and all others to ``outcome=quarantine``.

    One job writes both partitions, so they are committed together. ``output_folder`` must not
    exist yet. Raises if the partitions' row counts do not add up to the raw row count.
    """
    outcome = F.when(F.isnull("reason"), "clean").otherwise("quarantine")
    classified_df = with_reject_reason(trips).withColumn("outcome", outcome)
    write_parquet(classified_df, output_folder, partition_by="outcome")

    stored_df = trips.sparkSession.read.schema(classified_df.schema).parquet(
        output_folder
    )
    clean_df = stored_df.filter(F.col("outcome") == "clean").drop("outcome", "reason")
    quarantine_df = stored_df.filter(F.col("outcome") == "quarantine").drop("outcome")
    raw_count = trips.count()
    clean_count = clean_df.count()
    rejected_count = quarantine_df.count()
    if clean_count + rejected_count != raw_count:
        raise RuntimeError(
            f"{clean_count} clean and {rejected_count} rejected rows are not {raw_count} raw rows"
        )
    return CleansingResult(clean_df, quarantine_df)


def reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the rows rejected by keyed cleansing, with their source file and reject reason."""
    trips = read_table(spark, tables_dir, "trips")
    return clean_with_quarantine(
        trips, f"{create_work_folder(spark, 'sorted')}/trips"
    ).quarantine


def cleanse_filter_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter before deduplicating by trip key, so invalid duplicates cannot displace valid rows."""
    return clean_trips(read_table(spark, tables_dir, "trips"), filter_first=True)


def cleanse_text_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run batch cleansing on the delivery with string timestamps. Unparseable ones become null."""
    clean_df = clean_by_file(read_table(spark, tables_dir, "trips_text"))
    return clean_df.withColumn("duration_seconds", fractional_duration_seconds())


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return an arbitrary raw row per trip key, with the number of rows sharing that key."""
    return any_row_per_key(
        read_table(spark, tables_dir, "trips").select(*CANONICAL), KEY_BY_TIME
    )


def dedup_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the raw rows on all canonical columns, across all files."""
    return distinct_rows(read_table(spark, tables_dir, "trips").select(*CANONICAL))


def dedup_within_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop exact duplicates within each batch of raw rows, without a shuffle."""
    return distinct_within_batches(read_table(spark, tables_dir, "trips"))
