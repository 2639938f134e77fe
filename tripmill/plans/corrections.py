"""Merge vendor corrections into stored trips: upsert or delete by trip key.

The table keeps the latest version of each key with its issue time, and retains voided trips as
tombstones. A late-arriving older correction therefore cannot overwrite or restore a trip, and
merges are idempotent and order-independent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.trips import is_valid
from tripmill.operators.cleanse import clean_trips
from tripmill.operators.dedup import max_row_per_key
from tripmill.schema import CANONICAL, CORRECTION_SCHEMA, KEY_BY_TIME, PICKUP_TIME
from tripmill.sources.tables import read_table
from tripmill.storage.sinks import append_parquet, filter_new_rows
from tripmill.storage.stored_table import StoredTable, month_partition
from tripmill.storage.workspace import create_work_folder


def is_voided() -> Column:
    """Return whether the correction voids its trip. Never null."""
    return F.col("voided").eqNullSafe(True)


def is_usable() -> Column:
    """Return whether the correction voids its trip or has valid trip values. Never null."""
    return is_voided() | is_valid()


def store_original_trips(clean_df: DataFrame, table_folder: str) -> None:
    """Create a new table from clean trips. Any correction takes precedence over these rows."""
    table = version_table(clean_df.sparkSession, table_folder)
    if table.version:
        raise FileExistsError(f"{table_folder} already holds a table")
    table.replace(clean_df.select(*CANONICAL).to(CORRECTION_SCHEMA))


def merge_corrections(
    corrections: DataFrame, table_folder: str, quarantine_folder: str | None = None
) -> None:
    """Upsert usable corrections, keeping the latest issued per key, with ties broken by highest id.

    Rejected corrections are deduplicated and appended to ``quarantine_folder``, if given, unless
    they are already there.
    """
    if quarantine_folder:
        rejected_df = corrections.filter(~is_usable()).distinct()
        append_parquet(
            filter_new_rows(rejected_df, quarantine_folder, "correction_id"),
            quarantine_folder,
        )
    version_table(corrections.sparkSession, table_folder).merge(
        corrections.filter(is_usable()),
        lambda versions: max_row_per_key(
            versions, KEY_BY_TIME, ("issued_at", "correction_id")
        ),
    )


def read_corrected_trips(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the non-voided trips, with their correction id and issue time if corrected."""
    return version_table(spark, table_folder).read().filter(~is_voided()).drop("voided")


def version_table(spark: SparkSession, table_folder: str) -> StoredTable:
    """Open the table holding the latest version of each trip, including tombstones."""
    return StoredTable(
        spark,
        table_folder,
        CORRECTION_SCHEMA,
        month_partition(PICKUP_TIME),
        KEY_BY_TIME,
    )


def corrections_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean trips, merge all corrections, and read the table."""
    folder = create_work_folder(spark, "corrected")
    table_folder = f"{folder}/table"
    quarantine_folder = f"{folder}/quarantine"
    store_original_trips(
        clean_trips(read_table(spark, tables_dir, "trips")), table_folder
    )
    merge_corrections(
        read_table(spark, tables_dir, "trip_corrections"),
        table_folder,
        quarantine_folder,
    )
    return read_corrected_trips(spark, table_folder).drop("issued_at")
