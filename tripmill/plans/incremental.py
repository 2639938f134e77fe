"""Incrementally load clean trips as deliveries arrive, reading each delivery once.

The table stores one deduplicated row per trip key, including rows that fail ``is_positive``. Those
are filtered out on read, but must still take precedence over late-arriving duplicates that sort
after them. The names of the loaded deliveries are committed together with their rows, so an
interrupted load is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.trips import is_positive
from tripmill.operators.cleanse import filter_complete_trips, key_survivors
from tripmill.schema import CANONICAL_SCHEMA, KEY_BY_TIME, PICKUP_TIME, SOURCE_FILE
from tripmill.sources.deliveries import scan_canonical, list_source_files
from tripmill.sources.layouts import group_by_layout, is_whole, list_deliveries
from tripmill.sources.tables import read_table
from tripmill.storage.stored_table import StoredTable, month_partition
from tripmill.storage.workspace import create_work_folder


def load_new_deliveries(
    spark: SparkSession, trip_folder: str, table_folder: str
) -> list[str]:
    """Merge new, fully written deliveries into the table and return their names."""
    table = survivor_table(spark, table_folder)
    loaded_names = _loaded_files(table)
    new_deliveries = [
        delivery
        for delivery in list_deliveries(spark, trip_folder)
        if delivery.name not in loaded_names and is_whole(spark, delivery)
    ]
    new_names = [delivery.name for delivery in new_deliveries]
    if new_deliveries:
        _merge_deliveries(
            table,
            scan_canonical(spark, group_by_layout(spark, new_deliveries)),
            new_names,
        )
    return new_names


def load_new_source_files(trips: DataFrame, table_folder: str) -> list[str]:
    """Like ``load_new_deliveries``, for a raw table that identifies deliveries by source_file.

    The file name filter is pushed down, so the scan skips row groups of already loaded files.
    """
    table = survivor_table(trips.sparkSession, table_folder)
    is_new_file = ~F.col(SOURCE_FILE).isin(_loaded_files(table))
    new_names = list_source_files(trips.filter(is_new_file))
    if new_names:
        _merge_deliveries(
            table, trips.filter(F.col(SOURCE_FILE).isin(new_names)), new_names
        )
    return new_names


def read_loaded_trips(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the clean trips from all deliveries loaded so far."""
    return survivor_table(spark, table_folder).read().filter(is_positive())


def _merge_deliveries(
    table: StoredTable, trips: DataFrame, file_names: list[str]
) -> None:
    metadata = {"loaded_files": sorted(_loaded_files(table).union(file_names))}
    table.merge(filter_complete_trips(trips), key_survivors, metadata)


def _loaded_files(table: StoredTable) -> set[str]:
    return set(table.notes.get("loaded_files", ()))


def survivor_table(spark: SparkSession, table_folder: str) -> StoredTable:
    """Open the table of trips deduplicated by key, including rows that fail ``is_positive``."""
    return StoredTable(
        spark, table_folder, CANONICAL_SCHEMA, month_partition(PICKUP_TIME), KEY_BY_TIME
    )


def incremental_clean_load(
    spark: SparkSession, tables_dir: str, second_run_from: str = "tripdata_2023-04"
) -> DataFrame:
    """Load the trips in three runs (early files, remaining files, a no-op) and read the table."""
    table_folder = create_work_folder(spark, "incremental")
    trips = read_table(spark, tables_dir, "trips")
    for available_trips in (
        trips.filter(F.col(SOURCE_FILE) < second_run_from),
        trips,
        trips,
    ):
        load_new_source_files(available_trips, table_folder)
    return read_loaded_trips(spark, table_folder)
