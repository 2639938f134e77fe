"""Backfill zone names in stored trips from an updated lookup, without rerunning cleansing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tripmill.operators.cleanse import clean_trips
from tripmill.operators.enrich import add_zones
from tripmill.plans.zone_lookup import upsert_zone_lookup
from tripmill.schema import (
    CANONICAL,
    CANONICAL_TYPES,
    KEY_BY_TIME,
    PICKUP_TIME,
    ROUTE,
    struct_of,
)
from tripmill.session import session_settings
from tripmill.sources.tables import read_table
from tripmill.storage.sinks import ZSTD_PARQUET_SETTINGS
from tripmill.storage.stored_table import StoredTable, month_partition
from tripmill.storage.workspace import create_work_folder

LABELS = ("PUZone", "PUBorough", "DOZone", "DOBorough")

# original_labels is null until a trip is relabelled for the first time.
_SCHEMA = struct_of(
    CANONICAL_TYPES
    | dict.fromkeys(LABELS, StringType())
    | {"original_labels": ArrayType(StringType())}
)


def labelled_table(spark: SparkSession, table_folder: str) -> StoredTable:
    """Open the table written by ``store_labelled_trips``. A route's trips are updated together."""
    return StoredTable(
        spark, table_folder, _SCHEMA, month_partition(PICKUP_TIME), KEY_BY_TIME, ROUTE
    )


def store_labelled_trips(
    cleaned_trips: DataFrame, zones: DataFrame, table_folder: str
) -> None:
    """Create a table of clean trips enriched with pickup and dropoff zones and boroughs."""
    table = labelled_table(cleaned_trips.sparkSession, table_folder)
    if table.version:
        raise FileExistsError(f"{table_folder} already holds a table")
    labelled_trips = add_zones(
        table.arrange(cleaned_trips.select(*CANONICAL)), zones
    ).to(_SCHEMA)
    with session_settings(cleaned_trips.sparkSession, ZSTD_PARQUET_SETTINGS):
        table.replace(labelled_trips, arranged=True)


def relabel_trips(zones: DataFrame, table_folder: str) -> None:
    """Update trips whose labels differ from the lookup in a single atomic commit.

    An interrupted run leaves the old labels intact, and reapplying the same lookup is a no-op.
    """
    table = labelled_table(zones.sparkSession, table_folder)
    original_labels = F.coalesce("original_labels", _labels()).alias("original_labels")
    stored_trips = table.read().select(
        *CANONICAL, original_labels, _labels().alias("stored_labels")
    )
    changed_trips = add_zones(stored_trips, zones).filter(
        _labels() != F.col("stored_labels")
    )
    if not changed_trips.isEmpty():
        with session_settings(zones.sparkSession, ZSTD_PARQUET_SETTINGS):
            table.append(changed_trips, arranged=True)


def read_labelled_trips(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read stored trips, setting ``relabelled`` where the labels differ from the originals."""
    is_relabelled = F.coalesce("original_labels", _labels()) != _labels()
    stored_trips = labelled_table(spark, table_folder).read()
    return stored_trips.select(*CANONICAL, *LABELS, is_relabelled.alias("relabelled"))


def _labels() -> Column:
    """Return the four label columns as an array, which makes comparisons null-safe."""
    return F.array(*LABELS)


def zone_relabel_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store labelled clean trips, backfill them from the updated lookup, and read the result."""
    work_folder = create_work_folder(spark, "relabelled")
    table_folder = f"{work_folder}/table"
    zones, lines = (
        read_table(spark, tables_dir, name) for name in ("zones", "zone_lines")
    )
    store_labelled_trips(
        clean_trips(read_table(spark, tables_dir, "trips")), zones, table_folder
    )
    relabel_trips(
        upsert_zone_lookup(
            zones, lines, f"{work_folder}/lookup", f"{work_folder}/quarantine"
        ),
        table_folder,
    )
    return read_labelled_trips(spark, table_folder)
