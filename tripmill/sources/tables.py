"""Read the standard tables, each stored as ``<name>.parquet`` in one folder.

Explicit schemas avoid a Spark job for schema inference. They also make the Parquet reader
treat timezone-naive timestamps as UTC, without a cast that would block predicate pushdown.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmill.schema import (
    COLLECTED_REPORT_SCHEMA,
    CORRECTION_SCHEMA,
    TEXT_TRIP_SCHEMA,
    TRIP_SCHEMA,
    ZONE_LINE_SCHEMA,
    ZONE_SCHEMA,
)

TABLE_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trips_text": TEXT_TRIP_SCHEMA,
    "trips_reissued": TRIP_SCHEMA,
    "trip_corrections": CORRECTION_SCHEMA,
    "zones": ZONE_SCHEMA,
    "zone_lines": ZONE_LINE_SCHEMA,
    "run_reports": COLLECTED_REPORT_SCHEMA,
}

# Delivery patterns for the trip tables, used by readers that infer each file's schema.
CURRENT_TRIPS = ("trips.parquet",)
LEGACY_TRIPS = ("trips_legacy.parquet",)
TEXT_TRIPS = ("trips_text.parquet",)


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a standard table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))
