"""Build small trip datasets and files for tests."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.schema import TRIP_SCHEMA, ZONE_SCHEMA

NAN, INF = float("nan"), float("inf")
BASE_TIME = datetime(2023, 1, 10, 12)

_COLUMN_ALIASES = {
    "vendor": "VendorID",
    "pickup": "tpep_pickup_datetime",
    "dropoff": "tpep_dropoff_datetime",
    "passengers": "passenger_count",
    "miles": "trip_distance",
    "origin": "PULocationID",
    "destination": "DOLocationID",
    "fare": "fare_amount",
    "tip": "tip_amount",
    "total": "total_amount",
    "file": "source_file",
}


def timestamp_at(seconds: float) -> datetime:
    """Return ``BASE_TIME`` (noon on 10 January 2023) plus the given number of seconds."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_trip(**overrides) -> dict:
    """Build a valid ten-minute trip record and apply the given column overrides."""
    pickup = overrides.get("pickup", BASE_TIME) or BASE_TIME
    defaults = {
        "vendor": 1,
        "pickup": pickup,
        "dropoff": pickup + timedelta(minutes=10),
        "passengers": 1.0,
        "miles": 2.0,
        "rate_code": 1,
        "store_and_fwd_flag": "N",
        "origin": 1,
        "destination": 2,
        "payment_type": 1,
        "fare": 10.0,
        "surcharge_amount": 0.0,
        "tip": 1.0,
        "tolls_amount": 0.0,
        "total": 11.0,
        "file": "tripdata_2023-01.parquet",
    }
    return {
        _COLUMN_ALIASES.get(name, name): value
        for name, value in (defaults | overrides).items()
    }


def make_arrow_table(rows: list[dict], schema: StructType = TRIP_SCHEMA) -> pa.Table:
    """Build an Arrow table with timezone-naive timestamps, matching the source files."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema, timestamp_utc=False))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = TRIP_SCHEMA
) -> DataFrame:
    """Build a DataFrame from rows, interpreting timestamps as UTC."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_parquet_file(
    directory: Path, filename: str, rows: list[dict], schema: StructType = TRIP_SCHEMA
) -> None:
    """Write rows to a single Parquet file."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), directory / filename)


def make_zones_df(spark: SparkSession) -> DataFrame:
    """Build a three-zone lookup table whose last row has placeholder text values."""
    zones = [
        (1, "North", "Docks", "Core"),
        (2, "South", "Park", "Core"),
        (3, "N/A", "", None),
    ]
    return make_df(
        spark, [dict(zip(ZONE_SCHEMA.names, zone)) for zone in zones], ZONE_SCHEMA
    )


def zone_csv(directory: Path) -> str:
    """Write the zones from ``make_zones_df`` to a CSV file and return its path."""
    path = directory / "zones.csv"
    path.write_text('LocationID,Borough,Zone\n1,North,Docks\n2,South,Park\n3,N/A,""\n')
    return str(path)


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet part file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*.parquet")}


def count_stored_rows(directory: Path) -> int:
    """Count the rows in all Parquet part files under a directory, including unreferenced files."""
    return sum(
        pq.read_metadata(path).num_rows for path in get_parquet_mtimes(directory)
    )
