"""Raw views of the trip tables: schema unification, period filtering and time zone conversion."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.periods import from_local_time, filter_by_months
from tripmill.schema import CANONICAL, ROUTE, SOURCE_FILE, VENDOR
from tripmill.sources.deliveries import read_all_columns, read_canonical
from tripmill.sources.tables import CURRENT_TRIPS, LEGACY_TRIPS, read_table


def ingest_mixed_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw current and legacy trips into one DataFrame with the canonical schema."""
    return read_canonical(spark, tables_dir, CURRENT_TRIPS + LEGACY_TRIPS)


def ingest_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw current and legacy trips into one DataFrame with all source columns."""
    return read_all_columns(spark, tables_dir, CURRENT_TRIPS + LEGACY_TRIPS)


def period_select(
    spark: SparkSession,
    tables_dir: str,
    year: int = 2023,
    months: Iterable[int] = (1, 2, 3),
) -> DataFrame:
    """Return raw trips picked up in the given months, including those delivered in later files."""
    trips = read_table(spark, tables_dir, "trips")
    return filter_by_months(trips, year, months).select(*CANONICAL, SOURCE_FILE)


def local_time_features(
    spark: SparkSession, tables_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Derive UTC times, duration and local pickup hour for raw trips recorded in local time."""
    trips = from_local_time(ingest_mixed_types(spark, tables_dir), time_zone)
    return trips.select(
        VENDOR, *ROUTE, "pickup_utc", "dropoff_utc", "duration_seconds", "pickup_hour"
    )
