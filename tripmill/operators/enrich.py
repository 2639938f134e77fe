"""Add zone names and derived measures to trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.trips import (
    fractional_duration_seconds,
    pickup_hour,
    speed_mph,
    whole_duration_seconds,
)
from tripmill.operators.joins import broadcast_if_small
from tripmill.schema import DESTINATION, LOCATION, ORIGIN

# Prefixes of the pickup and dropoff columns.
PICKUP, DROPOFF = "PU", "DO"

# Placeholder strings in the lookup that the batch job treats as null.
PLACEHOLDER_TEXTS = ("", "N/A")


def nullify_placeholders(zones: DataFrame, placeholders: Sequence[str]) -> DataFrame:
    """Replace the given placeholder strings in Borough and Zone with null."""
    if not placeholders:
        return zones
    return zones.replace(list(placeholders), None, subset=["Borough", "Zone"])


def add_zones(
    df: DataFrame, zones: DataFrame, prefixes: Sequence[str] = (PICKUP, DROPOFF)
) -> DataFrame:
    """Add zone and borough columns for each prefix, such as PUZone and PUBorough.

    ``zones`` must have one row per location ID. Unmatched rows are kept, with null names.
    """
    lookup = broadcast_if_small(zones.select(LOCATION, "Zone", "Borough"))
    columns = list(df.columns)
    for prefix in prefixes:
        join_key, *zone_columns = (f"{prefix}{name}" for name in lookup.columns)
        df = df.join(lookup.toDF(join_key, *zone_columns), join_key, "left")
        columns += zone_columns
    return df.select([f"`{name}`" for name in columns])


def with_unmatched_flag(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``unmatched``, true if either location is non-null and missing from the lookup."""
    known_ids = broadcast_if_small(zones.select(LOCATION, F.lit(True).alias("known")))
    df = df.withColumn("unmatched", F.lit(False))
    for location in (ORIGIN, DESTINATION):
        is_unmatched = F.col("unmatched") | (F.isnotnull(location) & F.isnull("known"))
        joined = df.join(
            known_ids.withColumnRenamed(LOCATION, location), location, "left"
        )
        df = joined.withColumn("unmatched", is_unmatched).drop("known")
    return df


def enrich_keyed(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add zones, duration in whole seconds, pickup hour and speed (null if undefined)."""
    return _add_measures(add_zones(trips, zones), whole_duration_seconds(), speed_mph())


def enrich_batch(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add zones, duration in fractional seconds, pickup hour and speed (NaN if undefined).

    Placeholder strings in the lookup are treated as null.
    """
    with_zones = add_zones(trips, nullify_placeholders(zones, PLACEHOLDER_TEXTS))
    speed = F.coalesce(speed_mph(fractional_duration_seconds()), F.lit(float("nan")))
    return _add_measures(with_zones, fractional_duration_seconds(), speed)


def _add_measures(trips: DataFrame, duration: Column, speed: Column) -> DataFrame:
    return trips.withColumns(
        {
            "duration_seconds": duration,
            "pickup_hour": pickup_hour(),
            "avg_speed_mph": speed,
        }
    )
