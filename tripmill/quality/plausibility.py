"""Detect anomalies that pass cleansing: unknown locations, speed outliers and unit changes."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.functions.trips import speed_mph
from tripmill.operators.cleanse import clean_movements, valid_trips
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.quantiles import exact_quantiles
from tripmill.schema import (
    DESTINATION,
    DISTANCE,
    LOCATION,
    ORIGIN,
    ROUTE,
    SOURCE_FILE,
    TRIP_KEY,
    VENDOR,
)
from tripmill.sources.tables import read_table
from tripmill.storage.workspace import checkpoint, materialize

# Upper bounds of the distance bins, in miles; longer trips fall into an overflow bin.
DISTANCE_BOUNDS = (1.0, 2.0, 5.0, 10.0)


def find_unknown_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff ids missing from the lookup, with their first and last file."""
    endpoints = trips.select(
        SOURCE_FILE, F.col(ORIGIN).alias("pickup"), F.col(DESTINATION).alias("dropoff")
    ).unpivot(SOURCE_FILE, ["pickup", "dropoff"], "trip_end", LOCATION)
    # Count per file first so the pass over the trips uses a hash aggregation;
    # min and max on a string column would require a sort.
    counts_by_file = (
        endpoints.filter(F.isnotnull(LOCATION))
        .groupBy("trip_end", LOCATION, SOURCE_FILE)
        .count()
    )
    location_stats = counts_by_file.groupBy("trip_end", LOCATION).agg(
        F.sum("count").alias("row_count"),
        F.min(SOURCE_FILE).alias("first_file"),
        F.max(SOURCE_FILE).alias("last_file"),
    )
    return location_stats.join(zones, LOCATION, "left_anti").select(
        *location_stats.columns
    )


def find_speed_outliers(
    cleaned_trips: DataFrame, min_trips: int = 10, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return trips whose speed is over ``iqr_multiplier`` IQRs outside their route's quartiles.

    Routes with fewer than ``min_trips`` finite speeds are skipped.
    """
    speed = F.col("avg_speed_mph")
    q1 = F.col("q1_mph")
    q3 = F.col("q3_mph")
    trip_speeds = cleaned_trips.select(*TRIP_KEY, speed_mph().alias("avg_speed_mph"))
    finite_speeds = materialize(trip_speeds.filter(is_finite(speed)))
    quartiles = exact_quantiles(
        finite_speeds, ROUTE, "avg_speed_mph", {"q1_mph": 0.25, "q3_mph": 0.75}
    )
    eligible_routes = checkpoint(quartiles.filter(F.col("value_count") >= min_trips))
    margin = iqr_multiplier * (q3 - q1)
    outlier_type = F.when(speed < q1 - margin, "slow").when(speed > q3 + margin, "fast")
    return (
        finite_speeds.join(broadcast_if_small(eligible_routes), list(ROUTE))
        .select(*TRIP_KEY, speed, q1, q3, outlier_type.alias("verdict"))
        .filter(F.isnotnull("verdict"))
    )


def compute_distance_drift(
    valid_trips: DataFrame, bin_edges: Sequence[float] = DISTANCE_BOUNDS
) -> DataFrame:
    """Measure the drift in each vendor's distance distribution between consecutive files.

    ``drift`` is the total variation distance between the two histograms: 0 if they are identical,
    1 if they do not overlap.
    """
    distance = F.col(DISTANCE)
    bin_fractions = [
        F.count_if((distance > low) & (distance <= high)) / F.count("*")
        for low, high in pairwise([float("-inf"), *bin_edges, float("inf")])
    ]
    histograms = valid_trips.groupBy(VENDOR, SOURCE_FILE).agg(
        F.count("*").alias("trip_count"), F.array(bin_fractions).alias("shares")
    )
    vendor_window = Window.partitionBy(VENDOR).orderBy(SOURCE_FILE)
    bin_diffs = F.zip_with(
        "shares", "previous_shares", lambda curr, prev: F.abs(curr - prev)
    )
    drift = F.aggregate(bin_diffs, F.lit(0.0), lambda acc, x: acc + x) / 2
    lag_columns = {
        "previous_file": F.lag(SOURCE_FILE).over(vendor_window),
        "previous_shares": F.lag("shares").over(vendor_window),
    }
    return histograms.withColumns(lag_columns).select(
        VENDOR, SOURCE_FILE, "trip_count", "previous_file", drift.alias("drift")
    )


def unmatched_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return location ids in the raw trips that are missing from the zone lookup."""
    zones = read_table(spark, tables_dir, "zones")
    return find_unknown_locations(read_table(spark, tables_dir, "trips"), zones)


def route_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return clean trips whose speed is an outlier for their route."""
    return find_speed_outliers(clean_movements(read_table(spark, tables_dir, "trips")))


def distance_drift_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each vendor's distance drift between files, which can reveal a unit change."""
    return compute_distance_drift(valid_trips(read_table(spark, tables_dir, "trips")))
