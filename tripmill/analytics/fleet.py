"""Fleet metrics: peak concurrency, pickup wait times and ride-pooling potential."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import ratio
from tripmill.operators.cleanse import clean_movements
from tripmill.operators.nearby import count_close_pairs, match_next_target
from tripmill.operators.sequences import daily_peak_overlap
from tripmill.schema import (
    DESTINATION,
    DROPOFF_TIME,
    LOCATION,
    ORIGIN,
    PICKUP_TIME,
    ROUTE,
)
from tripmill.sources.tables import read_table


def compute_daily_peak_concurrency(clean_df: DataFrame) -> DataFrame:
    """Compute each date's peak concurrent trips, measured at pickups, and its earliest time."""
    positive_duration_df = clean_df.filter(F.col(DROPOFF_TIME) > F.col(PICKUP_TIME))
    peaks_df = daily_peak_overlap(positive_duration_df, PICKUP_TIME, DROPOFF_TIME)
    return peaks_df.toDF("pickup_date", "trip_count", "peak_trips", "peak_at")


def compute_pickup_waits(clean_df: DataFrame, max_seconds: int = 3600) -> DataFrame:
    """Match each dropoff to the next pickup at the same location within ``max_seconds``.

    Returns the dropoff count, matched count and mean wait per dropoff location.
    """

    def build_event(location_col: str, time_col: str, is_pickup: bool) -> Column:
        return F.struct(
            F.col(location_col).alias(LOCATION),
            F.col(time_col).alias("time"),
            F.lit(is_pickup).alias("is_target"),
        )

    events = F.array(
        build_event(ORIGIN, PICKUP_TIME, True),
        build_event(DESTINATION, DROPOFF_TIME, False),
    )
    waits_df = match_next_target(
        clean_df.select(F.inline(events)), LOCATION, max_seconds
    )
    return waits_df.groupBy(F.col(LOCATION).alias(DESTINATION)).agg(
        F.sum("waiting").alias("dropoffs"),
        F.sum("matched").alias("matched_dropoffs"),
        ratio(F.sum("seconds"), F.sum("matched")).alias("mean_wait_seconds"),
    )


def count_poolable_pairs(clean_df: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Count same-route trip pairs that start within ``max_seconds``, per pickup location."""
    pairs_df = count_close_pairs(clean_df, ROUTE, PICKUP_TIME, max_seconds)
    counts_df = pairs_df.groupBy(ORIGIN).agg(
        F.sum("rows").alias("trip_count"),
        F.sum("pairs").alias("pair_count"),
        F.sum("paired").alias("poolable_count"),
    )
    return counts_df.withColumn(
        "poolable_share", F.col("poolable_count") / F.col("trip_count")
    )


def peak_concurrent_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the citywide daily peak of concurrent clean trips, i.e. the required fleet size."""
    return compute_daily_peak_concurrency(
        clean_movements(read_table(spark, tables_dir, "trips"))
    )


def next_pickup_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean wait from a clean trip's dropoff to the next pickup in the same zone."""
    return compute_pickup_waits(clean_movements(read_table(spark, tables_dir, "trips")))


def poolable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count clean trips that start within five minutes of another on the same route."""
    return count_poolable_pairs(clean_movements(read_table(spark, tables_dir, "trips")))
