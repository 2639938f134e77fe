"""Streaming trip metrics. Each trip is counted in its own group, however late it arrives.

There is no watermark: meters with clocks years ahead would advance it past all real trips. State
holds one row per group and time bucket, so it grows with the time range, not the trip count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    time_bucket_start,
)
from tripmill.functions.trips import (
    is_complete,
    is_positive,
    is_valid,
    whole_duration_seconds,
)
from tripmill.operators.cleanse import valid_trips
from tripmill.operators.enrich import PICKUP, add_zones
from tripmill.schema import (
    DISTANCE,
    DROPOFF_TIME,
    ORIGIN,
    PASSENGERS,
    PICKUP_TIME,
    SOURCE_FILE,
    VENDOR,
)
from tripmill.sources.tables import read_table
from tripmill.storage.stored_table import month_partition
from tripmill.streaming.runtime import RunningTotals, StreamTarget, stream_table

QUARTER_HOUR_SECONDS = 900

# Maximum gap between consecutive pickups in a busy period.
BUSY_GAP_SECONDS = 900

STAGE_COUNTS = RunningTotals(
    schema=f"{SOURCE_FILE} string, {VENDOR} long, raw_rows long, incomplete_rows long,"
    " not_positive_rows long, valid_rows long",
    keys=(SOURCE_FILE, VENDOR),
    counter="raw_rows",
    partition=lambda: F.lit("all"),
)
ZONE_HOURS = RunningTotals(
    schema=f"{ORIGIN} long, window_start timestamp, trip_count long, passengers double,"
    " total_distance double",
    keys=("window_start", ORIGIN),
    counter="trip_count",
    partition=lambda: month_partition("window_start"),
)
SPEED_SLOTS = RunningTotals(
    schema="PUBorough string, slot timestamp, trips long, miles double, seconds long",
    keys=("slot", "PUBorough"),
    counter="trips",
    partition=lambda: month_partition("slot"),
)
PICKUP_SLOTS = RunningTotals(
    schema=f"{ORIGIN} long, slot timestamp, first timestamp, last timestamp, trips long",
    keys=("slot", ORIGIN),
    counter="trips",
    partition=lambda: month_partition("slot"),
)


def start_stage_counts(trips: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Count raw, rejected and valid rows per file and vendor; see ``STAGE_COUNTS.read``."""
    counts = trips.groupBy(SOURCE_FILE, VENDOR).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~is_complete()).alias("incomplete_rows"),
        F.count_if(is_complete() & ~is_positive()).alias("not_positive_rows"),
        F.count_if(is_valid()).alias("valid_rows"),
    )
    return STAGE_COUNTS.start(counts, target)


def start_zone_hour_counts(trips: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Aggregate valid trips per pickup location and hourly window; see ``ZONE_HOURS.read``."""
    window_start = time_bucket_start(PICKUP_TIME, SECONDS_PER_HOUR).alias(
        "window_start"
    )
    totals = (
        valid_trips(trips)
        .groupBy(ORIGIN, window_start)
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(PASSENGERS).alias("passengers"),
            F.sum(DISTANCE).alias("total_distance"),
        )
    )
    return ZONE_HOURS.start(totals, target)


def start_speed_monitor(
    trips: DataFrame, zones: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Sum distance and duration per pickup borough and 15-minute dropoff bucket."""
    enriched_df = add_zones(
        valid_trips(trips).filter(whole_duration_seconds() > 0), zones, [PICKUP]
    )
    bucket = time_bucket_start(DROPOFF_TIME, QUARTER_HOUR_SECONDS).alias("slot")
    totals = enriched_df.groupBy("PUBorough", bucket).agg(
        F.count("*").alias("trips"),
        F.sum(DISTANCE).alias("miles"),
        F.sum(whole_duration_seconds()).alias("seconds"),
    )
    return SPEED_SLOTS.start(totals, target)


def read_sliding_speeds(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return each borough's average speed over one-hour windows that slide every 15 minutes.

    Each window sums four stored buckets, so the stream processes each trip once, not four times.
    """
    window = F.window("slot", "1 hour", f"{QUARTER_HOUR_SECONDS} seconds")
    speed = F.sum("miles") / (F.sum("seconds") / SECONDS_PER_HOUR)
    return (
        SPEED_SLOTS.read(spark, output_folder)
        .groupBy("PUBorough", window["start"].alias("window_start"))
        .agg(F.sum("trips").alias("trip_count"), speed.alias("speed_mph"))
    )


def start_busy_monitor(trips: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Track each location's first and last valid pickup per ``BUSY_GAP_SECONDS`` bucket."""
    bucket_stats = (
        valid_trips(trips)
        .groupBy(ORIGIN, time_bucket_start(PICKUP_TIME, BUSY_GAP_SECONDS).alias("slot"))
        .agg(
            F.min(PICKUP_TIME).alias("first"),
            F.max(PICKUP_TIME).alias("last"),
            F.count("*").alias("trips"),
        )
    )
    return PICKUP_SLOTS.start(bucket_stats, target)


def read_busy_periods(spark: SparkSession, output_folder: str) -> DataFrame:
    """Sessionize each location's pickups, splitting on gaps longer than ``BUSY_GAP_SECONDS``.

    Such a gap cannot occur within a bucket, so sessions are built from whole buckets. Unlike a
    session window, this avoids shuffling all trips of the busiest zone to one task.
    """
    window = Window.partitionBy(ORIGIN).orderBy("slot")
    gap_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(window))
    return (
        PICKUP_SLOTS.read(spark, output_folder)
        .withColumn("after_pause", gap_micros > BUSY_GAP_SECONDS * MICROS_PER_SECOND)
        .withColumn("period", F.count_if("after_pause").over(window))
        .groupBy(ORIGIN, "period")
        .agg(
            F.min("first").alias("first_pickup"),
            F.max("last").alias("last_pickup"),
            F.sum("trips").alias("trip_count"),
        )
        .drop("period")
    )


def stream_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trips and return the final counts per file and vendor."""
    target = StreamTarget.temporary(spark, "stage-counts")
    start_stage_counts(
        stream_table(spark, tables_dir, "trips"), target
    ).awaitTermination()
    return STAGE_COUNTS.read(spark, target.output_folder)


def stream_zone_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trips and return the final demand per pickup zone and hour."""
    target = StreamTarget.temporary(spark, "zone-hours")
    start_zone_hour_counts(
        stream_table(spark, tables_dir, "trips"), target
    ).awaitTermination()
    return ZONE_HOURS.read(spark, target.output_folder)


def stream_sliding_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trips and return each borough's average speed per one-hour sliding window."""
    target = StreamTarget.temporary(spark, "speeds")
    zones = read_table(spark, tables_dir, "zones")
    start_speed_monitor(
        stream_table(spark, tables_dir, "trips"), zones, target
    ).awaitTermination()
    return read_sliding_speeds(spark, target.output_folder)


def stream_zone_busy_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trips and return each zone's busy periods (pickup sessions)."""
    target = StreamTarget.temporary(spark, "busy-periods")
    start_busy_monitor(
        stream_table(spark, tables_dir, "trips"), target
    ).awaitTermination()
    return read_busy_periods(spark, target.output_folder)
