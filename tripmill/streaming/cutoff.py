"""Hourly zone counts that are finalized after an allowed delay.

A watermark would silently drop late trips, and one meter with a clock years ahead would close
every real window. This job therefore tracks its own cutoff and commits it with the counts. Only
plausible timestamps advance the cutoff, and late or future-dated trips go to a side output::

    <output>/counts                  a stored table of (PULocationID, window_start, trip_count)
    <output>/set_aside/batch=<id>    full rows, with the reason 'late' or 'future'

No streaming state is kept between batches, and a batch only reads the months that are still open.
Source files within a batch are evaluated in file name order, so catching up after an outage closes
the same windows as processing the files one at a time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from tripmill.functions.file_names import month_of_file
from tripmill.functions.numbers import floor_to_multiple
from tripmill.functions.times import SECONDS_PER_HOUR, time_bucket_start, utc_date
from tripmill.operators.cleanse import valid_trips
from tripmill.operators.joins import broadcast_if_small
from tripmill.schema import (
    CANONICAL,
    CANONICAL_TYPES,
    ORIGIN,
    PICKUP_TIME,
    SOURCE_FILE,
    struct_of,
)
from tripmill.storage import files
from tripmill.storage.sinks import replace_parquet
from tripmill.storage.stored_table import StoredTable, month_partition
from tripmill.storage.workspace import cached
from tripmill.streaming.runtime import StreamTarget, stream_table

ALLOWED_DELAY = timedelta(days=3)

# Minimum number of trips needed to infer a file's month when its name does not include one.
MIN_SUPPORTING_TRIPS = 10

COUNT_SCHEMA = struct_of(
    {ORIGIN: LongType(), "window_start": TimestampType(), "trip_count": LongType()}
)
EXCLUDED_TRIP_SCHEMA = struct_of(
    CANONICAL_TYPES | {SOURCE_FILE: StringType(), "reason": StringType()}
)

_COUNT_KEY = (ORIGIN, "window_start")
_INITIAL_CUTOFF = -(2**62)


def start_closing_hours(
    trips: DataFrame, target: StreamTarget, allowed_delay: timedelta = ALLOWED_DELAY
) -> StreamingQuery:
    """Count valid trips per location and hour, closing windows by pickup time minus the delay."""
    return target.for_each_batch(
        valid_trips(trips).select(*CANONICAL, SOURCE_FILE),
        lambda batch_df, batch_id: count_batch(
            batch_df, batch_id, target.output_folder, allowed_delay
        ),
    )


def count_batch(
    valid_df: DataFrame, batch_id: int, output_folder: str, allowed_delay: timedelta
) -> None:
    """Add a batch to the open windows and advance the cutoff. Skip already committed batches."""
    table = count_table(valid_df.sparkSession, output_folder)
    if batch_id <= table.notes.get("batch_id", -1):
        return
    previous_cutoff = table.notes.get("closed_before", _INITIAL_CUTOFF)
    is_late = F.unix_seconds(PICKUP_TIME) < F.col("before_file")
    reason = F.when(utc_date(PICKUP_TIME) > F.col("last_day"), "future").when(
        is_late, "late"
    )
    with cached(_file_cutoffs(valid_df, previous_cutoff, allowed_delay)) as cutoffs:
        classified_df = valid_df.join(
            broadcast_if_small(cutoffs), SOURCE_FILE
        ).withColumn("reason", reason)
        excluded_df = classified_df.filter(F.isnotnull("reason")).select(
            *EXCLUDED_TRIP_SCHEMA.names
        )
        replace_parquet(excluded_df, f"{output_folder}/set_aside/batch={batch_id}")

        accepted_df = classified_df.filter(F.isnull("reason"))
        counts = accepted_df.select(
            ORIGIN, _pickup_window(), F.lit(1).alias("trip_count")
        )
        (new_cutoff,) = cutoffs.agg(
            F.coalesce(F.max("after_file"), F.lit(previous_cutoff))
        ).first()
        table.merge(
            counts,
            _sum_trip_counts,
            {"batch_id": batch_id, "closed_before": new_cutoff},
        )


def read_excluded_trips(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the trips excluded from the counts, each with its reason."""
    batches = files.list_folder(spark, f"{output_folder}/set_aside")
    return spark.read.schema(EXCLUDED_TRIP_SCHEMA).parquet(
        *[batch.path for batch in batches]
    )


def read_hours(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return accepted and excluded trip counts per location and hour, flagging closed windows."""
    table = count_table(spark, output_folder)
    cutoff = table.notes.get("closed_before", _INITIAL_CUTOFF)
    excluded_df = read_excluded_trips(spark, output_folder).select(
        ORIGIN, _pickup_window(), "reason"
    )
    return (
        table.read()
        .unionByName(excluded_df, allowMissingColumns=True)
        .groupBy(*_COUNT_KEY)
        .agg(
            F.zeroifnull(F.sum("trip_count")).alias("trip_count"),
            F.count_if(F.col("reason") == "late").alias("late_trips"),
            F.count_if(F.col("reason") == "future").alias("future_trips"),
        )
        .withColumn("closed", F.unix_seconds("window_start") < cutoff)
    )


def _file_cutoffs(
    valid_df: DataFrame, previous_cutoff: int, allowed_delay: timedelta
) -> DataFrame:
    """Compute each source file's last plausible date and the cutoffs before and after the file.

    That date is the day after the file's month ends. The month comes from the file name, or else
    from the majority of its trips. If neither gives a month, the file does not advance the cutoff.
    Cutoffs are in epoch seconds.
    """
    daily_df = valid_df.groupBy(SOURCE_FILE, utc_date(PICKUP_TIME).alias("day")).agg(
        F.max(F.unix_seconds(PICKUP_TIME)).alias("newest"), F.count("*").alias("trips")
    )
    file_window = Window.partitionBy(SOURCE_FILE)
    month_end = F.last_day("day")
    monthly_trips = F.sum("trips").over(Window.partitionBy(SOURCE_FILE, month_end))
    is_main_month = (monthly_trips >= MIN_SUPPORTING_TRIPS) & (
        2 * monthly_trips > F.sum("trips").over(file_window)
    )
    daily_df = daily_df.withColumn("main_month_end", F.when(is_main_month, month_end))
    month_end_from_name = F.last_day(month_of_file(SOURCE_FILE, any_prefix=True))
    file_month_end = F.coalesce(
        month_end_from_name, F.max("main_month_end").over(file_window)
    )
    max_pickup = F.max(F.when(F.col("day") <= F.col("last_day"), F.col("newest")))
    cutoff = floor_to_multiple(
        max_pickup - int(allowed_delay.total_seconds()), SECONDS_PER_HOUR
    )
    file_order_window = Window.orderBy(SOURCE_FILE)
    return (
        daily_df.withColumn("last_day", F.date_add(file_month_end, 1))
        .groupBy(SOURCE_FILE, "last_day")
        .agg(F.greatest(cutoff, F.lit(previous_cutoff)).alias("after_file"))
        .withColumn("after_file", F.max("after_file").over(file_order_window))
        .withColumn(
            "before_file",
            F.lag("after_file", default=previous_cutoff).over(file_order_window),
        )
    )


def _pickup_window() -> Column:
    return time_bucket_start(PICKUP_TIME, SECONDS_PER_HOUR).alias("window_start")


def _sum_trip_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_COUNT_KEY).agg(F.sum("trip_count").alias("trip_count"))


def count_table(spark: SparkSession, output_folder: str) -> StoredTable:
    """Open the table of trip counts per location and hour."""
    folder = f"{output_folder}/counts"
    return StoredTable(
        spark, folder, COUNT_SCHEMA, month_partition("window_start"), _COUNT_KEY
    )


def stream_late_trip_cutoff(
    spark: SparkSession, tables_dir: str, allowed_delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Stream the trips and return the accepted and excluded counts for an allowed delay."""
    target = StreamTarget.temporary(spark, "cutoff")
    trips = stream_table(spark, tables_dir, "trips")
    start_closing_hours(trips, target, allowed_delay).awaitTermination()
    return read_hours(spark, target.output_folder)
