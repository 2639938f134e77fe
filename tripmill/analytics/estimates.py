"""Approximate statistics over raw trips, using one scan and shuffling only small aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.file_names import folder_label_of
from tripmill.functions.numbers import is_finite
from tripmill.functions.times import utc_date
from tripmill.functions.trips import pickup_hour, speed_mph
from tripmill.operators.cleanse import valid_trips
from tripmill.operators.dedup import key_hash
from tripmill.schema import PICKUP_TIME, ROUTE, SOURCE_FILE, TRIP_KEY
from tripmill.sources.tables import read_table
from tripmill.storage.sinks import replace_parquet
from tripmill.storage.workspace import checkpoint, create_work_folder

# HyperLogLog sizes, as log2 of the bucket count. The standard errors are 0.3% and 0.8%.
KEY_SKETCH_SIZE = 17
ROUTE_SKETCH_SIZE = 14

# The relative rank error of an approximate quantile is at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

DAILY_SUMMARY_SCHEMA = "pickup_date date, trip_count long, routes binary"


def estimate_distinct_keys(trips_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct trip keys per file and overall (null source_file)."""
    by_file_df = trips_df.groupBy(SOURCE_FILE).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(key_hash(TRIP_KEY), KEY_SKETCH_SIZE).alias("keys"),
    )
    # Both branches of the union reuse the same shuffle, so the trips are scanned once.
    overall_df = by_file_df.agg(
        F.zeroifnull(F.sum("rows")).alias("rows"), F.hll_union_agg("keys").alias("keys")
    )
    return by_file_df.unionByName(overall_df, allowMissingColumns=True).select(
        SOURCE_FILE,
        F.col("rows").alias("row_count"),
        F.least(F.hll_sketch_estimate("keys"), "rows").alias("distinct_keys"),
    )


def estimate_speed_quantiles(valid_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of finite speeds per hour of day."""
    quantiles = {"p50_mph": 0.5, "p90_mph": 0.9, "p99_mph": 0.99}
    estimates = F.percentile_approx(
        speed_mph(), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        valid_df.filter(is_finite(speed_mph()))
        .groupBy(pickup_hour().alias("pickup_hour"))
        .agg(
            F.count("*").alias("trip_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_frequent_routes(valid_df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    Each task pre-aggregates its trips by route. At city scale, this partial aggregate is no larger
    than a frequent-items sketch and is faster to build, so exact counts are used.
    """
    trip_count = F.col("estimated_trips")
    routes_df = checkpoint(
        valid_df.groupBy(*ROUTE).agg(F.count("*").alias("estimated_trips"))
    )
    with_total_df = routes_df.withColumn(
        "total_trips", routes_df.agg(F.sum(trip_count)).scalar()
    )
    return with_total_df.filter(trip_count / F.col("total_trips") >= min_share)


def store_daily_summaries(
    valid_df: DataFrame, summary_folder: str, load_id: str
) -> None:
    """Write daily trip counts and route sketches to the partition for ``load_id``.

    Late-arriving trips are included in a later load. Rerunning a load overwrites its partition.
    """
    route_counts_df = valid_df.groupBy(
        utc_date(PICKUP_TIME).alias("pickup_date"), *ROUTE
    ).count()
    daily_df = route_counts_df.groupBy("pickup_date").agg(
        F.sum("count").alias("trip_count"),
        F.hll_sketch_agg(key_hash(ROUTE), ROUTE_SKETCH_SIZE).alias("routes"),
    )
    replace_parquet(daily_df, f"{summary_folder}/load={folder_label_of(load_id)}")


def estimate_rolling_route_counts(
    spark: SparkSession, summary_folder: str, days: int = 28
) -> DataFrame:
    """Count trips and estimate distinct routes over the trailing ``days`` for each stored date."""
    summaries_df = spark.read.schema(DAILY_SUMMARY_SCHEMA).parquet(summary_folder)
    return (
        summaries_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("pickup_date", "age").alias("pickup_date"))
        .agg(
            F.min("age").alias("least_age"),
            F.sum("trip_count").alias("trip_count"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("distinct_routes"),
        )
        .filter(F.col("least_age") == 0)
        .drop("least_age")
    )


def approx_distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct trips per file and overall, without deduplicating."""
    return estimate_distinct_keys(read_table(spark, tables_dir, "trips"))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate speed quantiles of valid raw trips to help choose plausibility thresholds."""
    return estimate_speed_quantiles(valid_trips(read_table(spark, tables_dir, "trips")))


def approx_heavy_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of valid raw trips."""
    return find_frequent_routes(valid_trips(read_table(spark, tables_dir, "trips")))


def approx_rolling_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct routes over the trailing four weeks from stored daily summaries."""
    folder = create_work_folder(spark, "daily-routes")
    store_daily_summaries(
        valid_trips(read_table(spark, tables_dir, "trips")), folder, "all"
    )
    return estimate_rolling_route_counts(spark, folder)
