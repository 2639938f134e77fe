"""Trip demand, speed and revenue aggregates by pickup location and time.

Trips are pre-aggregated by location ID, so zone names are joined to the aggregates, not every trip.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.numbers import finite_or_null, ratio
from tripmill.functions.times import format_month, utc_date, utc_month
from tripmill.functions.trips import pickup_hour, speed_mph
from tripmill.operators.cleanse import clean_movements, clean_trips
from tripmill.operators.enrich import PICKUP, add_zones
from tripmill.operators.quantiles import exact_quantiles
from tripmill.schema import (
    DISTANCE,
    FARE,
    ORIGIN,
    PASSENGERS,
    PAYMENT,
    PICKUP_TIME,
    TIP,
    TOTAL,
)
from tripmill.sources.tables import read_table
from tripmill.storage.workspace import materialize

DAYS_PER_WEEK = 7


def aggregate_demand_by_zone_and_hour(
    clean_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Aggregate trips, passengers, mean distance and mean speed by pickup location and hour."""
    metrics = {
        "trip_count": F.count("*"),
        "passengers": F.sum(PASSENGERS),
        "mean_distance": F.avg(DISTANCE),
        "mean_speed_mph": F.avg(speed_mph()),
    }
    demand_df = clean_df.groupBy(ORIGIN, pickup_hour().alias("pickup_hour")).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    enriched_df = add_zones(demand_df, zones_df, [PICKUP])
    return enriched_df.select(ORIGIN, "pickup_hour", "PUZone", "PUBorough", *metrics)


def compute_daily_trend(clean_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute daily trips per borough, their 7-day moving average and week-over-week ratio."""
    by_zone_df = clean_df.groupBy(
        ORIGIN, utc_date(PICKUP_TIME).alias("pickup_date")
    ).count()
    daily_df = (
        add_zones(by_zone_df, zones_df, [PICKUP])
        .groupBy("PUBorough", "pickup_date")
        .agg(F.sum("count").alias("trip_count"))
    )
    window = Window.partitionBy("PUBorough").orderBy(F.unix_date("pickup_date"))
    rolling_sum = F.sum("trip_count").over(window.rangeBetween(1 - DAYS_PER_WEEK, 0))
    week_ago_count = F.sum("trip_count").over(
        window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    )
    return daily_df.withColumns(
        {
            "mean_7_days": rolling_sum / DAYS_PER_WEEK,
            "week_ratio": ratio(F.col("trip_count"), week_ago_count),
        }
    )


def compute_speed_percentiles(clean_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute the exact p50, p10 and p90 of finite speeds per borough and hour of day."""
    group_cols = ["PUBorough", "pickup_hour"]
    speeds_df = add_zones(clean_df, zones_df, [PICKUP]).select(
        "PUBorough", pickup_hour().alias("pickup_hour"), speed_mph().alias("speed")
    )
    quantiles = {"p10_mph": 0.1, "p50_mph": 0.5, "p90_mph": 0.9}
    percentiles_df = exact_quantiles(
        materialize(speeds_df), group_cols, "speed", quantiles
    )
    return percentiles_df.withColumnRenamed("value_count", "trip_count")


def roll_up_revenue(clean_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Sum finite fares, tips and totals by month, borough and payment type, with subtotals.

    ``depth`` counts the active grouping columns, which distinguishes a subtotal from a null group.
    """
    amount_cols = {"fare_sum": FARE, "tip_sum": TIP, "total_sum": TOTAL}
    group_cols = ["month", "PUBorough", PAYMENT]
    by_zone_df = clean_df.groupBy(
        utc_month(PICKUP_TIME).alias("month"), ORIGIN, PAYMENT
    ).agg(
        F.count("*").alias("trip_count"),
        *[
            F.sum(finite_or_null(F.col(column))).alias(name)
            for name, column in amount_cols.items()
        ],
    )
    rollup_df = (
        add_zones(by_zone_df, zones_df, [PICKUP])
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("trip_count").alias("trip_count"),
            *[
                F.round(F.zeroifnull(F.sum(name)), 2).alias(name)
                for name in amount_cols
            ],
        )
    )
    month = format_month(F.col("month")).alias("pickup_month")
    return rollup_df.select(
        "depth", month, "PUBorough", PAYMENT, "trip_count", *amount_cols
    )


def zone_hour_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate demand and speed of clean trips by pickup zone and hour of day."""
    clean_df = clean_movements(read_table(spark, tables_dir, "trips"))
    return aggregate_demand_by_zone_and_hour(
        clean_df, read_table(spark, tables_dir, "zones")
    )


def daily_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the daily demand trend per borough from clean trips."""
    clean_df = clean_movements(read_table(spark, tables_dir, "trips"))
    return compute_daily_trend(clean_df, read_table(spark, tables_dir, "zones"))


def hourly_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute hourly speed percentiles of clean trips per borough to profile congestion."""
    clean_df = clean_movements(read_table(spark, tables_dir, "trips"))
    return compute_speed_percentiles(clean_df, read_table(spark, tables_dir, "zones"))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up the revenue of clean trips, with subtotals and a grand total."""
    clean_df = clean_trips(read_table(spark, tables_dir, "trips"))
    return roll_up_revenue(clean_df, read_table(spark, tables_dir, "zones"))
