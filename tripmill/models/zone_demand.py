"""Cluster zones by hourly demand profile and forecast their daily pickups."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import utc_date
from tripmill.functions.trips import pickup_hour
from tripmill.models.features import HOLDOUT_START
from tripmill.operators.cleanse import clean_movements
from tripmill.schema import ORIGIN, PICKUP_TIME
from tripmill.sources.tables import read_table
from tripmill.storage.workspace import checkpoint

HOURS_PER_DAY = 24

# Forecast weights decay exponentially, halving every four weeks.
HALF_LIFE_DAYS = 28


def cluster_hourly_profiles(
    clean_df: DataFrame, n_clusters: int = 4, min_trips: int = 20, n_init: int = 3
) -> DataFrame:
    """Cluster pickup zones with at least ``min_trips`` trips by their hourly trip distribution.

    Runs k-means to convergence with ``n_init`` seeds and keeps the model with the lowest cost.
    """
    hourly_counts = clean_df.groupBy(ORIGIN, pickup_hour().alias("hour")).count()
    hourly_shares = [
        F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
        / F.sum("count")
        for hour in range(HOURS_PER_DAY)
    ]
    zone_profiles = hourly_counts.groupBy(ORIGIN).agg(
        F.sum("count").alias("trip_count"),
        array_to_vector(F.array(hourly_shares)).alias("features"),
    )
    eligible_profiles = zone_profiles.filter(F.col("trip_count") >= min_trips)
    train_df = checkpoint(eligible_profiles.sortWithinPartitions(ORIGIN))
    if train_df.isEmpty():
        return train_df.select(ORIGIN, "trip_count", F.lit(0).alias("cluster_no"))
    k_means = KMeans(
        k=n_clusters, tol=0.0, maxIter=1000, solver="row", predictionCol="cluster_no"
    )
    models = [k_means.setSeed(seed).fit(train_df) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(train_df).drop("features")


def forecast_pickups(
    clean_df: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return predicted and actual daily pickups per zone for ``horizon_days`` from ``start_date``.

    Only zones with earlier trips are included. A prediction is the zone's share of citywide trips
    times the citywide average for that weekday, both weighted by recency. Aggregating over many
    days or zones smooths out the noise in individual counts. The full history is used; trips dated
    years too early by faulty clocks get negligible weight.
    """
    daily_counts = checkpoint(
        clean_df.groupBy(ORIGIN, utc_date(PICKUP_TIME).alias("day")).count()
    )
    age_days = F.datediff(F.lit(start_date), "day")
    weight = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    weighted_trips = F.sum(weight * F.col("count"))

    history = daily_counts.filter(age_days > 0)
    city_total = history.agg(weighted_trips).scalar()
    zone_totals = history.groupBy(ORIGIN).agg(weighted_trips.alias("zone_total"))
    weekday_averages = (
        history.groupBy("day")
        .agg(F.sum("count").alias("count"))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.try_divide(weighted_trips, F.sum(weight)).alias("city_trips"))
    )

    forecast_dates = F.lit(
        [start_date + timedelta(days=offset) for offset in range(horizon_days)]
    )
    predicted_trips = F.try_divide(F.col("zone_total"), city_total) * F.col(
        "city_trips"
    )
    return (
        zone_totals.withColumn("day", F.explode(forecast_dates))
        .withColumn("weekday", F.weekday("day"))
        .join(F.broadcast(weekday_averages), "weekday", "left")
        .join(daily_counts.filter(age_days <= 0), [ORIGIN, "day"], "left")
        .select(
            ORIGIN,
            F.col("day").alias("forecast_date"),
            F.zeroifnull("count").alias("actual_trips"),
            F.zeroifnull(predicted_trips).alias("predicted_trips"),
        )
    )


def zone_demand_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group pickup zones into four clusters, such as office, residential, nightlife and hub."""
    return cluster_hourly_profiles(
        clean_movements(read_table(spark, tables_dir, "trips"))
    )


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return forecast and actual pickups per zone for the first four weeks of the holdout."""
    clean_df = clean_movements(read_table(spark, tables_dir, "trips"))
    return forecast_pickups(clean_df, HOLDOUT_START.date())
