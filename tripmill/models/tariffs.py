"""Estimate each vendor's monthly tariff to detect meters that charge or measure differently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.times import format_month, utc_month
from tripmill.functions.trips import whole_duration_seconds
from tripmill.models.features import has_plausible_fare, has_plausible_length
from tripmill.operators.cleanse import clean_trips
from tripmill.schema import DISTANCE, FARE, PICKUP_TIME, VENDOR
from tripmill.sources.tables import read_table

# Relative variance below this is rounding error: the predictors are collinear or the fit is exact.
_EPSILON = 1e-12


def fit_tariffs(clean_df: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes by least squares.

    Returns one fit per vendor and month with at least ``min_trips`` plausible trips. Coefficients
    are null if the solution is not unique. Fits are computed in closed form from group means and
    covariances, so they take a single aggregation and never collect a group's trips in one task.
    """
    miles = F.col(DISTANCE)
    minutes = whole_duration_seconds() / 60
    fare = F.col(FARE)
    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_miles_fare = F.covar_pop(miles, fare)
    cov_minutes_fare = F.covar_pop(minutes, fare)

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    safe_determinant = F.when(
        determinant > _EPSILON * var_miles * var_minutes, determinant
    )
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / safe_determinant
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / safe_determinant
    base_fare = F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)
    var_residual = (
        F.var_pop(fare) - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    is_exact_fit = var_residual <= _EPSILON * F.var_pop(fare)

    fits = (
        clean_df.filter(has_plausible_length() & has_plausible_fare())
        .groupBy(VENDOR, utc_month(PICKUP_TIME).alias("pickup_month"))
        .agg(
            F.count("*").alias("trip_count"),
            base_fare.alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            F.when(is_exact_fit, 0.0).otherwise(F.sqrt(var_residual)).alias("rmse"),
        )
    )
    eligible_fits = fits.filter(F.col("trip_count") >= min_trips)
    return eligible_fits.withColumn("pickup_month", format_month(F.col("pickup_month")))


def fare_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each vendor's monthly tariff from clean trips."""
    return fit_tariffs(clean_trips(read_table(spark, tables_dir, "trips")))
