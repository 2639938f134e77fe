"""Predict trip duration from features known at pickup: distance, boroughs and time.

A log-linear model makes effects multiplicative and predicts a typical duration rather than a mean
skewed by rare long trips. Similar trips are binned in a single aggregation, and the regression is
fitted on the weighted bins, whose number is bounded regardless of trip volume.
"""

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import floor_to_multiple
from tripmill.functions.times import SECONDS_PER_DAY, utc_date
from tripmill.functions.trips import whole_duration_seconds
from tripmill.models.features import (
    HOLDOUT_START,
    MAX_MILES,
    MAX_SECONDS,
    MIN_SECONDS,
    clamp,
    daily_fourier_terms,
    has_plausible_length,
    with_features,
)
from tripmill.operators.cleanse import clean_movements
from tripmill.operators.enrich import add_zones
from tripmill.schema import DISTANCE, PICKUP_TIME, TRIP_KEY
from tripmill.sources.tables import read_table
from tripmill.storage.workspace import checkpoint, materialize, create_work_folder

_BOROUGH_COLUMNS = ("PUBorough", "DOBorough")
_SATURDAY = 5
_MIN_MILES = 0.05

# Trips in a bin start in the same half-hour slot and have distances within about 25%.
_SECONDS_PER_SLOT = 1800
_LOG_MILES_PER_BIN = 0.25


def train_duration_model(trips: DataFrame, zones: DataFrame, model_dir: str) -> None:
    """Train the model and save it to a new directory. ``duration_seconds`` must be positive."""
    distance_bin = F.floor(F.col("log_miles") / _LOG_MILES_PER_BIN)
    binned_df = (
        _with_model_inputs(trips, zones)
        .groupBy(*_BOROUGH_COLUMNS, "weekend", "slot", distance_bin)
        .agg(
            F.count("*").alias("trips"),
            F.avg("log_miles").alias("log_miles"),
            F.avg(F.log("duration_seconds")).alias("label"),
        )
    )
    regression = LinearRegression(solver="normal", regParam=1e-4, weightCol="trips")
    regression.fit(_with_features(checkpoint(binned_df))).save(model_dir)


def predict_durations(trips: DataFrame, zones: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_seconds`` using a saved model."""
    model = LinearRegressionModel.load(model_dir)
    predictions = model.transform(_with_features(_with_model_inputs(trips, zones)))
    seconds = clamp(F.exp("prediction"), MIN_SECONDS, MAX_SECONDS)
    return predictions.select(*trips.columns, seconds.alias("predicted_seconds"))


def _with_model_inputs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    second_of_day = F.pmod(F.unix_seconds(PICKUP_TIME), F.lit(SECONDS_PER_DAY))
    return add_zones(trips, zones).withColumns(
        {
            "log_miles": F.log(clamp(F.col(DISTANCE), _MIN_MILES, MAX_MILES)),
            "weekend": (F.weekday(utc_date(PICKUP_TIME)) >= _SATURDAY).cast("int"),
            "slot": floor_to_multiple(second_of_day, _SECONDS_PER_SLOT),
        }
    )


def _with_features(inputs_df: DataFrame) -> DataFrame:
    log_miles = F.col("log_miles")
    weekend = F.col("weekend")
    fourier_terms = daily_fourier_terms(F.col("slot"), 3)
    numeric_cols = [
        log_miles,
        log_miles * log_miles,
        weekend,
        *fourier_terms,
        *[weekend * t for t in fourier_terms],
    ]
    return with_features(inputs_df, numeric_cols, _BOROUGH_COLUMNS, slots=128)


def duration_model(
    spark: SparkSession, tables_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on plausible clean trips before ``holdout_start`` and predict on the holdout set."""
    zones = read_table(spark, tables_dir, "zones")
    plausible_trips = clean_movements(read_table(spark, tables_dir, "trips")).filter(
        has_plausible_length()
    )
    trips = materialize(
        plausible_trips.select(
            *TRIP_KEY, DISTANCE, whole_duration_seconds().alias("duration_seconds")
        )
    )
    is_holdout = F.col(PICKUP_TIME) >= holdout_start
    train_df = trips.filter(~is_holdout)
    if train_df.isEmpty():
        return train_df.withColumn("predicted_seconds", F.lit(0.0)).drop(DISTANCE)
    model_dir = f"{create_work_folder(spark, 'duration')}/model"
    train_duration_model(train_df, zones, model_dir)
    return predict_durations(trips.filter(is_holdout), zones, model_dir).drop(DISTANCE)
