"""Detect anomalous trips by their z-scores against per-route baselines.

The model is a table of means and standard deviations for four log-scaled measures.
Routes with too few trips fall back to the borough-pair baseline, then to the citywide baseline.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.trips import whole_duration_seconds
from tripmill.models.features import clamp, has_plausible_fare, has_plausible_length
from tripmill.operators.cleanse import clean_trips
from tripmill.operators.enrich import add_zones
from tripmill.operators.joins import broadcast_if_small, join_null_safe
from tripmill.schema import DISTANCE, DROPOFF_TIME, FARE, ORIGIN, ROUTE, TRIP_KEY
from tripmill.sources.tables import read_table
from tripmill.storage.sinks import write_parquet
from tripmill.storage.workspace import materialize, create_work_folder

BOROUGH_COLUMNS = ("PUBorough", "DOBorough")

# Flag a trip for review if the absolute z-score of any measure reaches this threshold.
REVIEW_THRESHOLD = 5.0

# Assume at least 5% variation so that a one-cent difference on a flat fare is not an anomaly.
_MIN_STDDEV = 0.05
_MIN_AMOUNT = 0.01


def train_anomaly_model(
    clean_df: DataFrame, zones: DataFrame, model_dir: str, min_trips: int = 20
) -> None:
    """Compute baselines from plausible trips and write them to a new directory."""
    plausible_trips = add_zones(
        clean_df.filter(has_plausible_length() & has_plausible_fare()), zones
    )
    measures = _log_scaled_measures()
    baseline_aggs = [
        F.struct(F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread")).alias(
            name
        )
        for name in measures
    ]
    grouping_level = (
        F.when(F.grouping(ORIGIN) == 0, "route")
        .when(F.grouping(BOROUGH_COLUMNS[0]) == 0, "boroughs")
        .otherwise("city")
    )
    model = (
        plausible_trips.withColumns(measures)
        .groupingSets([ROUTE, BOROUGH_COLUMNS, ()], *ROUTE, *BOROUGH_COLUMNS)
        .agg(grouping_level.alias("basis"), F.count("*").alias("trips"), *baseline_aggs)
        .filter((F.col("trips") >= min_trips) | (F.col("basis") == "city"))
    )
    write_parquet(model, model_dir)


def score_anomalies(clean_df: DataFrame, zones: DataFrame, model_dir: str) -> DataFrame:
    """Score each trip using a saved model.

    ``anomaly_score`` is the largest absolute z-score, ``main_cause`` is the measure that produced
    it, and ``basis`` is the baseline's grouping level. Trips with no baseline score 0.
    """
    measures = _log_scaled_measures()
    model = clean_df.sparkSession.read.parquet(model_dir)

    def select_baselines(grouping_level: str, keys: tuple[str, ...] = ()) -> DataFrame:
        baseline = F.struct("basis", *measures).alias(grouping_level)
        return model.filter(F.col("basis") == grouping_level).select(*keys, baseline)

    def score_measure(name: str) -> Column:
        stddev = F.greatest(F.col(f"norm.{name}.spread"), F.lit(_MIN_STDDEV))
        score = F.abs(F.col(name) - F.col(f"norm.{name}.mean")) / stddev
        return F.struct(
            score.alias("score"), F.when(score.isNotNull(), name).alias("cause")
        )

    trips_with_baseline = add_zones(clean_df, zones).join(
        broadcast_if_small(select_baselines("route", ROUTE)), list(ROUTE), "left"
    )
    borough_baselines = broadcast_if_small(
        select_baselines("boroughs", BOROUGH_COLUMNS)
    )
    score = F.zeroifnull("worst.score")
    return (
        join_null_safe(trips_with_baseline, borough_baselines, BOROUGH_COLUMNS, "left")
        .withColumns(
            {
                "norm": F.coalesce(
                    "route", "boroughs", select_baselines("city").scalar()
                ),
                **measures,
            }
        )
        .withColumn("worst", F.greatest(*[score_measure(name) for name in measures]))
        .select(
            *TRIP_KEY,
            score.alias("anomaly_score"),
            F.col("worst.cause").alias("main_cause"),
            "norm.basis",
            (score >= REVIEW_THRESHOLD).alias("needs_review"),
        )
    )


def _log_scaled_measures() -> dict[str, Column]:
    """Return log-scaled distance, duration, speed and fare.

    Non-positive values are clamped to a small minimum. Null or NaN fares do not affect the score.
    """

    def safe_log(amount: Column) -> Column:
        return F.log(clamp(amount, _MIN_AMOUNT, sys.float_info.max))

    distance = safe_log(F.col(DISTANCE))
    duration = safe_log(whole_duration_seconds())
    fare = F.when(F.isnotnull(FARE) & ~F.isnan(FARE), safe_log(F.col(FARE)))
    return {
        "distance": distance,
        "duration": duration,
        "speed": distance - duration,
        "fare": fare,
    }


def trip_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the anomaly model on clean trips and score all of them."""
    zones = read_table(spark, tables_dir, "zones")
    clean_df = clean_trips(read_table(spark, tables_dir, "trips"))
    trips = materialize(clean_df.select(*TRIP_KEY, DROPOFF_TIME, DISTANCE, FARE))
    model_dir = f"{create_work_folder(spark, 'anomalies')}/model"
    train_anomaly_model(trips, zones, model_dir)
    return score_anomalies(trips, zones, model_dir)
