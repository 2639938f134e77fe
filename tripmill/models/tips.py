"""Predict whether a passenger paying by card will tip, using logistic regression.

Similar trips are binned in a single aggregation. The regression then iterates over the weighted
bins, whose number is bounded regardless of trip volume.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.functions.trips import pickup_hour
from tripmill.models.features import HOLDOUT_START, clamp, with_features
from tripmill.operators.cleanse import clean_trips
from tripmill.operators.enrich import PICKUP, add_zones
from tripmill.schema import (
    DISTANCE,
    ORIGIN,
    PAYMENT,
    PICKUP_TIME,
    TIP,
    TRIP_KEY,
    VENDOR,
)
from tripmill.sources.tables import read_table
from tripmill.storage.workspace import checkpoint, materialize, create_work_folder

CARD_PAYMENT = 1

# Strength of the L2 prior that shrinks coefficients towards zero. It stays fixed as the data grows,
# so low-volume zones stay close to their borough while high-volume zones follow their own data.
_PRIOR_WEIGHT = 10.0
_LONG_TRIP_MILES = 30.0
_CATEGORICAL_COLUMNS = (VENDOR, ORIGIN, "pickup_hour")


def select_card_payments(clean_df: DataFrame) -> DataFrame:
    """Return the trip key, distance and ``tipped`` label for card payments with a valid tip."""
    tip = F.col(TIP)
    card_trips = clean_df.filter(
        (F.col(PAYMENT) == CARD_PAYMENT) & is_finite(tip) & (tip >= 0)
    )
    return card_trips.select(*TRIP_KEY, DISTANCE, (tip > 0).alias("tipped"))


def train_tip_model(payments: DataFrame, zones: DataFrame, model_dir: str) -> None:
    """Train on the output of ``select_card_payments`` and save the model to a new directory."""
    distance_bin = F.floor(F.log2(F.col("miles") + 1))
    binned_df = checkpoint(
        _with_model_inputs(payments)
        .groupBy(
            *_CATEGORICAL_COLUMNS,
            distance_bin,
            F.col("tipped").cast("double").alias("label"),
        )
        .agg(F.count("*").alias("trips"), F.avg("miles").alias("miles"))
    )
    (trip_count,) = binned_df.agg(F.sum("trips")).first()
    regression = LogisticRegression(
        family="binomial",
        weightCol="trips",
        regParam=_PRIOR_WEIGHT / trip_count,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    regression.fit(_with_features(binned_df, zones)).save(model_dir)


def predict_tips(trips: DataFrame, zones: DataFrame, model_dir: str) -> DataFrame:
    """Add ``tip_probability`` using a saved model."""
    model = LogisticRegressionModel.load(model_dir)
    predictions = model.transform(_with_features(_with_model_inputs(trips), zones))
    probability = vector_to_array(F.col("probability"))[1]
    return predictions.select(*trips.columns, probability.alias("tip_probability"))


def _with_model_inputs(trips: DataFrame) -> DataFrame:
    miles = clamp(F.col(DISTANCE), 0, _LONG_TRIP_MILES)
    return trips.withColumns({"miles": miles, "pickup_hour": pickup_hour()})


def _with_features(inputs_df: DataFrame, zones: DataFrame) -> DataFrame:
    enriched_df = add_zones(inputs_df, zones, [PICKUP])
    return with_features(
        enriched_df, [F.col("miles")], [*_CATEGORICAL_COLUMNS, "PUBorough"], slots=8192
    )


def tip_model(
    spark: SparkSession, tables_dir: str, holdout_start: datetime = HOLDOUT_START
) -> DataFrame:
    """Train on clean card payments before ``holdout_start`` and score the holdout set."""
    zones = read_table(spark, tables_dir, "zones")
    payments = materialize(
        select_card_payments(clean_trips(read_table(spark, tables_dir, "trips")))
    )
    is_holdout = F.col(PICKUP_TIME) >= holdout_start
    train_df = payments.filter(~is_holdout)
    if train_df.isEmpty():
        return train_df.withColumn("tip_probability", F.lit(0.0)).drop(DISTANCE)
    model_dir = f"{create_work_folder(spark, 'tips')}/model"
    train_tip_model(train_df, zones, model_dir)
    return predict_tips(payments.filter(is_holdout), zones, model_dir).drop(DISTANCE)
