"""Shared model utilities: trip plausibility checks, the holdout date and feature engineering."""

import math
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import SECONDS_PER_DAY
from tripmill.functions.trips import whole_duration_seconds
from tripmill.schema import DISTANCE, FARE

# Pickups before this timestamp form the training set; the rest form the holdout set.
HOLDOUT_START = datetime(2023, 6, 1, tzinfo=UTC)

# Bounds for a plausible trip.
MIN_SECONDS = 60
MAX_SECONDS = 10_800
MAX_MILES = 100.0
MAX_FARE = 500.0


def has_plausible_length() -> Column:
    """Check that the trip lasts between one minute and three hours and covers at most 100 miles."""
    return whole_duration_seconds().between(MIN_SECONDS, MAX_SECONDS) & (
        F.col(DISTANCE) <= MAX_MILES
    )


def has_plausible_fare() -> Column:
    """Check that the fare is positive and at most 500."""
    return (F.col(FARE) > 0) & (F.col(FARE) <= MAX_FARE)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return F.greatest(F.least(value, F.lit(float(high))), F.lit(float(low)))


def daily_fourier_terms(second_of_day: Column, n_harmonics: int) -> list[Column]:
    """Return sine and cosine terms of the time of day to model smooth daily seasonality."""
    angle = second_of_day * (math.tau / SECONDS_PER_DAY)
    return [
        trig_fn(angle * k)
        for k in range(1, n_harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    ]


def with_features(
    df: DataFrame,
    numeric_cols: Sequence[Column],
    categorical_cols: Sequence[str],
    slots: int,
) -> DataFrame:
    """Add a ``features`` vector: numeric columns, then categoricals hashed into ``slots`` buckets.

    Feature hashing needs no pass over the data to index categories and handles unseen values.
    """
    numeric_features = {
        f"_number_{i}": col.cast("double") for i, col in enumerate(numeric_cols)
    }
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        categoricalCols=list(categorical_cols),
        outputCol="_categories",
        numFeatures=slots,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "_categories"], outputCol="features"
    )
    assembled_df = assembler.transform(
        hasher.transform(df.withColumns(numeric_features))
    )
    return assembled_df.drop(*numeric_features, "_categories")
