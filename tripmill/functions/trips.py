"""Row-level validation predicates and derived columns for trips."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    utc_hour,
    whole_seconds_between,
)
from tripmill.schema import DISTANCE, DROPOFF_TIME, PICKUP_TIME, POSITIVE, REQUIRED


def is_complete() -> Column:
    """Check that no required column is null or NaN.

    Unlike ``dropna``, this allows predicate pushdown to the Parquet scan.
    """
    not_null_checks = [F.col(name).isNotNull() for name in REQUIRED]
    return reduce(and_, not_null_checks + [~F.isnan(name) for name in POSITIVE])


def is_positive() -> Column:
    """Check that distance and passenger count are positive.

    Use only on complete rows, because Spark treats NaN as greater than zero.
    """
    return reduce(and_, [F.col(name) > 0 for name in POSITIVE])


def is_valid() -> Column:
    """Check that the row passes both ``is_complete`` and ``is_positive``. Never returns null."""
    return is_complete() & is_positive()


def whole_duration_seconds() -> Column:
    """Return the trip duration with both timestamps floored to whole seconds; may be negative."""
    return whole_seconds_between(PICKUP_TIME, DROPOFF_TIME)


def fractional_duration_seconds() -> Column:
    """Return the trip duration in fractional seconds; may be negative."""
    return seconds_between(PICKUP_TIME, DROPOFF_TIME)


def pickup_hour() -> Column:
    """Return the UTC hour of the pickup."""
    return utc_hour(PICKUP_TIME)


def speed_mph(duration: Column | None = None) -> Column:
    """Return the average speed, or null unless the duration (default whole seconds) is positive."""
    seconds = whole_duration_seconds() if duration is None else duration
    return F.when(seconds > 0, F.col(DISTANCE) / (seconds / float(SECONDS_PER_HOUR)))
