"""Filter trips by calendar period, and convert local timestamps to UTC."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.times import utc_hour, whole_seconds_between
from tripmill.schema import DROPOFF_TIME, PICKUP_TIME

ALL_MONTHS = range(1, 13)


def distinct_months(months: Iterable[int]) -> list[int]:
    """Return the sorted, distinct months. Raise ValueError if empty or if any is outside 1-12."""
    unique_months = sorted(set(months))
    if not unique_months or not set(unique_months) <= set(ALL_MONTHS):
        raise ValueError(f"Expected months between 1 and 12, got {unique_months}")
    return unique_months


def filter_by_months(
    trips: DataFrame, year: int, months: Iterable[int] = ALL_MONTHS
) -> DataFrame:
    """Return trips picked up in the given UTC months of a year, regardless of source file.

    The predicate compares the stored column with literals, so pushdown can skip row groups.
    """
    pickup = F.col(PICKUP_TIME)
    predicate = F.lit(False)
    for month in distinct_months(months):
        start = datetime(year, month, 1, tzinfo=UTC)
        end = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=UTC)
        predicate |= (pickup >= start) & (pickup < end)
    return trips.filter(predicate)


def from_local_time(trips: DataFrame, time_zone: str) -> DataFrame:
    """Interpret timestamps as local to ``time_zone``; add UTC timestamps, duration and local hour.

    Nonexistent times in the spring DST gap shift forward by the length of the gap. Ambiguous times
    in the autumn overlap resolve to the earlier instant.
    """
    utc_timestamps = {
        "pickup_utc": F.to_utc_timestamp(PICKUP_TIME, time_zone),
        "dropoff_utc": F.to_utc_timestamp(DROPOFF_TIME, time_zone),
    }
    measures = {
        "duration_seconds": whole_seconds_between("pickup_utc", "dropoff_utc"),
        "pickup_hour": utc_hour(F.from_utc_timestamp("pickup_utc", time_zone)),
    }
    return trips.withColumns(utc_timestamps).withColumns(measures)
