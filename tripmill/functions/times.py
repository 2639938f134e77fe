"""UTC date and time functions for timestamps, computed from the Unix epoch offset."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.numbers import floor_to_multiple

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-]([01]\d|2[0-3]):[0-5]\d"


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY))
    return (second_of_day / SECONDS_PER_HOUR).cast("int")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the UTC month, a cheaper grouping key than a month string."""
    return F.trunc(utc_date(instant), "month")


def format_month(date: Column) -> Column:
    """Format a date as 'YYYY-MM'."""
    text = date.cast("string")
    return F.left(text, F.length(text) - len("-DD"))


def time_bucket_start(instant: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the fixed-width, epoch-aligned bucket containing the timestamp."""
    return F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds(instant), bucket_seconds)
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, after flooring each timestamp to a whole second."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / float(MICROS_PER_SECOND)


def zoneless_as_utc(wall_clock: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    since_epoch = wall_clock - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since_epoch.cast("decimal(20,6)"))


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounding down to the microsecond."""
    return F.timestamp_micros(
        F.call_function("div", floor_to_multiple(nanos, 1000), F.lit(1000))
    )


def parse_instant(text: Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' with an optional T, fraction, Z or offset, defaulting to UTC.

    Surrounding spaces are ignored. Other formats and invalid dates return null.
    """
    trimmed = F.trim(text)
    offset_sign = F.substring(trimmed, -6, 1)
    has_offset = offset_sign.isin("+", "-")
    suffix_length = F.when(has_offset, 6).when(trimmed.endswith("Z"), 1).otherwise(0)
    ts_text = F.concat(F.left(trimmed, F.length(trimmed) - suffix_length), F.lit("Z"))
    minutes = F.substring(trimmed, -5, 2).try_cast("long") * 60
    minutes += F.substring(trimmed, -2, 2).try_cast("long")
    offset_minutes = (
        F.when(~has_offset, 0).when(offset_sign == "-", -minutes).otherwise(minutes)
    )
    micros = (
        F.unix_micros(ts_text.try_cast("timestamp"))
        - offset_minutes * 60 * MICROS_PER_SECOND
    )
    well_formed = trimmed.rlike(rf"\A{_TIMESTAMP_PATTERN}(Z|{_UTC_OFFSET_PATTERN})?\z")
    return F.when(well_formed, F.timestamp_micros(micros))
