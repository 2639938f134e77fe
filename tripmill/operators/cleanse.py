"""Trip cleansing rules: required columns, deduplication and positive-value checks.

*Keyed* cleansing deduplicates by trip key across all files. *Batch* cleansing only drops exact
duplicates within a source file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tripmill.functions.trips import is_complete, is_positive, is_valid
from tripmill.operators.conform import convert_type
from tripmill.operators.dedup import (
    distinct_rows,
    min_row_per_key,
    flag_min_row_per_key,
)
from tripmill.schema import (
    CANONICAL,
    KEY_BY_TIME,
    MOVEMENT_COLUMNS,
    SOURCE_FILE,
    SURVIVOR_ORDER,
    TIMES,
    TRIP_KEY,
)


def filter_complete_trips(trips: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any required column."""
    return trips.filter(is_complete())


def valid_trips(trips: DataFrame) -> DataFrame:
    """Keep complete rows with a positive distance and passenger count, without deduplicating."""
    return trips.filter(is_valid())


def key_survivors(trips: DataFrame) -> DataFrame:
    """Deduplicate complete rows by trip key, keeping the first in ``SURVIVOR_ORDER``.

    Returns the canonical columns and does not check for positive values.
    """
    complete_df = filter_complete_trips(trips).select(*CANONICAL)
    return min_row_per_key(complete_df, KEY_BY_TIME, SURVIVOR_ORDER)


def clean_trips(trips: DataFrame, filter_first: bool = False) -> DataFrame:
    """Apply keyed cleansing: drop incomplete rows, deduplicate by key and require positive values.

    The result is independent of row order. A trip is dropped if the row kept by deduplication fails
    the positive-value check; ``filter_first`` prevents this by applying the check beforehand.
    """
    if filter_first:
        return key_survivors(valid_trips(trips))
    return key_survivors(trips).filter(is_positive())


def clean_movements(trips: DataFrame) -> DataFrame:
    """Like ``clean_trips``, but prune the payment columns so they are neither read nor shuffled.

    They come last in ``SURVIVOR_ORDER``, so pruning them does not affect the other columns' values.
    """
    complete_df = filter_complete_trips(trips).select(*TRIP_KEY, *MOVEMENT_COLUMNS)
    return min_row_per_key(complete_df, KEY_BY_TIME, MOVEMENT_COLUMNS).filter(
        is_positive()
    )


def clean_by_file(trips: DataFrame) -> DataFrame:
    """Apply batch cleansing: keep valid rows and drop exact duplicates within each source file.

    All columns are kept and compared, including source_file. String timestamps are parsed last, so
    rows that format the same instant differently are both kept, and unparseable values become null.
    """
    return with_converted_times(distinct_rows(valid_trips(trips)))


def with_converted_times(trips: DataFrame) -> DataFrame:
    """Convert pickup and dropoff times to timestamps. Unparseable values become null."""
    timestamp_cols = {
        field.name: convert_type(F.col(field.name), field.dataType, TimestampType())
        for field in trips.schema
        if field.name.lower() in TIMES
    }
    return trips.withColumns(timestamp_cols)


def with_reject_reason(trips: DataFrame) -> DataFrame:
    """Label each row with the ``reason`` keyed cleansing rejects it, or null if it is clean.

    The reasons are 'incomplete', 'duplicate' and 'not_positive'. Among identical duplicates, the
    row from the first source file is kept.
    """
    df = trips.select(*CANONICAL, SOURCE_FILE, (~is_complete()).alias("incomplete"))
    order_cols = ("incomplete", *SURVIVOR_ORDER, SOURCE_FILE)
    reason = (
        F.when(F.col("incomplete"), "incomplete")
        .when(~F.col("survives"), "duplicate")
        .when(~is_positive(), "not_positive")
    )
    flagged_df = flag_min_row_per_key(df, KEY_BY_TIME, order_cols, flag="survives")
    return flagged_df.select(*CANONICAL, SOURCE_FILE, reason.alias("reason"))
