"""Python implementations of the trip rules, run through the hooks in ``operators.custom_code``.

They serve as templates for custom rules and demonstrate the overhead of running outside the JVM.
"""

import time
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tripmill.functions.numbers import finite_or_null, ratio
from tripmill.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR
from tripmill.functions.trips import (
    fractional_duration_seconds,
    speed_mph,
    whole_duration_seconds,
)
from tripmill.operators.custom_code import (
    cleanse_batches,
    column_function,
    map_batches_with_lookup,
    row_function,
)
from tripmill.operators.enrich import DROPOFF, PICKUP, PLACEHOLDER_TEXTS
from tripmill.schema import (
    CANONICAL,
    DISTANCE,
    DROPOFF_TIME,
    ENRICHED_TYPES,
    LOCATION,
    PICKUP_TIME,
    POSITIVE,
    REQUIRED,
    TRIP_KEY,
    TRIP_SCHEMA,
    struct_of,
)
from tripmill.sources.tables import read_table
from tripmill.storage.workspace import checkpoint

ENRICHED_SCHEMA = struct_of(ENRICHED_TYPES | {"duration_seconds": DoubleType()})


def speed_of_row(miles: float | None, seconds: float | None) -> float | None:
    """Return the speed in mph, or None if an input is missing or the duration is not positive."""
    is_defined = miles is not None and (seconds or 0) > 0
    return miles / (seconds / SECONDS_PER_HOUR) if is_defined else None


def speed_of_columns(miles: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """Return speeds in mph, with NaN where an input is missing or the duration is not positive."""
    speeds = np.full(len(miles), np.nan)
    return np.divide(miles, seconds / SECONDS_PER_HOUR, out=speeds, where=seconds > 0)


def keep_valid_rows(batch: pd.DataFrame) -> pd.DataFrame:
    """Return a batch's distinct valid rows. NaN > 0 is false in NumPy, so NaN needs no extra check."""
    has_required = batch[list(REQUIRED)].notna().to_numpy().all(axis=1)
    all_positive = np.all(
        [_to_float_array(batch[name]) > 0 for name in POSITIVE], axis=0
    )
    return batch[has_required & all_positive & ~batch.duplicated().to_numpy()]


def add_zones_and_measures(batch: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
    """Add pickup and dropoff zone and borough, fractional duration, pickup hour and speed."""
    location_index = pd.Index(zones[LOCATION])
    zone_columns = {}
    for prefix in (PICKUP, DROPOFF):
        positions = location_index.get_indexer(batch[f"{prefix}{LOCATION}"])
        for name in ("Zone", "Borough"):
            labels = zones[name].mask(zones[name].isin(PLACEHOLDER_TEXTS))
            zone_columns[f"{prefix}{name}"] = labels.array.take(
                positions, allow_fill=True
            )
    micros = (batch[DROPOFF_TIME] - batch[PICKUP_TIME]).astype("int64[pyarrow]")
    seconds = _to_float_array(micros) / MICROS_PER_SECOND
    return batch.assign(
        **zone_columns,
        duration_seconds=pd.array(seconds, dtype="Float64"),
        pickup_hour=batch[PICKUP_TIME].dt.tz_convert("UTC").dt.hour,
        avg_speed_mph=speed_of_columns(_to_float_array(batch[DISTANCE]), seconds),
    )


def _to_float_array(column: pd.Series) -> np.ndarray:
    return column.to_numpy(dtype=float, na_value=np.nan)


def benchmark_speed_methods(trips: DataFrame, repeats: int = 2) -> DataFrame:
    """Benchmark the speed column as a built-in expression, a row UDF and a vectorized UDF.

    Each method sums its speeds over all rows, because Spark would prune the column under a plain
    count. ``seconds`` includes two overheads unrelated to the method: ``fixed_seconds`` is the time
    for the same job on a single row, and ``control_seconds`` is the row-dependent time of a control
    job that reads the same inputs without computing speed. ``micros_per_row`` is derived from the
    remainder, clamped to 0 if noise makes it negative. Each timing is the best of ``repeats`` runs.
    """
    input_df = trips.select(DISTANCE, whole_duration_seconds().alias("duration"))
    single_row_df = checkpoint(input_df.limit(1))
    methods = {
        "built_in": speed_mph(F.col("duration")),
        "row_function": row_function(speed_of_row)(*input_df.columns),
        "column_function": column_function(speed_of_columns)(*input_df.columns),
    }

    def time_expression(speed: Column) -> tuple[Row, float, float]:
        fixed_seconds, _ = min(_time_sum(single_row_df, speed) for _ in range(repeats))
        seconds, totals = min(_time_sum(input_df, speed) for _ in range(repeats))
        return totals, seconds, fixed_seconds

    _, control_total, control_fixed = time_expression(
        F.col(DISTANCE) + F.col("duration")
    )
    timings = {method: time_expression(speed) for method, speed in methods.items()}
    timings_df = trips.sparkSession.createDataFrame(
        [(method, *totals, *seconds) for method, (totals, *seconds) in timings.items()],
        "method string, row_count long, speed_count long, speed_sum double, seconds double,"
        " fixed_seconds double",
    ).withColumn("control_seconds", F.lit(max(control_total - control_fixed, 0.0)))
    net_seconds = F.greatest(
        F.col("seconds") - F.col("fixed_seconds") - F.col("control_seconds"), F.lit(0)
    )
    return timings_df.withColumn(
        "micros_per_row", ratio(net_seconds * MICROS_PER_SECOND, F.col("row_count"))
    )


def _time_sum(df: DataFrame, speed: Column) -> tuple[float, Row]:
    finite_speed = finite_or_null(F.col("speed"))
    totals = df.select(speed.alias("speed")).agg(
        F.count("*"), F.count(finite_speed), F.sum(finite_speed)
    )
    start_time = time.monotonic()
    row = totals.first()
    return time.monotonic() - start_time, row


def speed_row_function(
    spark: SparkSession, tables_dir: str, rule: Callable = speed_of_row
) -> DataFrame:
    """Compute each raw trip's speed with a row UDF over distance and whole-second duration."""
    trips = read_table(spark, tables_dir, "trips")
    input_df = trips.select(
        *TRIP_KEY, DISTANCE, whole_duration_seconds().alias("duration_seconds")
    )
    return input_df.withColumn(
        "avg_speed_mph", row_function(rule)(DISTANCE, "duration_seconds")
    )


def speed_vector_function(
    spark: SparkSession, tables_dir: str, rule: Callable = speed_of_columns
) -> DataFrame:
    """Compute each raw trip's speed with a vectorized UDF over distance and fractional duration."""
    trips = read_table(spark, tables_dir, "trips")
    input_df = trips.select(
        *TRIP_KEY, DISTANCE, fractional_duration_seconds().alias("duration_seconds")
    )
    return input_df.withColumn(
        "avg_speed_mph", column_function(rule)(DISTANCE, "duration_seconds")
    )


def batch_function_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run batch cleansing on the trips using pandas."""
    return cleanse_batches(
        read_table(spark, tables_dir, "trips"), keep_valid_rows, TRIP_SCHEMA
    )


def batch_function_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich every raw trip with zones and measures using pandas and a shared zone lookup."""
    trips = read_table(spark, tables_dir, "trips").select(*CANONICAL)
    zones = read_table(spark, tables_dir, "zones")
    return map_batches_with_lookup(
        trips, zones, add_zones_and_measures, ENRICHED_SCHEMA
    )


def function_overhead_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the per-row cost of each speed implementation on the trips table."""
    return benchmark_speed_methods(read_table(spark, tables_dir, "trips"))
