"""Recover trips rejected only for a missing or non-positive distance or passenger count.

Invalid values are imputed with the median of the *donors*: the valid trips on the same route.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.dedup import min_row_per_key
from tripmill.operators.joins import broadcast_if_small
from tripmill.operators.quantiles import exact_quantiles
from tripmill.schema import (
    CANONICAL,
    DISTANCE,
    KEY_BY_TIME,
    PASSENGERS,
    POSITIVE,
    ROUTE,
    SURVIVOR_ORDER,
    TIMES,
)
from tripmill.sources.tables import read_table
from tripmill.storage.sinks import replace_parquet
from tripmill.storage.workspace import checkpoint, materialize, create_work_folder


def impute_invalid_values(trips: DataFrame) -> DataFrame:
    """Return one row with imputed values for each trip key that has no valid row.

    Deduplication keeps the row with the fewest invalid values, breaking ties by ``SURVIVOR_ORDER``.
    ``faulty`` is 'distance', 'passengers' or 'both'. Imputed values are null if ``donor_count`` is 0.
    """
    eligible_trips = trips.select(*CANONICAL)
    for name in (*TIMES, *ROUTE):
        eligible_trips = eligible_trips.filter(F.isnotnull(name))
    fault_count = sum((~_is_valid_value(name)).cast("int") for name in POSITIVE)
    scored_trips = eligible_trips.withColumn("faults", fault_count)
    deduplicated = materialize(
        min_row_per_key(scored_trips, KEY_BY_TIME, ("faults", *SURVIVOR_ORDER))
    )

    medians = checkpoint(_route_medians(deduplicated.filter(F.col("faults") == 0)))
    fault_type = (
        F.when(_is_valid_value(DISTANCE), "passengers")
        .when(_is_valid_value(PASSENGERS), "distance")
        .otherwise("both")
    )
    imputed_columns = {
        name: F.when(_is_valid_value(name), F.col(name)).otherwise(
            F.col("medians")[name]
        )
        for name in POSITIVE
    }
    return (
        deduplicated.filter(F.col("faults") > 0)
        .join(broadcast_if_small(medians), list(ROUTE), "left")
        .withColumn("faulty", fault_type)
        .withColumns(imputed_columns)
        .select(*CANONICAL, "faulty", F.zeroifnull("donor_count").alias("donor_count"))
    )


def repair_rejected_trips(
    trips: DataFrame, output_folder: str, quarantine_folder: str
) -> DataFrame:
    """Write the repaired trips, quarantine those without donors, and read back both outputs.

    A rerun overwrites both folders.
    """
    imputed_trips = impute_invalid_values(trips)
    replace_parquet(imputed_trips.filter(F.col("donor_count") > 0), output_folder)
    replace_parquet(imputed_trips.filter(F.col("donor_count") == 0), quarantine_folder)
    reader = trips.sparkSession.read.schema(imputed_trips.schema)
    return reader.parquet(output_folder, quarantine_folder)


def _is_valid_value(name: str) -> Column:
    return F.isnotnull(name) & ~F.isnan(name) & (F.col(name) > 0)


def _route_medians(donors: DataFrame) -> DataFrame:
    """Return each route's ``donor_count`` and a map from column name to lower median."""
    group_keys = [*ROUTE, "column"]
    value = F.col("value")
    unpivoted = donors.unpivot(list(ROUTE), list(POSITIVE), "column", "value")
    # Quantiles need finite input, so clamp infinity to sort last. Restore it if it is the majority.
    clamped = unpivoted.withColumn("value", F.least(value, F.lit(sys.float_info.max)))
    medians = exact_quantiles(
        clamped, group_keys, "value", {"median": 0.5}, interpolate=False
    )
    infinite_counts = (
        unpivoted.filter(value == float("inf")).groupBy(*group_keys).count()
    )
    is_median_infinite = 2 * F.col("count") > F.col("value_count")
    median = F.when(is_median_infinite, float("inf")).otherwise(F.col("median"))
    return (
        medians.join(infinite_counts, group_keys, "left")
        .groupBy(*ROUTE, F.col("value_count").alias("donor_count"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("column", median))).alias(
                "medians"
            )
        )
    )


def lost_trip_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute and return trips that cleansing drops for an invalid distance or passenger count."""
    work_folder = create_work_folder(spark, "repaired")
    trips = read_table(spark, tables_dir, "trips")
    return repair_rejected_trips(
        trips, f"{work_folder}/trips", f"{work_folder}/quarantine"
    )
