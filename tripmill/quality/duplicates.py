"""Audit how duplicate trips differ and how that affects keyed and batch cleansing.

Both jobs handle a trip key with a single row identically. The key audits therefore filter to
duplicate keys first and compare only that small subset column by column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.trips import is_positive
from tripmill.operators.cleanse import (
    clean_by_file,
    clean_movements,
    clean_trips,
    filter_complete_trips,
    valid_trips,
)
from tripmill.operators.dedup import find_duplicate_candidates
from tripmill.operators.proximity import find_proximity_clusters
from tripmill.schema import (
    CANONICAL,
    DROPOFF_TIME,
    KEY_BY_TIME,
    MOVEMENT_COLUMNS,
    PICKUP_TIME,
    ROUTE,
    SOURCE_FILE,
    SURVIVOR_ORDER,
    TRIP_KEY,
    VENDOR,
)
from tripmill.sources.tables import read_table
from tripmill.storage.workspace import materialize


def key_conflicts(trips: DataFrame) -> DataFrame:
    """Return trip keys whose complete rows differ in at least one canonical column.

    ``survivor_matters`` is true if only some rows pass ``is_positive``. In that case, the row
    selected by deduplication determines whether the trip is kept.
    """
    key_stats = (
        _candidate_duplicate_trips(trips.select(*CANONICAL, SOURCE_FILE))
        .groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*SURVIVOR_ORDER)).alias("versions"),
            F.count_distinct(SOURCE_FILE).alias("file_count"),
            (F.bool_or(is_positive()) & ~F.bool_and(is_positive())).alias(
                "survivor_matters"
            ),
        )
    )
    return key_stats.filter(F.col("versions") > 1)


def reconcile_row_counts(trips: DataFrame) -> DataFrame:
    """Return one row that breaks down the gap between batch and keyed row counts by cause.

    Rows are grouped at progressively coarser grains: all columns, all except the source file,
    canonical columns, and trip key. Each grain counts the valid rows of the previous one.
    """
    grains = {
        "rows": trips.columns,
        "rows_by_file": [name for name in trips.columns if name != SOURCE_FILE],
        "contents": CANONICAL,
    }
    aggregated = _candidate_duplicate_trips(trips)
    sum_exprs = []
    for count_name, columns in grains.items():
        aggregated = aggregated.groupBy(*columns).agg(
            F.count_if(is_positive()).alias(count_name), *sum_exprs
        )
        sum_exprs.append(F.sum(count_name).alias(count_name))
    valid_flag = is_positive().cast("long")
    counts_by_key = aggregated.groupBy(*KEY_BY_TIME).agg(
        *sum_exprs,
        F.sum(valid_flag).alias("versions"),
        F.max(valid_flag).alias("keys"),
        F.min_by(valid_flag, F.struct(*MOVEMENT_COLUMNS)).alias("survivors"),
    )

    def count_dropped(before_column: str, after_column: str) -> Column:
        return F.zeroifnull(F.sum(F.col(before_column) - F.col(after_column)))

    dropped_by_cause = {
        "cross_file_repeats": count_dropped("rows_by_file", "contents"),
        "extra_column_variants": count_dropped("contents", "versions"),
        "key_conflicts": count_dropped("versions", "keys"),
        "lost_to_bad_survivor": count_dropped("keys", "survivors"),
    }
    dropped_counts = counts_by_key.agg(
        count_dropped("rows", "rows_by_file").alias("batch_loss"),
        count_dropped("rows", "survivors").alias("keyed_loss"),
        *[count.alias(cause) for cause, count in dropped_by_cause.items()],
    )
    valid_count = valid_trips(trips).agg(F.count("*")).scalar()
    return dropped_counts.select(
        (valid_count - F.col("batch_loss")).alias("batch_rows"),
        *dropped_by_cause,
        (valid_count - F.col("keyed_loss")).alias("keyed_rows"),
    )


def diff_cleansed_rows(trips: DataFrame) -> DataFrame:
    """Return canonical rows whose counts differ between keyed and batch cleansing output."""
    candidates = materialize(_candidate_duplicate_trips(trips))
    keyed = clean_trips(candidates).withColumn("is_keyed", F.lit(True))
    batch = clean_by_file(candidates).select(*CANONICAL, F.lit(False).alias("is_keyed"))
    return (
        keyed.unionByName(batch)
        .groupBy(*CANONICAL)
        .agg(
            F.count_if("is_keyed").alias("keyed_copies"),
            F.count_if(~F.col("is_keyed")).alias("batch_copies"),
        )
        .filter(F.col("keyed_copies") != F.col("batch_copies"))
    )


def find_near_duplicate_trips(
    cleaned_trips: DataFrame, tolerance_seconds: int = 30
) -> DataFrame:
    """Find clean trips that are likely duplicates resent with clock drift.

    Trips with the same vendor and route are linked if both pickup and dropoff times are within
    ``tolerance_seconds``. Links are transitive; each trip gets its cluster's earliest pickup and size.
    """
    trip_times = cleaned_trips.select(*TRIP_KEY, DROPOFF_TIME)
    clustered = find_proximity_clusters(
        trip_times, [VENDOR, *ROUTE], PICKUP_TIME, DROPOFF_TIME, tolerance_seconds
    )
    return clustered.drop(DROPOFF_TIME).withColumnRenamed(
        "cluster_start", "cluster_pickup"
    )


def _candidate_duplicate_trips(trips: DataFrame) -> DataFrame:
    return find_duplicate_candidates(filter_complete_trips(trips), TRIP_KEY)


def duplicate_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the trip keys with conflicting duplicates."""
    return key_conflicts(read_table(spark, tables_dir, "trips"))


def dedup_gap_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report why the batch job retains more trips than the keyed job."""
    return reconcile_row_counts(read_table(spark, tables_dir, "trips"))


def profile_row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the row-level diff between keyed and batch cleansing output."""
    return diff_cleansed_rows(read_table(spark, tables_dir, "trips"))


def resent_trip_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return near-duplicate clean trips that key-based deduplication misses."""
    return find_near_duplicate_trips(
        clean_movements(read_table(spark, tables_dir, "trips"))
    )
