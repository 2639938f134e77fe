"""Individual steps of the keyed and batch cleaning jobs, for inspection and benchmarking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.trips import is_complete, is_valid
from tripmill.operators.cleanse import (
    clean_by_file,
    clean_trips,
    filter_complete_trips,
    valid_trips,
)
from tripmill.operators.enrich import enrich_batch, enrich_keyed
from tripmill.schema import CANONICAL, KEY_BY_TIME, MOVEMENT_COLUMNS
from tripmill.sources.tables import read_table


def keyed_funnel(trips: DataFrame) -> DataFrame:
    """Count the rows remaining after each keyed cleansing rule in a single pass."""
    survivor_sort_key = F.when(is_complete(), F.struct(*MOVEMENT_COLUMNS))
    key_stats = trips.groupBy(*KEY_BY_TIME).agg(
        F.count("*").alias("rows"),
        F.count_if(is_complete()).alias("complete_rows"),
        F.min_by(is_valid(), survivor_sort_key).alias("is_clean"),
    )
    counts_by_stage = {
        "raw": F.zeroifnull(F.sum("rows")),
        "complete": F.zeroifnull(F.sum("complete_rows")),
        "one_per_key": F.count("is_clean"),
        "positive": F.count_if("is_clean"),
    }
    stage_structs = []
    previous_count = counts_by_stage["raw"]
    for stage_no, (stage, row_count) in enumerate(counts_by_stage.items(), start=1):
        stage_structs.append(
            F.struct(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage).alias("stage"),
                row_count.alias("row_count"),
                (previous_count - row_count).alias("removed_rows"),
            )
        )
        previous_count = row_count
    return key_stats.agg(F.array(stage_structs).alias("lines")).select(
        F.inline("lines")
    )


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return raw trips with both timestamps, both locations, a distance and a passenger count."""
    return filter_complete_trips(read_table(spark, tables_dir, "trips"))


def positive_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return complete raw trips with a positive distance and passenger count."""
    return valid_trips(read_table(spark, tables_dir, "trips"))


def cleanse_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run keyed cleansing, which deduplicates by trip key across all files."""
    return clean_trips(read_table(spark, tables_dir, "trips"))


def cleanse_scoped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run batch cleansing, which keeps valid rows and drops exact duplicates per source file."""
    return clean_by_file(read_table(spark, tables_dir, "trips"))


def derive_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the keyed job's zones, whole-second duration, hour and speed to every raw trip."""
    trips = read_table(spark, tables_dir, "trips").select(*CANONICAL)
    return enrich_keyed(trips, read_table(spark, tables_dir, "zones"))


def derive_features_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the batch job's zones, fractional duration, hour and speed to every raw trip."""
    trips = read_table(spark, tables_dir, "trips")
    return enrich_batch(trips, read_table(spark, tables_dir, "zones"))


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the trips removed by each keyed cleansing rule."""
    return keyed_funnel(read_table(spark, tables_dir, "trips"))
