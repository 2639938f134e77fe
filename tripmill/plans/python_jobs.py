"""Python UDF variants of the two cleaning jobs, and parity checks against the built-in versions.

Run a variant and its built-in equivalent and compare the reports to measure end-to-end UDF overhead.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.functions.times import format_month, utc_month
from tripmill.operators.cleanse import with_converted_times
from tripmill.operators.custom_code import (
    cleanse_batches,
    map_batches_with_lookup,
    row_function,
)
from tripmill.operators.enrich import enrich_keyed
from tripmill.operators.fingerprints import compare_contents
from tripmill.plans.clean_jobs import BATCH_JOB, KEYED_JOB, CleanJob
from tripmill.plans.python_rules import (
    ENRICHED_SCHEMA,
    add_zones_and_measures,
    keep_valid_rows,
    speed_of_row,
)
from tripmill.schema import CANONICAL, DISTANCE, PICKUP_TIME
from tripmill.sources.tables import read_table


def _enrich_row_by_row(trips: DataFrame, zones: DataFrame) -> DataFrame:
    speed = row_function(speed_of_row)(DISTANCE, "duration_seconds")
    return enrich_keyed(trips, zones).withColumn("avg_speed_mph", speed)


def _cleanse_in_pandas(trips: DataFrame) -> DataFrame:
    return with_converted_times(cleanse_batches(trips, keep_valid_rows, trips.schema))


def _enrich_in_pandas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    added_fields = [field for field in ENRICHED_SCHEMA if field.name not in CANONICAL]
    schema = StructType([*trips.schema, *added_fields])
    return map_batches_with_lookup(trips, zones, add_zones_and_measures, schema)


KEYED_PYTHON_JOB = replace(
    KEYED_JOB, transform=_enrich_row_by_row, custom_transform=True
)
BATCH_PYTHON_JOB = replace(
    BATCH_JOB,
    cleanse=_cleanse_in_pandas,
    transform=_enrich_in_pandas,
    custom_transform=True,
)


def compare_jobs(
    baseline: CleanJob, candidate: CleanJob, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Check per pickup month whether two jobs produce the same rows from the same raw trips."""
    outputs = [
        job.transform(job.cleanse(trips), zones) for job in (baseline, candidate)
    ]
    comparison_df = compare_contents(
        *outputs, utc_month(PICKUP_TIME).alias("pickup_month")
    )
    monthly_df = comparison_df.withColumn(
        "pickup_month", format_month(F.col("pickup_month"))
    )
    return monthly_df.select(F.lit(baseline.profile).alias("profile"), "*")


def implementation_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check per month that each job's Python variant exactly matches the built-in job's output."""
    trips, zones = (read_table(spark, tables_dir, name) for name in ("trips", "zones"))
    keyed_parity = compare_jobs(KEYED_JOB, KEYED_PYTHON_JOB, trips, zones)
    return keyed_parity.unionByName(
        compare_jobs(BATCH_JOB, BATCH_PYTHON_JOB, trips, zones)
    )
