"""Pre-load acceptance checks for source files, using one scan and no shuffle of raw rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.file_names import month_of_file
from tripmill.functions.times import utc_month
from tripmill.functions.trips import is_complete, is_positive, speed_mph
from tripmill.operators.enrich import with_unmatched_flag
from tripmill.schema import DROPOFF_TIME, PICKUP_TIME, SOURCE_FILE
from tripmill.sources.tables import read_table

# Maximum fraction of a file's rows allowed to have each fault.
FAULT_THRESHOLDS = {
    "incomplete": 0.10,
    "not_positive": 0.05,
    "no_duration": 0.02,
    "too_fast": 0.02,
    "unmatched_location": 0.02,
    "other_month": 0.05,
}

MAX_SPEED_MPH = 100.0


class DeliveryRejectedError(ValueError):
    """Raised when a source file's fault rate exceeds its threshold."""


def compute_fault_rates(
    trips: DataFrame,
    zones: DataFrame,
    thresholds: Mapping[str, float] = FAULT_THRESHOLDS,
) -> DataFrame:
    """Return the count, rate and pass/fail result per source file and fault in ``thresholds``.

    If the file name contains no month, the count, rate and result for 'other_month' are null.
    """
    fault_conditions = {
        "incomplete": ~is_complete(),
        "not_positive": is_complete() & ~is_positive(),
        "no_duration": F.col(DROPOFF_TIME) <= F.col(PICKUP_TIME),
        "too_fast": is_complete() & (speed_mph() > MAX_SPEED_MPH),
        "unmatched_location": F.col("unmatched"),
    }
    # Pre-aggregate by month so each file name is parsed once per month instead of once per row.
    monthly_counts = (
        with_unmatched_flag(trips, zones)
        .groupBy(SOURCE_FILE, utc_month(PICKUP_TIME).alias("month"))
        .agg(
            F.count("*").alias("rows"),
            *[
                F.count_if(condition).alias(fault)
                for fault, condition in fault_conditions.items()
            ],
        )
    )
    file_month = month_of_file(SOURCE_FILE, any_prefix=True)
    is_other_month = F.col("month") != file_month
    other_month_count = F.when(is_other_month, F.col("rows")).when(
        file_month.isNotNull(), 0
    )
    fault_structs = [
        F.struct(
            F.lit(fault).alias("fault"),
            F.sum(fault).alias("faulty_rows"),
            (F.sum(fault) / F.sum("rows")).alias("share"),
            F.lit(float(threshold)).alias("max_share"),
        )
        for fault, threshold in thresholds.items()
    ]
    return (
        monthly_counts.withColumn("other_month", other_month_count)
        .groupBy(SOURCE_FILE)
        .agg(F.array(fault_structs).alias("findings"))
        .select(SOURCE_FILE, F.inline("findings"))
        .withColumn("passed", F.col("share") <= F.col("max_share"))
    )


def enforce_fault_thresholds(fault_rates: DataFrame) -> None:
    """Raise for the first file and fault over its threshold in ``compute_fault_rates`` output."""
    failure = fault_rates.filter(~F.col("passed")).orderBy(SOURCE_FILE, "fault").first()
    if failure is not None:
        raise DeliveryRejectedError(
            f"{failure.source_file}: {failure.share:.1%} of the rows are {failure.fault}, "
            f"and at most {failure.max_share:.1%} may be"
        )


def delivery_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each file's fault rates against the thresholds, to catch bad files before loading."""
    zones = read_table(spark, tables_dir, "zones")
    return compute_fault_rates(read_table(spark, tables_dir, "trips"), zones)
