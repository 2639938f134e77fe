"""Per-file quality checks: schema drift, late-arriving rows, column profiles and rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripmill.functions.file_names import month_of_file
from tripmill.functions.numbers import finite_or_null, is_finite
from tripmill.functions.times import format_month, utc_month
from tripmill.functions.trips import is_complete, is_positive, is_valid
from tripmill.operators.dedup import with_small_scan_partitions
from tripmill.operators.enrich import with_unmatched_flag
from tripmill.schema import (
    CANONICAL,
    CANONICAL_TYPES,
    DROPOFF_TIME,
    PICKUP_TIME,
    SOURCE_FILE,
    TIMES,
)
from tripmill.sources.layouts import ALL_PARQUET, find_layouts
from tripmill.sources.tables import CURRENT_TRIPS, LEGACY_TRIPS, TEXT_TRIPS, read_table

NUMERIC_COLUMNS = tuple(name for name in CANONICAL if name not in TIMES)


def detect_schema_drift(
    spark: SparkSession, folder: str, patterns: Sequence[str] = ALL_PARQUET
) -> DataFrame:
    """Classify each canonical column in each delivery as 'same', 'convert' or 'missing'.

    Only Parquet footers are read, so this is cheap enough to run before every load.
    """
    report_rows = []
    for layout in find_layouts(spark, folder, patterns):
        table_names = [name.removesuffix(".parquet") for name in layout.delivery_names]
        for name, canonical_type in CANONICAL_TYPES.items():
            field = layout.field(name)
            expected_type = canonical_type.simpleString()
            if field is None:
                result = (None, None, "missing")
            else:
                stored_type = field.dataType.simpleString().removesuffix("_ntz")
                result = (
                    field.name,
                    stored_type,
                    "same" if stored_type == expected_type else "convert",
                )
            report_rows.append((table_names, name, expected_type, *result))
    drift_by_layout = spark.createDataFrame(
        report_rows,
        "table_name array<string>, column_name string, canonical_type string,"
        " stored_name string, stored_type string, status string",
    )
    return drift_by_layout.withColumn("table_name", F.explode("table_name"))


def count_by_file_and_month(trips: DataFrame) -> DataFrame:
    """Count rows by file and pickup month, with the lag from pickup month to file month."""
    month = F.col("month")
    file_month = month_of_file(SOURCE_FILE)
    counts = trips.groupBy(SOURCE_FILE, utc_month(PICKUP_TIME).alias("month")).count()
    file_row_count = F.sum("count").over(Window.partitionBy(SOURCE_FILE))
    months_late = (
        (F.year(file_month) - F.year(month)) * 12 + F.month(file_month) - F.month(month)
    )
    return counts.select(
        SOURCE_FILE,
        format_month(month).alias("pickup_month"),
        F.col("count").alias("row_count"),
        (F.col("count") / file_row_count).alias("share"),
        months_late.alias("months_late"),
    )


def cleansing_funnel(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count, per file, the rows each batch cleansing rule removes and the suspect rows left."""
    distinct_rows = (
        with_small_scan_partitions(trips)
        .groupBy(*trips.columns)
        .agg(F.count("*").alias("copies"))
    )
    flagged_rows = with_unmatched_flag(distinct_rows, zones)
    row_count = F.col("copies")
    has_invalid_duration = F.col(DROPOFF_TIME) <= F.col(PICKUP_TIME)
    return flagged_rows.groupBy(SOURCE_FILE).agg(
        F.sum(row_count).alias("raw_rows"),
        _sum_if(~is_complete(), row_count).alias("incomplete_rows"),
        _sum_if(is_complete(), row_count - 1).alias("repeated_rows"),
        F.count_if(is_complete() & ~is_positive()).alias("not_positive_rows"),
        F.count_if(is_valid()).alias("clean_rows"),
        F.count_if(is_valid() & has_invalid_duration).alias("no_duration_rows"),
        F.count_if(is_valid() & F.col("unmatched")).alias("unmatched_rows"),
    )


def profile_columns(df: DataFrame, group_key: str, columns: Sequence[str]) -> DataFrame:
    """Compute null counts, exact distinct counts, range and mean of numeric columns per group.

    All statistics are derived from per-column histograms built in a single scan.
    """

    def build_value_struct(index: int, name: str) -> Column:
        # Doubles lose integer precision beyond 2^53, so also group by the exact integer value.
        is_integer = isinstance(df.schema[name].dataType, IntegralType)
        return F.struct(
            F.lit(index).alias("place"),
            F.col(name).cast("double").alias("value"),
            (F.col(name) if is_integer else F.lit(0)).cast("long").alias("integer"),
        )

    value_structs = F.array(
        [build_value_struct(index, name) for index, name in enumerate(columns)]
    )
    histograms = df.select(group_key, F.inline(value_structs)).groupBy(
        group_key, "place", "value", "integer"
    )
    value, count = F.col("value"), F.col("count")
    finite_value = finite_or_null(value)
    mean = F.try_divide(F.sum(finite_value * count), _sum_if(is_finite(value), count))
    column_name = F.get(F.lit(list(columns)), "place").alias("column_name")
    return (
        histograms.count()
        .groupBy(group_key, column_name)
        .agg(
            F.sum(count).alias("row_count"),
            _sum_if(value.isNull(), count).alias("null_count"),
            _sum_if(~is_finite(value), count).alias("not_finite_count"),
            _sum_if(finite_value <= 0, count).alias("not_positive_count"),
            F.count(finite_value).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            mean.alias("mean_value"),
        )
    )


def _sum_if(condition: Column, count: Column) -> Column:
    return F.sum(F.when(condition, count).otherwise(0))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report drift from the canonical schema in the current, legacy and text trip tables."""
    return detect_schema_drift(
        spark, tables_dir, CURRENT_TRIPS + LEGACY_TRIPS + TEXT_TRIPS
    )


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each monthly file's rows by pickup month to expose late arrivals and clock errors."""
    return count_by_file_and_month(read_table(spark, tables_dir, "trips"))


def stage_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows each cleansing rule removes from each trip file."""
    zones = read_table(spark, tables_dir, "zones")
    return cleansing_funnel(read_table(spark, tables_dir, "trips"), zones)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the numeric canonical columns in each trip file."""
    return profile_columns(
        read_table(spark, tables_dir, "trips"), SOURCE_FILE, NUMERIC_COLUMNS
    )
