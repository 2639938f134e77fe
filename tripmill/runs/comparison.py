"""Compare the keyed and batch runs of each benchmark."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import ratio, two_decimals
from tripmill.runs.parsing import (
    BATCH,
    COUNT_METRICS,
    KEYED,
    STEP_METRICS,
    SUMMARY_METRICS,
    parse_reports,
)
from tripmill.sources.reports import read_reports
from tripmill.sources.tables import read_table, table_path
from tripmill.storage.workspace import checkpoint, create_work_folder

COMPARED_METRICS = (*STEP_METRICS, *SUMMARY_METRICS)

# Display labels for the timing table, in row order.
TIMING_LABELS = {
    "timings_sec.ingest": "1. Ingest",
    "timings_sec.cleanse": "2. Cleanse",
    "timings_sec.transform_join_udf": "3. Transform+Join+UDF",
    "timings_sec.export": "4. Export",
    "total_sec": "TOTAL",
}


class Comparison(NamedTuple):
    """Step timings, row counts and all metrics for comparable benchmarks; errors for the rest."""

    timings: DataFrame
    row_counts: DataFrame
    metrics: DataFrame
    errors: DataFrame


def latest_runs(reports: DataFrame) -> DataFrame:
    """Return one row per benchmark with its latest ``keyed`` and ``batch`` report, or null."""
    run = F.struct("report_id", "readable", F.array(*COMPARED_METRICS).alias("values"))
    latest_run_exprs = [
        F.max_by("run", F.when(F.col("profile") == profile, F.col("report_id"))).alias(
            profile
        )
        for profile in (KEYED, BATCH)
    ]
    return (
        parse_reports(reports)
        .withColumn("run", run)
        .groupBy("bench_id")
        .agg(*latest_run_exprs)
    )


def find_bench_errors(runs: DataFrame) -> DataFrame:
    """Return one row per benchmark and profile in ``latest_runs`` with no readable report."""

    def build_status_struct(profile: str) -> Column:
        run = F.col(profile)
        error_reason = F.when(run.isNull(), "absent").when(
            ~run["readable"], "unreadable"
        )
        return F.struct(
            F.lit(profile).alias("profile"),
            run["report_id"].alias("report_id"),
            error_reason.alias("problem"),
        )

    statuses = runs.select(
        "bench_id",
        F.inline(F.array(build_status_struct(KEYED), build_status_struct(BATCH))),
    )
    return statuses.filter(F.isnotnull("problem"))


def row_count_parity(keyed: Column, batch: Column) -> Column:
    """Compare two row counts: 'missing' if either is null, otherwise 'match' or 'mismatch'."""
    return (
        F.when(keyed == batch, "match")
        .when(keyed != batch, "mismatch")
        .otherwise("missing")
    )


def compare_metrics(runs: DataFrame) -> DataFrame:
    """Return both values per benchmark and metric, with time ratios and row count differences."""
    keyed = F.col("keyed_value")
    batch = F.col("batch_value")
    metric = F.col("metric")
    is_time = metric.isin(*STEP_METRICS, "total_sec", "udf_sec")
    is_count = metric.isin(*COUNT_METRICS)
    return _pair_metric_values(runs).withColumns(
        {
            "ratio": F.when(is_time, _time_ratio(keyed, batch)),
            "difference": F.when(is_count, keyed - batch),
            "parity": F.when(is_count, row_count_parity(keyed, batch)),
        }
    )


def row_count_table(runs: DataFrame) -> DataFrame:
    """Return both row counts, their difference and their parity per benchmark and stage."""
    counts = compare_metrics(runs).filter(F.col("metric").isin(*COUNT_METRICS))
    return counts.select(
        "bench_id",
        F.substring_index("metric", ".", -1).alias("stage"),
        F.col("keyed_value").try_cast("long").alias("keyed_rows"),
        F.col("batch_value").try_cast("long").alias("batch_rows"),
        F.col("difference").try_cast("long").alias("difference"),
        "parity",
    )


def timing_table(runs: DataFrame) -> DataFrame:
    """Return formatted step and total timings per benchmark, with speedups in both directions."""
    keyed = F.col("keyed_value")
    batch = F.col("batch_value")
    step_no = F.array_position(F.lit(list(TIMING_LABELS)), F.col("metric")).cast("int")
    return (
        _pair_metric_values(runs)
        .filter(step_no > 0)
        .select(
            "bench_id",
            step_no.alias("step_no"),
            F.element_at(F.lit(list(TIMING_LABELS.values())), step_no).alias("label"),
            two_decimals(keyed).alias("keyed_text"),
            two_decimals(batch).alias("batch_text"),
            _time_ratio(keyed, batch).alias("keyed_over_batch"),
            _time_ratio(batch, keyed).alias("batch_over_keyed"),
        )
    )


def read_latest_runs(
    spark: SparkSession, keyed_path: str, batch_path: str
) -> DataFrame:
    """Return ``latest_runs`` for the reports at both paths. Raises if either does not exist."""
    keyed_reports = read_reports(spark, keyed_path, KEYED)
    return latest_runs(
        keyed_reports.unionByName(read_reports(spark, batch_path, BATCH))
    )


def compare_runs(spark: SparkSession, keyed_path: str, batch_path: str) -> Comparison:
    """Compare the reports at two paths, parsing them only once for all outputs."""
    runs = checkpoint(read_latest_runs(spark, keyed_path, batch_path))
    return Comparison(
        timing_table(runs),
        row_count_table(runs),
        compare_metrics(runs),
        find_bench_errors(runs),
    )


def _pair_metric_values(runs: DataFrame) -> DataFrame:
    """Unpivot the metrics of benchmarks with two readable reports. Missing totals default to 0."""
    pairs = F.arrays_zip(
        F.lit(list(COMPARED_METRICS)).alias("metric"),
        F.col(KEYED)["values"].alias("keyed_value"),
        F.col(BATCH)["values"].alias("batch_value"),
    )
    default = F.when(F.col("metric") == "total_sec", 0.0)
    return (
        runs.filter(F.col(KEYED)["readable"] & F.col(BATCH)["readable"])
        .select("bench_id", F.inline(pairs))
        .withColumns(
            {name: F.coalesce(name, default) for name in ("keyed_value", "batch_value")}
        )
    )


def _time_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two timings. A step time of 0 means unmeasured and gives null; a total of 0 is valid."""
    return F.when(
        (numerator != 0) | (F.col("metric") == "total_sec"),
        ratio(numerator, denominator),
    )


def run_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare timings, row counts and resources of each benchmark's latest keyed and batch runs."""
    reports_path = table_path(tables_dir, "run_reports")
    comparison = compare_runs(spark, reports_path, reports_path)
    comparison.errors.write.json(f"{create_work_folder(spark, 'comparison')}/errors")
    return comparison.metrics


def run_step_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the side-by-side timing table for every benchmark in the collected reports."""
    return timing_table(latest_runs(read_table(spark, tables_dir, "run_reports")))
