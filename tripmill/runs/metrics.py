"""Per-run metrics: the long-format metrics table, timing reconciliation and throughput."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import ratio
from tripmill.functions.times import MICROS_PER_SECOND
from tripmill.runs.parsing import SUMMARY_METRICS, parse_reports, readable_reports
from tripmill.sources.tables import read_table
from tripmill.storage.sinks import filter_new_rows
from tripmill.storage.workspace import create_work_folder

# Reports round seconds to three decimals, so totals may differ by half a millisecond.
TOTAL_TOLERANCE_SECONDS = 0.0005


def unpivot_metrics(reports: DataFrame) -> DataFrame:
    """Unpivot readable reports to one row per non-null metric, allowing arbitrary step names."""
    steps = F.transform_keys(
        "timings_sec", lambda step, _: F.concat(F.lit("timings_sec."), step)
    )
    summary = F.map_from_arrays(F.lit(list(SUMMARY_METRICS)), F.array(*SUMMARY_METRICS))
    metrics = F.map_concat(F.coalesce(steps, F.create_map()), summary)
    return (
        readable_reports(reports)
        .select("*", F.explode(metrics).alias("metric", "metric_value"))
        .filter(F.isnotnull("metric_value"))
        .select(
            "report_id", "metric", "bench_id", "profile", "endpoint", "metric_value"
        )
    )


def load_metrics(
    reports: DataFrame, metrics_folder: str, quarantine_folder: str
) -> DataFrame:
    """Append report metrics to one JSON folder and quarantine unreadable reports in another.

    Previously loaded reports are skipped. Returns all rows in the metrics folder.
    """
    new_reports = filter_new_rows(reports, metrics_folder, "report_id", "json")
    new_reports = filter_new_rows(new_reports, quarantine_folder, "report_id", "json")
    unreadable = (
        parse_reports(new_reports).filter(~F.col("readable")).select(*reports.columns)
    )
    metrics = unpivot_metrics(new_reports)
    unreadable.write.json(quarantine_folder, mode="append")
    metrics.write.json(metrics_folder, mode="append")
    return reports.sparkSession.read.json(metrics_folder, schema=metrics.schema)


def check_totals(reports: DataFrame) -> DataFrame:
    """Reconcile step timings with each total as 'unreadable', 'no_total', 'mismatch' or 'ok'."""
    seconds = F.when(
        F.col("readable"), F.coalesce(F.map_values("timings_sec"), F.array())
    )
    step_total = F.bround(F.aggregate("seconds", F.lit(0.0), lambda acc, x: acc + x), 3)
    abs_diff = F.abs(F.col("step_total") - F.col("total_sec"))
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.isnull("total_sec"), "no_total")
        .when(abs_diff > TOTAL_TOLERANCE_SECONDS, "mismatch")
        .otherwise("ok")
    )
    return (
        parse_reports(reports)
        .withColumn("seconds", seconds)
        .withColumn("step_total", step_total)
        .select(
            "report_id",
            F.array_size("seconds").alias("step_count"),
            "step_total",
            F.col("total_sec").alias("reported_total"),
            status.alias("status"),
        )
    )


def compute_throughput(reports: DataFrame) -> DataFrame:
    """Compute rates and ratios per readable report; missing inputs or zero divisors yield null."""
    raw, clean, final = (
        F.col(f"row_counts.{stage}") for stage in ("raw", "clean", "final")
    )
    udf_seconds = F.col("udf_sec")
    memory_growth = F.col("resources.after.mem_rss_mb") - F.col(
        "resources.before.mem_rss_mb"
    )
    return readable_reports(reports).select(
        "report_id",
        "profile",
        ratio(raw, F.col("total_sec")).alias("rows_per_sec"),
        ratio(raw - clean, raw).alias("removed_share"),
        ratio(MICROS_PER_SECOND * udf_seconds, final).alias("udf_micros_per_row"),
        ratio(udf_seconds, F.col("timings_sec.transform_join_udf")).alias("udf_share"),
        memory_growth.alias("memory_growth_mb"),
    )


def run_report_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all collected reports into a new long-format metrics table and read it back."""
    folder = create_work_folder(spark, "run-metrics")
    reports = read_table(spark, tables_dir, "run_reports")
    return load_metrics(reports, f"{folder}/metrics", f"{folder}/quarantine")


def run_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag collected reports that are unreadable or whose step timings do not sum to the total."""
    return check_totals(read_table(spark, tables_dir, "run_reports"))


def run_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute throughput, dropped-row ratio, UDF cost and memory growth for each collected run."""
    return compute_throughput(read_table(spark, tables_dir, "run_reports"))
