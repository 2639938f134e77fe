"""End-to-end benchmark: land the input, run both cleaning jobs, and compare their metrics.

Writes the ``raw``, ``keyed`` and ``batch`` folders and one JSON report per job to the destination.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.periods import ALL_MONTHS
from tripmill.plans.clean_jobs import BATCH_JOB, KEYED_JOB
from tripmill.plans.landing import LOOKUP_NAME, land_lookup, land_months
from tripmill.runs.comparison import compare_metrics, read_latest_runs
from tripmill.schema import CANONICAL
from tripmill.session import session_settings
from tripmill.sources.deliveries import read_all_columns
from tripmill.sources.layouts import ALL_PARQUET
from tripmill.sources.tables import CURRENT_TRIPS, read_table
from tripmill.sources.zones import write_zone_csv
from tripmill.storage import files
from tripmill.storage.sinks import ZSTD_PARQUET_SETTINGS
from tripmill.storage.workspace import create_work_folder

# Maps each step in the comparison to its (duration, row count) metrics in the run reports.
_METRICS_BY_STEP = {
    "ingest": ("timings_sec.ingest", "row_counts.raw"),
    "cleanse": ("timings_sec.cleanse", "row_counts.clean"),
    "transform_join_udf": ("timings_sec.transform_join_udf", "row_counts.final"),
    "export": ("timings_sec.export", "row_counts.final"),
    "total": ("total_sec", None),
}


def run_benchmark(
    spark: SparkSession,
    published_folder: str,
    destination: str,
    year: int,
    months: Iterable[int] = ALL_MONTHS,
    prefix: str = "",
    zone_csv: str | None = None,
    patterns: Sequence[str] = ALL_PARQUET,
    published_prefix: str | None = None,
) -> DataFrame:
    """Run both jobs and return per-step row counts and timings, plus landed file count and size.

    The zone lookup defaults to the one in the published folder. See ``land_months`` for the
    prefixes. Raises if the lookup is missing or none of the months is published.
    """
    raw_folder = f"{destination}/raw"
    land_lookup(spark, zone_csv or f"{published_folder}/{LOOKUP_NAME}", raw_folder)
    published = read_all_columns(
        spark, published_folder, patterns, True, required=CANONICAL
    )
    with session_settings(spark, ZSTD_PARQUET_SETTINGS):
        statuses = land_months(
            published, raw_folder, year, months, prefix, published_prefix
        )
    landed_files = [name for name, status in statuses.items() if status != "missing"]
    if not landed_files:
        raise FileNotFoundError(f"{published_folder} has none of {', '.join(statuses)}")

    lookup_path = f"{raw_folder}/{LOOKUP_NAME}"
    report_paths = []
    for job in (KEYED_JOB, BATCH_JOB):
        output = f"{destination}/{job.profile}"
        result = job.run(
            spark,
            raw_folder,
            lookup_path,
            output,
            f"{output}.json",
            landed_files,
            time_steps=True,
        )
        report_paths.append(result.report_path)
    landing_stats = {
        "landed_files": len(landed_files) + 1,
        "landed_bytes": files.usage(spark, raw_folder).bytes,
    }
    return _summarize_by_step(
        compare_metrics(read_latest_runs(spark, *report_paths))
    ).withColumns(
        {name: F.lit(value).cast("long") for name, value in landing_stats.items()}
    )


def _summarize_by_step(metrics: DataFrame) -> DataFrame:
    def metric_value(metric: str | None, column: str) -> Column:
        return F.max(F.when(F.col("metric") == F.lit(metric), F.col(column)))

    step_structs = [
        F.struct(
            F.lit(step).alias("step"),
            metric_value(count_metric, "keyed_value").cast("long").alias("keyed_rows"),
            metric_value(count_metric, "batch_value").cast("long").alias("batch_rows"),
            metric_value(time_metric, "keyed_value").alias("keyed_seconds"),
            metric_value(time_metric, "batch_value").alias("batch_seconds"),
            metric_value(time_metric, "ratio").alias("ratio"),
        )
        for step, (time_metric, count_metric) in _METRICS_BY_STEP.items()
    ]
    return metrics.agg(F.array(step_structs).alias("lines")).select(F.inline("lines"))


def land_clean_compare_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the first half of 2023 with a fleet prefix, run both jobs, and compare them."""
    folder = create_work_folder(spark, "benchmark")
    zone_csv = f"{folder}/zones.csv"
    write_zone_csv(read_table(spark, tables_dir, "zones"), zone_csv)
    source_options = {
        "zone_csv": zone_csv,
        "patterns": CURRENT_TRIPS,
        "published_prefix": "",
    }
    return run_benchmark(
        spark, tables_dir, folder, 2023, range(1, 7), "yellow_", **source_options
    )
