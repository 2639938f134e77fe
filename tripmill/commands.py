"""CLI command handlers. Each function's parameters correspond to its command-line options."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.catalog import QUERIES
from tripmill.operators.cleanse import clean_trips
from tripmill.plans.benchmark import run_benchmark
from tripmill.plans.clean_jobs import BATCH_JOB, KEYED_JOB
from tripmill.plans.cleansing import clean_with_quarantine
from tripmill.plans.compaction import append_loads, load_table
from tripmill.plans.corrections import (
    merge_corrections,
    read_corrected_trips,
    store_original_trips,
    version_table,
)
from tripmill.plans.exports import export_summary, publish_by_month
from tripmill.plans.incremental import (
    load_new_deliveries,
    read_loaded_trips,
    survivor_table,
)
from tripmill.plans.landing import LOOKUP_NAME, land_lookup, land_months, landing_report
from tripmill.plans.python_jobs import BATCH_PYTHON_JOB, KEYED_PYTHON_JOB
from tripmill.plans.reissue import read_stored_files, replace_source_files
from tripmill.plans.relabel import (
    labelled_table,
    read_labelled_trips,
    relabel_trips,
    store_labelled_trips,
)
from tripmill.plans.repair import repair_rejected_trips
from tripmill.plans.zone_lookup import upsert_zone_lookup
from tripmill.quality.acceptance import compute_fault_rates, enforce_fault_thresholds
from tripmill.quality.deliveries import detect_schema_drift
from tripmill.runs.comparison import compare_runs
from tripmill.schema import CORRECTION_SCHEMA
from tripmill.sources.deliveries import read_all_columns, read_canonical
from tripmill.sources.zones import read_zone_csv, read_zone_lines
from tripmill.storage import files
from tripmill.storage.sinks import write_parquet
from tripmill.storage.stored_table import list_unused_folders
from tripmill.storage.workspace import checkpoint
from tripmill.streaming import cutoff, monitors
from tripmill.streaming.jobs import STREAM_JOBS
from tripmill.streaming.runtime import StreamTarget

# Table readers, keyed by the command or streaming job that maintains the table.
TABLE_READERS = {
    "load": read_loaded_trips,
    "correct": read_corrected_trips,
    "reissue": read_stored_files,
    "relabel": read_labelled_trips,
    "append": lambda spark, folder: load_table(spark, folder).read(),
    **{name: job.read for name, job in STREAM_JOBS.items()},
}

# Tables that accumulate small files or superseded rows, keyed by the command or job writing them.
INCREMENTAL_TABLES = {
    "append": load_table,
    "load": survivor_table,
    "correct": version_table,
    "relabel": labelled_table,
    "corrections_upsert": version_table,
    "stage_counts": monitors.STAGE_COUNTS.table,
    "zone_hour_counts": monitors.ZONE_HOURS.table,
    "sliding_speed": monitors.SPEED_SLOTS.table,
    "zone_busy_periods": monitors.PICKUP_SLOTS.table,
    "late_trip_cutoff": cutoff.count_table,
}

_PREVIEW_ROWS = 40


def keyed(
    spark: SparkSession, python_rules: bool, filter_first: bool, **options
) -> None:
    """Clean and deduplicate trips by trip key, enrich them, and overwrite the output."""
    job = KEYED_PYTHON_JOB if python_rules else KEYED_JOB
    job = replace(job, cleanse=partial(clean_trips, filter_first=filter_first))
    _print_run_summary(job.run(spark, **options).report)


def batch(spark: SparkSession, python_rules: bool, **options) -> None:
    """Clean and enrich each file independently and append it to the output with all columns."""
    job = BATCH_PYTHON_JOB if python_rules else BATCH_JOB
    _print_run_summary(job.run(spark, **options).report)


def compare(
    spark: SparkSession,
    keyed_reports: str,
    batch_reports: str,
    output_folder: str | None,
) -> None:
    """Compare keyed and batch run reports on timings, row counts and resource usage."""
    comparison = compare_runs(spark, keyed_reports, batch_reports)
    for name, df in comparison._asdict().items():
        _write_or_preview(df, output_folder and f"{output_folder}/{name}")


def land(
    spark: SparkSession,
    published_folder: str,
    trip_folder: str,
    year: int,
    months: Sequence[int],
    prefix: str,
    zone_csv: str | None,
) -> None:
    """Land a year's published monthly files and the zone lookup, skipping existing files."""
    published_lookup = f"{published_folder}/{LOOKUP_NAME}"
    if zone_csv or files.exists(spark, published_lookup):
        print(
            f"{LOOKUP_NAME}: {land_lookup(spark, zone_csv or published_lookup, trip_folder)}"
        )
    else:
        print(f"{LOOKUP_NAME}: not published")
    published_df = read_all_columns(spark, published_folder, with_source_file=True)
    statuses = land_months(published_df, trip_folder, year, months, prefix)
    _write_or_preview(landing_report(spark, trip_folder, statuses).orderBy("file_name"))
    print(f"{trip_folder} holds {files.usage(spark, trip_folder).bytes:,} bytes")


def benchmark(
    spark: SparkSession, published_folder: str, output_folder: str, **options
) -> None:
    """Land the monthly files and lookup, run both jobs with per-step timing, and compare them."""
    _write_or_preview(run_benchmark(spark, published_folder, output_folder, **options))


def check(
    spark: SparkSession, trip_folder: str, zone_csv: str, output_folder: str | None
) -> None:
    """Show or write schema drift and fault rates; fail if a delivery exceeds a fault threshold."""
    drift_df = detect_schema_drift(spark, trip_folder).filter(F.col("status") != "same")
    _write_or_preview(drift_df, output_folder and f"{output_folder}/drift")
    trips_df = read_canonical(spark, trip_folder, with_source_file=True)
    fault_rates_df = checkpoint(
        compute_fault_rates(trips_df, read_zone_csv(spark, zone_csv))
    )
    _write_or_preview(fault_rates_df, output_folder and f"{output_folder}/faults")
    enforce_fault_thresholds(fault_rates_df)


def append(spark: SparkSession, trip_folder: str, table_folder: str) -> None:
    """Append valid trips, including duplicates, to a table partitioned by pickup month."""
    append_loads(
        read_all_columns(spark, trip_folder, with_source_file=True), table_folder
    )


def load(spark: SparkSession, trip_folder: str, table_folder: str) -> None:
    """Merge the deliveries that are new since the last run into a table of clean trips."""
    print(
        "Loaded:",
        ", ".join(load_new_deliveries(spark, trip_folder, table_folder)) or "nothing",
    )


def correct(
    spark: SparkSession,
    corrections: str,
    table_folder: str,
    quarantine_folder: str,
    trip_folder: str | None,
) -> None:
    """Merge corrections into a table; with --trips, first initialize the table from those trips."""
    if trip_folder:
        store_original_trips(
            clean_trips(read_canonical(spark, trip_folder)), table_folder
        )
    corrections_df = spark.read.schema(CORRECTION_SCHEMA).parquet(corrections)
    merge_corrections(corrections_df, table_folder, quarantine_folder)


def reissue(spark: SparkSession, trip_folder: str, table_folder: str) -> None:
    """Clean each file independently and store it, replacing any previous version."""
    replace_source_files(
        read_all_columns(spark, trip_folder, with_source_file=True), table_folder
    )


def relabel(
    spark: SparkSession, zone_csv: str, table_folder: str, trip_folder: str | None
) -> None:
    """Backfill a table's zone names from a lookup; with --trips, initialize it from those trips."""
    zones_df = read_zone_csv(spark, zone_csv)
    if trip_folder:
        store_labelled_trips(
            clean_trips(read_canonical(spark, trip_folder)), zones_df, table_folder
        )
    else:
        relabel_trips(zones_df, table_folder)


def repair(
    spark: SparkSession, trip_folder: str, output_folder: str, quarantine_folder: str
) -> None:
    """Impute invalid distances and passenger counts from other trips on the same route."""
    df = repair_rejected_trips(
        read_canonical(spark, trip_folder), output_folder, quarantine_folder
    )
    _write_or_preview(
        df.groupBy("faulty", (F.col("donor_count") > 0).alias("repaired")).count()
    )


def quarantine(spark: SparkSession, trip_folder: str, output_folder: str) -> None:
    """Split raw rows into clean rows and quarantined rows with a rejection reason."""
    trips_df = read_canonical(spark, trip_folder, with_source_file=True)
    _write_or_preview(
        clean_with_quarantine(trips_df, output_folder)
        .quarantine.groupBy("reason")
        .count()
    )


def publish(spark: SparkSession, trip_folder: str, output_folder: str) -> None:
    """Publish clean trips partitioned by pickup month."""
    export_df = publish_by_month(
        clean_trips(read_canonical(spark, trip_folder)), output_folder
    )
    _write_or_preview(
        export_summary(export_df, "pickup_month", "trip_count").orderBy("pickup_month")
    )


def zones(
    spark: SparkSession,
    zone_csv: str,
    edition_csv: str,
    output_folder: str,
    quarantine_folder: str,
) -> None:
    """Upsert an edited CSV into the zone lookup and write the result as a new lookup."""
    current_df = read_zone_csv(spark, zone_csv)
    updates_df = read_zone_lines(spark, edition_csv)
    merged_df = upsert_zone_lookup(
        current_df, updates_df, output_folder, quarantine_folder
    )
    _write_or_preview(merged_df.filter(F.col("status").isin("added", "changed")))


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output_folder: str,
    progress_folder: str,
    zone_csv: str | None,
    interval: str | None,
    max_bytes_per_batch: int | None,
) -> None:
    """Run a streaming job on the deliveries that arrive in a folder."""
    zones_df = read_zone_csv(spark, zone_csv) if zone_csv else None
    target = StreamTarget(output_folder, progress_folder, interval)
    STREAM_JOBS[job].follow(
        spark, inbox, target, zones_df, max_bytes_per_batch
    ).awaitTermination()


def read(
    spark: SparkSession, writer: str, table_folder: str, output_folder: str | None
) -> None:
    """Read the current rows of a table maintained by a command or streaming job."""
    _write_or_preview(TABLE_READERS[writer](spark, table_folder), output_folder)


def compact(
    spark: SparkSession, kind: str, table_folder: str, target_bytes: int
) -> None:
    """Compact a table's monthly partitions that have many small files or superseded rows."""
    compacted_months = INCREMENTAL_TABLES[kind](spark, table_folder).compact(
        target_bytes
    )
    print("Compacted:", ", ".join(compacted_months) or "nothing")


def unused(spark: SparkSession, table_folder: str) -> None:
    """List the folders that a stored table no longer needs, for a retention job to expire."""
    for folder in list_unused_folders(spark, table_folder):
        print(folder)


def query(
    spark: SparkSession, name: str, tables_dir: str, output_folder: str | None
) -> None:
    """Run a built-in query over a directory of the standard tables."""
    _write_or_preview(QUERIES[name](spark, tables_dir), output_folder)


def _write_or_preview(df: DataFrame, output_folder: str | None = None) -> None:
    """Write the DataFrame to a new folder as Parquet, or print a preview if no folder is given."""
    if output_folder:
        write_parquet(df, output_folder)
    else:
        df.show(_PREVIEW_ROWS, truncate=False)


def _print_run_summary(report: dict) -> None:
    counts = ", ".join(
        f"{count:,} {stage}" for stage, count in report["row_counts"].items()
    )
    print(f"{counts} rows in {report['total_sec']:.1f} s")
