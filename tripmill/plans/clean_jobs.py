"""The two cleaning jobs: ingest, cleanse, transform and export, with a JSON run report.

By default a job runs in a single pass with one shuffle. Its steps are pipelined, so the report
records the total time and null per-step timings. With ``time_steps``, each step processes all rows
before the next one starts, which is slower but gives per-step timings. In that mode the cleanse
and transform steps materialize their results. Ingest reads and converts every value but does not
materialize a copy of the deliveries, so the cleanse timing includes re-reading them.
Row counts are collected as the rows are processed. The exception is the raw count in single-pass
mode, which comes from the Parquet footers because counting inline would block predicate pushdown
of the cleansing filters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.cleanse import clean_by_file, clean_trips
from tripmill.operators.enrich import enrich_batch, enrich_keyed
from tripmill.runs.comparison import read_latest_runs, row_count_table
from tripmill.runs.parsing import BATCH, KEYED
from tripmill.runs.recorder import RunRecorder
from tripmill.schema import REQUIRED
from tripmill.session import (
    SMALL_SCAN_SETTINGS,
    session_settings,
    scale_shuffle_partitions,
)
from tripmill.sources.deliveries import read_all_columns, read_canonical
from tripmill.sources.layouts import ALL_PARQUET
from tripmill.sources.tables import CURRENT_TRIPS, LEGACY_TRIPS, read_table
from tripmill.sources.zones import read_zone_csv, write_zone_csv
from tripmill.storage import files
from tripmill.storage.sinks import (
    ZSTD_PARQUET_SETTINGS,
    append_parquet,
    replace_parquet,
)
from tripmill.storage.workspace import materialize, create_work_folder


@dataclass(frozen=True)
class JobResult:
    """The result of a job run: all rows in its output folder, and the run report."""

    trips: DataFrame
    report: dict[str, Any]
    report_path: str


@dataclass(frozen=True)
class CleanJob:
    """A cleaning job defined by its step functions. Use ``dataclasses.replace`` for variants.

    Set ``custom_transform`` if the transformation runs Python code. The steps are then always
    timed individually, and the report records the transform time as ``udf_sec``.
    """

    profile: str
    read_trips: Callable[[SparkSession, str, Sequence[str]], DataFrame]
    read_zones: Callable[[SparkSession, str], DataFrame]
    cleanse: Callable[[DataFrame], DataFrame]
    transform: Callable[[DataFrame, DataFrame], DataFrame]
    appends: bool
    custom_transform: bool = False

    def run(
        self,
        spark: SparkSession,
        trip_folder: str,
        zone_csv: str,
        output_folder: str,
        report_path: str,
        patterns: Sequence[str] = ALL_PARQUET,
        time_steps: bool = False,
    ) -> JobResult:
        """Clean the deliveries directly in ``trip_folder`` whose names match ``patterns``."""
        recorder = RunRecorder(spark, self.profile)
        time_steps = time_steps or self.custom_transform
        maybe_materialize = materialize if time_steps else lambda df: df
        with recorder.step("ingest"):
            raw_df = self.read_trips(spark, trip_folder, patterns)
            zones = self.read_zones(spark, zone_csv)
            if time_steps:
                recorder.count_in_passing("raw", raw_df).write.format("noop").mode(
                    "append"
                ).save()
            else:
                recorder.note_count("raw", raw_df.count())
        with (
            scale_shuffle_partitions(spark, trip_folder),
            session_settings(spark, SMALL_SCAN_SETTINGS | ZSTD_PARQUET_SETTINGS),
        ):
            with recorder.step("cleanse"):
                clean_df = maybe_materialize(
                    recorder.count_in_passing("clean", self.cleanse(raw_df))
                )
            with recorder.step("transform_join_udf", custom_code=self.custom_transform):
                final_df = maybe_materialize(self.transform(clean_df, zones))
            with recorder.step("export"):
                exported_df = self._export(
                    recorder.count_in_passing("final", final_df), output_folder
                )
        report = recorder.write(report_path, single_pass=not time_steps)
        return JobResult(exported_df, report, report_path)

    def _export(self, df: DataFrame, folder: str) -> DataFrame:
        """Write ``df`` to ``folder`` and read back the folder's full contents."""
        spark = df.sparkSession
        if self.appends and files.exists(spark, folder):
            append_parquet(df, folder)
        else:
            replace_parquet(df, folder)
        return spark.read.schema(df.schema).parquet(folder)


# Keeps the canonical columns and deduplicates by trip key across files. Overwrites the output.
KEYED_JOB = CleanJob(
    profile=KEYED,
    read_trips=read_canonical,
    read_zones=read_zone_csv,
    cleanse=clean_trips,
    transform=enrich_keyed,
    appends=False,
)

# Keeps all source columns and cleanses each file independently. Appends to the output.
BATCH_JOB = CleanJob(
    profile=BATCH,
    read_trips=partial(read_all_columns, with_source_file=True, required=REQUIRED),
    read_zones=partial(read_zone_csv, strict=True),
    cleanse=clean_by_file,
    transform=enrich_batch,
    appends=True,
)


def _run_on_tables(
    spark: SparkSession,
    tables_dir: str,
    jobs: Sequence[CleanJob],
    trip_tables: Sequence[str],
) -> list[JobResult]:
    folder = create_work_folder(spark, "clean-jobs")
    zone_csv = f"{folder}/zones.csv"
    write_zone_csv(read_table(spark, tables_dir, "zones"), zone_csv)
    outputs = [f"{folder}/{job.profile}" for job in jobs]
    return [
        job.run(spark, tables_dir, zone_csv, output, f"{output}.json", trip_tables)
        for job, output in zip(jobs, outputs)
    ]


def keyed_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the keyed job on the current and legacy trips and return the exported rows."""
    (result,) = _run_on_tables(
        spark, tables_dir, [KEYED_JOB], CURRENT_TRIPS + LEGACY_TRIPS
    )
    return result.trips


def batch_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the batch job on the current trips and return the exported rows."""
    (result,) = _run_on_tables(spark, tables_dir, [BATCH_JOB], CURRENT_TRIPS)
    return result.trips


def profile_parity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both jobs on the current trips and compare the row counts in their reports."""
    keyed, batch = _run_on_tables(
        spark, tables_dir, [KEYED_JOB, BATCH_JOB], CURRENT_TRIPS
    )
    runs = read_latest_runs(spark, keyed.report_path, batch.report_path)
    return row_count_table(runs).drop("bench_id")
