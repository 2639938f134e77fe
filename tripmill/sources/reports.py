"""Read run reports from the jobs' JSON files or from a table of collected reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.schema import COLLECTED_REPORT_SCHEMA
from tripmill.storage import files

_IDS_PER_MILLISECOND = 1_000_000


def read_reports(spark: SparkSession, location: str, profile: str) -> DataFrame:
    """Read one job's reports as rows of (report_id, bench_id, profile, written_at, body).

    The location is a ``*.parquet`` table of collected reports, a JSON file, or a folder searched
    recursively for ``*.json`` files. For JSON files, bench_id is parsed from ``bench_id=N`` in the
    path (default 0), and report_id increases with the file's modification time.
    """
    if not files.exists(spark, location):
        raise FileNotFoundError(f"There are no {profile} reports at {location}")
    if location.rstrip("/").endswith(".parquet"):
        reports = spark.read.schema(COLLECTED_REPORT_SCHEMA).parquet(location)
        return reports.filter(F.col("profile") == profile)

    raw_reports = spark.read.text(
        location, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path = F.col("_metadata.file_path")
    written_at = F.col("_metadata.file_modification_time")
    tie_breaker = F.pmod(F.xxhash64(path), F.lit(_IDS_PER_MILLISECOND))
    bench_id = F.regexp_extract(path, r".*bench_id=(\d+)", 1).try_cast("long")
    return raw_reports.select(
        (F.unix_millis(written_at) * _IDS_PER_MILLISECOND + tie_breaker).alias(
            "report_id"
        ),
        F.coalesce(bench_id, F.lit(0)).alias("bench_id"),
        F.lit(profile).alias("profile"),
        written_at.alias("written_at"),
        F.col("value").alias("body"),
    )
