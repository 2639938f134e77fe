"""Land published months in the raw folder, one delivery per month, along with the zone lookup."""

import logging
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.file_names import monthly_file_name
from tripmill.operators.periods import ALL_MONTHS, distinct_months
from tripmill.schema import SOURCE_FILE
from tripmill.sources.layouts import SUCCESS_MARKER, is_whole, list_deliveries
from tripmill.sources.tables import table_path
from tripmill.storage import files
from tripmill.storage.sinks import write_unsorted
from tripmill.storage.workspace import create_work_folder

logger = logging.getLogger(__name__)

LOOKUP_NAME = "taxi_zone_lookup.csv"


def land_months(
    source_df: DataFrame,
    destination: str,
    year: int,
    months: Iterable[int] = ALL_MONTHS,
    prefix: str = "",
    published_prefix: str | None = None,
) -> dict[str, str]:
    """Copy each month's rows, selected by source_file, unchanged to a delivery of that name.

    Returns a status per file name: 'skipped' if a fully written delivery already exists, 'landed',
    or 'missing' if the month is not published. Rerun to resume after an interruption.
    ``prefix`` is the fleet prefix for file names, e.g. 'yellow_'. It also applies to the published
    names unless ``published_prefix`` overrides it.
    """
    spark = source_df.sparkSession
    names = [
        prefix + monthly_file_name(year, month) for month in distinct_months(months)
    ]
    existing = list_deliveries(spark, destination, names)
    statuses = {
        delivery.name: "skipped" for delivery in existing if is_whole(spark, delivery)
    }
    pending = [name for name in names if name not in statuses]
    source_prefix = prefix if published_prefix is None else published_prefix
    delivery_by_source = {
        source_prefix + name.removeprefix(prefix): name for name in pending
    }
    staged_paths = (
        _stage_source_files(source_df, destination, delivery_by_source)
        if pending
        else {}
    )
    for name in pending:
        if name in staged_paths:
            files.replace_with_backup(
                spark, staged_paths[name], f"{destination}/{name}"
            )
            # Write the success marker last, because folder renames are not atomic on object stores.
            files.write_text(spark, f"{destination}/{name}/{SUCCESS_MARKER}", "")
            statuses[name] = "landed"
        else:
            logger.warning("%s is not published; going on without it", name)
            statuses[name] = "missing"
    return {name: statuses[name] for name in names}


def land_lookup(spark: SparkSession, zone_csv: str, destination: str) -> str:
    """Copy the zone lookup to ``destination``. Return 'landed', or 'skipped' if already there."""
    target = f"{destination}/{LOOKUP_NAME}"
    if files.exists(spark, target):
        return "skipped"
    if not files.exists(spark, zone_csv):
        raise FileNotFoundError(f"There is no zone lookup at {zone_csv}")
    files.copy(spark, zone_csv, target)
    return "landed"


def landing_report(
    spark: SparkSession, destination: str, statuses: dict[str, str]
) -> DataFrame:
    """Return the landing status and current stored row count for each file name."""

    def read_status_rows(name: str) -> DataFrame:
        stored_df = spark.read.schema(f"{SOURCE_FILE} string").parquet(
            f"{destination}/{name}"
        )
        return stored_df.select(F.lit(name), F.lit(statuses[name]), F.lit(1))

    status_table = pa.table(
        {"file_name": list(statuses), "status": list(statuses.values())}
    )
    zero_counts_df = spark.createDataFrame(status_table).withColumn("rows", F.lit(0))
    delivery_dfs = [
        read_status_rows(name)
        for name, status in statuses.items()
        if status != "missing"
    ]
    combined_df = reduce(DataFrame.union, delivery_dfs, zero_counts_df)
    return combined_df.groupBy("file_name", "status").agg(
        F.sum("rows").alias("row_count")
    )


def _stage_source_files(
    source_df: DataFrame, destination: str, delivery_by_source: dict[str, str]
) -> dict[str, str]:
    """Write each source file's rows to a hidden staging folder in one pass with no shuffle or sort.

    ``delivery_by_source`` maps source file names to delivery names. Returns the staging path of
    each non-empty delivery.
    """
    spark = source_df.sparkSession
    staging_folder = (
        f"{files.make_temporary_folder(spark, destination, '_staging')}/deliveries"
    )
    selected_df = source_df.filter(F.col(SOURCE_FILE).isin(list(delivery_by_source)))
    write_unsorted(
        selected_df.withColumn("delivery", F.col(SOURCE_FILE)),
        staging_folder,
        "delivery",
    )
    partitions = files.list_folder(spark, staging_folder)
    return {
        delivery_by_source[unquote(part.name.removeprefix("delivery="))]: part.path
        for part in partitions
    }


def monthly_files_landing(
    spark: SparkSession, tables_dir: str, year: int = 2023
) -> DataFrame:
    """Land a year's first quarter, resume with the whole year, and report on the second run."""
    source_df = spark.read.parquet(table_path(tables_dir, "trips"))
    destination = create_work_folder(spark, "raw")
    land_months(source_df, destination, year, months=(1, 2, 3))
    return landing_report(spark, destination, land_months(source_df, destination, year))
