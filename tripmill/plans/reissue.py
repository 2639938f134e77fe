"""A trip table cleansed and partitioned by source file. A reissued file overwrites its partition."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.file_names import folder_label, folder_label_of
from tripmill.operators.cleanse import clean_by_file
from tripmill.operators.conform import conform_to_schema
from tripmill.schema import SOURCE_FILE, TRIP_SCHEMA
from tripmill.sources.deliveries import list_source_files
from tripmill.sources.tables import read_table
from tripmill.storage.stored_table import StoredTable
from tripmill.storage.workspace import create_work_folder


def replace_source_files(trips: DataFrame, table_folder: str) -> None:
    """Cleanse complete source files and overwrite any previously stored versions.

    A file with no valid rows is stored as empty. Other files' partitions are not read or written.
    """
    table = _open_source_file_table(trips.sparkSession, table_folder)
    files_to_replace = list_source_files(trips) if table.folders else []
    clean_df = conform_to_schema(
        clean_by_file(trips), {field.name: field.dataType for field in TRIP_SCHEMA}
    )
    table.replace(clean_df, {folder_label_of(name) for name in files_to_replace})


def read_stored_files(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read the clean rows from the latest version of each stored source file."""
    return _open_source_file_table(spark, table_folder).read()


def _open_source_file_table(spark: SparkSession, table_folder: str) -> StoredTable:
    return StoredTable(spark, table_folder, TRIP_SCHEMA, folder_label(SOURCE_FILE))


def reissued_file_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the trips, replace the reissued files, and read the table."""
    table_folder = create_work_folder(spark, "files")
    replace_source_files(read_table(spark, tables_dir, "trips"), table_folder)
    replace_source_files(read_table(spark, tables_dir, "trips_reissued"), table_folder)
    return read_stored_files(spark, table_folder)
