"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Lineage is only ever cut there, so whatever a lost executor held can be computed again.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmill.session import session_settings
from tripmill.storage import files
from tripmill.storage.sinks import write_parquet

# Shuffle files are not needed after the write. By default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tripmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    return files.make_temporary_folder(spark, get_shared_folder(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame as Parquet, so later scans can prune columns and row groups."""
    path = f"{create_work_folder(rows.sparkSession, 'intermediate')}/rows"
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block, preserving its lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
