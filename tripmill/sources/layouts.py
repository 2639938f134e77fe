"""Discover the deliveries in a folder and group them into layouts by schema.

A delivery is a Parquet file or a folder of them, and every file's footer is read. Readers scan each
layout once, so the query plan grows with the number of layouts rather than the number of files.
"""

import hashlib
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from tripmill.functions.file_names import input_path_segment
from tripmill.schema import struct_of
from tripmill.storage.files import FileEntry, exists, list_folder, read_bytes

ALL_PARQUET = ("*.parquet",)
SUCCESS_MARKER = "_SUCCESS"

# Maximum number of files to inspect individually. More files, or any folders, use a Spark job.
MAX_DRIVER_INSPECTIONS = 32


@dataclass(frozen=True)
class Layout:
    """A group of deliveries that share the same schema.

    Either all or none are folders. For a folder with mixed schemas, only the files matching this
    schema are included.
    """

    schema: StructType
    deliveries: tuple[FileEntry, ...]
    in_folders: bool

    @property
    def delivery_names(self) -> list[str]:
        names = (
            (
                entry.path.split("/")[-2]
                if self.in_folders and not entry.is_folder
                else entry.name
            )
            for entry in self.deliveries
        )
        return sorted(set(names))

    def field(self, name: str) -> StructField | None:
        """Look up a schema field by name, case-insensitively."""
        return next(
            (field for field in self.schema if field.name.lower() == name.lower()), None
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all rows with the stored schema, treating timezone-naive timestamps as UTC."""
        column_types = {
            field.name: (
                TimestampType()
                if field.dataType == TimestampNTZType()
                else field.dataType
            )
            for field in self.schema
        }
        paths = [delivery.pattern for delivery in self.deliveries]
        return spark.read.schema(struct_of(column_types)).parquet(*paths)

    def delivery_name(self) -> Column:
        """Return a column with the source delivery name for each row of ``scan``."""
        return input_path_segment(2 if self.in_folders else 1)


def list_deliveries(
    spark: SparkSession, folder: str, patterns: Sequence[str] = ALL_PARQUET
) -> list[FileEntry]:
    """List the folder's direct children whose names match any of the glob patterns."""
    return [
        entry
        for entry in list_folder(spark, folder)
        if any(fnmatchcase(entry.name, pattern) for pattern in patterns)
    ]


def is_whole(spark: SparkSession, delivery: FileEntry) -> bool:
    """Return whether a delivery has its success marker (folder) or Parquet footer (file)."""
    if delivery.is_folder:
        return exists(spark, f"{delivery.path}/{SUCCESS_MARKER}")
    header_and_trailer_size = 12
    tail_bytes = read_bytes(spark, delivery.path, last=header_and_trailer_size)
    return len(tail_bytes) == header_and_trailer_size and tail_bytes.endswith(b"PAR1")


def find_layouts(
    spark: SparkSession, folder: str, patterns: Sequence[str] = ALL_PARQUET
) -> list[Layout]:
    """Return the layouts of a folder's deliveries. Raise if no deliveries are found."""
    deliveries = list_deliveries(spark, folder, patterns)
    if not deliveries:
        raise FileNotFoundError(f"{folder} holds nothing named {' or '.join(patterns)}")
    return group_by_layout(spark, deliveries)


def group_by_layout(
    spark: SparkSession, deliveries: Sequence[FileEntry]
) -> list[Layout]:
    """Group the deliveries of one folder by the schema in their footers. No rows are read."""
    if len(deliveries) > MAX_DRIVER_INSPECTIONS or any(
        entry.is_folder for entry in deliveries
    ):
        groups = _group_by_footer(spark, deliveries)
    else:
        groups = [[delivery] for delivery in deliveries]
    with ThreadPoolExecutor(MAX_DRIVER_INSPECTIONS) as pool:
        schemas = list(
            pool.map(lambda group: spark.read.parquet(group[0].pattern).schema, groups)
        )
    standalone_files = {entry for entry in deliveries if not entry.is_folder}
    entries_by_layout = defaultdict(list)
    for schema, group in zip(schemas, groups):
        for entry in group:
            entries_by_layout[schema, entry not in standalone_files].append(entry)
    layouts = [
        Layout(schema, tuple(sorted(group)), in_folders)
        for (schema, in_folders), group in entries_by_layout.items()
    ]
    return sorted(layouts, key=lambda layout: layout.deliveries[-1])


def _group_by_footer(
    spark: SparkSession, deliveries: Sequence[FileEntry]
) -> list[list[FileEntry]]:
    """Group by footer schema, read on executors. Only mixed-schema folders are split into files."""
    deliveries_by_name = {delivery.name: delivery for delivery in deliveries}
    depth = deliveries[0].path.count("/")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    footers = reader.load([delivery.pattern for delivery in deliveries]).select(
        "path",
        F.split("path", "/")[depth].alias("name"),
        F.coalesce(
            F.udf(_footer_digest, "string", useArrow=True)("path"), "path"
        ).alias("footer"),
    )
    delivery_window = Window.partitionBy("name")
    has_mixed_schemas = F.min("footer").over(delivery_window) != F.max("footer").over(
        delivery_window
    )
    footer_rows = (
        footers.select("name", "footer", F.when(has_mixed_schemas, F.col("path")))
        .distinct()
        .collect()
    )
    if empty_names := deliveries_by_name.keys() - {row.name for row in footer_rows}:
        raise FileNotFoundError(
            f"{deliveries_by_name[min(empty_names)].path} holds no data"
        )

    groups = defaultdict(list)
    for name, digest, path in footer_rows:
        groups[digest].append(
            FileEntry(path, is_folder=False) if path else deliveries_by_name[name]
        )
    return list(groups.values())


def _footer_digest(path: str) -> str | None:
    """Hash a file's schema. Return None if Arrow cannot open it, to fall back to Spark."""
    try:
        uri = quote(path.replace("s3a://", "s3://", 1), safe="/:@")
        fs, fs_path = pyarrow.fs.FileSystem.from_uri(uri)
        schema = pyarrow.parquet.read_schema(fs_path, filesystem=fs)
    except (OSError, pa.ArrowException):
        return None
    return hashlib.sha256(schema.remove_metadata().serialize()).hexdigest()
