"""File name helpers for monthly deliveries, which are named tripdata_YYYY-MM.parquet."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHLY_FILE_PATTERN = r"tripdata_(\d{4}-(?:0[1-9]|1[0-2]))\.parquet\z"


def monthly_file_name(year: int, month: int) -> str:
    """Return the delivery file name for a given month."""
    return f"tripdata_{year:04d}-{month:02d}.parquet"


def month_of_file(file_name: Column | str, any_prefix: bool = False) -> Column:
    """Parse a delivery file name into the first day of its month, or null if it does not match.

    With ``any_prefix``, the name may have an arbitrary prefix, such as a fleet's 'yellow_'.
    """
    pattern = _MONTHLY_FILE_PATTERN if any_prefix else rf"\A{_MONTHLY_FILE_PATTERN}"
    return F.regexp_extract(file_name, pattern, 1).try_cast("date")


def input_path_segment(from_end: int) -> Column:
    """Return a segment of a row's input path: 1 is the file name, 2 its parent folder, etc."""
    encoded = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -from_end), "/", 1
    )
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def folder_label(file_name: Column | str) -> Column:
    """Hash a file name into a label that is path-safe regardless of its length or characters."""
    return F.md5(file_name)


def folder_label_of(file_name: str) -> str:
    """Compute ``folder_label`` for a Python string."""
    return hashlib.md5(file_name.encode(), usedforsecurity=False).hexdigest()
