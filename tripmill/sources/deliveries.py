"""Read trip deliveries into a single DataFrame, handling schema drift."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StringType, TimestampType

from tripmill.operators.conform import conform_to_schema, wider_type
from tripmill.schema import CANONICAL, CANONICAL_TYPES, SOURCE_FILE, TIMES
from tripmill.sources.layouts import ALL_PARQUET, Layout, find_layouts


class MissingColumnError(ValueError):
    """Raised when a delivery is missing a required column."""


def read_canonical(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str] = ALL_PARQUET,
    with_source_file: bool = False,
) -> DataFrame:
    """Read a folder's deliveries and conform them to the canonical schema."""
    return scan_canonical(
        spark, find_layouts(spark, folder, patterns), with_source_file
    )


def scan_canonical(
    spark: SparkSession, layouts: Sequence[Layout], with_source_file: bool = False
) -> DataFrame:
    """Read the given layouts into the canonical schema. Raise if a canonical column is missing."""
    _require_columns(layouts, CANONICAL)
    column_types = CANONICAL_TYPES | (
        {SOURCE_FILE: StringType()} if with_source_file else {}
    )
    return _union_scans(
        [_scan(spark, layout, with_source_file) for layout in layouts], column_types
    )


def read_all_columns(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str] = ALL_PARQUET,
    with_source_file: bool = False,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read a folder's deliveries with a merged schema, using each column's widest stored type.

    Columns are matched by name, case-insensitively. Missing columns are filled with null, unless
    they are ``required``, which raises an error. Column order and casing follow the layout with
    the most columns, with ties resolved in favour of the last delivery.
    """
    layouts = find_layouts(spark, folder, patterns)[::-1]
    _require_columns(layouts, required)
    layouts.sort(key=lambda layout: -len(layout.schema))
    scans = [_scan(spark, layout, with_source_file) for layout in layouts]
    resolved_names: dict[str, str] = {}
    column_types: dict[str, DataType] = {}
    for field in (field for scan in scans for field in scan.schema):
        name = resolved_names.setdefault(field.name.lower(), field.name)
        is_nanos_timestamp = (
            field.name.lower() in TIMES and field.dataType == LongType()
        )
        source_type = TimestampType() if is_nanos_timestamp else field.dataType
        column_types[name] = wider_type(
            column_types.get(name, source_type), source_type
        )
    return _union_scans(scans, column_types)


def list_source_files(trips: DataFrame) -> list[str]:
    """Return the sorted, distinct source file names. Collects one value per file to the driver."""
    return sorted(name for (name,) in trips.select(SOURCE_FILE).distinct().collect())


def _require_columns(layouts: Sequence[Layout], columns: Sequence[str]) -> None:
    for layout in layouts:
        if missing_cols := [name for name in columns if layout.field(name) is None]:
            raise MissingColumnError(
                f"{layout.deliveries[0].path} lacks {', '.join(missing_cols)} "
                f"(deliveries with this layout: {len(layout.delivery_names)})"
            )


def _scan(spark: SparkSession, layout: Layout, with_source_file: bool) -> DataFrame:
    df = layout.scan(spark)
    if with_source_file and layout.field(SOURCE_FILE) is None:
        return df.withColumn(SOURCE_FILE, layout.delivery_name())
    return df


def _union_scans(
    scans: Sequence[DataFrame], column_types: dict[str, DataType]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName, [conform_to_schema(scan, column_types) for scan in scans]
    )
