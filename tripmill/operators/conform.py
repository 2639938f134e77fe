"""Handle schema drift by conforming column name casing and types to a common schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tripmill.functions.numbers import truncate_to_long
from tripmill.functions.times import from_epoch_nanos, parse_instant, zoneless_as_utc


def conform_to_schema(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Select exactly the given columns, matched case-insensitively and cast to their target types.

    Missing columns and values that cannot be converted become null.
    """
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(name: str, dtype: DataType) -> Column:
        field = source_fields.get(name.lower())
        if field is None:
            return F.lit(None).cast(dtype)
        return convert_type(F.col(f"`{field.name}`"), field.dataType, dtype)

    return df.select(
        [
            conform_column(name, dtype).alias(name)
            for name, dtype in target_types.items()
        ]
    )


def convert_type(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value to ``target_type``, or null on failure. Timezone-naive values are UTC.

    Bigint timestamps are epoch nanoseconds, which is how Spark reads Parquet nanosecond timestamps.
    """
    if source_type == target_type:
        return value
    if target_type == TimestampType() and source_type == StringType():
        return parse_instant(value)
    if target_type == TimestampType() and source_type in (
        TimestampNTZType(),
        DateType(),
    ):
        return zoneless_as_utc(value.cast("timestamp_ntz"))
    if target_type == TimestampType() and source_type == LongType():
        return from_epoch_nanos(value)
    if target_type == LongType() and source_type in (FloatType(), DoubleType()):
        return truncate_to_long(value)
    return value.try_cast(target_type)


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a common type: bigint for mixed integral types, double for other mixed numerics.

    A timestamp mixed with a string, date or bigint resolves to timestamp. Any other mismatch falls
    back to string.
    """
    distinct_types = {left, right} - {NullType()}
    if len(distinct_types) < 2:
        return next(iter(distinct_types), left)
    if all(isinstance(dtype, IntegralType) for dtype in distinct_types):
        return LongType()
    if all(isinstance(dtype, NumericType) for dtype in distinct_types):
        return DoubleType()
    if TimestampType() in distinct_types and distinct_types & {
        StringType(),
        DateType(),
        LongType(),
    }:
        return TimestampType()
    return StringType()
