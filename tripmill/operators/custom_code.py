"""Apply user-defined Python code to a DataFrame as row UDFs, vectorized UDFs or batch functions.

Data is exchanged with Python as Arrow batches, preserving the null/NaN distinction both ways.
Prefer the column expressions in ``tripmill.functions`` wherever they can express the logic.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill.operators.dedup import distinct_rows
from tripmill.operators.joins import BROADCAST_LIMIT_BYTES, size_in_bytes

LookupFunction = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


class LookupTooLargeError(ValueError):
    """Raised when a lookup table exceeds the broadcast size limit."""


def row_function(func: Callable, return_type: str = "double") -> Callable[..., Column]:
    """Create a UDF from a function of one row's values. Nulls are passed as None."""
    return F.udf(func, return_type, useArrow=True)


def column_function(
    func: Callable[..., np.ndarray], return_type: str = "double"
) -> Callable[..., Column]:
    """Create a vectorized UDF from a function that takes and returns NumPy arrays.

    Numeric nulls are passed as NaN. Returned NaNs are preserved; return a masked array for nulls.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            func(*(column.to_numpy(zero_copy_only=False) for column in columns))
        )

    return F.arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of bounded size, without a shuffle.

    Each batch is a pandas DataFrame with Arrow-backed columns. The function may return any number
    of rows, and its result must contain at least the columns in ``schema``.
    """
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = func(batch.to_pandas(types_mapper=pd.ArrowDtype))
            columns = [
                _to_arrow(result[field.name], field.type) for field in arrow_schema
            ]
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    return df.mapInArrow(apply, output_schema)


def cleanse_batches(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Deduplicate before ``map_batches``, so cleansing does not depend on batch boundaries.

    Spark drops exact duplicates first, since collecting all duplicates of a row into one batch
    would make the batch size unbounded. The function's output is returned as is.
    """
    return map_batches(distinct_rows(df), func, schema)


def map_batches_with_lookup(
    df: DataFrame,
    lookup: DataFrame,
    func: LookupFunction,
    schema: StructType | str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Run ``map_batches``, passing ``func`` each batch and its own copy of the full lookup table.

    The lookup is broadcast once per executor, and is rejected if it exceeds ``limit_bytes``.
    """
    if (size := size_in_bytes(lookup)) > limit_bytes:
        raise LookupTooLargeError(
            f"The lookup has {size:,} bytes, and every batch would get all of it. Join it to the"
            f" rows first, or raise limit_bytes from {limit_bytes:,} if the workers have the memory"
        )
    broadcast_lookup = df.sparkSession.sparkContext.broadcast(lookup.toArrow())

    def apply(batch: pd.DataFrame) -> pd.DataFrame:
        return func(batch, broadcast_lookup.value.to_pandas(types_mapper=pd.ArrowDtype))

    return map_batches(df, apply, schema)


def _to_arrow(column: pd.Series, target_type: pa.DataType) -> pa.Array:
    """Convert a Series to Arrow. NaN is preserved in float columns and becomes null in others."""
    preserve_nan = pa.types.is_floating(target_type) and column.dtype.kind == "f"
    return pa.array(column, type=target_type, from_pandas=not preserve_nan)
