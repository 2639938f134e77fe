"""Shared helpers for corpus operators: document keys and adding result columns.

Operators take a DataFrame with ``doc_id`` and ``text`` and return its rows with additional columns.
A result column replaces any input column of the same name. Every other column passes through,
regardless of its name or type.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_TYPE = "struct<id: long, hash: long>"
SPANS_TYPE = "array<struct<start: int, end: int>>"

BatchFunction = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]

_NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> Column:
    """Build a join and sort key for documents that tolerates null or duplicate ids.

    Keys sort by id, nulls last, and then by a hash of the text. Rows with the same id and text are
    treated as the same document.
    """
    doc_id = F.col("doc_id").cast("long")
    key = F.struct(
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)), F.xxhash64(doc_id, "text")
    )
    # Match the nullable fields of a stored key. Otherwise joins add a cast, which forces a shuffle.
    return key.cast(KEY_TYPE)


def doc_id_from_key(key: Column) -> Column:
    """Extract the doc_id from a document key, mapping the max int64 sentinel back to null."""
    return F.nullif(key["id"], F.lit(_NULL_ID_SENTINEL))


def text_bytes(text_col: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, replacing null with empty bytes."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def spans_or_empty(spans_col: str) -> Column:
    """Return a spans column, replacing null with an empty array."""
    return F.coalesce(spans_col, F.array().cast(SPANS_TYPE))


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove byte spans from ``content``. The spans must be sorted and non-overlapping."""

    def gap_before(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(spans, index)["start"], F.octet_length(content))
        return F.substring(content, start + 1, end - start).cast("string")

    gaps = F.transform(F.sequence(F.lit(0), F.size(spans)), gap_before)
    return F.array_join(gaps, "").cast("binary")


def apply_arrow_udf(func: BatchFunction, return_type: str, column: Column) -> Column:
    """Apply ``func`` to the batches of ``column`` as an Arrow UDF."""
    # Mark the UDF nondeterministic so the optimiser does not duplicate it in downstream filters.
    return F.arrow_udf(func, return_type).asNondeterministic()(column)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = unique_column_name(df, "_fields")
    return flatten_struct(df.withColumn(temp_col, struct), temp_col)


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    join_key: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``results`` to ``docs``, matching its ``key`` column against ``join_key``.

    ``join_key`` defaults to the document key.
    """
    key_col = unique_column_name(docs, "_key")
    temp_col = unique_column_name(docs, "_findings")
    result_struct = F.struct(*results.drop("key").columns)
    right = results.select(F.col("key").alias(key_col), result_struct.alias(temp_col))
    left = docs.withColumn(key_col, document_key() if join_key is None else join_key)
    # AQE only splits a skewed key if both sides are shuffled for the join itself.
    return flatten_struct(
        left.join(right.hint("rebalance"), key_col, how).drop(key_col), temp_col
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def choose_bucket_count(
    spark: SparkSession, total_size: float, bucket_size: int
) -> int:
    """Choose enough buckets to bound their size and give each shuffle partition several."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(int(total_size // bucket_size) + 1, 4 * num_partitions)
