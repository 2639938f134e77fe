"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "an be co de en fi ga ho in ju ka lo me ne or pa re si to un".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def make_docs_df(
    spark: SparkSession, docs: list[Doc], partitions: int = 3
) -> DataFrame:
    schema = "doc_id long, text string, lang string, source string"
    return table(spark, docs, schema).repartition(partitions)


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame via Arrow so that reading it does not require a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def numbered(texts: list[str | None], **fields) -> list[Doc]:
    return [Doc(doc_id, text, **fields) for doc_id, text in enumerate(texts)]


def split_words(text: str | None, lowered: bool = False) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text) if lowered else text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with random words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    """Return null, blank, single-character, non-ASCII, repetitive and very long texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "Ünï ÇÖDÉ 漢字かな 🙂\x00\x1f  end",
        "ha " * 400,
        "a" * 3000,
        random_text(random.Random(99), 30_000),
    ]


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open (start, end) spans."""
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return list(zip(starts, ends))
