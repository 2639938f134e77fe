"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the standard tables,
and processes the full output of the previous stage. All but the last preserve the input columns,
even if their names collide with an operator's own columns. Empty input produces empty output.

    python corpus_pipeline.py <tables directory> <new output directory>
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.decontamination import find_contamination
from tripmill.llm.mixing import mix_sources
from tripmill.llm.near_dedup import drop_near_duplicates
from tripmill.llm.quality_rules import drop_low_quality
from tripmill.llm.queries import SHARDS, read_table
from tripmill.llm.sharding import interleave_shards, write_shards
from tripmill.session import build_session, scale_shuffle_partitions
from tripmill.sources.tables import table_path
from tripmill.storage.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest ID (nulls last)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark phrases. Null texts are kept."""
    flagged_df = find_contamination(
        _packed(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources, returning one row per sample. Documents may be dropped or repeated."""
    return mix_sources(_packed(docs, "doc_id", "text", "source")).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates."""
    return interleave_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline with shuffles sized for its input, and write one folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(arguments)
    spark = build_session("corpus-pipeline")
    with scale_shuffle_partitions(spark, table_path(args.tables, "documents")):
        write_shards(run(spark, args.tables), args.output)


def _packed(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's input columns and nest the full ``row`` to avoid name collisions."""
    return docs.select(*required_columns, F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
