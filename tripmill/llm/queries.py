"""Queries that run each corpus operator, with production parameters, on a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html)
and ``benchmark`` (item_id, text). Most results contain digests instead of full texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.corpus import text_bytes
from tripmill.llm.decontamination import find_contamination
from tripmill.llm.html_extraction import extract_main_text
from tripmill.llm.lm_scoring import score_documents, train_language_model
from tripmill.llm.mixing import mix_sources
from tripmill.llm.near_dedup import SimilarityConfig, group_near_duplicates
from tripmill.llm.quality_rules import judge_quality
from tripmill.llm.run_length_dedup import remove_repeated_bytes
from tripmill.llm.sharding import interleave_shards
from tripmill.llm.substring_dedup import remove_repeated_words
from tripmill.llm.text_measures import FERTILITY_METRICS
from tripmill.llm.token_counts import count_tokens, split_sentences
from tripmill.sources.tables import table_path
from tripmill.storage.workspace import materialize

SHARDS = 24


def read_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def interleaved_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of equal row count, stratified by source."""
    metadata_df = read_table(spark, tables_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text_bytes()).cast("long") + 8).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    sharded_df = interleave_shards(
        materialize(metadata_df), SHARDS, identity=("doc_id", "text_crc32")
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarise the result per document."""
    n_bytes = F.octet_length(text_bytes()).cast("long")
    return remove_repeated_bytes(read_table(spark, tables_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page, dropping navigation, ads and markup."""
    extracted_df = extract_main_text(read_table(spark, tables_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six of seven folds.

    Documents with a null id are never held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = read_table(spark, tables_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = train_language_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near duplicates at 85% similarity and flag each group's canonical document."""
    groups_df = group_near_duplicates(
        read_table(spark, tables_dir), SimilarityConfig(percent=85)
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups_df.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's repetition and fertility metrics and its quality filter result."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    out_of_band = F.array_join("out_of_band", ",").alias("out_of_band")
    return judge_quality(read_table(spark, tables_dir)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "script",
        *FERTILITY_METRICS,
        out_of_band
    )


def temperature_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture in which the sources are nearly balanced."""
    return mix_sources(read_table(spark, tables_dir)).select(
        "doc_id", "source", "epoch", "token_offset", "weight", "exponent"
    )


def repeated_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all copies of repeated 35-word sequences and summarise the result per document."""
    return remove_repeated_words(read_table(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def sentence_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens in each sentence. An empty document yields one row with a null sentence."""
    counts_df = count_tokens(read_table(spark, tables_dir), split_sentences())
    return counts_df.select(
        "doc_id",
        F.col("n_tokens").alias("document_tokens"),
        F.posexplode_outer("sections").alias("sentence", "section"),
    ).select("doc_id", "document_tokens", "sentence", "section.*")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    benchmark_df = read_table(spark, tables_dir, "benchmark")
    return find_contamination(read_table(spark, tables_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
