"""Streaming jobs that enrich trips, deduplicate them by key, or upsert their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.operators.cleanse import valid_trips
from tripmill.operators.dedup import distinct_within_batches
from tripmill.operators.enrich import enrich_keyed
from tripmill.plans.corrections import merge_corrections, read_corrected_trips
from tripmill.schema import (
    CANONICAL,
    CANONICAL_SCHEMA,
    ENRICHED_TYPES,
    KEY_BY_TIME,
    struct_of,
)
from tripmill.sources.tables import read_table
from tripmill.streaming.runtime import StreamTarget, stream_table


def start_enriching(
    trips: DataFrame, zones: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append valid trips enriched with zones, duration, hour and speed. The query is stateless."""
    return target.append(enrich_keyed(valid_trips(trips).select(*CANONICAL), zones))


def read_enriched(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the enriched trips written by ``start_enriching``."""
    return spark.read.schema(struct_of(ENRICHED_TYPES)).parquet(output_folder)


def start_first_sightings(trips: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Deduplicate valid trips, appending one row for each new trip key.

    Duplicates can arrive arbitrarily late, so keys are never evicted from the state store. A batch
    costs one state lookup per key and never reads the output. Spark's streaming deduplication
    shuffles every duplicate, so rows are first deduplicated map-side to limit skew from hot keys.
    """
    pre_deduped_df = distinct_within_batches(
        valid_trips(trips).select(*CANONICAL), KEY_BY_TIME
    )
    return target.append(pre_deduped_df.dropDuplicates(list(KEY_BY_TIME)))


def read_first_sightings(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the deduplicated trips written by ``start_first_sightings``."""
    return spark.read.schema(CANONICAL_SCHEMA).parquet(output_folder)


def start_merging_corrections(
    corrections: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Upsert a stream of corrections into the table defined in ``plans.corrections``."""
    return target.for_each_batch(
        corrections,
        lambda batch_df, _batch_id: merge_corrections(batch_df, target.output_folder),
    )


def stream_clean_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trips through validation and enrichment, and return the output."""
    target = StreamTarget.temporary(spark, "enriched")
    zones = read_table(spark, tables_dir, "zones")
    start_enriching(
        stream_table(spark, tables_dir, "trips"), zones, target
    ).awaitTermination()
    return read_enriched(spark, target.output_folder)


def stream_key_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trips, deduplicate them by trip key, and return the output."""
    target = StreamTarget.temporary(spark, "first-sightings")
    start_first_sightings(
        stream_table(spark, tables_dir, "trips"), target
    ).awaitTermination()
    return read_first_sightings(spark, target.output_folder)


def stream_corrections_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the corrections into an empty table and return each trip's latest version."""
    target = StreamTarget.temporary(spark, "corrections")
    corrections = stream_table(spark, tables_dir, "trip_corrections")
    start_merging_corrections(corrections, target).awaitTermination()
    return read_corrected_trips(spark, target.output_folder)
