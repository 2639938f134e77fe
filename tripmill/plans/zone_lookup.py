"""Validate a manually edited zone lookup and upsert it into the current lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.dedup import max_row_per_key
from tripmill.schema import LOCATION, ROUTE
from tripmill.sources.tables import read_table
from tripmill.sources.zones import check_zone_lines, write_zone_csv
from tripmill.storage.sinks import append_parquet
from tripmill.storage.workspace import checkpoint, create_work_folder


def upsert_zone_lookup(
    zones: DataFrame, lines: DataFrame, lookup_folder: str, quarantine_folder: str
) -> DataFrame:
    """Upsert ``lines`` into the lookup and write it as CSV; quarantine lines without a valid id.

    Keeps the last line for each id. Returns the merged lookup with a ``status`` per id: 'added',
    'changed', 'same', or 'kept' if the id is absent from the updates.
    """
    parsed_lines = checkpoint(check_zone_lines(lines))
    rejected_lines = parsed_lines.filter(F.isnull(LOCATION)).select(
        "line_no", "line_text", "status"
    )
    append_parquet(rejected_lines, quarantine_folder)

    labels = F.struct("Borough", "Zone")
    valid_lines = parsed_lines.filter(F.isnotnull(LOCATION)).select(
        LOCATION, "line_no", labels.alias("new")
    )
    updates = max_row_per_key(valid_lines, [LOCATION], ["line_no"])
    old_labels = F.col("old")
    new_labels = F.col("new")
    status = (
        F.when(old_labels.isNull(), "added")
        .when(new_labels.isNull(), "kept")
        .when(old_labels == new_labels, "same")
        .otherwise("changed")
    )
    merged_zones = checkpoint(
        zones.select(LOCATION, labels.alias("old"))
        .join(updates, LOCATION, "full")
        .withColumn("texts", F.coalesce(new_labels, old_labels))
        .select(LOCATION, "texts.*", status.alias("status"))
    )
    write_zone_csv(merged_zones.drop("status"), lookup_folder)
    return merged_zones


def with_affected_trip_counts(merged_zones: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the number of trip rows affected by each added or changed id, counted once per id."""
    route_counts = trips.groupBy(*ROUTE).count()
    endpoints = route_counts.select(
        F.explode(F.array_distinct(F.array(*ROUTE))).alias(LOCATION), "count"
    )
    location_counts = endpoints.groupBy(LOCATION).agg(F.sum("count").alias("uses"))
    affected_count = F.when(F.col("status").isin("added", "changed"), F.col("uses"))
    return merged_zones.join(location_counts, LOCATION, "left").select(
        *merged_zones.columns, F.zeroifnull(affected_count).alias("affected_trips")
    )


def zone_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the parsed fields and validation status of each line in the edited lookup."""
    return check_zone_lines(read_table(spark, tables_dir, "zone_lines")).drop(
        "line_text"
    )


def zone_lookup_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the edited lookup and return the result with affected trip counts."""
    work_folder = create_work_folder(spark, "zones")
    zones, lines = (
        read_table(spark, tables_dir, name) for name in ("zones", "zone_lines")
    )
    merged_zones = upsert_zone_lookup(
        zones, lines, f"{work_folder}/lookup", f"{work_folder}/quarantine"
    )
    return with_affected_trip_counts(
        merged_zones, read_table(spark, tables_dir, "trips")
    )
