"""Registry of streaming jobs by name, with each job's source, start function and output reader."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmill.plans.corrections import read_corrected_trips
from tripmill.sources.tables import TABLE_SCHEMAS
from tripmill.streaming import cutoff, monitors, parity, trips
from tripmill.streaming.runtime import StreamTarget, stream_deliveries


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose input files have the schema of the standard table ``source``."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    source: str = "trips"
    needs_zones: bool = False

    def follow(
        self,
        spark: SparkSession,
        input_folder: str,
        target: StreamTarget,
        zones: DataFrame | None = None,
        max_bytes_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the job on the files in a folder, or resume it from the target's checkpoint."""
        if self.needs_zones and zones is None:
            raise ValueError("This job needs the zone lookup")
        schema = TABLE_SCHEMAS[self.source]
        df = stream_deliveries(
            spark, input_folder, schema, max_bytes_per_batch=max_bytes_per_batch
        )
        return (
            self.start(df, zones, target)
            if self.needs_zones
            else self.start(df, target)
        )


STREAM_JOBS = {
    "clean_enrich": StreamJob(
        trips.start_enriching, trips.read_enriched, needs_zones=True
    ),
    "key_dedup": StreamJob(trips.start_first_sightings, trips.read_first_sightings),
    "corrections_upsert": StreamJob(
        trips.start_merging_corrections, read_corrected_trips, source="trip_corrections"
    ),
    "stage_counts": StreamJob(monitors.start_stage_counts, monitors.STAGE_COUNTS.read),
    "zone_hour_counts": StreamJob(
        monitors.start_zone_hour_counts, monitors.ZONE_HOURS.read
    ),
    "sliding_speed": StreamJob(
        monitors.start_speed_monitor, monitors.read_sliding_speeds, needs_zones=True
    ),
    "zone_busy_periods": StreamJob(
        monitors.start_busy_monitor, monitors.read_busy_periods
    ),
    "run_parity": StreamJob(
        parity.start_run_parity, parity.read_pairs, source="run_reports"
    ),
    "late_trip_cutoff": StreamJob(cutoff.start_closing_hours, cutoff.read_hours),
}
