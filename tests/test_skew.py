"""Check that no single task receives all the rows of a hot key.

The trips are synthetic. A third of them share one trip key, and another third share one route
within a few minutes. The queries run in a separate process, whose Spark event log records
how many shuffle records each task read.
"""

import json
import random
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest

from tests import awkward_tables
from tests.building import timestamp_at, write_parquet_file, make_trip
from tests.settings import TEST_SETTINGS
from tripmill.catalog import QUERIES
from tripmill.operators.joins import join_salted
from tripmill.schema import PICKUP_TIME
from tripmill.session import build_session
from tripmill.sources.tables import read_table

HOT_ROWS = 10_000

CHECKED_QUERIES = [
    "keyed_clean_job",
    "batch_clean_job",
    "batch_function_cleanse",
    "dedup_by_key",
    "reject_quarantine",
    "stage_counts_by_file",
    "duplicate_key_conflicts",
    "dedup_gap_breakdown",
    "profile_row_diff",
    "refund_matching",
    "lost_trip_repair",
    "resent_trip_clusters",
    "peak_concurrent_trips",
    "next_pickup_wait",
    "poolable_trips",
    "hourly_speed_percentiles",
    "route_speed_outliers",
    "fare_model",
    "stream_key_dedup",
    "stream_zone_busy_periods",
]


def salted_join(spark, tables_dir):
    trips_df = read_table(spark, tables_dir, "trips")
    counts_df = trips_df.groupBy(PICKUP_TIME).count()
    return join_salted(
        trips_df, counts_df, PICKUP_TIME, "count", rows_per_salt=HOT_ROWS // 20
    )


def write_skewed_tables(folder):
    rng = random.Random(1)
    rows = [make_trip(fare=rng.choice([10.0, rng.random()])) for _ in range(HOT_ROWS)]
    rows += [
        make_trip(pickup=timestamp_at(rng.uniform(0, 200))) for _ in range(HOT_ROWS)
    ]
    rows += [
        make_trip(pickup=timestamp_at(997 * i), origin=i % 50) for i in range(HOT_ROWS)
    ]
    # Add a refund so that the refund audit has to shuffle the hot key.
    rows.append(make_trip(fare=-10.0, total=-11.0))
    rng.shuffle(rows)
    awkward_tables.write(folder)
    (folder / "trips.parquet").unlink()
    for part in range(8):
        write_parquet_file(
            folder / "trips.parquet", f"part-{part}.parquet", rows[part::8]
        )


def run_logged(tables_dir, log_folder):
    # Make Spark plan the small test tables as if they were large.
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.minPartitionNum": "8",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_folder,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("tripmill-skew", "local[*]", TEST_SETTINGS | settings) as spark:
        for query in [salted_join, *(QUERIES[name] for name in CHECKED_QUERIES)]:
            spark.sparkContext.setLocalProperty("query", query.__name__)
            query(spark, tables_dir).write.format("noop").mode("append").save()


@pytest.fixture(scope="module")
def largest_reads(tmp_path_factory):
    """Return the maximum number of shuffle records read by a single task, keyed by query."""
    tables_dir = tmp_path_factory.mktemp("skewed")
    log_dir = tmp_path_factory.mktemp("events")
    write_skewed_tables(tables_dir)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_logged, str(tables_dir), str(log_dir)).result()

    (event_log,) = log_dir.glob("local-*")
    query_by_stage = {}
    max_records_by_query = defaultdict(int)
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            query_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "query"
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            query = query_by_stage[event["Stage ID"]]
            records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            max_records_by_query[query] = max(max_records_by_query[query], records_read)
    return max_records_by_query


@pytest.mark.parametrize("name", ["salted_join", *CHECKED_QUERIES])
def test_shuffle_read_per_task_stays_below_half_of_hot_key_rows(largest_reads, name):
    assert 0 < largest_reads[name] < HOT_ROWS / 2
