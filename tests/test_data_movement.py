"""Verify that jobs do not scan or shuffle trips more often than necessary.

The queries run on synthetic trips in a separate process. Its Spark event log provides the number
of rows each task read and shuffled.
"""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest

from tests.building import timestamp_at, write_parquet_file, make_trip
from tests.settings import TEST_SETTINGS
from tripmill.catalog import QUERIES
from tripmill.session import build_session

MONTHS, ROWS_PER_MONTH = 6, 5000
ROWS = MONTHS * ROWS_PER_MONTH

# Maps each table name to the field overrides applied to all of its trips.
TABLES = {"even": {}, "stuck_clock": {"dropoff": timestamp_at(0), "destination": 1}}
TEST_CASES = [("next_pickup_wait", table) for table in TABLES] + [
    ("incremental_clean_load", "even")
]


def write_trips(table_dir, overrides):
    """Write one file per month, with every hundredth trip dated in the previous month."""
    for month in range(MONTHS):
        file_name = f"tripdata_2023-0{month + 1}.parquet"
        day_offsets = [
            30 * (month if i % 100 else month - 1) for i in range(ROWS_PER_MONTH)
        ]
        trips = [
            {
                "pickup": timestamp_at(day * 86_400 + 40 * i),
                "origin": i % 5,
                "destination": i % 3,
            }
            for i, day in enumerate(day_offsets)
        ]
        write_parquet_file(
            table_dir / "trips.parquet",
            file_name,
            [make_trip(file=file_name, **fields | overrides) for fields in trips],
        )


def run_logged(tables_dir, log_folder):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_folder,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session(
        "tripmill-movement", "local[4]", TEST_SETTINGS | settings
    ) as spark:
        for query_name, table in TEST_CASES:
            spark.sparkContext.setLocalProperty("run", f"{query_name}/{table}")
            result_df = QUERIES[query_name](spark, f"{tables_dir}/{table}")
            result_df.write.format("noop").mode("append").save()


@pytest.fixture(scope="module")
def tasks(tmp_path_factory):
    """Return the metrics of all tasks, keyed by '<query>/<table>'."""
    tables_dir = tmp_path_factory.mktemp("monthly")
    log_dir = tmp_path_factory.mktemp("events")
    for table, overrides in TABLES.items():
        write_trips(tables_dir / table, overrides)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_logged, str(tables_dir), str(log_dir)).result()

    (event_log,) = log_dir.glob("local-*")
    run_by_stage_id = {}
    metrics_by_run = defaultdict(list)
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            run_by_stage_id[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "run"
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics_by_run[run_by_stage_id[event["Stage ID"]]].append(
                event["Task Metrics"]
            )
    return metrics_by_run


def get_shuffle_records_read(task_metrics):
    return [task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics]


def count_scanned_rows(task_metrics):
    return sum(task["Input Metrics"]["Records Read"] for task in task_metrics)


def test_next_pickup_wait_shuffles_each_trip_pickup_and_dropoff_once(tasks):
    task_metrics = tasks["next_pickup_wait/even"]
    records_written = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    assert records_written // ROWS == 3
    # Detecting skewed blocks rereads the shuffle output but does not rescan the table.
    assert (
        sum(get_shuffle_records_read(task_metrics)) // ROWS == 4
        and count_scanned_rows(task_metrics) == ROWS
    )


def test_dropoffs_with_same_timestamp_are_split_across_tasks(tasks):
    assert (
        max(get_shuffle_records_read(tasks["next_pickup_wait/stuck_clock"]))
        < 0.7 * ROWS
    )


def test_incremental_load_and_read_take_fewer_than_four_scans(tasks):
    assert count_scanned_rows(tasks["incremental_clean_load/even"]) < 4 * ROWS
