"""Check that task memory does not grow with table size and that jobs write no redundant copies.

The trips are synthetic. The queries run in a separate process against two tables, one four times
the size of the other, and per-task metrics are read from the Spark event log.
"""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pytest

from tests import awkward_tables
from tests.building import timestamp_at, write_parquet_file, make_trip
from tests.settings import TEST_SETTINGS
from tripmill.catalog import QUERIES
from tripmill.session import build_session

ROWS_PER_FILE = 10_000
FEW_FILES = 4
MANY_FILES = 16

BOUNDED_QUERIES = [
    "output_compaction",
    "monthly_files_landing",
    "batch_function_cleanse",
    "stage_counts_by_file",
    "dedup_by_key",
    "cleanse_scoped",
    "dedup_exact",
]
TEST_CASES = [
    (name, num_files)
    for name in BOUNDED_QUERIES
    for num_files in (FEW_FILES, MANY_FILES)
]
TEST_CASES.append(("land_clean_compare_job", FEW_FILES))


def write_tables(folder, num_files):
    folder.mkdir()
    awkward_tables.write(folder)
    (folder / "trips.parquet").unlink()
    for part in range(num_files):
        source_file = f"tripdata_2023-0{part % 2 + 1}.parquet"
        rows = [
            make_trip(pickup=timestamp_at(i * num_files + part), file=source_file)
            for i in range(ROWS_PER_FILE)
        ]
        write_parquet_file(folder / "trips.parquet", f"part-{part}.parquet", rows)


def run_logged(tables_dir, log_folder):
    settings = {
        # Mimic large tables: don't split scans further just to use idle cores.
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_folder,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session(
        "tripmill-resources", "local[4]", TEST_SETTINGS | settings
    ) as spark:
        for name, num_files in TEST_CASES:
            spark.sparkContext.setLocalProperty("run", f"{name}/{num_files}")
            result_df = QUERIES[name](spark.newSession(), f"{tables_dir}/{num_files}")
            result_df.write.format("noop").mode("append").save()


@pytest.fixture(scope="module")
def tasks(tmp_path_factory):
    """Return the metrics of all tasks, keyed by '<query>/<number of files>'."""
    tables_dir = tmp_path_factory.mktemp("growing")
    log_dir = tmp_path_factory.mktemp("events")
    for num_files in (FEW_FILES, MANY_FILES):
        write_tables(tables_dir / str(num_files), num_files)
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_logged, str(tables_dir), str(log_dir)).result()

    (event_log,) = log_dir.glob("local-*")
    run_by_stage = {}
    metrics_by_run = defaultdict(list)
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            run_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "run"
            )
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics_by_run[run_by_stage[event["Stage ID"]]].append(
                event["Task Metrics"]
            )
    return metrics_by_run


@pytest.mark.parametrize("name", BOUNDED_QUERIES)
def test_peak_task_memory_does_not_grow_with_table_size(tasks, name):
    small_table_peak, large_table_peak = (
        max(task["Peak Execution Memory"] for task in tasks[f"{name}/{num_files}"])
        for num_files in (FEW_FILES, MANY_FILES)
    )
    assert large_table_peak <= 1.5 * small_table_peak


def test_benchmark_writes_landed_data_only_once(tasks):
    output_metrics = [
        task["Output Metrics"] for task in tasks[f"land_clean_compare_job/{FEW_FILES}"]
    ]
    num_copies = sum(metrics["Records Written"] for metrics in output_metrics) // (
        FEW_FILES * ROWS_PER_FILE
    )
    # The landed data, plus each job's cleaned, transformed and exported rows.
    assert num_copies == 1 + 2 * 3


def test_benchmark_scans_trips_once_per_step(tasks):
    input_metrics = [
        task["Input Metrics"] for task in tasks[f"land_clean_compare_job/{FEW_FILES}"]
    ]
    num_scans = sum(metrics["Records Read"] for metrics in input_metrics) // (
        FEW_FILES * ROWS_PER_FILE
    )
    # The landing step, plus each job's four steps.
    assert num_scans == 1 + 2 * 4
