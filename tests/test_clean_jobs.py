"""Test the keyed and batch cleaning jobs end to end, including their run reports."""

import json
import time
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from tests.building import write_parquet_file, make_trip, zone_csv
from tests.comparing import assert_same_rows, collect_as_arrow, collect_sorted_tuples
from tripmill.operators.custom_code import map_batches
from tripmill.operators.enrich import enrich_keyed
from tripmill.plans.clean_jobs import BATCH_JOB, KEYED_JOB
from tripmill.plans.python_jobs import BATCH_PYTHON_JOB, KEYED_PYTHON_JOB
from tripmill.runs.parsing import STEPS
from tripmill.schema import CANONICAL_SCHEMA
from tripmill.sources.deliveries import MissingColumnError
from tripmill.sources.zones import ZoneLookupError


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner over two files: three copies of a trip, a unique trip and an invalid row."""
    write_parquet_file(
        tmp_path / "raw",
        "a.parquet",
        [make_trip(), make_trip(), make_trip(miles=None)],
        CANONICAL_SCHEMA,
    )
    write_parquet_file(
        tmp_path / "raw",
        "b.parquet",
        [make_trip(), make_trip(origin=9)],
        CANONICAL_SCHEMA,
    )
    zones_path = zone_csv(tmp_path)

    def run_job(job, output_name="out", **options):
        output_path = f"{tmp_path}/{output_name}"
        return job.run(
            spark,
            f"{tmp_path}/raw",
            zones_path,
            output_path,
            f"{output_path}.json",
            **options,
        )

    return run_job


@pytest.mark.parametrize("time_steps", [False, True])
@pytest.mark.parametrize(
    ("job", "clean"), [(KEYED_JOB, 2), (BATCH_JOB, 3)], ids=["keyed", "batch"]
)
def test_report_contains_row_counts_and_timings(run, tmp_path, job, clean, time_steps):
    result = run(job, time_steps=time_steps)
    report = json.loads((tmp_path / "out.json").read_text())
    assert report == result.report
    assert report["row_counts"] == {"raw": 5, "clean": clean, "final": clean}
    assert tuple(report["timings_sec"]) == STEPS
    if time_steps:
        assert report["total_sec"] == pytest.approx(sum(report["timings_sec"].values()))
    else:
        assert report["total_sec"] > 0 and set(report["timings_sec"].values()) == {None}
    assert result.trips.count() == clean


def test_cleansing_time_is_attributed_to_cleanse_step(run):
    def delay_batch(batch):
        time.sleep(3)
        return batch

    slow_job = replace(
        KEYED_JOB, cleanse=lambda trips: map_batches(trips, delay_batch, trips.schema)
    )
    timings = run(slow_job, time_steps=True).report["timings_sec"]
    assert timings["cleanse"] > max(3, timings["export"])


@pytest.mark.parametrize("job", [KEYED_JOB, BATCH_JOB], ids=["keyed", "batch"])
def test_job_fails_on_missing_required_column(run, tmp_path, job):
    incomplete_schema = StructType(
        [field for field in CANONICAL_SCHEMA if field.name != "passenger_count"]
    )
    write_parquet_file(
        tmp_path / "raw", "short.parquet", [make_trip()], incomplete_schema
    )
    with pytest.raises(MissingColumnError, match="short.parquet lacks passenger_count"):
        run(job)


def test_keyed_job_rerun_overwrites_output(run):
    first_run_rows = collect_sorted_tuples(run(KEYED_JOB).trips)
    assert collect_sorted_tuples(run(KEYED_JOB).trips) == first_run_rows


def test_batch_job_rerun_appends_to_output(run):
    run(BATCH_JOB)
    rerun_result = run(BATCH_JOB)
    counts_by_file = rerun_result.trips.groupBy("source_file").count()
    assert collect_sorted_tuples(counts_by_file) == [("a.parquet", 2), ("b.parquet", 4)]
    assert rerun_result.report["row_counts"]["final"] == 3


@pytest.mark.parametrize("job", [KEYED_JOB, BATCH_JOB], ids=["keyed", "batch"])
def test_job_reports_counts_when_all_rows_are_rejected(run, tmp_path, job):
    write_parquet_file(
        tmp_path / "raw", "bad.parquet", [make_trip(pickup=None)], CANONICAL_SCHEMA
    )
    result = run(job, patterns=["bad.*"])
    assert result.report["row_counts"] == {"raw": 1, "clean": 0, "final": 0}


@pytest.mark.parametrize("job", [KEYED_JOB, BATCH_JOB], ids=["keyed", "batch"])
@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], 0),
        ([{}, make_trip(pickup=None)], 0),
        ([make_trip(vendor=None), make_trip(origin=None)] * 2, 1),
    ],
    ids=["no rows", "nulls only", "repeated null keys"],
)
def test_timed_run_reports_counts_for_empty_null_and_duplicate_input(
    run, tmp_path, job, rows, kept
):
    write_parquet_file(tmp_path / "raw", "odd.parquet", rows, CANONICAL_SCHEMA)
    result = run(job, patterns=["odd.*"], time_steps=True)
    assert result.report["row_counts"] == {
        "raw": len(rows),
        "clean": kept,
        "final": kept,
    }
    assert result.trips.count() == kept


def test_only_batch_job_rejects_invalid_zone_id(run, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone\n1,North,Docks\nx,South,Park\n"
    )
    assert collect_sorted_tuples(run(KEYED_JOB).trips.select("PUZone")) == [
        ("Docks",),
        (None,),
    ]
    with pytest.raises(ZoneLookupError):
        run(BATCH_JOB, "batch")
    assert not (tmp_path / "batch").exists()


@pytest.mark.parametrize(
    ("built_in", "python"),
    [(KEYED_JOB, KEYED_PYTHON_JOB), (BATCH_JOB, BATCH_PYTHON_JOB)],
    ids=["keyed", "batch"],
)
def test_python_job_matches_built_in_job_and_reports_udf_time(run, built_in, python):
    expected = run(built_in, "built-in")
    result = run(python, "python")
    assert_same_rows(collect_as_arrow(result.trips), collect_as_arrow(expected.trips))
    assert result.report["row_counts"] == expected.report["row_counts"]
    assert expected.report["udf_sec"] == 0 < result.report["udf_sec"]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(run):
    def fail_first_attempt(batch):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return batch

    def flaky_transform(trips, zones):
        return enrich_keyed(map_batches(trips, fail_first_attempt, trips.schema), zones)

    result = run(replace(KEYED_JOB, transform=flaky_transform))
    assert result.report["row_counts"] == {"raw": 5, "clean": 2, "final": 2}
    assert result.trips.count() == 2
