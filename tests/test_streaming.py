"""Check that streaming results match batch results regardless of ordering, batching and restarts."""

import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.building import (
    timestamp_at,
    get_parquet_mtimes,
    write_parquet_file,
    make_df,
    make_trip,
)
from tests.comparing import (
    assert_same_rows,
    collect_as_arrow,
    run_sql,
    run_scalar_sql,
    collect_sorted_tuples,
)
from tripmill.cli import main
from tripmill.schema import CANONICAL_SCHEMA, TRIP_KEY
from tripmill.sources.tables import read_table, table_path
from tripmill.sql_specs import load_sql_spec
from tripmill.streaming import cutoff
from tripmill.streaming.jobs import STREAM_JOBS
from tripmill.streaming.runtime import StreamTarget
from tripmill.streaming.trips import stream_key_dedup

DAY = 86_400


def shuffled_halves(table):
    shuffled = table.take(random.Random(1).sample(range(len(table)), len(table)))
    return [shuffled[: len(table) // 2], shuffled[len(table) // 2 :]]


def halves_by_file(table):
    is_early = pc.field("source_file") < "tripdata_2023-03"
    return [table.filter(is_early), table.filter(~is_early)]


def run_with_restarts(spark, job_name, tables_dir, work_dir, split_fn):
    """Restart the stream for each input split, then replay the last batch as if it were uncommitted."""
    job = STREAM_JOBS[job_name]
    input_dir = work_dir / "inbox"
    target = StreamTarget(f"{work_dir}/output", f"{work_dir}/progress")
    zones_df = read_table(spark, tables_dir, "zones")
    input_dir.mkdir()
    for i, part in enumerate(
        split_fn(pq.read_table(table_path(tables_dir, job.source)))
    ):
        pq.write_table(part, input_dir / f"{i}.parquet")
        job.follow(spark, str(input_dir), target, zones_df).awaitTermination()
    for commit_file in ("1", ".1.crc"):
        (work_dir / "progress" / "commits" / commit_file).unlink()
    replay_query = job.follow(spark, str(input_dir), target, zones_df)
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0].batchId == 1
    return collect_as_arrow(job.read(spark, target.output_folder))


def assert_one_valid_row_per_key(actual, tables_dir):
    expected_keys = run_sql(tables_dir, load_sql_spec("cleanse_filter_first")).select(
        TRIP_KEY
    )
    assert_same_rows(actual.select(TRIP_KEY), expected_keys)
    unexpected_count_sql = f"SELECT count(*) FROM (FROM passed EXCEPT ({load_sql_spec('valid_canonical_trips')}))"
    assert run_scalar_sql(tables_dir, unexpected_count_sql, passed=actual) == 0


@pytest.mark.parametrize(
    "name", sorted(STREAM_JOBS.keys() - {"key_dedup", "late_trip_cutoff"})
)
def test_result_is_independent_of_input_order_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    result = run_with_restarts(spark, name, awkward_dir, tmp_path, shuffled_halves)
    assert_same_rows(result, run_sql(awkward_dir, load_sql_spec(f"stream_{name}")))


@pytest.mark.parametrize("name", ["zone_hour_counts", "late_trip_cutoff"])
def test_stream_resumes_after_table_compaction(spark, tmp_path, capsys, name):
    job = STREAM_JOBS[name]
    target = StreamTarget(f"{tmp_path}/out", f"{tmp_path}/progress")
    for vendor_id in (1, 2, 3):
        write_parquet_file(
            tmp_path / "inbox", f"{vendor_id}.parquet", [make_trip(vendor=vendor_id)]
        )
        job.follow(spark, f"{tmp_path}/inbox", target).awaitTermination()
        if vendor_id == 2:
            assert main(["compact", name, "--table", target.output_folder]) == 0
            assert "Compacted: 2023-01" in capsys.readouterr().out
    assert collect_sorted_tuples(
        job.read(spark, target.output_folder).select("trip_count")
    ) == [(3,)]


def test_dedup_state_persists_across_restarts(spark, awkward_dir, tmp_path):
    deduplicated = run_with_restarts(
        spark, "key_dedup", awkward_dir, tmp_path, shuffled_halves
    )
    assert_one_valid_row_per_key(deduplicated, awkward_dir)


def test_dedup_micro_batch_does_not_read_existing_output(spark, tmp_path):
    job = STREAM_JOBS["key_dedup"]
    target = StreamTarget(f"{tmp_path}/out", f"{tmp_path}/progress")
    write_parquet_file(tmp_path / "inbox", "1.parquet", [make_trip(vendor=1)])
    job.follow(spark, f"{tmp_path}/inbox", target).awaitTermination()
    original_contents = {
        path: path.read_bytes() for path in get_parquet_mtimes(tmp_path / "out")
    }
    for path in original_contents:
        # Deliberately corrupt the output so that any attempt to read it fails.
        path.write_bytes(b"unreadable")
    write_parquet_file(
        tmp_path / "inbox", "2.parquet", [make_trip(vendor=1), make_trip(vendor=2)]
    )
    job.follow(spark, f"{tmp_path}/inbox", target).awaitTermination()
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_sorted_tuples(
        job.read(spark, target.output_folder).select("VendorID")
    ) == [(1,), (2,)]


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_dedup_emits_each_key_once(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_one_valid_row_per_key(
        collect_as_arrow(stream_key_dedup(spark, tables_dir)), tables_dir
    )


def test_late_trip_cutoff_is_independent_of_file_batching(spark, awkward_dir, tmp_path):
    hourly_counts = run_with_restarts(
        spark, "late_trip_cutoff", awkward_dir, tmp_path, halves_by_file
    )
    assert_same_rows(
        hourly_counts, run_sql(awkward_dir, load_sql_spec("stream_late_trip_cutoff"))
    )


def test_closed_windows_exclude_late_trips_and_future_trips_close_no_windows(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    target = StreamTarget(
        f"{tmp_path}/output", f"{tmp_path}/progress", interval="100 milliseconds"
    )
    write_parquet_file(
        input_dir,
        "1.parquet",
        [make_trip(pickup=timestamp_at(days * DAY)) for days in (0, 5, 9000)],
    )
    write_parquet_file(
        tmp_path,
        "2.parquet",
        [make_trip(vendor=2, pickup=timestamp_at(days * DAY)) for days in (0, 5)],
    )
    query = STREAM_JOBS["late_trip_cutoff"].follow(spark, str(input_dir), target)
    try:
        query.processAllAvailable()
        (tmp_path / "2.parquet").rename(input_dir / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted_tuples(cutoff.read_hours(spark, target.output_folder)) == [
        (1, timestamp_at(0), 1, 1, 0, True),
        (1, timestamp_at(5 * DAY), 2, 0, 0, False),
        (1, timestamp_at(9000 * DAY), 0, 0, 1, False),
    ]
    excluded_df = cutoff.read_excluded_trips(spark, target.output_folder)
    assert collect_sorted_tuples(excluded_df.select("VendorID", "reason")) == [
        (1, "future"),
        (2, "late"),
    ]


@pytest.mark.parametrize(
    "name", ["tripdata_2023-01.parquet", "yellow_tripdata_2023-01.parquet", "b.parquet"]
)
def test_one_year_clock_skew_closes_no_windows_regardless_of_file_name(
    spark, tmp_path, name
):
    future_pickup = timestamp_at(365 * DAY)
    first_batch = [make_trip(file=name)] * 10 + [
        make_trip(file=name, pickup=future_pickup),
        make_trip(file="a", pickup=future_pickup),
    ]
    for batch_id, rows in enumerate((first_batch, [make_trip(file=name)])):
        cutoff.count_batch(
            make_df(spark, rows), batch_id, str(tmp_path), cutoff.ALLOWED_DELAY
        )
    assert collect_sorted_tuples(cutoff.read_hours(spark, str(tmp_path))) == [
        (1, timestamp_at(0), 11, 0, 0, False),
        (1, future_pickup, 1, 0, 1, False),
    ]


def test_missing_source_file_defaults_to_delivery_name(spark, tmp_path):
    write_parquet_file(
        tmp_path / "inbox", "one file.parquet", [make_trip()], CANONICAL_SCHEMA
    )
    write_parquet_file(
        tmp_path / "inbox" / "a folder.parquet",
        "part-0.parquet",
        [make_trip()],
        CANONICAL_SCHEMA,
    )
    job = STREAM_JOBS["stage_counts"]
    target = StreamTarget.temporary(spark, "named")
    job.follow(spark, f"{tmp_path}/inbox", target).awaitTermination()
    counts_df = job.read(spark, target.output_folder).select(
        "source_file", "valid_rows"
    )
    assert collect_sorted_tuples(counts_df) == [
        ("a folder.parquet", 1),
        ("one file.parquet", 1),
    ]


def test_running_totals_avoid_many_small_files(spark, tmp_path):
    write_parquet_file(
        tmp_path, "1.parquet", [make_trip(origin=origin) for origin in range(100)]
    )
    job = STREAM_JOBS["zone_hour_counts"]
    target = StreamTarget.temporary(spark, "compact")
    job.follow(spark, str(tmp_path), target).awaitTermination()
    assert len(job.read(spark, target.output_folder).inputFiles()) == 1
