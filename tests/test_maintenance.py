"""Test landing, loads, corrections and republishing: idempotency, recovery and write scope."""

from datetime import datetime
from math import ceil

import pytest

from tests.building import (
    NAN,
    timestamp_at,
    get_parquet_mtimes,
    write_parquet_file,
    make_df,
    count_stored_rows,
    make_trip,
    make_zones_df,
)
from tests.comparing import (
    assert_same_rows,
    collect_as_arrow,
    run_sql,
    collect_sorted_tuples,
)
from tripmill.operators.cleanse import clean_trips
from tripmill.plans.cleansing import clean_with_quarantine
from tripmill.plans.compaction import (
    append_loads,
    compact_loads,
    load_table,
    output_compaction,
)
from tripmill.plans.corrections import (
    merge_corrections,
    read_corrected_trips,
    store_original_trips,
)
from tripmill.plans.exports import publish_by_month
from tripmill.plans.incremental import (
    load_new_deliveries,
    load_new_source_files,
    read_loaded_trips,
)
from tripmill.plans.landing import land_months
from tripmill.plans.reissue import read_stored_files, replace_source_files
from tripmill.plans.relabel import (
    labelled_table,
    read_labelled_trips,
    relabel_trips,
    store_labelled_trips,
)
from tripmill.schema import CANONICAL, CORRECTION_SCHEMA
from tripmill.sources.deliveries import read_all_columns
from tripmill.sources.tables import read_table
from tripmill.sql_specs import load_sql_spec
from tripmill.storage import files, stored_table

JANUARY, FEBRUARY, MARCH = (f"tripdata_2023-0{month}.parquet" for month in (1, 2, 3))


def make_correction(correction_id, issue_day, voided=None, **overrides):
    issued_at = datetime(2023, 8, issue_day)
    return make_trip(
        correction_id=correction_id, issued_at=issued_at, voided=voided, **overrides
    )


def stop(*_):
    raise OSError("stopped")


def test_landing_skips_fully_written_months_and_warns_on_missing_months(
    spark, tmp_path, caplog
):
    published_df = make_df(
        spark,
        [
            make_trip(),
            make_trip(),
            make_trip(file=MARCH, pickup=None),
            make_trip(file="other"),
        ],
    )
    land_months(published_df, str(tmp_path), 2023, [1])
    mtimes_before = get_parquet_mtimes(tmp_path)
    statuses = land_months(published_df, str(tmp_path), 2023, [3, 2, 1])
    assert statuses == {JANUARY: "skipped", FEBRUARY: "missing", MARCH: "landed"}
    assert FEBRUARY in caplog.text
    assert mtimes_before.items() < get_parquet_mtimes(tmp_path).items()
    landed_df = read_all_columns(spark, str(tmp_path))
    assert collect_sorted_tuples(landed_df) == collect_sorted_tuples(
        published_df.filter("source_file != 'other'")
    )


def test_landing_rewrites_partially_written_deliveries(spark, tmp_path):
    write_parquet_file(tmp_path / JANUARY, "part-0.parquet", [make_trip(vendor=9)])
    # Simulate a Parquet file truncated before its footer.
    (tmp_path / FEBRUARY).write_bytes(b"PAR1" + bytes(100))
    statuses = land_months(
        make_df(spark, [make_trip(), make_trip(file=FEBRUARY)]),
        str(tmp_path),
        2023,
        [1, 2],
    )
    assert statuses == {JANUARY: "landed", FEBRUARY: "landed"}
    assert collect_sorted_tuples(
        read_all_columns(spark, str(tmp_path)).select("VendorID")
    ) == [(1,), (1,)]


def test_incremental_load_deduplicates_new_files_against_stored_rows(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    table_path = f"{tmp_path}/table"
    write_parquet_file(
        raw_dir,
        JANUARY,
        [make_trip(vendor=1), make_trip(vendor=2), make_trip(vendor=3, miles=0.0)],
    )
    assert load_new_deliveries(spark, str(raw_dir), table_path) == [JANUARY]
    write_parquet_file(raw_dir, JANUARY, [make_trip(vendor=9)])
    write_parquet_file(
        raw_dir,
        FEBRUARY,
        [
            make_trip(vendor=1, miles=1.0),
            make_trip(vendor=2, miles=0.0),
            make_trip(vendor=3),
        ],
    )
    (raw_dir / MARCH).write_bytes(b"PAR1")
    assert load_new_deliveries(spark, str(raw_dir), table_path) == [FEBRUARY]

    mtimes_before = get_parquet_mtimes(tmp_path)
    assert load_new_deliveries(spark, str(raw_dir), table_path) == []
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_tuples(
        read_loaded_trips(spark, table_path).select("VendorID", "trip_distance")
    ) == [(1, 1.0)]


def test_incremental_load_handles_null_keys_duplicates_and_files_without_complete_rows(
    spark, tmp_path
):
    duplicate_trip = {"vendor": None, "fare": NAN, "tip": None}
    trips_by_file = {
        JANUARY: [duplicate_trip] * 2,
        FEBRUARY: [
            duplicate_trip,
            {"vendor": 2, "tip": -0.0},
            {"pickup": timestamp_at(30 * 86_400)},
        ]
        * 2,
        MARCH: [{"pickup": None}, {"miles": NAN}],
    }
    rows = []
    for file_name, trips in trips_by_file.items():
        rows += [make_trip(file=file_name, **overrides) for overrides in trips]
        assert load_new_source_files(make_df(spark, rows), str(tmp_path)) == [file_name]
    assert load_new_source_files(make_df(spark, rows), str(tmp_path)) == []

    loaded_rows = collect_sorted_tuples(
        read_loaded_trips(spark, str(tmp_path)).select("VendorID", "tip_amount")
    )
    assert repr(loaded_rows) == "[(1, 1.0), (2, -0.0), (None, None)]"
    assert count_stored_rows(tmp_path) == 3


def test_rerun_recovers_load_that_failed_before_commit(spark, tmp_path, monkeypatch):
    raw_dir = tmp_path / "raw"
    table_path = f"{tmp_path}/table"
    write_parquet_file(raw_dir, JANUARY, [make_trip(vendor=1)])
    load_new_deliveries(spark, str(raw_dir), table_path)
    write_parquet_file(raw_dir, FEBRUARY, [make_trip(vendor=2)])
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(files, "rename", stop)
        load_new_deliveries(spark, str(raw_dir), table_path)
    assert collect_sorted_tuples(
        read_loaded_trips(spark, table_path).select("VendorID")
    ) == [(1,)]
    assert load_new_deliveries(spark, str(raw_dir), table_path) == [FEBRUARY]
    assert collect_sorted_tuples(
        read_loaded_trips(spark, table_path).select("VendorID")
    ) == [(1,), (2,)]


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_merge_corrections_is_order_independent(spark, tmp_path, order):
    older_batch = [
        make_correction(9, 1, vendor=1, fare=1.0),
        make_correction(2, 1, vendor=2, fare=2.0),
    ]
    newer_batch = [
        make_correction(3, 2, vendor=1, fare=None),
        make_correction(4, 2, vendor=2, voided=True, miles=None),
        make_correction(5, 2, vendor=3, miles=0.0),
        make_correction(6, 2, vendor=None, fare=6.0),
    ]
    table_path = f"{tmp_path}/table"
    quarantine_path = f"{tmp_path}/quarantine"
    original_df = clean_trips(
        make_df(spark, [make_trip(vendor=vendor) for vendor in (1, 2, 3)])
    )
    store_original_trips(original_df, table_path)
    for batch_index in order:
        merge_corrections(
            make_df(spark, (older_batch, newer_batch)[batch_index], CORRECTION_SCHEMA),
            table_path,
            quarantine_path,
        )

    stored_df = read_corrected_trips(spark, table_path).select(
        "VendorID", "correction_id", "fare_amount"
    )
    assert collect_sorted_tuples(stored_df) == [
        (1, 3, None),
        (3, None, 10.0),
        (None, 6, 6.0),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path).select("correction_id")
    ) == [(5,)]
    with pytest.raises(FileExistsError):
        store_original_trips(original_df, table_path)


def test_single_correction_writes_one_row_and_is_idempotent(spark, tmp_path):
    store_original_trips(
        make_df(spark, [make_trip(pickup=timestamp_at(i)) for i in range(1000)]),
        str(tmp_path),
    )
    for _ in range(2):
        merge_corrections(
            make_df(spark, [make_correction(1, 1)], CORRECTION_SCHEMA), str(tmp_path)
        )
        assert count_stored_rows(tmp_path) == 1001
    assert read_corrected_trips(spark, str(tmp_path)).count() == 1000


def test_relabelling_writes_changed_trips_atomically_and_idempotently(
    spark, tmp_path, monkeypatch
):
    def read_labels():
        stored_df = read_labelled_trips(spark, table_path)
        return collect_sorted_tuples(
            stored_df.select("PULocationID", "PUZone", "relabelled")
        )

    table_path = str(tmp_path)
    zones_df = make_zones_df(spark)
    store_labelled_trips(
        make_df(spark, [make_trip(origin=origin) for origin in (1, 2, 9)]),
        zones_df,
        table_path,
    )
    original_labels = read_labels()
    updated_zones_df = zones_df.replace("Docks", None)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(files, "rename", stop)
        relabel_trips(updated_zones_df, table_path)
    assert read_labels() == original_labels

    row_count_before = count_stored_rows(tmp_path)
    for _ in range(2):
        relabel_trips(updated_zones_df, table_path)
        assert count_stored_rows(tmp_path) == row_count_before + 1
    assert read_labels() == [(1, None, True), (2, "Park", False), (9, None, False)]
    relabel_trips(zones_df, table_path)
    assert read_labels() == original_labels


def test_latest_labels_are_resolved_by_route_without_shuffling_trips(
    spark, tmp_path, capsys
):
    def read_labels():
        return collect_sorted_tuples(
            read_labelled_trips(spark, table_path).select(
                "PUZone", "DOZone", "relabelled"
            )
        )

    table_path = str(tmp_path)
    zones_df = make_zones_df(spark)
    rows = [
        make_trip(
            origin=origin, destination=destination, pickup=timestamp_at(day * 86_400)
        )
        for origin, destination in ((1, 1), (1, 2), (2, 2))
        for day in (0, 1, 40)
    ]
    store_labelled_trips(make_df(spark, rows), zones_df, table_path)
    relabel_trips(zones_df.replace("Docks", "Bay"), table_path)
    relabel_trips(zones_df.replace({"Docks": "Bay", "Park": "Zoo"}), table_path)
    expected_labels = [("Bay", "Bay", True), ("Bay", "Zoo", True), ("Zoo", "Zoo", True)]
    assert read_labels() == sorted(expected_labels * 3)

    read_labelled_trips(spark, table_path).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if " Exchange " in line
    ]
    assert len(shuffles) == 1 and "tpep_pickup_datetime" not in shuffles[0]

    labelled_table(spark, table_path).compact()
    relabel_trips(zones_df.replace("Park", "Zoo"), table_path)
    expected_labels = [
        ("Docks", "Docks", False),
        ("Docks", "Zoo", True),
        ("Zoo", "Zoo", True),
    ]
    assert read_labels() == sorted(expected_labels * 3)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_compaction_report_summarises_valid_trips_by_month(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    report = collect_as_arrow(output_compaction(spark, tables_dir))
    expected = run_sql(tables_dir, load_sql_spec("valid_trips_by_month"))
    assert_same_rows(report.select(expected.column_names), expected)
    for month_stats in report.to_pylist():
        assert (
            month_stats["files_before"]
            >= month_stats["load_count"]
            >= month_stats["files_after"]
            == 1
        )


def test_compaction_preserves_rows_and_skips_already_compact_partitions(
    spark, tmp_path
):
    rows = [
        make_trip(file=str(i % 12), pickup=timestamp_at(i)) for i in range(9000)
    ] * 2
    trips_df = make_df(spark, [*rows, make_trip(pickup=timestamp_at(40 * 86_400))])
    table_path = str(tmp_path)
    append_loads(trips_df, table_path)
    february_files = {
        path for path in get_parquet_mtimes(tmp_path) if "2023-02" in str(path)
    }

    january_stats, _ = (
        compact_loads(spark, table_path, 20_000).orderBy("pickup_month").collect()
    )
    assert january_stats.files_before == 12
    assert 1 < january_stats.files_after <= ceil(january_stats.bytes_before / 20_000)
    compacted_mtimes = get_parquet_mtimes(tmp_path)
    assert (
        february_files < compacted_mtimes.keys()
        and len(compacted_mtimes) == january_stats.files_after + 1
    )
    assert collect_sorted_tuples(
        load_table(spark, table_path).read()
    ) == collect_sorted_tuples(trips_df)


def test_compaction_fails_on_row_loss_and_is_idempotent(spark, tmp_path, monkeypatch):
    append_loads(
        make_df(
            spark, [make_trip(file=str(i), pickup=timestamp_at(i)) for i in range(12)]
        ),
        str(tmp_path),
    )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="row counts"):
        patched.setattr(stored_table, "in_files", lambda df, *_: df.limit(1))
        compact_loads(spark, str(tmp_path))
    assert compact_loads(spark, str(tmp_path), 20_000).first().row_count == 12
    compacted_mtimes = get_parquet_mtimes(tmp_path)
    compact_loads(spark, str(tmp_path), 20_000)
    assert get_parquet_mtimes(tmp_path) == compacted_mtimes


def test_reissue_fully_replaces_only_reissued_source_files(spark, tmp_path):
    table_path = str(tmp_path)
    replace_source_files(
        make_df(
            spark,
            [make_trip(file=file_name) for file_name in (JANUARY, FEBRUARY, MARCH)],
        ),
        table_path,
    )
    files_before = set(read_stored_files(spark, table_path).inputFiles())
    replace_source_files(
        make_df(
            spark,
            [make_trip(file=FEBRUARY, vendor=2), make_trip(file=MARCH, miles=0.0)],
        ),
        table_path,
    )
    stored_df = read_stored_files(spark, table_path)
    assert collect_sorted_tuples(stored_df.select("source_file", "VendorID")) == [
        (JANUARY, 1),
        (FEBRUARY, 2),
    ]
    assert len(files_before.intersection(stored_df.inputFiles())) == 1


def test_republishing_removes_stale_month_partitions(spark, tmp_path):
    output_dir = tmp_path / "trips"
    publish_by_month(
        make_df(spark, [make_trip(), make_trip(pickup=timestamp_at(30 * 86_400))]),
        str(output_dir),
    )
    assert publish_by_month(make_df(spark, [make_trip()]), str(output_dir)).count() == 1
    assert [partition_dir.name for partition_dir in output_dir.glob("pickup_*")] == [
        "pickup_month=2023-01"
    ]


def test_non_quarantined_rows_match_clean_trips_spec(spark, awkward_dir, tmp_path):
    result = clean_with_quarantine(
        read_table(spark, awkward_dir, "trips"), f"{tmp_path}/out"
    )
    expected = run_sql(awkward_dir, load_sql_spec("clean_trips"))
    assert_same_rows(collect_as_arrow(result.clean.select(*CANONICAL)), expected)
