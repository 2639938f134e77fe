"""Tests for reading trip deliveries with schema drift, the zone lookup and run reports."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import (
    NAN,
    BASE_TIME,
    make_arrow_table,
    write_parquet_file,
    make_trip,
)
from tests.comparing import collect_sorted_tuples
from tripmill.schema import CANONICAL_SCHEMA, PICKUP_TIME
from tripmill.sources import layouts
from tripmill.sources.deliveries import (
    MissingColumnError,
    read_all_columns,
    read_canonical,
)
from tripmill.sources.reports import read_reports
from tripmill.sources.tables import read_table
from tripmill.sources.zones import (
    ZoneLookupError,
    check_zone_lines,
    read_zone_csv,
    read_zone_lines,
    write_zone_csv,
)


def write_schema_variant(path, drop_columns=(), **overrides):
    """Write one trip without source_file, dropping, overriding or adding the given columns."""
    table = make_arrow_table([make_trip()]).drop_columns(["source_file", *drop_columns])
    columns = dict(zip(table.column_names, table.columns)) | overrides
    pq.write_table(pa.table(dict(reversed(columns.items()))), path)


def test_columns_are_matched_by_name_and_cast(spark, tmp_path):
    write_schema_variant(
        tmp_path / "a.parquet", VendorID=pa.array([5], "int32"), payment_type=[2.9]
    )
    write_schema_variant(
        tmp_path / "b.parquet", ["tip_amount"], TIP_amount=[3], payment_type=[NAN]
    )
    write_schema_variant(
        tmp_path / "c.parquet", VendorID=["7"], **{PICKUP_TIME: [f"{BASE_TIME}Z"]}
    )
    trips_df = read_canonical(spark, str(tmp_path))
    assert trips_df.schema == CANONICAL_SCHEMA
    assert collect_sorted_tuples(
        trips_df.select("VendorID", PICKUP_TIME, "payment_type", "tip_amount")
    ) == [
        (1, BASE_TIME, None, 3.0),
        (5, BASE_TIME, 2, 1.0),
        (7, BASE_TIME, 1, 1.0),
    ]


@pytest.mark.parametrize("unit", ["ms", "us", "ns"])
@pytest.mark.parametrize("zone", [None, "UTC"])
def test_reads_timestamps_of_any_precision(spark, tmp_path, unit, zone):
    pickup = BASE_TIME.replace(year=1969, microsecond=123_000)
    pickup_array = pa.array([pickup], pa.timestamp(unit, zone))
    write_schema_variant(tmp_path / "a.parquet", **{PICKUP_TIME: pickup_array})
    for reader in (read_canonical, read_all_columns):
        assert collect_sorted_tuples(
            reader(spark, str(tmp_path)).select(PICKUP_TIME)
        ) == [(pickup,)]


def test_read_all_columns_merges_schemas_and_widens_types(spark, tmp_path):
    write_schema_variant(
        tmp_path / "a.parquet", payment_type=[2.5], **{"airport.fee": [1]}
    )
    write_schema_variant(tmp_path / "b b+%.parquet", ["rate_code"])
    trips_df = read_all_columns(spark, str(tmp_path), with_source_file=True)
    assert collect_sorted_tuples(
        trips_df.select("source_file", "rate_code", "payment_type", "`airport.fee`")
    ) == [
        ("a.parquet", 1, 2.5, 1),
        ("b b+%.parquet", None, 1.0, None),
    ]


def test_reads_only_visible_top_level_parquet_files(spark, tmp_path):
    write_parquet_file(tmp_path, "a[1].parquet", [make_trip()])
    write_parquet_file(tmp_path, "a.parquet.bak", [make_trip()])
    write_parquet_file(tmp_path, "_hidden.parquet", [make_trip()])
    write_parquet_file(tmp_path / "older", "b.parquet", [make_trip()])
    assert read_canonical(spark, str(tmp_path)).count() == 1


@pytest.mark.parametrize("read", [read_canonical, read_all_columns])
def test_empty_input_folder_raises(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        read(spark, str(tmp_path))


def test_missing_column_error_includes_file_and_column(spark, tmp_path):
    write_parquet_file(tmp_path, "whole.parquet", [make_trip()])
    write_schema_variant(tmp_path / "short.parquet", ["tip_amount"])
    with pytest.raises(MissingColumnError, match="short.parquet lacks tip_amount"):
        read_canonical(spark, str(tmp_path))


def test_many_files_are_grouped_by_schema(spark, tmp_path):
    vendor_ids = range(layouts.MAX_DRIVER_INSPECTIONS + 8)
    for vendor_id in vendor_ids:
        vendor_array = pa.array([vendor_id], "int32" if vendor_id % 2 else "double")
        write_schema_variant(
            tmp_path / f"file {vendor_id}.parquet", VendorID=vendor_array
        )
    detected_layouts = layouts.find_layouts(spark, str(tmp_path))
    assert [len(layout.deliveries) for layout in detected_layouts] == [
        len(vendor_ids) // 2
    ] * 2
    trips_df = read_canonical(spark, str(tmp_path))
    assert collect_sorted_tuples(trips_df.select("VendorID")) == [
        (vendor_id,) for vendor_id in vendor_ids
    ]


def test_each_part_file_is_cast_or_rejected(spark, tmp_path):
    folder = tmp_path / "a month%.parquet"
    folder.mkdir()
    write_schema_variant(folder / "part-0.parquet")
    write_schema_variant(folder / "part-1.parquet", fare_amount=[7])
    write_schema_variant(tmp_path / "single.parquet")
    trips_df = read_canonical(spark, str(tmp_path), with_source_file=True)
    assert collect_sorted_tuples(trips_df.select("source_file", "fare_amount")) == [
        (folder.name, 7.0),
        (folder.name, 10.0),
        ("single.parquet", 10.0),
    ]
    write_schema_variant(folder / "part-2.parquet", ["fare_amount"])
    with pytest.raises(MissingColumnError, match="part-2.parquet lacks fare_amount"):
        read_canonical(spark, str(tmp_path))


def test_parquet_footers_of_many_folders_are_read_in_one_pass(spark, tmp_path):
    for i in range(100):
        write_parquet_file(tmp_path / f"{i}.parquet", "part-0.parquet", [make_trip()])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "footers")
    (layout,) = layouts.find_layouts(spark, str(tmp_path))
    spark.range(1).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup("footers")
    assert len(layout.deliveries) == 100 and 1 < max(job_ids) - min(job_ids) < 8


def test_zone_csv_round_trip_preserves_strings(spark, awkward_dir, tmp_path):
    zones_df = read_table(spark, awkward_dir, "zones")
    write_zone_csv(zones_df, f"{tmp_path}/zones")
    assert collect_sorted_tuples(
        read_zone_csv(spark, f"{tmp_path}/zones")
    ) == collect_sorted_tuples(zones_df.drop("service_zone"))


def test_invalid_zone_ids_are_skipped_or_raise_in_strict_mode(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text("Zone,LocationID,Borough\nDocks, 01,N/A\nPark,two,South\n")
    assert collect_sorted_tuples(read_zone_csv(spark, str(path))) == [
        (1, "N/A", "Docks")
    ]
    assert collect_sorted_tuples(
        read_zone_csv(spark, str(path), missing_texts=["N/A"])
    ) == [(1, None, "Docks")]
    with pytest.raises(ZoneLookupError, match="'two' is no integer"):
        read_zone_csv(spark, str(path), strict=True)


def test_duplicate_zone_id_raises(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text("LocationID,Borough,Zone\n1,North,Docks\n01,South,Park\n")
    with pytest.raises(ZoneLookupError, match="is on 2 lines"):
        read_zone_csv(spark, str(path))


def test_zone_csv_is_validated_line_by_line(spark, tmp_path):
    path = tmp_path / "edition.csv"
    path.write_bytes(b'LocationID,Borough,Zone\r\n1,N/A,"A, ""B"""\r\n\r\nx,C\n2\n02\n')
    lines_df = read_zone_lines(spark, str(path))
    assert collect_sorted_tuples(
        check_zone_lines(lines_df, missing_texts=["N/A"]).drop("line_text")
    ) == [
        (2, 1, None, 'A, "B"', "ok"),
        (3, None, None, None, "blank"),
        (4, None, "C", None, "bad_id"),
        (5, 2, None, None, "repeated_id"),
        (6, 2, None, None, "repeated_id"),
    ]
    with pytest.raises(ZoneLookupError, match="Line 4"):
        check_zone_lines(lines_df, strict=True)


def test_reports_get_bench_id_from_path_and_order_from_mtime(spark, tmp_path):
    for mtime, name in enumerate(
        ["bench_id=7/z.json", "bench_id=7/a.json", "alone.json"]
    ):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(f"{{\n}}{mtime}")
        os.utime(path, (mtime, mtime))
    reports_df = read_reports(spark, str(tmp_path), "keyed").select(
        "report_id", "bench_id", "body"
    )
    assert [row[1:] for row in collect_sorted_tuples(reports_df)] == [
        (7, "{\n}0"),
        (7, "{\n}1"),
        (0, "{\n}2"),
    ]
