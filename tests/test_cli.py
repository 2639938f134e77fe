"""Test the CLI commands, chained the way a scheduler would call them."""

import shlex
from datetime import datetime

import pytest
from pyspark.sql.types import IntegerType

from tests.building import get_parquet_mtimes, write_parquet_file, make_trip, zone_csv
from tests.comparing import collect_sorted_tuples
from tripmill.catalog import QUERIES
from tripmill.cli import main
from tripmill.plans.landing import LOOKUP_NAME
from tripmill.schema import (
    CANONICAL_SCHEMA,
    CANONICAL_TYPES,
    CORRECTION_SCHEMA,
    struct_of,
)
from tripmill.sources.zones import read_zone_csv


@pytest.fixture
def cli(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to the test's temp directory and returns captured output."""
    rows = [make_trip(), make_trip(fare=20.0), make_trip(vendor=2)]
    write_parquet_file(
        tmp_path / "raw", "yellow_tripdata_2023-01.parquet", rows, CANONICAL_SCHEMA
    )
    zone_csv(tmp_path)

    def run_command(command, status=0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)])
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_land_clean_and_compare(cli):
    land_output = cli(
        "land --published @raw --trips @landed --year 2023 --months 1 2 --prefix yellow_"
    )
    assert "landed" in land_output and "missing" in land_output
    input_args = "--trips @landed --zones @zones.csv"
    cli(f"check {input_args}")
    assert "3 raw, 2 clean" in cli(
        f"keyed {input_args} --output @keyed --report @keyed.json"
    )
    assert "3 raw, 3 clean" in cli(
        f"batch {input_args} --output @batch --report @batch.json"
    )
    compare_output = cli("compare --keyed @keyed.json --batch @batch.json")
    assert "4. Export" in compare_output and "mismatch" in compare_output


def test_land_copies_zone_lookup_once_with_monthly_files(cli, tmp_path):
    command = (
        "land --published @raw --trips @landed --year 2023 --months 1 --prefix yellow_"
    )
    assert "nowhere.csv" in cli(f"{command} --zones @nowhere.csv", status=1)
    lookup_csv = (tmp_path / "zones.csv").read_text()
    (tmp_path / "raw" / LOOKUP_NAME).write_text(lookup_csv)
    assert f"{LOOKUP_NAME}: landed" in cli(command)
    rerun_output = cli(command)
    total_bytes = len(lookup_csv) + sum(
        path.stat().st_size for path in get_parquet_mtimes(tmp_path / "landed")
    )
    assert (
        f"{LOOKUP_NAME}: skipped" in rerun_output
        and f"holds {total_bytes:,} bytes" in rerun_output
    )
    assert (tmp_path / "landed" / LOOKUP_NAME).read_text() == lookup_csv


def test_benchmark_requires_zone_lookup_and_monthly_file(cli):
    command = "benchmark --published @raw --output @out --year 2023 --prefix yellow_"
    assert "no zone lookup" in cli(command, status=1)
    assert "has none of" in cli(f"{command} --zones @zones.csv --months 2", status=1)
    assert "transform_join_udf" in cli(f"{command} --zones @zones.csv")


def test_check_writes_all_validation_results(cli, spark, tmp_path):
    drifted_schema = struct_of(CANONICAL_TYPES | {"VendorID": IntegerType()})
    for i in range(50):
        write_parquet_file(
            tmp_path / "raw", f"{i}.parquet", [make_trip()], drifted_schema
        )
    cli("check --trips @raw --zones @zones.csv --output @findings")
    assert spark.read.parquet(f"{tmp_path}/findings/drift").count() == 50
    assert spark.read.parquet(f"{tmp_path}/findings/faults").count() == 51 * 6


def test_appended_loads_are_compacted(cli):
    for _ in range(2):
        cli("append --trips @raw --table @table")
    assert "Compacted: 2023-01" in cli("compact append --table @table")
    assert "Compacted: nothing" in cli("compact append --table @table")
    assert cli("read append --table @table").count("yellow_") == 6


def test_trips_are_relabelled_and_repaired(cli, tmp_path):
    cli("relabel --trips @raw --zones @zones.csv --table @table")
    (tmp_path / "new.csv").write_text("LocationID,Borough,Zone\n1,North,Harbour\n")
    cli("relabel --zones @new.csv --table @table")
    assert cli("read relabel --table @table").count("Harbour") == 2
    write_parquet_file(
        tmp_path / "raw",
        "bad.parquet",
        [make_trip(vendor=3, miles=0.0)],
        CANONICAL_SCHEMA,
    )
    assert "distance" in cli(
        "repair --trips @raw --output @repaired --quarantine @hopeless"
    )


def test_filter_first_keeps_trip_with_invalid_duplicate(cli, tmp_path):
    write_parquet_file(
        tmp_path / "raw", "bad.parquet", [make_trip(miles=0.0)], CANONICAL_SCHEMA
    )
    command = "keyed --trips @raw --zones @zones.csv --output @out --report @out.json"
    assert "1 clean" in cli(command)
    assert "2 clean" in cli(f"{command} --filter-first")


@pytest.mark.parametrize(("command", "rows"), [("load", 2), ("reissue", 3)])
def test_read_exports_stored_table(cli, spark, tmp_path, command, rows):
    cli(f"{command} --trips @raw --table @table")
    cli(f"read {command} --table @table --output @out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == rows
    assert cli("unused --table @table") == ""


def test_corrections_are_merged(cli, spark, tmp_path):
    void_correction = make_trip(
        correction_id=1, issued_at=datetime(2023, 8, 1), voided=True
    )
    write_parquet_file(tmp_path, "fixes.parquet", [void_correction], CORRECTION_SCHEMA)
    cli(
        "correct --trips @raw --corrections @fixes.parquet --table @table --quarantine @bad"
    )
    cli("read correct --table @table --output @out")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out").select("VendorID")
    ) == [(2,)]


def test_quarantine_and_publish_summarise_their_output(cli):
    assert "duplicate" in cli("quarantine --trips @raw --output @sorted")
    assert "2023-01" in cli("publish --trips @raw --output @published")


def test_merged_zones_are_readable_as_zone_lookup(cli, spark, tmp_path):
    (tmp_path / "edition.csv").write_text(
        'LocationID,Borough,Zone\n2,East,"A, B"\nx,,\n'
    )
    cli(
        "zones --zones @zones.csv --edition @edition.csv --output @new --quarantine @bad"
    )
    assert collect_sorted_tuples(read_zone_csv(spark, f"{tmp_path}/new")) == [
        (1, "North", "Docks"),
        (2, "East", "A, B"),
        (3, "N/A", ""),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/bad")) == [
        (3, "x,,", "bad_id")
    ]


def test_stream_processes_available_input_files(cli):
    command = "stream clean_enrich --inbox @raw --output @out --progress @progress"
    assert "needs the zone lookup" in cli(command, status=1)
    cli(f"{command} --zones @zones.csv --max-bytes-per-batch 1000")
    assert cli("read clean_enrich --table @out").count("Docks") == 3


def test_queries_are_listed_and_run(cli, awkward_dir):
    assert len(cli("list").splitlines()) == len(QUERIES)
    assert "one_per_key" in cli(f"query stage_counts --tables '{awkward_dir}'")


def test_invalid_input_exits_with_error_message(cli, tmp_path):
    assert "nowhere.json" in cli("compare --keyed @nowhere.json --batch @raw", status=1)
    assert "nowhere.csv" in cli("check --trips @raw --zones @nowhere.csv", status=1)
    write_parquet_file(
        tmp_path / "raw", "bad.parquet", [make_trip(miles=0.0)], CANONICAL_SCHEMA
    )
    error_output = cli("check --trips @raw --zones @zones.csv", status=1)
    assert "bad.parquet: 100.0% of the rows are not_positive" in error_output
