"""Test the cleansing rules and deduplication strategies on rows with known expected results."""

import math

import pytest

from tests.building import INF, NAN, timestamp_at, make_df, make_trip, make_zones_df
from tests.comparing import collect_as_arrow, run_scalar_sql, collect_sorted_tuples
from tripmill.operators import dedup
from tripmill.operators.cleanse import (
    clean_by_file,
    clean_movements,
    clean_trips,
    valid_trips,
    with_reject_reason,
)
from tripmill.operators.enrich import enrich_batch, enrich_keyed
from tripmill.operators.periods import filter_by_months
from tripmill.plans.cleansing import dedup_by_key, dedup_within_batch
from tripmill.schema import CANONICAL, TRIP_KEY
from tripmill.session import session_settings
from tripmill.sources.tables import read_table


def test_null_nan_and_non_positive_values_are_invalid(spark):
    invalid_rows = [
        make_trip(**{name: None})
        for name in ("pickup", "dropoff", "origin", "destination")
    ]
    invalid_rows += [
        make_trip(**{name: value})
        for name in ("miles", "passengers")
        for value in (None, NAN, -0.0)
    ]
    valid_rows = [make_trip(vendor=None, fare=NAN), make_trip(miles=INF)]
    assert collect_sorted_tuples(
        valid_trips(make_df(spark, invalid_rows + valid_rows)).select("trip_distance")
    ) == [(2.0,), (INF,)]


@pytest.mark.parametrize("partitions", [1, 4])
@pytest.mark.parametrize("direction", [1, -1])
def test_dedup_is_independent_of_row_order(spark, partitions, direction):
    rows = [make_trip(vendor=None, fare=fare) for fare in (NAN, 1.0, None)]
    rows += [make_trip(fare=fare) for fare in (NAN, INF)]
    rows += [
        make_trip(vendor=2, fare=1.0),
        make_trip(vendor=2, fare=9.0, dropoff=timestamp_at(60)),
    ]
    clean_df = clean_trips(make_df(spark, rows[::direction]).repartition(partitions))
    assert collect_sorted_tuples(clean_df.select("VendorID", "fare_amount")) == [
        (1, INF),
        (2, 9.0),
        (None, None),
    ]


def test_trip_is_dropped_when_dedup_keeps_invalid_row_unless_filter_first(spark):
    trips = make_df(spark, [make_trip(), make_trip(miles=0.0)])
    assert clean_trips(trips).count() == 0
    assert clean_trips(trips, filter_first=True).count() == 1


def test_clean_movements_matches_projection_of_clean_trips(spark, awkward_dir):
    trips = read_table(spark, awkward_dir, "trips")
    movements_df = clean_movements(trips)
    assert collect_sorted_tuples(movements_df) == collect_sorted_tuples(
        clean_trips(trips).select(*movements_df.columns)
    )


def test_clean_by_file_keeps_duplicates_across_files(spark):
    rows = [
        make_trip(tip=NAN),
        make_trip(tip=NAN),
        make_trip(tip=None),
        make_trip(tip=NAN, file="other"),
    ]
    assert clean_by_file(make_df(spark, rows)).count() == 3


def test_each_rejected_row_has_reject_reason(spark):
    rows = [make_trip(file="b"), make_trip(file="a"), make_trip(file="c", miles=None)]
    rows += [make_trip(file="d", vendor=2, miles=0.0), make_trip(file="e", vendor=2)]
    flagged_df = with_reject_reason(make_df(spark, rows).repartition(3))
    assert dict(collect_sorted_tuples(flagged_df.select("source_file", "reason"))) == {
        "a": None,
        "b": "duplicate",
        "c": "incomplete",
        "d": "not_positive",
        "e": "duplicate",
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_dedup_by_key_keeps_one_input_row_per_key(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    key = ", ".join(TRIP_KEY)
    columns = ", ".join(CANONICAL)
    mismatch_count_sql = f"""
        WITH keys AS (SELECT {key}, count(*) FROM trips GROUP BY ALL)
        SELECT
          (SELECT count(*) FROM (SELECT {columns} FROM kept EXCEPT SELECT {columns} FROM trips))
          + (SELECT count(*) FROM (SELECT {key}, copies FROM kept EXCEPT ALL FROM keys))
          + (SELECT count(*) FROM (FROM keys EXCEPT ALL SELECT {key}, copies FROM kept))
    """
    assert (
        run_scalar_sql(
            tables_dir,
            mismatch_count_sql,
            kept=collect_as_arrow(dedup_by_key(spark, tables_dir)),
        )
        == 0
    )


@pytest.mark.parametrize("batch_size", [50, 100_000])
def test_dedup_within_batch_removes_only_duplicates(spark, awkward_dir, batch_size):
    trips = read_table(spark, awkward_dir, "trips")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    ):
        deduped_df = dedup_within_batch(spark, awkward_dir)
        assert (
            deduped_df.exceptAll(trips).isEmpty()
            and trips.subtract(deduped_df).isEmpty()
        )
        if batch_size > trips.count():
            assert deduped_df.count() == trips.distinct().count()
        else:
            assert trips.distinct().count() < deduped_df.count() < trips.count()


@pytest.mark.parametrize("limit_bytes", [0, 1_000_000], ids=["salted", "broadcast"])
def test_duplicate_candidates_include_all_rows_with_duplicate_keys(spark, limit_bytes):
    duplicate_rows = [(1, 1, 1), (1, 1, 2), (None, None, 3), (None, None, 3)]
    df = spark.createDataFrame(
        [*duplicate_rows, (1, None, 4), (None, 1, 5)], "a int, b int, c int"
    )
    assert (
        collect_sorted_tuples(
            dedup.find_duplicate_candidates(df, ["a", "b"], limit_bytes)
        )
        == duplicate_rows
    )


def test_keyed_and_batch_enrichment_differ_in_precision_nulls_and_placeholders(spark):
    rows = [
        make_trip(
            origin=3,
            destination=9,
            pickup=timestamp_at(0.75),
            dropoff=timestamp_at(1.25),
            miles=1.0,
        ),
        make_trip(vendor=2, dropoff=timestamp_at(-5)),
    ]
    columns = [
        "VendorID",
        "PUBorough",
        "DOZone",
        "duration_seconds",
        "pickup_hour",
        "avg_speed_mph",
    ]
    trips = make_df(spark, rows)
    zones = make_zones_df(spark)
    assert collect_sorted_tuples(enrich_keyed(trips, zones).select(columns)) == [
        (1, "N/A", None, 1, 12, 3600.0),
        (2, "North", "Park", -5, 12, None),
    ]
    subsecond_trip, negative_duration_trip = collect_sorted_tuples(
        enrich_batch(trips, zones).select(columns)
    )
    assert subsecond_trip == (1, None, None, 0.5, 12, 7200.0)
    assert math.isnan(negative_duration_trip[-1])


def test_filter_by_months_defaults_to_full_year_and_rejects_invalid_months(
    spark, awkward_dir
):
    trips = read_table(spark, awkward_dir, "trips")
    count_2022_sql = (
        "SELECT count(*) FROM trips WHERE year(tpep_pickup_datetime) = 2022"
    )
    assert filter_by_months(trips, 2022).count() == run_scalar_sql(
        awkward_dir, count_2022_sql
    )
    assert filter_by_months(trips, 2022, [12, 11, 12]).count() == run_scalar_sql(
        awkward_dir, count_2022_sql
    )
    with pytest.raises(ValueError, match="between 1 and 12"):
        filter_by_months(trips, 2022, [13])
