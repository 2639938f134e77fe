"""Verify that approximate results stay within their error bounds of the exact values."""

import numpy as np
import pytest

from tests.comparing import collect_as_arrow, run_sql, collect_sorted_tuples
from tripmill.analytics import estimates, flows
from tripmill.operators.cleanse import valid_trips
from tripmill.sources.tables import read_table
from tripmill.sql_specs import load_sql_spec


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(tables_dir, sql):
    return [
        tuple(row.values())
        for row in run_sql(tables_dir, f"{sql} ORDER BY 1").to_pylist()
    ]


def test_distinct_trips_are_within_two_percent(spark, tables_dir):
    exact_sql = """
        SELECT source_file, count(*),
               count(DISTINCT (VendorID, tpep_pickup_datetime, PULocationID, DOLocationID))
        FROM trips GROUP BY ROLLUP (source_file)
    """
    assert collect_sorted_tuples(
        estimates.approx_distinct_trips(spark, tables_dir)
    ) == [
        (source_file, row_count, pytest.approx(distinct_count, rel=0.02, abs=2))
        for source_file, row_count, distinct_count in query_exact_rows(
            tables_dir, exact_sql
        )
    ]


def test_speed_quantile_rank_error_is_within_half_a_percent(spark, tables_dir):
    speeds_by_hour_sql = f"""
        SELECT pickup_hour, list(avg_speed_mph ORDER BY avg_speed_mph)
        FROM ({load_sql_spec("stream_clean_enrich")}) WHERE isfinite(avg_speed_mph) GROUP BY ALL
    """
    estimated_rows = collect_sorted_tuples(
        estimates.approx_speed_quantiles(spark, tables_dir)
    )
    for row, (hour, speeds) in zip(
        estimated_rows, query_exact_rows(tables_dir, speeds_by_hour_sql), strict=True
    ):
        assert row[:2] == (hour, len(speeds))
        for probability, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = max(int(np.floor((probability - 0.005) * len(speeds))), 1)
            max_rank = min(
                int(np.ceil((probability + 0.005) * len(speeds))), len(speeds)
            )
            assert speeds[min_rank - 1] <= estimate <= speeds[max_rank - 1]


def test_rolling_routes_are_within_five_percent(spark, tables_dir):
    exact_sql = f"""
        WITH valid AS (SELECT *, tpep_pickup_datetime::DATE AS day FROM ({load_sql_spec("valid_trips")}))
        SELECT last_day, count(*), count(DISTINCT (PULocationID, DOLocationID))
        FROM (SELECT DISTINCT day AS last_day FROM valid)
        JOIN valid ON day BETWEEN last_day - 27 AND last_day
        GROUP BY ALL
    """
    assert collect_sorted_tuples(
        estimates.approx_rolling_routes(spark, tables_dir)
    ) == [
        (day, trip_count, pytest.approx(route_count, rel=0.05, abs=2))
        for day, trip_count, route_count in query_exact_rows(tables_dir, exact_sql)
    ]


def test_daily_summaries_merge_across_loads_and_are_idempotent(
    spark, awkward_dir, tmp_path
):
    valid_df = valid_trips(read_table(spark, awkward_dir, "trips"))
    for load_predicate in (
        "source_file < 't'",
        "source_file >= 't'",
        "source_file >= 't'",
    ):
        estimates.store_daily_summaries(
            valid_df.filter(load_predicate), str(tmp_path), load_predicate
        )
    single_load_df = estimates.approx_rolling_routes(spark, awkward_dir)
    assert collect_sorted_tuples(
        estimates.estimate_rolling_route_counts(spark, str(tmp_path))
    ) == collect_sorted_tuples(single_load_df)


def test_flow_rank_matches_stationary_distribution(spark, tables_dir):
    clean_table = run_sql(tables_dir, load_sql_spec("clean_trips"))
    endpoints = [
        clean_table["PULocationID"].to_numpy(),
        clean_table["DOLocationID"].to_numpy(),
    ]
    zones = np.union1d(*endpoints)
    trip_counts = np.zeros((len(zones), len(zones)))
    np.add.at(
        trip_counts, tuple(zones.searchsorted(zone_ids) for zone_ids in endpoints), 1
    )
    departures = trip_counts.sum(axis=1, keepdims=True)
    teleport_probability = np.where(departures > 0, 0.15, 1) / max(len(zones), 1)
    transition_matrix = 0.85 * trip_counts / departures.clip(1) + teleport_probability

    ranked = collect_as_arrow(flows.zone_flow_rank(spark, tables_dir)).sort_by(
        "LocationID"
    )
    assert ranked["LocationID"].to_pylist() == zones.tolist()
    assert ranked["departures"].to_pylist() == departures.ravel().tolist()
    stationary_distribution = np.linalg.matrix_power(transition_matrix, 512).diagonal()
    np.testing.assert_allclose(
        ranked["score"].to_numpy(), stationary_distribution, rtol=1e-9
    )
