"""Test the hooks for row UDFs, vectorized UDFs and user-defined batch functions."""

import math
import time

import numpy as np
import pytest

from tests.building import NAN, make_df, make_trip, make_zones_df
from tests.comparing import (
    assert_same_rows,
    collect_as_arrow,
    run_sql,
    collect_sorted_tuples,
)
from tripmill.operators import custom_code
from tripmill.plans import python_rules
from tripmill.session import session_settings
from tripmill.sql_specs import load_sql_spec

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}


def test_row_udf_receives_none_for_null(spark):
    df = spark.createDataFrame(
        [(1, None), (2, NAN), (3, 1.5)], "place int, value double"
    )
    result_df = df.select("place", custom_code.row_function(repr, "string")("value"))
    assert collect_sorted_tuples(result_df) == [(1, "None"), (2, "nan"), (3, "1.5")]


def test_vectorized_udf_can_return_both_null_and_nan(spark):
    vectorized_udf = custom_code.column_function(
        lambda values: np.ma.masked_equal(values * 2, 0)
    )
    df = spark.createDataFrame(
        [(1, 0.0), (2, NAN), (3, 1.5)], "place int, value double"
    )
    (_, masked), (_, nan), (_, doubled) = collect_sorted_tuples(
        df.select("place", vectorized_udf("value"))
    )
    assert masked is None and math.isnan(nan) and doubled == 3.0


def test_map_batches_round_trip_preserves_values(spark):
    rows = [(2**62 + 1, NAN, ""), (None, None, None)]
    df = spark.createDataFrame(rows, "id long, value double, text string").coalesce(1)
    result_df = custom_code.map_batches(df, lambda batch: batch, df.schema)
    assert_same_rows(collect_as_arrow(result_df), collect_as_arrow(df))


def test_map_batches_can_change_row_count_and_schema(spark):
    def halve_even_ids(batch):
        even_rows = batch[batch["id"].to_numpy() % 2 == 0]
        return even_rows.assign(half=even_rows["id"].to_numpy() / 2)

    result_df = custom_code.map_batches(spark.range(5), halve_even_ids, "half double")
    assert collect_sorted_tuples(result_df) == [(0.0,), (1.0,), (2.0,)]


def test_each_batch_receives_full_copy_of_lookup(spark):
    def count_and_clear_lookup(batch, zones):
        batch_with_count = batch.assign(zones=len(zones))
        zones.drop(zones.index, inplace=True)
        return batch_with_count

    with session_settings(spark, SMALL_BATCH_CONF):
        lookup_sizes_df = custom_code.map_batches_with_lookup(
            spark.range(2000),
            make_zones_df(spark),
            count_and_clear_lookup,
            "zones long",
        )
        assert collect_sorted_tuples(lookup_sizes_df.distinct()) == [(3,)]


def test_oversized_lookup_raises_instead_of_truncating(spark):
    with pytest.raises(
        custom_code.LookupTooLargeError, match="raise limit_bytes from 10 "
    ):
        custom_code.map_batches_with_lookup(
            spark.range(1),
            make_zones_df(spark),
            lambda batch, _: batch,
            "id long",
            limit_bytes=10,
        )


def test_cleanse_batches_keeps_distinct_trips_with_projected_schema(spark):
    trips = make_df(
        spark, [make_trip(), make_trip(), make_trip(fare=20.0), make_trip(file="other")]
    ).repartition(4)
    vendors_df = custom_code.cleanse_batches(
        trips, lambda batch: batch, "VendorID long"
    )
    assert collect_sorted_tuples(vendors_df) == [(1,)] * 3


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_all_benchmarked_methods_compute_same_speeds(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    totals_sql = f"""
        SELECT count(*) AS row_count, count(*) FILTER (isfinite(avg_speed_mph)) AS speed_count,
               sum(avg_speed_mph) FILTER (isfinite(avg_speed_mph)) AS speed_sum
        FROM ({load_sql_spec("speed_row_function")})
    """
    (expected,) = run_sql(tables_dir, totals_sql).to_pylist()
    results = python_rules.function_overhead_benchmark(spark, tables_dir).collect()
    assert [row.method for row in results] == [
        "built_in",
        "row_function",
        "column_function",
    ]
    for row in results:
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row.seconds > 0


def test_per_row_cost_excludes_fixed_overhead(spark, monkeypatch):
    def compute_speed_with_delay(miles, seconds):
        time.sleep(0.02)
        return miles / seconds

    monkeypatch.setattr(python_rules, "speed_of_row", compute_speed_with_delay)
    trips = make_df(spark, [make_trip()] * 100).coalesce(1)
    timings_by_method = {
        row.method: row for row in python_rules.benchmark_speed_methods(trips).collect()
    }
    assert timings_by_method["row_function"].micros_per_row == pytest.approx(
        20_000, rel=0.4
    )
    for row in timings_by_method.values():
        net_seconds = max(row.seconds - row.fixed_seconds - row.control_seconds, 0)
        assert row.fixed_seconds > 0 and row.micros_per_row == pytest.approx(
            net_seconds * 10_000
        )
