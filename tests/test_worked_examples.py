"""Check reports on small inputs against hand-computed results. Run reports are synthetic."""

import json
from datetime import date

import pytest

from tests.building import INF, NAN, timestamp_at, make_df, make_trip, make_zones_df
from tests.comparing import run_sql, collect_sorted_tuples
from tripmill.analytics import demand, flows
from tripmill.plans.benchmark import land_clean_compare_job
from tripmill.plans.repair import repair_rejected_trips
from tripmill.plans.steps import keyed_funnel
from tripmill.quality.acceptance import compute_fault_rates
from tripmill.quality.duplicates import reconcile_row_counts, key_conflicts
from tripmill.quality.refunds import match_refunds
from tripmill.runs.history import fit_scaling_models, detect_slowdowns
from tripmill.schema import COLLECTED_REPORT_SCHEMA
from tripmill.sql_specs import load_sql_spec

DAY = 86_400

# One trip key per vendor, each covering a different deduplication case.
DUPLICATE_TRIPS = [
    *[make_trip(vendor=1)] * 2,
    *[make_trip(vendor=2), make_trip(vendor=2, file="next")],
    *[make_trip(vendor=3), make_trip(vendor=3, rate_code=2)],
    *[
        make_trip(vendor=4),
        make_trip(vendor=4, fare=12.0),
        make_trip(vendor=4, fare=13.0),
    ],
    *[make_trip(vendor=5), make_trip(vendor=5, miles=0.0)],
    make_trip(vendor=6, passengers=None),
]


def make_reports(spark, runs):
    """Build keyed-job reports from (cluster, millions of rows, seconds) tuples, with IDs from 0."""
    rows = [
        {
            "report_id": run_id,
            "bench_id": run_id,
            "profile": "keyed",
            "written_at": timestamp_at(run_id),
            "body": json.dumps(
                {
                    "master": cluster,
                    "total_sec": seconds,
                    "row_counts": {"raw": million_rows * 10**6},
                }
            ),
        }
        for run_id, (cluster, million_rows, seconds) in enumerate(runs)
    ]
    return make_df(spark, rows, COLLECTED_REPORT_SCHEMA)


def test_refund_adjustment_depends_on_row_retained_by_cleansing(spark):
    def make_refund(vendor_id, total=-11.0, **overrides):
        return make_trip(vendor=vendor_id, fare=-10.0, total=total, **overrides)

    rows = [
        *[make_trip(vendor=1), make_refund(1)],
        *[make_trip(vendor=2), make_refund(2, payment_type=4)],
        *[make_trip(vendor=3), make_refund(3, -4.0), make_trip(vendor=3, miles=0.0)],
        *[
            make_trip(vendor=4),
            make_trip(vendor=4, fare=30.0, total=31.0),
            make_refund(4, payment_type=4),
        ],
        *[make_refund(5), make_refund(5)],
        make_trip(vendor=6),
    ]
    columns = (
        "VendorID",
        "charged",
        "refunded",
        "status",
        "kept",
        "clean_total",
        "adjustment",
    )
    assert collect_sorted_tuples(
        match_refunds(make_df(spark, rows)).select(*columns)
    ) == [
        (1, 11, 11, "reversed", "refund", -11, 11),
        (2, 11, 11, "reversed", "charge", 11, -11),
        (3, 11, 4, "partial", "neither", 0, 7),
        (4, 31, 11, "partial", "charge", 11, 9),
        (5, None, 11, "orphan", "refund", -11, 0),
    ]


def test_funnel_counts_rows_per_cleansing_rule(spark):
    assert collect_sorted_tuples(keyed_funnel(make_df(spark, DUPLICATE_TRIPS))) == [
        (1, "raw", 12, 0),
        (2, "complete", 11, 1),
        (3, "one_per_key", 5, 6),
        (4, "positive", 4, 1),
    ]


def test_reconciles_batch_and_keyed_row_counts(spark):
    assert reconcile_row_counts(make_df(spark, DUPLICATE_TRIPS)).first().asDict() == {
        "batch_rows": 9,
        "cross_file_repeats": 1,
        "extra_column_variants": 1,
        "key_conflicts": 2,
        "lost_to_bad_survivor": 1,
        "keyed_rows": 4,
    }


def test_finds_conflicting_duplicates(spark):
    columns = ("VendorID", "copies", "versions", "survivor_matters")
    conflicts_df = key_conflicts(make_df(spark, DUPLICATE_TRIPS)).select(*columns)
    assert collect_sorted_tuples(conflicts_df) == [(4, 3, 3, False), (5, 2, 2, True)]


def test_detects_out_of_month_rows_with_any_file_name_prefix(spark):
    file_names = [
        "plain.parquet",
        "tripdata_2023-01.parquet",
        "yellow_tripdata_2023-01.parquet",
    ]
    rows = [
        make_trip(file=name, pickup=timestamp_at(days * DAY))
        for name in file_names
        for days in (0, 1, 2, 40)
    ]
    fault_rates_df = compute_fault_rates(
        make_df(spark, rows), make_zones_df(spark), {"other_month": 0.2}
    )
    assert collect_sorted_tuples(
        fault_rates_df.select("source_file", "faulty_rows", "share", "passed")
    ) == [
        (file_names[0], None, None, None),
        (file_names[1], 1, 0.25, False),
        (file_names[2], 1, 0.25, False),
    ]


def test_scaling_models_list_every_cluster_but_need_five_runs_to_fit(spark):
    runs = [
        ("large", million_rows, 10 + 3 * million_rows) for million_rows in range(1, 6)
    ]
    runs += [("small", 1, 5), ("small", 2, 6), ("unmeasured", 1, 0)]
    fitted_row, *unfitted_rows = collect_sorted_tuples(
        fit_scaling_models(make_reports(spark, runs)).drop("profile")
    )
    assert fitted_row == pytest.approx(("large", 5, 10, 3, 1))
    assert unfitted_rows == [
        ("small", 2, None, None, None),
        ("unmeasured", 0, None, None, None),
    ]


def test_detects_slowdown_above_twice_the_recent_median(spark):
    runs = [
        ("a", 1, 10),
        ("a", 2, 24),
        ("a", 1, 22),
        ("b", 1, 90),
        ("a", 2, 50),
        ("a", 1, 34),
    ]
    assert collect_sorted_tuples(detect_slowdowns(make_reports(spark, runs))) == [
        (4, "keyed", "a", 25, 12)
    ]


def test_revenue_rollup_ignores_non_finite_amounts(spark):
    rows = [
        make_trip(),
        make_trip(payment_type=2, tip=NAN),
        make_trip(origin=9, fare=5.0, total=INF),
    ]
    assert collect_sorted_tuples(
        demand.roll_up_revenue(make_df(spark, rows), make_zones_df(spark))
    ) == [
        (0, None, None, None, 3, 25, 2, 22),
        (1, "2023-01", None, None, 3, 25, 2, 22),
        (2, "2023-01", "North", None, 2, 20, 1, 22),
        (2, "2023-01", None, None, 1, 5, 1, 0),
        (3, "2023-01", "North", 1, 1, 10, 1, 11),
        (3, "2023-01", "North", 2, 1, 10, 0, 11),
        (3, "2023-01", None, 1, 1, 5, 1, 0),
    ]


def test_daily_trend_uses_calendar_days_across_date_gaps(spark):
    rows = (
        [make_trip()] * 7
        + [make_trip(pickup=timestamp_at(6 * DAY))] * 7
        + [make_trip(pickup=timestamp_at(7 * DAY))] * 14
    )
    assert collect_sorted_tuples(
        demand.compute_daily_trend(make_df(spark, rows), make_zones_df(spark))
    ) == [
        ("North", date(2023, 1, 10), 7, 1, None),
        ("North", date(2023, 1, 16), 7, 2, None),
        ("North", date(2023, 1, 17), 14, 3, 2),
    ]


def test_computes_borough_flows_and_net_flows(spark):
    trips_df = make_df(
        spark,
        [
            make_trip(),
            make_trip(miles=4.0),
            make_trip(dropoff=timestamp_at(-5)),
            make_trip(destination=1),
        ],
    )
    assert collect_sorted_tuples(
        flows.aggregate_borough_flows(trips_df, make_zones_df(spark))
    ) == [
        ("North", "North", 1, 0.25, 2, 600),
        ("North", "South", 3, 0.75, 8 / 3, 600),
    ]
    assert collect_sorted_tuples(
        flows.compute_net_flows(trips_df).select("LocationID", "net")
    ) == [(1, -3), (2, 3)]


def test_zone_without_inbound_trips_gets_only_teleport_pagerank(spark):
    ranks = collect_sorted_tuples(
        flows.compute_location_pagerank(
            make_df(spark, [make_trip(), make_trip(origin=2)])
        )
    )
    assert ranks == [(1, 1, pytest.approx(0.075)), (2, 1, pytest.approx(0.925))]


def test_imputes_invalid_values_with_lower_median_of_route(spark, tmp_path):
    donor_rows = [
        make_trip(pickup=timestamp_at(i), miles=miles)
        for i, miles in enumerate([1.0, 3.0, INF, INF], 1)
    ]
    invalid_rows = [
        make_trip(pickup=timestamp_at(1), miles=0.0),
        *[
            make_trip(vendor=2, miles=None, passengers=None),
            make_trip(vendor=2, miles=NAN, passengers=4.0),
        ],
        make_trip(vendor=3, passengers=-1.0),
        make_trip(vendor=4, origin=9, miles=0.0, passengers=0.0),
        *[make_trip(origin=3, miles=INF), make_trip(vendor=5, origin=3, miles=0.0)],
    ]
    output_dirs = f"{tmp_path}/repaired", f"{tmp_path}/quarantine"
    repaired_df = repair_rejected_trips(
        make_df(spark, donor_rows + invalid_rows), *output_dirs
    )
    columns = ("VendorID", "trip_distance", "passenger_count", "faulty", "donor_count")
    assert collect_sorted_tuples(repaired_df.select(*columns)) == [
        (2, 3, 4, "distance", 4),
        (3, 2, 1, "passengers", 4),
        (4, None, None, "both", 0),
        (5, INF, 1, "distance", 1),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(output_dirs[1]).select("VendorID")
    ) == [(4,)]


def test_benchmark_reports_row_counts_and_timings_for_both_jobs(spark, sample_dir):
    *steps, total = land_clean_compare_job(spark, sample_dir).collect()
    stages = run_sql(sample_dir, load_sql_spec("profile_parity_job")).to_pylist()
    expected_counts = {
        stage["stage"]: (stage["keyed_rows"], stage["batch_rows"]) for stage in stages
    }
    assert [step[1:3] for step in steps] == [expected_counts["raw"]] + [
        expected_counts["clean"]
    ] * 3
    assert (
        total[:3] == ("total", None, None)
        and total.landed_files == 7 < total.landed_bytes
    )
    assert total.keyed_seconds == round(sum(step.keyed_seconds for step in steps), 3)
    assert all(
        0 < row.ratio == row.keyed_seconds / row.batch_seconds
        for row in (*steps, total)
    )
