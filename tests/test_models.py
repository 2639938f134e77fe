"""Verify that the models beat simple baselines on holdout trips and handle edge-case input."""

import random
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import (
    INF,
    NAN,
    timestamp_at,
    write_parquet_file,
    make_df,
    make_trip,
    make_zones_df,
)
from tests.comparing import (
    collect_as_arrow,
    run_sql,
    run_scalar_sql,
    collect_sorted_tuples,
)
from tripmill.models import anomalies, duration, tariffs, tips, zone_demand
from tripmill.operators.cleanse import clean_movements
from tripmill.schema import PICKUP_TIME, ZONE_SCHEMA
from tripmill.sources.tables import read_table
from tripmill.sql_specs import load_sql_spec

CLEAN_TRIPS_SQL = f"({load_sql_spec('enriched_clean_trips')})"
PLAUSIBLE_TRIPS_SQL = f"{CLEAN_TRIPS_SQL} WHERE duration_seconds BETWEEN 60 AND 10800 AND trip_distance <= 100"
CARD_TRIPS_SQL = f"{CLEAN_TRIPS_SQL} WHERE payment_type = 1 AND isfinite(tip_amount) AND tip_amount >= 0"
HOLDOUT_PREDICATE = "tpep_pickup_datetime >= '2023-06-01'"


def test_duration_model_beats_median_baseline(spark, sample_dir):
    scored_pdf = duration.duration_model(spark, sample_dir).toArrow().to_pandas()
    training_median_sql = f"SELECT median(duration_seconds) FROM {PLAUSIBLE_TRIPS_SQL} AND NOT {HOLDOUT_PREDICATE}"
    model_mae = (
        (scored_pdf.duration_seconds - scored_pdf.predicted_seconds).abs().mean()
    )
    assert (
        model_mae
        <= 0.6
        * (
            scored_pdf.duration_seconds
            - run_scalar_sql(sample_dir, training_median_sql)
        )
        .abs()
        .mean()
    )


def test_tip_model_meets_minimum_roc_auc(spark, sample_dir):
    scored_pdf = tips.tip_model(spark, sample_dir).toArrow().to_pandas()
    positive_count = scored_pdf.tipped.sum()
    negative_count = (~scored_pdf.tipped).sum()
    mean_positive_rank = scored_pdf.tip_probability.rank()[scored_pdf.tipped].mean()
    roc_auc = (mean_positive_rank - (positive_count + 1) / 2) / negative_count
    assert roc_auc >= 0.62


@pytest.mark.parametrize(
    ("query", "used", "bounds"),
    [
        (duration.duration_model, PLAUSIBLE_TRIPS_SQL, (60, 10_800)),
        (tips.tip_model, CARD_TRIPS_SQL, (0, 1)),
    ],
    ids=["duration", "tip"],
)
def test_all_holdout_trips_are_scored_when_training_data_exists(
    spark, awkward_dir, tmp_path, query, used, bounds
):
    scored = collect_as_arrow(query(spark, awkward_dir))
    assert (
        len(scored)
        == run_scalar_sql(
            awkward_dir, f"SELECT count(*) FROM {used} AND {HOLDOUT_PREDICATE}"
        )
        > 0
    )
    assert scored.columns[-1].to_pandas().between(*bounds).all()

    write_parquet_file(
        tmp_path, "trips.parquet", [make_trip(pickup=datetime(2023, 7, 1))]
    )
    write_parquet_file(tmp_path, "zones.parquet", [], ZONE_SCHEMA)
    untrained_result = collect_as_arrow(query(spark, str(tmp_path)))
    assert (len(untrained_result), untrained_result.schema.types) == (
        0,
        scored.schema.types,
    )


@pytest.mark.parametrize("tip", [0.0, 1.0])
def test_tip_model_trains_on_single_class(spark, tmp_path, tip):
    payments_df = tips.select_card_payments(make_df(spark, [make_trip(tip=tip)]))
    zones_df = make_zones_df(spark)
    tips.train_tip_model(payments_df, zones_df, f"{tmp_path}/model")
    unseen_df = make_df(spark, [make_trip(vendor=None, origin=9, miles=INF)])
    scored_df = tips.predict_tips(unseen_df, zones_df, f"{tmp_path}/model")
    assert collect_sorted_tuples(scored_df.select("tip_probability")) == [(tip,)]


def test_duration_model_trains_on_single_trip(spark, tmp_path):
    trips_df = make_df(spark, [make_trip()])
    zones_df = make_zones_df(spark)
    training_df = trips_df.withColumn("duration_seconds", F.lit(600))
    duration.train_duration_model(training_df, zones_df, f"{tmp_path}/model")
    scored_df = duration.predict_durations(trips_df, zones_df, f"{tmp_path}/model")
    assert collect_sorted_tuples(scored_df.select("predicted_seconds")) == [
        (pytest.approx(600),)
    ]


def test_fit_tariffs_recovers_exact_coefficients_unless_features_are_collinear(spark):
    def make_metered_trip(vendor, miles, minutes):
        fare = 3 + 2.5 * miles + 0.5 * minutes
        return make_trip(
            vendor=vendor, miles=miles, dropoff=timestamp_at(60 * minutes), fare=fare
        )

    rows = [make_metered_trip(1, 1.0 + i % 7, i) for i in range(1, 31)]
    rows += [make_metered_trip(2, 0.1 * i, i) for i in range(1, 31)]
    rows += [make_metered_trip(3, 1.0 + i % 7, i) for i in range(1, 30)]
    exact_fit, collinear_fit = collect_sorted_tuples(
        tariffs.fit_tariffs(make_df(spark, rows))
    )
    assert exact_fit == pytest.approx((1, "2023-01", 30, 3, 2.5, 0.5, 0))
    assert collinear_fit == (2, "2023-01", 30, None, None, None, None)


def test_zones_are_assigned_to_nearest_centroid(spark, sample_dir):
    pickups_pdf = run_sql(
        sample_dir, f"SELECT PULocationID, pickup_hour FROM {CLEAN_TRIPS_SQL}"
    ).to_pandas()
    counts = pickups_pdf.value_counts().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 20]
    actual = collect_as_arrow(
        zone_demand.zone_demand_clusters(spark, sample_dir)
    ).sort_by("PULocationID")
    assert actual["PULocationID"].to_pylist() == counts.index.tolist()
    assert actual["trip_count"].to_pylist() == counts.sum(axis=1).tolist()
    assert set(actual["cluster_no"].to_pylist()) == {0, 1, 2, 3}

    shares = counts.div(counts.sum(axis=1), axis=0)
    cluster_ids = actual["cluster_no"].to_numpy()
    centroids = shares.groupby(cluster_ids).mean().to_numpy()
    sq_distances = ((shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(shares)), cluster_ids]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).all()
    assert (
        assigned_sq_distances.sum()
        <= 0.8 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_clustering_handles_fewer_zones_than_clusters(spark, empty_dir):
    rows = [
        make_trip(origin=origin, pickup=timestamp_at(second))
        for origin in (1, 2)
        for second in range(20)
    ]
    assert collect_sorted_tuples(
        zone_demand.cluster_hourly_profiles(make_df(spark, rows))
    ) == [(1, 20, 0), (2, 20, 0)]
    assert zone_demand.zone_demand_clusters(spark, empty_dir).isEmpty()


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, sample_dir):
    evaluation_sql = f"""
        WITH daily AS (
          SELECT PULocationID AS zone, tpep_pickup_datetime::DATE AS day, count(*) AS trips
          FROM {CLEAN_TRIPS_SQL} GROUP BY ALL
        )
        SELECT count(*) = 28 * (SELECT count(DISTINCT zone) FROM daily WHERE day < '2023-06-01')
                 AS is_whole,
               bool_and(actual_trips = coalesce(today.trips, 0)) AS has_actuals,
               sum((predicted_trips - actual_trips) ** 2)
                 < sum((coalesce(before.trips, 0) - actual_trips) ** 2) AS is_better
        FROM forecast
        LEFT JOIN daily today ON today.zone = PULocationID AND today.day = forecast_date
        LEFT JOIN daily before ON before.zone = PULocationID
         AND before.day = DATE '2023-05-25' + ((forecast_date - DATE '2023-06-01') % 7)::INTEGER
    """
    forecast = collect_as_arrow(zone_demand.zone_demand_forecast(spark, sample_dir))
    (check_results,) = run_sql(
        sample_dir, evaluation_sql, forecast=forecast
    ).to_pylist()
    assert check_results == {"is_whole": True, "has_actuals": True, "is_better": True}


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    clean_df = clean_movements(read_table(spark, awkward_dir, "trips"))
    history_df = clean_df.filter(F.col(PICKUP_TIME) < datetime(2023, 6, 1, tzinfo=UTC))
    full_data_forecast, history_only_forecast = (
        [
            row[-1]
            for row in collect_sorted_tuples(
                zone_demand.forecast_pickups(trips_df, date(2023, 6, 1))
            )
        ]
        for trips_df in (clean_df, history_df)
    )
    assert full_data_forecast == pytest.approx(history_only_forecast)
    assert all(0 <= prediction < INF for prediction in full_data_forecast)


def test_forecast_includes_inactive_zones_and_is_robust_to_outlier_dates(spark):
    recent_trips = [
        make_trip(pickup=datetime(2023, 5, day)) for day in range(1, 32)
    ] * 100
    old_trips = [make_trip(origin=2, pickup=datetime(2022, 10, 6))] * 100
    outlier_trips = [make_trip(pickup=datetime(2009, 1, day)) for day in range(1, 29)]
    forecast_df = zone_demand.forecast_pickups(
        make_df(spark, recent_trips + old_trips + outlier_trips), date(2023, 6, 1), 1
    )
    active_zone_forecast, inactive_zone_forecast = (
        row[-1] for row in collect_sorted_tuples(forecast_df)
    )
    assert (
        active_zone_forecast + inactive_zone_forecast == pytest.approx(100)
        and 0 < inactive_zone_forecast < 1
    )


def test_injected_anomalies_are_flagged_with_main_cause(spark, tmp_path):
    rng = random.Random(1)
    zones_df = make_zones_df(spark)
    normal_trips = [
        make_trip(
            miles=rng.gauss(2, 0.1),
            dropoff=timestamp_at(rng.gauss(600, 50)),
            fare=rng.gauss(10, 0.5),
        )
        for _ in range(100)
    ]
    anomalies.train_anomaly_model(
        make_df(spark, normal_trips), zones_df, f"{tmp_path}/model"
    )
    unseen_trips = [
        make_trip(vendor=1, miles=200.0),
        make_trip(vendor=2, dropoff=timestamp_at(90_000)),
        make_trip(vendor=3, fare=-10.0),
        make_trip(vendor=4, fare=NAN),
        make_trip(vendor=5, origin=9),
    ]
    scored_df = anomalies.score_anomalies(
        make_df(spark, unseen_trips), zones_df, f"{tmp_path}/model"
    )
    flagged_cause = F.when(F.col("needs_review"), F.col("main_cause"))
    assert collect_sorted_tuples(
        scored_df.select("VendorID", "basis", flagged_cause)
    ) == [
        (1, "route", "distance"),
        (2, "route", "duration"),
        (3, "route", "fare"),
        (4, "route", None),
        (5, "city", None),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_clean_trip_gets_a_finite_anomaly_score(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    scores = collect_as_arrow(anomalies.trip_anomaly_scores(spark, tables_dir))[
        "anomaly_score"
    ].to_numpy()
    assert len(scores) == run_scalar_sql(
        tables_dir, f"SELECT count(*) FROM {CLEAN_TRIPS_SQL}"
    )
    assert np.isfinite(scores).all()
