"""Guard physical plans against scalability regressions, such as extra shuffles or lost pushdown."""

import re

import pytest

from tripmill.catalog import QUERIES
from tripmill.operators.cleanse import clean_trips
from tripmill.operators.enrich import enrich_keyed
from tripmill.operators.joins import broadcast_if_small
from tripmill.plans.ingest import ingest_mixed_types
from tripmill.session import session_settings
from tripmill.sources.tables import read_table


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns physical plan text. Auto-broadcast is off to mimic large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with session_settings(spark, settings):
        yield explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_keyed_job_has_one_shuffle_and_no_python_udfs(spark, sample_dir, plan_of):
    clean_df = clean_trips(ingest_mixed_types(spark, sample_dir))
    plan = plan_of(enrich_keyed(clean_df, read_table(spark, sample_dir, "zones")))
    assert count_shuffles(plan) == 1
    assert "partial_min" in plan
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("IsNotNull(tpep_pickup_datetime)") == 2
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "ingest_mixed_types": 0,
        "ingest_all_columns": 0,
        "local_time_features": 0,
        "derive_features": 0,
        "dedup_within_batch": 0,
        "batch_function_transform": 0,
        "cleanse_scoped": 1,
        "cleanse_filter_first": 1,
        "dedup_by_key": 1,
        "batch_function_cleanse": 1,
        "run_step_table": 1,
        "fare_model": 2,
    }.items(),
)
def test_number_of_shuffles(spark, sample_dir, plan_of, name, expected):
    assert count_shuffles(plan_of(QUERIES[name](spark, sample_dir))) == expected


@pytest.mark.parametrize(
    ("name", "pushed"),
    {
        "positive_filter": "GreaterThan(trip_distance,0.0)",
        "period_select": "GreaterThanOrEqual(tpep_pickup_datetime",
        "reissue_diff": "EqualTo(source_file",
    }.items(),
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of, name, pushed):
    assert pushed in plan_of(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize("name", ["zone_hour_demand", "poolable_trips", "stage_counts"])
def test_movement_reports_prune_amount_columns(spark, sample_dir, plan_of, name):
    assert "fare_amount" not in plan_of(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["run_throughput", "run_totals_check", "run_step_table"]
)
def test_run_report_json_is_parsed_once(spark, sample_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, sample_dir)).count("from_json(") == 1


def test_lookup_above_size_limit_is_not_broadcast(spark, sample_dir, plan_of):
    trips_df, zones_df = (
        read_table(spark, sample_dir, name) for name in ("trips", "zones")
    )
    lookup_df = broadcast_if_small(zones_df, limit_bytes=100)
    assert "Broadcast" not in plan_of(
        trips_df.join(lookup_df, trips_df.PULocationID == lookup_df.LocationID)
    )
