"""Tests for parsing and comparing run reports. All reports are synthetic."""

import json

import pytest

from tests.awkward_tables import MALFORMED_REPORT_BODIES
from tests.comparing import (
    assert_same_rows,
    collect_as_arrow,
    run_sql,
    collect_sorted_tuples,
)
from tripmill.runs.comparison import compare_runs
from tripmill.runs.metrics import load_metrics
from tripmill.runs.parsing import parse_reports
from tripmill.sources.tables import read_table
from tripmill.sql_specs import load_sql_spec


def write_report(folder, bench_id, body):
    path = folder / f"bench_id={bench_id}" / "report.json"
    path.parent.mkdir(parents=True)
    path.write_text(body if isinstance(body, str) else json.dumps(body, indent=2))


def parse_report_bodies(spark, bodies):
    return parse_reports(
        spark.createDataFrame(enumerate(bodies), "place int, body string")
    )


def test_only_a_single_json_object_is_readable(spark):
    # Deliberately malformed to close the brackets that the parser wraps each body in.
    injection_bodies = ['{"total_sec": 1}, {}]}', '{"total_sec": 1}, {}], "more": [1']
    assert (
        parse_report_bodies(spark, MALFORMED_REPORT_BODIES + injection_bodies)
        .filter("readable")
        .isEmpty()
    )
    assert (
        parse_report_bodies(spark, ["{}", ' {"x": [1, {"y": null}]}\n'])
        .filter("NOT readable")
        .isEmpty()
    )


def test_only_json_numbers_are_parsed_as_metrics(spark):
    expected_by_literal = {
        "1.5": 1.5,
        "2e3": 2000.0,
        "0": 0.0,
        '"3"': None,
        "true": None,
        "[1]": None,
    }
    reports_df = parse_report_bodies(
        spark,
        [
            f'{{"udf_sec": 7, "total_sec": {literal}}}'
            for literal in expected_by_literal
        ],
    )
    assert collect_sorted_tuples(
        reports_df.select("place", "udf_sec", "total_sec")
    ) == [
        (index, 7.0, expected)
        for index, expected in enumerate(expected_by_literal.values())
    ]


def test_report_with_duplicate_json_keys_is_readable(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    reports_df = parse_report_bodies(
        spark, ['{"total_sec": 3, "timings_sec": {"ingest": 1, "ingest": 2}}']
    )
    assert collect_sorted_tuples(
        reports_df.select("readable", "total_sec", "timings_sec.ingest")
    ) == [(True, 3, 2)]


def test_comparison_handles_missing_zero_and_mismatched_metrics(spark, tmp_path):
    keyed_report = {
        "timings_sec": {"ingest": 2.675, "cleanse": 0, "export": 4},
        "row_counts": {"raw": 2**40, "clean": 90},
    }
    batch_report = {
        "timings_sec": {"ingest": 5.35, "cleanse": 8, "export": 0},
        "total_sec": 1234.5,
        "row_counts": {"raw": 2**40, "clean": 95, "final": 95},
    }
    write_report(tmp_path / "keyed", 1, keyed_report)
    write_report(tmp_path / "batch", 1, batch_report)
    comparison = compare_runs(spark, f"{tmp_path}/keyed", f"{tmp_path}/batch")
    assert collect_sorted_tuples(comparison.timings.drop("bench_id", "step_no")) == [
        ("1. Ingest", "2.67", "5.35", 0.5, 2.0),
        ("2. Cleanse", "0.00", "8.00", None, None),
        ("3. Transform+Join+UDF", "N/A", "N/A", None, None),
        ("4. Export", "4.00", "0.00", None, None),
        ("TOTAL", "0.00", "1234.50", 0.0, None),
    ]
    counts_df = comparison.metrics.filter("parity IS NOT NULL")
    assert collect_sorted_tuples(
        counts_df.select("metric", "difference", "parity")
    ) == [
        ("row_counts.clean", -5.0, "mismatch"),
        ("row_counts.final", None, "missing"),
        ("row_counts.raw", 0.0, "match"),
    ]


def test_unreadable_and_missing_reports_are_listed_as_errors(spark, tmp_path):
    for bench_id in (1, 2, 3):
        write_report(tmp_path / "keyed", bench_id, {})
    write_report(tmp_path / "batch", 1, {})
    write_report(tmp_path / "batch", 2, '{"total_sec": ')
    comparison = compare_runs(spark, f"{tmp_path}/keyed", f"{tmp_path}/batch")
    assert collect_sorted_tuples(comparison.metrics.groupBy("bench_id").count()) == [
        (1, 13)
    ]
    assert collect_sorted_tuples(comparison.errors.drop("report_id")) == [
        (2, "batch", "unreadable"),
        (3, "batch", "absent"),
    ]


def test_missing_report_location_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no batch reports at .*nowhere"):
        compare_runs(spark, str(tmp_path), f"{tmp_path}/nowhere")


def test_incremental_load_adds_only_new_reports(spark, awkward_dir, tmp_path):
    reports_df = read_table(spark, awkward_dir, "run_reports")
    output_dirs = f"{tmp_path}/metrics", f"{tmp_path}/quarantine"
    load_metrics(reports_df.filter("profile = 'keyed'"), *output_dirs)
    metrics_df = load_metrics(reports_df, *output_dirs)
    assert_same_rows(
        collect_as_arrow(metrics_df),
        run_sql(awkward_dir, load_sql_spec("run_report_load")),
    )

    readable_sql = load_sql_spec("readable_reports")
    unreadable_sql = f"SELECT report_id FROM run_reports ANTI JOIN ({readable_sql}) USING (report_id)"
    quarantined_df = spark.read.json(output_dirs[1]).select("report_id")
    assert_same_rows(
        collect_as_arrow(quarantined_df), run_sql(awkward_dir, unreadable_sql)
    )
