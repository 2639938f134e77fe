"""Test column expressions on values where Spark's built-in casts and date handling would differ."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.building import INF, NAN
from tests.comparing import collect_sorted_tuples
from tripmill.functions import file_names, numbers, times


@pytest.fixture
def check(spark):
    def check_cases(column_fn, input_type, cases):
        input_df = spark.createDataFrame(
            enumerate(cases), f"place int, value {input_type}"
        )
        results = collect_sorted_tuples(
            input_df.select("place", column_fn(F.col("value")).alias("result"))
        )
        assert [result for _, result in results] == list(cases.values())

    return check_cases


def test_truncate_to_long_returns_null_outside_64_bit_range(check):
    cases = {
        2.9: 2,
        -1.9: -1,
        -(2.0**63): -(2**63),
        2.0**63: None,
        NAN: None,
        -INF: None,
    }
    check(numbers.truncate_to_long, "double", cases)


def test_parse_integer_accepts_only_ascii_digits(check):
    valid_cases = {" 007 ": 7, "+2": 2, "-9223372036854775808": -(2**63)}
    invalid_cases = dict.fromkeys(
        ["9223372036854775808", "1.0", "\t7", "7\n", "٣", "", None]
    )
    check(numbers.parse_integer, "string", valid_cases | invalid_cases)


def test_two_decimals_matches_python_rounding(check):
    values = [2.675, 0.125, 0.375, 1234567.005, 0.0, 0.005, -0.001, 1e15]
    check(numbers.two_decimals, "double", {value: f"{value:.2f}" for value in values})
    check(numbers.two_decimals, "double", {None: "N/A"})


def test_ratio_returns_null_unless_divisor_is_positive(check):
    cases = {4.0: 0.25, 0.0: None, -1.0: None, None: None}
    check(lambda divisor: numbers.ratio(F.lit(1.0), divisor), "double", cases)


def test_timestamp_strings_are_parsed_strictly(check):
    noon = datetime(2023, 7, 1, 12)
    valid_cases = {
        "2023-07-01 12:00:00": noon,
        "  2023-07-01T12:00:00Z ": noon,
        "2023-07-01 17:30:00+05:30": noon,
        "2023-07-01 11:15:00.25-00:45": noon.replace(microsecond=250_000),
    }
    invalid_cases = dict.fromkeys(
        ["2023-02-30 12:00:00", "2023-07-01", "2023-07-01 24:00:00", "", None]
    )
    check(times.parse_instant, "string", valid_cases | invalid_cases)


def test_date_parts_use_utc_before_and_after_epoch(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    post_epoch = datetime(2023, 3, 1, tzinfo=UTC)
    check(times.utc_hour, "timestamp", {pre_epoch: 23, post_epoch: 0, None: None})
    check(
        times.utc_date,
        "timestamp",
        {pre_epoch: pre_epoch.date(), post_epoch: post_epoch.date()},
    )
    check(
        times.utc_month,
        "timestamp",
        {pre_epoch: date(1969, 12, 1), post_epoch: date(2023, 3, 1)},
    )


def test_timestamp_ntz_in_session_dst_gap_is_preserved(check):
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 0, 1)
    check(times.zoneless_as_utc, "timestamp_ntz", {dst_gap_time: dst_gap_time})


def test_month_of_file_requires_exact_file_name_pattern(check):
    invalid_names = [
        "tripdata_2023-13.parquet",
        "TRIPDATA_2023-02.parquet",
        "tripdata_2023-02.parquet\n",
    ]
    cases = {file_names.monthly_file_name(2023, 2): date(2023, 2, 1)} | dict.fromkeys(
        invalid_names
    )
    check(file_names.month_of_file, "string", cases)


def test_folder_labels_agree_between_spark_and_python(check):
    labels = {name: file_names.folder_label_of(name) for name in ("", "a/b=ç")}
    check(file_names.folder_label, "string", labels)
