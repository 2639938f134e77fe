"""Synthetic test tables. Values are sampled from small pools so that edge cases overlap."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import DoubleType, IntegerType, LongType

from tests.building import INF, NAN, make_arrow_table, make_trip
from tripmill.schema import TRIP_KEY, TRIP_SCHEMA, struct_of
from tripmill.sources.tables import TABLE_SCHEMAS

LARGE_ID = 2**62 + 1

# Day, month, calendar, epoch, daylight saving and model holdout boundaries.
EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 2),
    datetime(1582, 10, 8),
    datetime(1969, 12, 31, 23, 59, 30),
    datetime(2022, 11, 6, 1, 30),
    datetime(2022, 12, 31, 23, 55),
    datetime(2023, 3, 12, 1, 59, 30),
    datetime(2023, 3, 31, 23, 0),
    datetime(2023, 5, 31, 23, 45),
    datetime(2099, 1, 1),
    datetime(9999, 12, 1),
]
OFFSETS = [
    0,
    0.000001,
    0.5,
    29.999999,
    30,
    30.000001,
    60,
    90,
    300,
    300.000001,
    900,
    1800,
    3600,
]
DURATIONS = [-5, 0, 0.4, 60, 300, 329.999999, 330, 360, 900, 3600, 10_800, 200_000]
FILES = [
    "tripdata_2023-01.parquet",
    "tripdata_2023-03.parquet",
    "tripdata_2023-05.parquet",
    "TRIPDATA_2023-01.parquet",
    "tripdata_2023-13.parquet",
    "a b/ç=%41" + "x" * 300,
    "",
]
ZONES = [
    (1, "North", "Docks", "Core"),
    (2, "north", "Docks", None),
    (3, None, "", "Outer"),
    (4, "N/A", ' "Old", new\r\nline\\ ', "N/A"),
    (LARGE_ID, "", "港前", "Core"),
]
# Deliberately malformed CSV lines.
ZONE_CSV_LINES = [
    "LocationID,Borough,Zone,service_zone",
    '1,"North","Docks"',
    " 002 ,South,Docks,Core,more",
    '+2,"South, East","The ""Loop"""',
    '3,,""',
    "-1, N/A ,N/A",
    "9",
    "",
    "   ",
    ",North,Nowhere",
    "1.0,North,Docks",
    "\t7,North,Docks",
    "٣,North,Docks",
    "#8,North,Docks",
    "9223372036854775807,North,Edge",
    "9223372036854775808,North,Beyond",
    "LocationID,Borough,Zone",
]
# Deliberately malformed timestamps and report bodies.
MALFORMED_TIMESTAMPS = [
    "",
    "N/A",
    "2023-02-30 10:00:00",
    "2023-07-01 24:00:00",
    "2023-07-01 10:00:60",
    "2023-07-01",
    "2023-7-1 10:00:00",
    "2023-07-01 10:00:00.1234567",
    "2023-07-01 10:00:00+0100",
    "2023-07-01 10:00:00 UTC",
    "2023-07-01 10:00:00\n",
    "0000-00-00 00:00:00",
]
MALFORMED_REPORT_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"total_sec": 1}]',
    '{"total_sec": 1',
    '{"total_sec": 1} trailing',
    '{"total_sec": 1}{"total_sec": 1}',
    '{"total_sec": 1},{"total_sec": 1}',
    '{"total_sec": NaN}',
    '{"total_sec": 1,}',
    "{'total_sec': 1}",
]

LEGACY_SCHEMA = struct_of(
    {
        field.name: field.dataType
        for field in reversed(TRIP_SCHEMA)
        if "flag" not in field.name
    }
    | dict.fromkeys(["VendorID", "rate_code"], IntegerType())
    | {"passenger_count": LongType(), "payment_type": DoubleType()}
)


def write(output_dir: Path, with_rows: bool = True, seed: int = 7) -> str:
    """Write all tables to ``output_dir`` as Parquet and return its path."""
    for name, table in _generate_tables(random.Random(seed)).items():
        pq.write_table(
            table if with_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, pa.Table]:
    trips = [_random_trip(rng) for _ in range(1500)]
    trips += [_random_duplicate(rng, rng.choice(trips)) for _ in range(500)]
    trips += [_random_duplicate(rng, make_trip()) for _ in range(1000)]
    rng.shuffle(trips)
    reissued = [
        row | rng.choice([{}, {}, {"tolls_amount": 7.0}])
        for row in trips
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
        if row["source_file"] == FILES[1]
    ]
    reissued += [make_trip(file="", miles=0.0), make_trip(file="new.parquet")]
    corrections = [
        _random_correction(rng, index, rng.choice(trips)) for index in range(500)
    ]
    rows_by_table = {
        "trips": trips,
        "trips_reissued": reissued,
        "trips_text": [_with_string_timestamps(rng, row) for row in trips[:800]],
        "trip_corrections": corrections + corrections[:40],
        "zones": [dict(zip(TABLE_SCHEMAS["zones"].names, zone)) for zone in ZONES],
        "zone_lines": [
            {"line_no": 5 * index - 7, "line_text": line}
            for index, line in enumerate(ZONE_CSV_LINES)
        ][::-1],
        "run_reports": [_random_report(rng, index) for index in range(400)],
    }
    tables = {
        name: make_arrow_table(rows_by_table[name], schema)
        for name, schema in TABLE_SCHEMAS.items()
    }
    legacy = make_arrow_table(
        [_with_legacy_types(rng, row) for row in trips[:300]], LEGACY_SCHEMA
    )
    return tables | {
        "trips_legacy": legacy.rename_columns({"tip_amount": "Tip_amount"})
    }


def _choose_with_edge_cases(rng: random.Random, typical_values: list, edge_cases: list):
    return rng.choice(edge_cases if rng.random() < 0.07 else typical_values)


def _random_trip(rng: random.Random) -> dict:
    pickup = rng.choice(EDGE_CASE_TIMESTAMPS)
    pickup += timedelta(days=rng.choice([0, 0, 7]), seconds=rng.choice(OFFSETS))
    dropoff = pickup + timedelta(seconds=rng.choice(DURATIONS))
    numeric_edge_cases = [None, NAN, INF, -INF, 0.0, -0.0, -1.0]
    return make_trip(
        vendor=rng.choice([1, 1, 1, 2, None]),
        pickup=_choose_with_edge_cases(rng, [pickup], [None]),
        dropoff=_choose_with_edge_cases(rng, [dropoff], [None]),
        passengers=_choose_with_edge_cases(rng, [1.0, 2.0], numeric_edge_cases),
        miles=_choose_with_edge_cases(
            rng, [0.5, 1.0, 2.0, 5.0, 10.0, 100.0], numeric_edge_cases
        ),
        origin=_choose_with_edge_cases(
            rng, [1, 1, 1, 2, 3], [None, -1, 4, LARGE_ID, LARGE_ID + 4096]
        ),
        destination=_choose_with_edge_cases(
            rng, [1, 2, 2, 3, 4], [None, 9, LARGE_ID, -(2**63)]
        ),
        payment_type=rng.choice([1, 1, 2, None]),
        fare=_choose_with_edge_cases(
            rng, [3.25, 10.0, 42.5, 500.0], numeric_edge_cases
        ),
        tip=_choose_with_edge_cases(rng, [0.0, 2.5], numeric_edge_cases),
        total_amount=_choose_with_edge_cases(rng, [12.75], numeric_edge_cases),
        store_and_fwd_flag=rng.choice(["N", "n", "", None]),
        file=rng.choice(FILES),
    )


def _random_duplicate(rng: random.Random, row: dict) -> dict:
    """Return a copy of the row with the same trip key and up to two non-key columns changed."""
    other_trip = _random_trip(rng)
    changed_columns = rng.sample(
        [name for name in row if name not in TRIP_KEY], rng.randrange(3)
    )
    return row | {name: other_trip[name] for name in changed_columns}


def _random_correction(rng: random.Random, correction_id: int, row: dict) -> dict:
    issued_at = datetime(2023, 8, rng.randint(1, 3))
    voided = rng.choice([True, False, False, None])
    return _random_duplicate(rng, row) | {
        "correction_id": correction_id,
        "issued_at": issued_at,
        "voided": voided,
    }


def _with_legacy_types(rng: random.Random, row: dict) -> dict:
    return row | {
        "passenger_count": rng.choice([1, 1, 2, 0, None]),
        "payment_type": rng.choice(
            [1.0, 2.9, -1.9, NAN, INF, 2.0**63, -(2.0**63), 1e30, None]
        ),
    }


def _with_string_timestamps(rng: random.Random, row: dict) -> dict:
    def format_timestamp(timestamp: datetime | None) -> str | None:
        if timestamp is None:
            return None
        utc_offset = rng.choice(["", "", "Z", "+05:30", "-00:45", "+20:00"])
        text = timestamp.isoformat(rng.choice(" T")) + utc_offset
        return rng.choice([text, text, f"  {text} ", rng.choice(MALFORMED_TIMESTAMPS)])

    return row | {
        name: format_timestamp(row[name]) for name in row if name.endswith("datetime")
    }


def _random_report(rng: random.Random, report_id: int) -> dict:
    def random_section(keys: list[str], typical_values: list) -> dict:
        edge_cases = [None, "N/A", "5", True, [1], {"raw": 1}, 0, -1.5]
        section = {
            key: _choose_with_edge_cases(rng, typical_values, edge_cases)
            for key in keys
            if rng.random() < 0.93
        }
        return _choose_with_edge_cases(rng, [section], [None, "N/A", [1, 2], 3, {}])

    seconds = [0.0, 0.125, 2.675, 3, 1234.5, 1e-3, 40.005]
    steps = [
        "ingest",
        "cleanse",
        "transform_join_udf",
        "export",
        "Ingest",
        "odd name.1",
    ]
    body = {
        "master": rng.choice(["local", "local", "LOCAL", 7, None]),
        "address": rng.choice(["head.invalid", None]),
        "timings_sec": random_section(steps, seconds),
        "udf_sec": _choose_with_edge_cases(rng, seconds, [None, "N/A"]),
        "total_sec": _choose_with_edge_cases(rng, seconds, [None, "3"]),
        "row_counts": random_section(
            ["raw", "clean", "final"], [1000, 1000, 2**40, 1000.0, 2**64]
        ),
        "resources": {
            phase: random_section(["cpu_pct", "mem_rss_mb"], [1.5, 80])
            for phase in ("before", "after")
        },
        "notes": {"total_sec": 99},
    }
    text = json.dumps(body, indent=rng.choice([None, 2]))
    if report_id % 9 == 4:
        text = MALFORMED_REPORT_BODIES[report_id // 9 % len(MALFORMED_REPORT_BODIES)]
    hours = rng.choice([0, 24, 48, 60])
    micros = rng.choice([0, 0, 1])
    return {
        "report_id": report_id,
        "bench_id": report_id % 90,
        "profile": rng.choice(["keyed", "batch"]),
        "written_at": datetime(2023, 8, 1)
        + timedelta(hours=hours, microseconds=micros),
        "body": text,
    }
