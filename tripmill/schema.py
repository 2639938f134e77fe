"""Column names, column groups used in cleansing, and table schemas."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

VENDOR = "VendorID"
PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
ORIGIN = "PULocationID"
DESTINATION = "DOLocationID"
PAYMENT = "payment_type"
FARE = "fare_amount"
TOTAL = "total_amount"
TIP = "tip_amount"
SOURCE_FILE = "source_file"
LOCATION = "LocationID"

TIMES = (PICKUP_TIME, DROPOFF_TIME)
ROUTE = (ORIGIN, DESTINATION)

# Columns that require a value, and the subset that must also be positive.
REQUIRED = (*TIMES, *ROUTE, DISTANCE, PASSENGERS)
POSITIVE = (DISTANCE, PASSENGERS)

# Deduplication key: rows with the same values describe the same trip.
TRIP_KEY = (VENDOR, PICKUP_TIME, ORIGIN, DESTINATION)

# The trip key, reordered for grouping. Spark's sorter compares a prefix of the first column
# before comparing full rows, so the most selective column comes first.
KEY_BY_TIME = (PICKUP_TIME, VENDOR, ORIGIN, DESTINATION)

# Deduplication keeps the first row per trip key, sorted ascending by these columns.
MOVEMENT_COLUMNS = (DROPOFF_TIME, PASSENGERS, DISTANCE)
SURVIVOR_ORDER = (*MOVEMENT_COLUMNS, PAYMENT, FARE, TOTAL, TIP)


def struct_of(column_types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The canonical columns that every delivery must contain, and their target types.
CANONICAL_TYPES = {
    VENDOR: LongType(),
    PICKUP_TIME: TimestampType(),
    DROPOFF_TIME: TimestampType(),
    PASSENGERS: DoubleType(),
    DISTANCE: DoubleType(),
    ORIGIN: LongType(),
    DESTINATION: LongType(),
    PAYMENT: LongType(),
    FARE: DoubleType(),
    TOTAL: DoubleType(),
    TIP: DoubleType(),
}
CANONICAL = tuple(CANONICAL_TYPES)
CANONICAL_SCHEMA = struct_of(CANONICAL_TYPES)

# The canonical columns plus the columns added by the keyed transformation.
ENRICHED_TYPES = CANONICAL_TYPES | {
    "PUZone": StringType(),
    "PUBorough": StringType(),
    "DOZone": StringType(),
    "DOBorough": StringType(),
    "duration_seconds": LongType(),
    "pickup_hour": IntegerType(),
    "avg_speed_mph": DoubleType(),
}

TRIP_SCHEMA = struct_of(
    {
        VENDOR: LongType(),
        PICKUP_TIME: TimestampType(),
        DROPOFF_TIME: TimestampType(),
        PASSENGERS: DoubleType(),
        DISTANCE: DoubleType(),
        "rate_code": LongType(),
        "store_and_fwd_flag": StringType(),
        ORIGIN: LongType(),
        DESTINATION: LongType(),
        PAYMENT: LongType(),
        FARE: DoubleType(),
        "surcharge_amount": DoubleType(),
        TIP: DoubleType(),
        "tolls_amount": DoubleType(),
        TOTAL: DoubleType(),
        SOURCE_FILE: StringType(),
    }
)

TEXT_TRIP_SCHEMA = struct_of(
    CANONICAL_TYPES
    | {PICKUP_TIME: StringType(), DROPOFF_TIME: StringType(), SOURCE_FILE: StringType()}
)

CORRECTION_SCHEMA = struct_of(
    CANONICAL_TYPES
    | {
        "correction_id": LongType(),
        "issued_at": TimestampType(),
        "voided": BooleanType(),
    }
)

ZONE_SCHEMA = struct_of(
    {
        LOCATION: LongType(),
        "Borough": StringType(),
        "Zone": StringType(),
        "service_zone": StringType(),
    }
)

ZONE_LINE_SCHEMA = struct_of({"line_no": LongType(), "line_text": StringType()})

COLLECTED_REPORT_SCHEMA = struct_of(
    {
        "report_id": LongType(),
        "bench_id": LongType(),
        "profile": StringType(),
        "written_at": TimestampType(),
        "body": StringType(),
    }
)
