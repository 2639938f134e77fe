"""Read, validate and write the zone lookup CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import parse_integer
from tripmill.operators.enrich import nullify_placeholders
from tripmill.schema import LOCATION
from tripmill.storage import files

# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ZoneLookupError(ValueError):
    """Raised when invalid or duplicate lookup IDs would drop or duplicate trips in a join."""


def read_zone_csv(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    missing_texts: Sequence[str] = (),
) -> DataFrame:
    """Read a lookup CSV whose header contains LocationID, Borough and Zone, in any order.

    Rows with a non-integer ID are dropped, or raise if ``strict``. Duplicate IDs always raise.
    Unquoted empty fields and ``missing_texts`` become null; quoted empty strings are preserved.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no zone lookup at {path}")
    # Spark reads any field equal to nullValue as null, so use a sentinel that no lookup contains.
    lines = spark.read.options(**_CSV_OPTIONS).csv(
        path, header=True, multiLine=True, nullValue="\0"
    )
    location_id = parse_integer(F.col(LOCATION))
    id_counts = lines.groupBy(location_id.alias("id")).agg(
        F.count("*").alias("lines"), F.min(LOCATION).alias("text")
    )
    violation = id_counts.filter(
        F.when(F.isnull("id"), strict).otherwise(F.col("lines") > 1)
    ).first()
    if violation is not None:
        reason = (
            "is no integer"
            if violation.id is None
            else f"is on {violation.lines} lines"
        )
        raise ZoneLookupError(f"{path}: {LOCATION} {violation.text!r} {reason}")
    zones = lines.select(location_id.alias(LOCATION), "Borough", "Zone")
    return nullify_placeholders(zones.filter(F.isnotnull(LOCATION)), missing_texts)


def write_zone_csv(zones: DataFrame, folder: str) -> None:
    """Write a lookup as CSV so that its strings round-trip through ``read_zone_csv``."""
    zones.write.options(**_CSV_OPTIONS).csv(folder, header=True)


def read_zone_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one hand-edited CSV file as (line_no, line_text) rows, numbered from 1."""
    trimmed_text = F.regexp_replace("value", r"\r?\n\z", "")
    lines = F.posexplode(F.split(trimmed_text, r"\r?\n")).alias("line_no", "line_text")
    numbered = spark.read.text(path, wholetext=True).select(lines)
    return numbered.withColumn("line_no", F.col("line_no").cast("long") + 1)


def check_zone_lines(
    lines: DataFrame, strict: bool = False, missing_texts: Sequence[str] = ()
) -> DataFrame:
    """Parse numbered CSV lines (line_no, line_text) and validate each line after the header.

    The status is 'blank', 'bad_id', 'repeated_id' or 'ok'. With ``strict``, a non-integer ID raises
    an error. Missing fields, empty fields and ``missing_texts`` become null.
    """
    header_line_no = lines.agg(F.min("line_no")).scalar()
    fields = F.from_csv(
        "line_text", F.lit("id string, Borough string, Zone string"), _CSV_OPTIONS
    )
    parsed = (
        lines.filter(F.col("line_no") > header_line_no)
        .withColumn("fields", fields)
        .withColumn(LOCATION, parse_integer(F.col("fields.id")))
    )
    id_counts = parsed.groupBy(LOCATION).agg(F.count("*").alias("uses"))
    status = (
        F.when(F.trim("line_text") == "", "blank")
        .when(F.isnull(LOCATION), "bad_id")
        .when(F.col("uses") > 1, "repeated_id")
        .otherwise("ok")
    )
    validated = parsed.join(id_counts, LOCATION, "left").select(
        "line_no",
        "line_text",
        LOCATION,
        "fields.Borough",
        "fields.Zone",
        status.alias("status"),
    )
    if strict:
        violation = (
            validated.filter(F.col("status") == "bad_id").orderBy("line_no").first()
        )
        if violation is not None:
            raise ZoneLookupError(
                f"Line {violation.line_no} has no integer id: {violation.line_text!r}"
            )
    return nullify_placeholders(validated, missing_texts)
