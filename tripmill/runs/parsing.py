"""Parse JSON report bodies using the report schema.

A report is readable if its body is a single well-formed JSON object. A metric that is not a JSON
number (absent, null, "N/A", or a quoted number) is treated as missing without affecting the others.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.session import apply_default_settings

KEYED, BATCH = "keyed", "batch"

# Run report fields, as dotted JSON paths.
STEPS = ("ingest", "cleanse", "transform_join_udf", "export")
STAGES = ("raw", "clean", "final")
SNAPSHOT_PHASES = ("before", "after")
RESOURCES = ("cpu_pct", "mem_rss_mb")
STEP_METRICS = tuple(f"timings_sec.{step}" for step in STEPS)
COUNT_METRICS = tuple(f"row_counts.{stage}" for stage in STAGES)
RESOURCE_METRICS = tuple(
    f"resources.{phase}.{name}" for phase in SNAPSHOT_PHASES for name in RESOURCES
)
SUMMARY_METRICS = ("total_sec", "udf_sec", *COUNT_METRICS, *RESOURCE_METRICS)

# Read fields as variants so that an unexpected type does not invalidate the whole report.
REPORT_SCHEMA = (
    "struct<master variant, address variant, timings_sec variant, udf_sec variant,"
    " total_sec variant, row_counts variant, resources variant, end_mark string>"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse the ``body`` column and add ``readable``, ``endpoint`` and the metric columns.

    Each metric is a double column at its dotted JSON path, null if missing. ``timings_sec`` is a
    map of all steps with a numeric timing. ``exact_counts`` has the row counts written as integers.

    For duplicate JSON keys, the last value is used. Spark only supports this through a session
    setting that is read at execution time, so the setting is enabled and not reset.
    """
    apply_default_settings(
        reports.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    # The JSON reader stops after the first value. To detect trailing text, wrap the body in an
    # envelope and require a sentinel immediately after it.
    sentinel = uuid.uuid4().hex
    envelope = F.from_json(
        F.concat(
            F.lit('{"values": ['), "body", F.lit(f', {{"end_mark": "{sentinel}"}}]}}')
        ),
        f"values array<{REPORT_SCHEMA}>, malformed string",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = F.isnull("malformed") & (
        F.get("values", 1)["end_mark"] == sentinel
    )
    document = F.when(is_well_formed, F.get("values", 0))
    # The generator blocks predicate pushdown, which would re-parse each body for every filter.
    parsed = reports.select("*", F.inline(F.array(envelope))).withColumn(
        "document", document
    )
    return parsed.select(*reports.columns, *_report_columns(F.col("document")))


def readable_reports(reports: DataFrame) -> DataFrame:
    """Parse reports, keep the readable ones and drop the raw body."""
    return parse_reports(reports).filter("readable").drop("body", "readable")


def _report_columns(document: Column) -> list[Column]:
    steps = F.try_variant_get(document["timings_sec"], "$", "map<string, variant>")
    seconds = F.transform_values(steps, lambda _, value: _variant_to_double(value))
    endpoints = [
        _cast_if_type(document[key], "STRING") for key in ("master", "address")
    ]
    counts = {
        stage: _get_variant_field(document["row_counts"], stage) for stage in STAGES
    }

    def build_resource_struct(phase: str) -> Column:
        values = {
            name: _get_variant_field(document["resources"], f"{phase}.{name}")
            for name in RESOURCES
        }
        return F.struct(
            [_variant_to_double(value).alias(name) for name, value in values.items()]
        )

    columns = {
        "readable": document.isNotNull(),
        "endpoint": F.coalesce(*endpoints),
        "timings_sec": F.map_filter(seconds, lambda _, value: value.isNotNull()),
        "udf_sec": _variant_to_double(document["udf_sec"]),
        "total_sec": _variant_to_double(document["total_sec"]),
        "row_counts": F.struct(
            [_variant_to_double(counts[stage]).alias(stage) for stage in STAGES]
        ),
        "exact_counts": F.struct(
            [_cast_if_type(counts[key], "BIGINT").alias(key) for key in STAGES]
        ),
        "resources": F.struct(
            [build_resource_struct(phase).alias(phase) for phase in SNAPSHOT_PHASES]
        ),
    }
    return [column.alias(name) for name, column in columns.items()]


def _get_variant_field(parent: Column, path: str) -> Column:
    return F.try_variant_get(parent, f"$.{path}", "variant")


def _variant_to_double(value: Column) -> Column:
    """Cast a numeric variant to double via JSON text, so strings stay quoted and become null."""
    return F.to_json(value).try_cast("double")


def _cast_if_type(value: Column, type_name: str) -> Column:
    return F.when(F.schema_of_variant(value) == type_name, value.try_cast(type_name))
