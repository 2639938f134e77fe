"""Pair keyed and batch run reports with a stream-stream join and compare their clean row counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmill.functions.numbers import floor_to_multiple
from tripmill.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from tripmill.runs.comparison import row_count_parity
from tripmill.runs.parsing import BATCH, KEYED, readable_reports
from tripmill.streaming.runtime import StreamTarget, stream_table

PAIR_SCHEMA = (
    "keyed_report_id long, batch_report_id long, bench_id long,"
    " keyed_clean long, batch_clean long, parity string"
)


def pair_reports(
    reports: DataFrame, max_seconds_apart: int = SECONDS_PER_DAY
) -> DataFrame:
    """Join keyed and batch reports of the same bench written within ``max_seconds_apart``.

    The join key includes a time bucket, so a bench with a long history is spread across many tasks
    and each report is only compared with those close to it in time.
    """
    tolerance_micros = max_seconds_apart * MICROS_PER_SECOND
    parsed_df = readable_reports(reports)

    def build_join_side(profile: str, offsets: tuple[int, ...]) -> DataFrame:
        written_at = F.unix_micros("written_at")
        buckets = F.array(
            [
                floor_to_multiple(written_at + offset, 2 * tolerance_micros)
                for offset in offsets
            ]
        )
        return parsed_df.filter(F.col("profile") == profile).select(
            "bench_id",
            F.explode(buckets).alias("slot"),
            written_at.alias(f"{profile}_at"),
            F.col("report_id").alias(f"{profile}_report_id"),
            F.col("exact_counts.clean").alias(f"{profile}_clean"),
        )

    parity = row_count_parity(F.col("keyed_clean"), F.col("batch_clean"))
    return (
        build_join_side(KEYED, (-tolerance_micros, tolerance_micros))
        .join(build_join_side(BATCH, (0,)), ["bench_id", "slot"])
        .filter(F.abs(F.col("keyed_at") - F.col("batch_at")) <= tolerance_micros)
        .select(
            "keyed_report_id",
            "batch_report_id",
            "bench_id",
            "keyed_clean",
            "batch_clean",
        )
        .withColumn("parity", parity)
    )


def start_run_parity(reports: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Append each report pair once. Reports are kept in the join state indefinitely."""
    return target.append(pair_reports(reports))


def read_pairs(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the report pairs written by ``start_run_parity``."""
    return spark.read.schema(PAIR_SCHEMA).parquet(output_folder)


def stream_run_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the run reports and return all pairs."""
    target = StreamTarget.temporary(spark, "run-parity")
    start_run_parity(
        stream_table(spark, tables_dir, "run_reports"), target
    ).awaitTermination()
    return read_pairs(spark, target.output_folder)
