"""Match refunds to their original charges and reconcile clean revenue.

A refund repeats a trip under the same key with its amounts negated. Keyed cleansing keeps one
row per key, which may be the refund, the charge or neither, so clean revenue includes at most one
of them. This audit reports which one, and the adjustment needed to reach the net amount.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.numbers import is_finite
from tripmill.functions.trips import is_positive
from tripmill.operators.cleanse import filter_complete_trips
from tripmill.operators.joins import broadcast_if_small, join_null_safe
from tripmill.schema import SURVIVOR_ORDER, TOTAL, TRIP_KEY
from tripmill.sources.tables import read_table
from tripmill.storage.workspace import checkpoint

_AMOUNT_TOLERANCE = 0.005


def match_refunds(trips: DataFrame) -> DataFrame:
    """Return the largest refund and charge for each trip key with a valid negative-total row.

    ``status`` is 'reversed' if they cancel out, 'partial' if the charge is larger, 'excess' if the
    refund is larger, and 'orphan' if there is no charge. ``clean_total`` is the key's contribution
    to clean revenue, and ``kept`` classifies it as 'charge', 'refund' or 'neither'. Adding
    ``adjustment`` to ``clean_total`` gives the charge minus the refund.
    Duplicates do not affect the result, and non-finite totals are treated as null.
    """
    charged = F.col("charged")
    refunded = F.col("refunded")
    clean_total = F.col("clean_total")
    is_eligible = is_positive() & is_finite(F.col(TOTAL))
    total = F.when(is_eligible, F.col(TOTAL))
    complete_trips = filter_complete_trips(trips)
    refund_keys = checkpoint(
        complete_trips.filter(is_eligible & (F.col(TOTAL) < 0))
        .select(*TRIP_KEY)
        .distinct()
    )
    amounts = (
        join_null_safe(
            complete_trips, broadcast_if_small(refund_keys), TRIP_KEY, "left_semi"
        )
        .groupBy(*TRIP_KEY)
        .agg(
            F.max(F.when(total > 0, total)).alias("charged"),
            F.max(-total).alias("refunded"),
            F.min(F.struct(*SURVIVOR_ORDER)).alias("survivor"),
        )
        .select("*", "survivor.*")
    )
    status = (
        F.when(charged.isNull(), "orphan")
        .when(F.abs(charged - refunded) < _AMOUNT_TOLERANCE, "reversed")
        .when(charged > refunded, "partial")
        .otherwise("excess")
    )
    survivor_type = (
        F.when(clean_total > 0, "charge")
        .when(clean_total < 0, "refund")
        .otherwise("neither")
    )
    adjustment = F.zeroifnull(charged) - refunded - clean_total
    return (
        amounts.withColumns({"status": status, "clean_total": F.zeroifnull(total)})
        .select(*TRIP_KEY, charged, refunded, "status", clean_total)
        .withColumns({"kept": survivor_type, "adjustment": adjustment})
    )


def refund_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each refund with its matching charge and the adjustment to clean revenue."""
    return match_refunds(read_table(spark, tables_dir, "trips"))
