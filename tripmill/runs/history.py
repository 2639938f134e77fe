"""Historical run costs, normalized to seconds per million input rows to compare across sizes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.quantiles import exact_quantiles
from tripmill.operators.sequences import with_preceding
from tripmill.runs.parsing import readable_reports
from tripmill.sources.tables import read_table
from tripmill.storage.workspace import checkpoint


def step_statistics(reports: DataFrame) -> DataFrame:
    """Compute the mean, median, 95th percentile and maximum cost per job and step."""
    group_cols = ["profile", "step"]
    steps = readable_reports(reports).select(
        "profile", "row_counts.raw", F.explode("timings_sec").alias("step", "seconds")
    )
    costs = checkpoint(
        _with_cost(steps, F.col("seconds"), F.col("raw")).select(*group_cols, "cost")
    )
    quantiles = exact_quantiles(
        costs, group_cols, "cost", {"median_cost": 0.5, "p95_cost": 0.95}
    )
    stats = costs.groupBy(*group_cols).agg(
        F.count("*").alias("run_count"),
        F.avg("cost").alias("mean_cost"),
        F.max("cost").alias("max_cost"),
    )
    return stats.join(quantiles, group_cols).select(
        *group_cols, "run_count", "mean_cost", "median_cost", "p95_cost", "max_cost"
    )


def detect_slowdowns(
    reports: DataFrame, window_size: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return runs costing over ``factor`` times the median of the previous ``window_size`` runs.

    Only runs of the same job on the same cluster are compared.
    """
    group_cols = ["profile", "endpoint"]
    order_cols = ["written_at", "report_id"]
    runs = _with_cost(
        readable_reports(reports), F.col("total_sec"), F.col("row_counts.raw")
    )
    costs = checkpoint(runs.select(*group_cols, *order_cols, "cost"))
    return (
        with_preceding(costs, group_cols, order_cols, "cost", window_size)
        .withColumn("baseline", _median(F.col("preceding")))
        .filter(F.col("cost") > factor * F.col("baseline"))
        .select("report_id", *group_cols, "cost", "baseline")
    )


def fit_scaling_models(reports: DataFrame, min_runs: int = 5) -> DataFrame:
    """Fit a linear regression of total runtime on input row count for each job and cluster.

    ``fixed_seconds`` is the intercept and ``seconds_per_million`` is the slope. A low ``r_squared``
    means runtime depends on other factors, such as retries. All three are null if fewer than
    ``min_runs`` runs have a positive runtime and row count, or if their row counts are all equal.
    """
    is_measured = (F.col("total_sec") > 0) & (F.col("row_counts.raw") > 0)
    seconds = F.when(is_measured, F.col("total_sec"))
    million_rows = F.when(is_measured, F.col("row_counts.raw") / 1_000_000)
    regression_exprs = {
        "fixed_seconds": F.regr_intercept(seconds, million_rows),
        "seconds_per_million": F.regr_slope(seconds, million_rows),
        "r_squared": F.try_divide(
            F.covar_pop(seconds, million_rows) ** 2,
            F.var_pop(seconds) * F.var_pop(million_rows),
        ),
    }
    can_fit = (F.count(seconds) >= min_runs) & (
        F.min(million_rows) < F.max(million_rows)
    )
    return (
        readable_reports(reports)
        .groupBy("profile", "endpoint")
        .agg(
            F.count(seconds).alias("run_count"),
            *[
                F.when(can_fit, expr).alias(name)
                for name, expr in regression_exprs.items()
            ],
        )
    )


def _with_cost(df: DataFrame, seconds: Column, raw_count: Column) -> DataFrame:
    measured = df.filter((seconds > 0) & (raw_count > 0))
    return measured.withColumn("cost", F.try_divide(seconds, raw_count / 1_000_000))


def _median(values: Column) -> Column:
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2


def run_step_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-step cost statistics across all collected runs."""
    return step_statistics(read_table(spark, tables_dir, "run_reports"))


def run_slowdown_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return collected runs that cost more than twice the median of the previous five runs."""
    return detect_slowdowns(read_table(spark, tables_dir, "run_reports"))


def run_scaling_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate fixed and per-row costs by job and cluster to predict runtime on larger inputs."""
    return fit_scaling_models(read_table(spark, tables_dir, "run_reports"))
