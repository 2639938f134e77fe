"""Collect a run's timings, row counts and resource usage, and write them as a JSON report."""

import json
import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmill.storage import files

try:
    import psutil
except ImportError:
    psutil = None

logger = logging.getLogger(__name__)


class RunRecorder:
    """Records metrics for a single run of a cleaning job."""

    def __init__(self, spark: SparkSession, profile: str):
        self._spark = spark
        self._profile = profile
        self._seconds: dict[str, float] = {}
        self._custom_seconds = 0.0
        self._counts: dict[str, int | Observation] = {}
        self._resources_before = _get_resource_usage()

    @contextmanager
    def step(self, name: str, custom_code: bool = False) -> Iterator[None]:
        """Time the enclosed block as one step, also counting it as UDF time if ``custom_code``."""
        start_time = time.monotonic()
        yield
        self._seconds[name] = round(time.monotonic() - start_time, 3)
        logger.info("%s job: %s took %.1f s", self._profile, name, self._seconds[name])
        if custom_code:
            self._custom_seconds += self._seconds[name]

    def note_count(self, stage: str, row_count: int) -> None:
        """Record the row count for a stage."""
        self._counts[stage] = row_count

    def count_in_passing(self, stage: str, df: DataFrame) -> DataFrame:
        """Attach an observation that counts the DataFrame's rows during its first action."""
        self._counts[stage] = observation = Observation()
        return df.observe(observation, F.count("*").alias("rows"))

    def write(self, path: str, single_pass: bool) -> dict[str, Any]:
        """Write and return the report, blocking until all observed row counts are available.

        In single-pass mode, time cannot be attributed to steps, so only the total is reported.
        """
        counts = {
            stage: count.get["rows"] if isinstance(count, Observation) else count
            for stage, count in self._counts.items()
        }
        report = {
            "framework": self._profile,
            "master": self._spark.sparkContext.master,
            "timings_sec": (
                dict.fromkeys(self._seconds) if single_pass else self._seconds
            ),
            "udf_sec": self._custom_seconds,
            "total_sec": round(sum(self._seconds.values()), 3),
            "row_counts": counts,
            "resources": {
                "before": self._resources_before,
                "after": _get_resource_usage(),
            },
            "single_pass": single_pass,
        }
        files.write_text(self._spark, path, json.dumps(report, indent=2))
        return report


def _get_resource_usage() -> dict[str, float]:
    """Return system CPU usage since the last call and process RSS, if psutil is installed."""
    if psutil is None:
        return {}
    rss_mb = psutil.Process().memory_info().rss / 1_000_000
    return {"cpu_pct": psutil.cpu_percent(), "mem_rss_mb": round(rss_mb, 1)}
