"""Spark settings for test sessions that run thousands of small queries."""

TEST_SETTINGS = {
    # A time zone with a half-hour offset and DST exposes any dependency on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # Reduce JIT compilation time for generated code and retain minimal Spark UI history.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "3g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
}
