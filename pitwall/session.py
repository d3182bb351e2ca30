"""Spark session defaults and helpers for configuration and parallelism."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "pitwall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from spark-submit or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_settings(cores: int) -> dict[str, str]:
    """Return the settings for running in local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM. False for `local-cluster`, which has separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for large workloads."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap Spark's file listing job (one task per folder), or avoid it in local mode."""
    if is_local_mode(spark):
        return {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
