"""Spark session configuration tuned for these jobs. The settings affect performance only, never results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Per-month and per-servicer sketches exceed the default of 128 keys, which triggers sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for scorecards with very many bins.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "oddsmith", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure the master and resources through ``spark-submit`` or ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def single_machine_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return :func:`build_session` settings tuned for small files in local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "2048",
    }
