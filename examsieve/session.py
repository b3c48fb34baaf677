"""SparkSession setup with the recommended configuration for examsieve jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # JVM case mapping is sufficient for item names and avoids loading ICU tables at startup.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One cleaning run generates several hundred classes; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The plan is rendered for listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("examsieve")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks share the same local disk."""
    return spark.sparkContext.master.startswith("local")
