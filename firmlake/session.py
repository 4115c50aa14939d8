"""Spark session setup, tuned for these jobs. The settings do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Keep Arrow batches small because a Python task holds several copies of each string batch in memory.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = str(3 << 20)

SETTINGS = {
    _BATCH_SETTING: _BATCH_BYTES,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One auditor, fund or address can cover a third of all rows, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing 1 MB of compressed XML or JSON takes longer than opening a file, so it justifies a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Jobs with 22 tables or many passes generate more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression takes longer than planning most of these queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("firmlake").config(map=SETTINGS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def set_default_batch_size(spark: SparkSession) -> None:
    """Apply the Arrow batch size from ``SETTINGS`` to an externally created session, unless one is already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def is_local(master: str) -> bool:
    """Return whether ``master`` runs Spark in single-process local mode."""
    return master.partition("[")[0] == "local"
