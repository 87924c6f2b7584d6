"""Spark session creation and helpers for the session settings that jobs use."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SLICE_ROWS_SETTING = "spark.fleetgauge.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
TASK_ROWS_SETTING = "spark.fleetgauge.taskRows"
DEFAULT_TASK_ROWS = 500_000

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with fleet size, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# For sessions that checkpoint to local disk, which already has atomic renames and Hadoop checksums.
# On local disk, Spark's defaults spawn several shell processes per checkpoint file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def build_session(
    app_name: str = "fleetgauge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def slice_rows(spark: SparkSession) -> int:
    """Return the per-key row count above which splitting a key across tasks is worth the overhead."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per task in a sort or aggregation."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def required_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed for ``n_rows``, or 0 if the session's scan and shuffle defaults are enough."""
    n_tasks = -(-n_rows // task_rows(spark))
    default_tasks = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return n_tasks if n_tasks > default_tasks else 0


def partition_settings_for(spark: SparkSession, n_rows: int) -> dict[str, str]:
    """Return settings that scale scan and shuffle partition counts with ``n_rows`` to keep task size bounded."""
    n_tasks = required_task_count(spark, n_rows)
    if not n_tasks:
        return {}
    return {
        "spark.sql.files.minPartitionNum": str(
            max(n_tasks, spark.sparkContext.defaultParallelism)
        ),
        # The default open cost would pack several full files of narrow rows into one task.
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.shuffle.partitions": str(max(n_tasks, parallelism(spark))),
        # AQE would coalesce the partitions by compressed size, which is a poor estimate of in-memory size.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
