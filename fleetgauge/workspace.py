"""Working space that outlives any executor: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.filesystem import Folder, OwnedFolder
from fleetgauge.session import (
    configured,
    is_local_mode,
    parallelism,
    partition_settings_for,
)

SHARED_DIR_SETTING = "spark.checkpoint.dir"
NARROW_ROWS_PER_FILE = 1_000_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be left unset only in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that every executor can read and write"
        )
    return _local_temp_dir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's files."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating their lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    # Fresh attribute IDs let the result be joined back to its source without ambiguous columns.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_step(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write a Parquet table, which supports column pruning and has a known size."""
    return _write_and_reload(rows, new_run_dir(rows.sparkSession, "step"))


def materialize_if_large(report_df: DataFrame, n_rows: int) -> DataFrame:
    """Materialize ``report_df`` if its roughly ``n_rows`` aggregate rows need more partitions than the session uses."""
    settings = partition_settings_for(report_df.sparkSession, n_rows)
    with configured(report_df.sparkSession, settings):
        return materialize_step(report_df) if settings else report_df


def compact_partitions(rows: DataFrame, n_rows: int | None) -> DataFrame:
    """Repartition roughly ``n_rows`` narrow rows if the shuffle partition count would produce tiny files."""
    if n_rows is None:
        return rows
    n_files = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        n_rows // NARROW_ROWS_PER_FILE,
    )
    return (
        rows.repartition(n_files)
        if 10 * n_files < parallelism(rows.sparkSession)
        else rows
    )


class LoopState:
    """Materializes loop state as a table on each iteration and deletes the previous iteration's table.

    A checkpoint would retain its plan's size estimate. Joins multiply those estimates, so after a dozen
    iterations Spark would spend its time computing statistics with millions of digits.
    """

    def __init__(self) -> None:
        self._previous: OwnedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        state_dir = Folder(
            rows.sparkSession, get_shared_dir(rows.sparkSession)
        ).new_subfolder("loop")
        state_df = _write_and_reload(rows, state_dir.path)
        if self._previous is not None:
            self._previous.remove()
        self._previous = state_dir
        return state_df


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@functools.cache
def _local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="fleetgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
