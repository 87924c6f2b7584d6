"""Crash-safe, in-place upserts into a Parquet table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetgauge.filesystem import Folder
from fleetgauge.sinks.results import (
    rebalance_for_write,
    get_partition_dirs,
    read_stored,
    replace_partitions,
)


class UpsertTable:
    """A plain Parquet table where each change rewrites only the affected partitions.

    New partition data is fully staged in ``<path>.journal`` before it is copied over the existing
    data. If a change is interrupted during the copy, the next change completes it; an earlier
    interruption leaves the table unmodified. Applied changes are recorded by ID and never
    reapplied. Only one writer may modify a table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str | None = None,
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._partition_by = [partition] if partition else []
        self._pending = Folder(spark, f"{self._path}.journal/pending")
        self._applied = Folder(spark, f"{self._path}.journal/applied")

    def read(self) -> DataFrame:
        return read_stored(self._spark, self._path, self._schema)

    def applied_changes(self) -> list[str]:
        """Recover any interrupted change, then return the sorted IDs of all applied changes."""
        self._finish_stopped_change()
        return self._applied.names()

    def initialize(self, df: DataFrame) -> None:
        """Prepare the table for reading: recover an interrupted change, or load ``df`` into a new table."""
        self._finish_stopped_change()
        if not self._applied.exists():
            # The initial load bypasses the journal because there is no existing data to protect.
            replace_partitions(
                rebalance_for_write(df, self._partition_by),
                self._path,
                self._partition_by,
            )
            self._applied.create()

    def change(self, change_id: str, build_partitions: Callable[[], DataFrame]) -> None:
        """Apply a change exactly once.

        ``build_partitions`` may read the table and must return all rows of the partitions to overwrite.
        """
        self._finish_stopped_change()
        if (self._applied / change_id).exists():
            return
        with self._pending.new_subfolder(change_id).removed_on_failure() as staging_dir:
            build_partitions().write.parquet(staging_dir.path)
            (staging_dir / "_complete").create()
        self._install(change_id, staging_dir)
        staging_dir.remove()

    def merge(
        self,
        change_id: str,
        df: DataFrame,
        keys: Sequence[str],
        agg_exprs: Sequence[Column],
    ) -> None:
        """Merge ``df`` into the table by key, with one aggregate in ``agg_exprs`` for each remaining column.

        ``df`` must have the table's columns and is evaluated twice. A row's keys must determine its partition.
        """
        group_keys = dict.fromkeys([*keys, *self._partition_by])
        self.change(
            change_id,
            lambda: self._touched_by(df)
            .unionByName(df)
            .groupBy(*group_keys)
            .agg(*agg_exprs),
        )

    def upsert(self, change_id: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Like :meth:`merge`, but replace existing rows that match ``df`` on ``keys``, using null-safe equality."""

        def build_partitions() -> DataFrame:
            existing = self._touched_by(df)
            return existing.join(
                df, [existing[key].eqNullSafe(df[key]) for key in keys], "left_anti"
            ).unionByName(df)

        self.change(change_id, build_partitions)

    def _touched_by(self, df: DataFrame) -> DataFrame:
        if not self._partition_by:
            return self.read()
        return read_stored(
            self._spark,
            self._path,
            self._schema,
            get_partition_dirs(df, *self._partition_by),
        )

    def _finish_stopped_change(self) -> None:
        for attempt in self._pending.names():
            change_id = attempt.rpartition(".")[0]
            if (self._pending / attempt / "_complete").exists() and not (
                self._applied / change_id
            ).exists():
                self._install(change_id, self._pending / attempt)

    def _install(self, change_id: str, staging_dir: Folder) -> None:
        df = rebalance_for_write(
            read_stored(self._spark, staging_dir.path, self._schema), self._partition_by
        )
        replace_partitions(df, self._path, self._partition_by)
        (self._applied / change_id).create()
