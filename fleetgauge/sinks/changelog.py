"""An append-only changelog table for streaming updates, with write cost that scales with the incoming data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.filesystem import Folder, OwnedFolder
from fleetgauge.operators.cleaning import last_per_key
from fleetgauge.sinks.results import INCREMENT_COLUMN, read_stored

SEGMENTS_PER_MERGE = 8
_PREFIX = "segment="

Resolver = Callable[[DataFrame], DataFrame]


class _Segment(NamedTuple):
    """A directory holding the changes from ``appends`` micro-batches, with IDs ``first`` through ``last``."""

    last: int
    first: int
    appends: int

    @property
    def name(self) -> str:
        return f"{_PREFIX}{self.last}_{self.first}_{self.appends}"


def newest(keys: Sequence[str], order_by: Sequence[str] = ()) -> Resolver:
    """Return a resolver that keeps the last row per key by ``order_by``, breaking ties by latest micro-batch."""
    return lambda changes: last_per_key(changes, keys, [*order_by, INCREMENT_COLUMN])


class ChangeLog:
    """A changelog that atomically commits each micro-batch as an immutable Parquet segment.

    ``resolve`` reduces change rows, which carry their batch ID in ``increment``, to the current rows; it must
    accept its own output as input. Every eight segments with the same batch count are compacted into one, so
    rewrites per row and segments per read grow only logarithmically. Readers never see a temporarily empty
    or partially updated table. Rows are sorted by ``clustered_by`` to enable data skipping on those columns.

    Only one writer may append at a time. It deletes its own segments one compaction after they are
    superseded, giving readers time to finish. Superseded segments from earlier runs are ignored, not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        resolve: Resolver = lambda changes: changes,
        clustered_by: Sequence[str] = (),
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType([*schema]).add(INCREMENT_COLUMN, "long")
        self._resolve = resolve
        self._clustered_by = clustered_by
        self._own: dict[_Segment, OwnedFolder] = {}

    def read(self) -> DataFrame:
        return (
            self._resolve(self.changes())
            .select(*self._schema.names)
            .drop(INCREMENT_COLUMN)
        )

    def changes(self, since: int | None = None) -> DataFrame:
        """Return the unresolved change rows with their ``increment``, optionally from batch ID ``since`` onwards."""
        if since is None:
            return self._rows(self._spark, self._segments())
        recent_segments = [
            segment for segment in self._segments() if segment.last >= since
        ]
        return self._rows(self._spark, recent_segments).filter(
            F.col(INCREMENT_COLUMN) >= since
        )

    def last_increment(self) -> int | None:
        return max((segment.last for segment in self._segments()), default=None)

    def has(self, batch_id: int) -> bool:
        """Return whether this micro-batch or a later one has been committed."""
        return any(segment.last >= batch_id for segment in self._segments())

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's changes. Retrying an already committed batch is a no-op."""
        segments, to_compact, new_segment = (
            self._segments(),
            [],
            _Segment(batch_id, batch_id, 1),
        )
        if segments and segments[0].last >= batch_id:
            return
        superseded = self._own.keys() - segments
        n_peers = SEGMENTS_PER_MERGE - 1
        while [segment.appends for segment in segments[:n_peers]] == [
            new_segment.appends
        ] * n_peers:
            new_segment = _Segment(
                batch_id,
                segments[n_peers - 1].first,
                new_segment.appends * SEGMENTS_PER_MERGE,
            )
            to_compact, segments = to_compact + segments[:n_peers], segments[n_peers:]

        df = df.withColumn(INCREMENT_COLUMN, F.lit(batch_id)).to(
            self._schema.toNullable()
        )
        if to_compact:
            df = self._resolve(df.unionByName(self._rows(df.sparkSession, to_compact)))
        if self._clustered_by:
            df = df.hint("rebalance", self._clustered_by[0]).sortWithinPartitions(
                *self._clustered_by
            )
        # The leading underscore hides the staging directory from readers.
        with self._folder.new_subfolder("_writing").removed_on_failure() as segment_dir:
            df.write.parquet(segment_dir.path)
            segment_dir.rename(self._folder / new_segment.name)
        self._own[new_segment] = segment_dir
        for segment in superseded if to_compact else ():
            self._own.pop(segment).remove()

    def _segments(self) -> list[_Segment]:
        """List the segments that compaction has not superseded, newest first."""
        names = (
            name.removeprefix(_PREFIX)
            for name in self._folder.names()
            if name.startswith(_PREFIX)
        )
        active_segments = []
        for segment in sorted(
            (_Segment(*map(int, name.split("_"))) for name in names), reverse=True
        ):
            if not active_segments or segment.last < active_segments[-1].first:
                active_segments.append(segment)
        return active_segments

    def _rows(self, spark: SparkSession, segments: Sequence[_Segment]) -> DataFrame:
        return read_stored(
            spark,
            self._folder.path,
            self._schema,
            [segment.name for segment in segments],
        )
