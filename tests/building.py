"""Helpers for building small test inputs and feeding them to streaming queries."""

from __future__ import annotations

import json
import os
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.session import SLICE_ROWS_SETTING
from fleetgauge.sinks.results import get_partition_dirs
from fleetgauge.sources import schemas
from fleetgauge.sources.files import stream_files

START = datetime(2025, 3, 30)

# Treats a few dozen rows as a hot key and disables automatic broadcast joins.
LARGE_DATA_CONF = {
    SLICE_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

Rows = Iterable[Mapping[str, object] | Sequence[object]]


def at(minutes: float = 0, micros: int = 0) -> datetime:
    return START + timedelta(minutes=minutes, microseconds=micros)


def make_reading(
    reading_id: int,
    sensor_id: int | None,
    event_ts: datetime | None,
    **overrides: object,
) -> dict[str, object]:
    """Build a reading that defaults to 20 degrees and no arrival delay."""
    base_fields = {
        "reading_id": reading_id,
        "sensor_id": sensor_id,
        "event_ts": event_ts,
    }
    return {
        **base_fields,
        "received_ts": event_ts or START,
        "temperature": 20.0,
        **overrides,
    }


def make_message(
    offset: int, payload: Mapping[str, object] | str | bytes | None, **overrides: object
) -> dict[str, object]:
    value = json.dumps(payload) if isinstance(payload, Mapping) else payload
    metadata = {
        "msg_offset": offset,
        "msg_partition": 0,
        "topic": "sensor_data",
        "msg_ts": START,
        "msg_ts_type": 0,
    }
    return {
        **metadata,
        "msg_value": value.encode() if isinstance(value, str) else value,
        **overrides,
    }


def payload(
    reading_id: int, sensor_id: int, event_ts: datetime, **fields: object
) -> dict[str, object]:
    return {
        "reading_id": reading_id,
        "sensor_id": sensor_id,
        "event_ts": f"{event_ts.isoformat()}Z",
        **fields,
    }


def make_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Rows, schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **rows: Rows) -> str:
    """Write all fleet tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(rows.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored_rows(data_dir: str, table_name: str) -> list[dict[str, object]]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


class StreamingSourceDir:
    """A streaming source directory that tests can append rows to."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        folder.mkdir(parents=True)
        self._folder, self._schema = folder, schema
        self.stream = stream_files(spark, str(folder), schema)

    def add(self, *rows: Mapping[str, object]) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self._schema), self._folder / f"{file_index}.parquet"
        )
        # The file source orders files by modification time, so those times must be distinct.
        os.utime(
            self._folder / f"{file_index}.parquet", (time.time() + file_index,) * 2
        )


def delete_last_checkpoint_commit(output: Path) -> None:
    """Simulate a query failing after writing its last micro-batch but before committing it to the checkpoint."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@contextmanager
def stopped_while_replacing() -> Iterator[None]:
    """Interrupt an upsert after its partitions' old files are deleted but before the new ones are written."""

    def delete_files_and_fail(
        rows: DataFrame, path: str, partition_by: Sequence[str]
    ) -> None:
        for partition_dir in get_partition_dirs(rows, *partition_by):
            for file in Path(path, partition_dir).glob("*"):
                file.unlink()
        raise InterruptedError

    with patch(
        "fleetgauge.sinks.upsert.replace_partitions", delete_files_and_fail
    ), pytest.raises(InterruptedError):
        yield
