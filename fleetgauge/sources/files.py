"""Lossless reads and writes of Parquet, JSON and CSV directories with explicit schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.sources import schemas

# By default, Spark writes timestamps to text formats with only millisecond precision.
_MICROSECONDS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

FORMAT_OPTIONS = {
    "parquet": {},
    "json": _MICROSECONDS,
    "csv": {
        **_MICROSECONDS,
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Uncompressed JSON is over ten times the size of Parquet. The fastest gzip level removes most of that
# overhead and is universally supported.
TEXT_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a fleet table from ``<data_dir>/<table_name>.parquet``."""
    return read_files(
        spark, f"{data_dir}/{table_name}.parquet", schemas.TABLES[table_name]
    )


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    df = (
        spark.read.schema(schema)
        .format(file_format)
        .options(**FORMAT_OPTIONS[file_format])
        .load(path)
    )
    return _replace_in_text(df, r"\A\\(\\+N)\z", "$1") if file_format == "csv" else df


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    per_increment: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, reading at most ``per_increment`` files per micro-batch."""
    rate_limit = {"maxFilesPerTrigger": per_increment} if per_increment else {}
    reader = (
        spark.readStream.schema(schema).options(**rate_limit).options(**options or {})
    )
    return reader.parquet(path, recursiveFileLookup=True)


def write_files(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` so it round-trips through :func:`read_files`. Overwrites the whole directory by default."""
    if file_format == "csv":
        # Escape strings that look like the null marker with an extra backslash, which is removed on read.
        df = _replace_in_text(df, r"\A(\\+N)\z", r"\\$1")
    writer = df.write.mode(mode).format(file_format).partitionBy(*partition_by)
    writer.options(
        partitionOverwriteMode="static", **FORMAT_OPTIONS[file_format], **options or {}
    ).save(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores)


def _replace_in_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: F.regexp_replace(name, pattern, replacement) for name in string_columns}
    )
