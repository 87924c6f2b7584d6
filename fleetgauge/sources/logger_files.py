"""Read raw CSV files from the sensors' onboard storage as numbered lines (``schemas.LOGGER_LINES``).

A file named ``<number>.csv`` at the top level of the input directory uses that number as its ``file_id``. Other
files use a hash of their relative path, so files with the same name in different subdirectories get distinct IDs.
A large file may also arrive in chunks, each in a directory named ``piece=<file id>_<first line number>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.filesystem import Folder
from fleetgauge.operators.joins import skew_aware_join
from fleetgauge.workspace import materialize

_TEXT_SCHEMA = "line_text string"
# By default Spark also treats a bare carriage return as a line separator, but one can occur inside a quoted note.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_PIECE_PATTERN = r"(?:\A|/)piece=(-?\d+)_(-?\d+)/[^/]+\z"
_NUMBERED_FILE_PATTERN = r"\A(0|[1-9]\d*)\.csv\z"


def read_logger_files(spark: SparkSession, path: str) -> DataFrame:
    return number_lines(
        _with_file_metadata(
            spark.read.schema(_TEXT_SCHEMA).text(path, **_TEXT_OPTIONS), path
        )
    )


def stream_logger_files(
    spark: SparkSession, path: str, per_increment: int | None = None
) -> DataFrame:
    """Stream lines from files arriving under ``path``. Pass each micro-batch to :func:`number_lines`."""
    limit = {"maxFilesPerTrigger": per_increment} if per_increment else {}
    return _with_file_metadata(
        spark.readStream.schema(_TEXT_SCHEMA)
        .options(**limit)
        .text(path, **_TEXT_OPTIONS),
        path,
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a file ID and line number without shuffling a whole file into one task.

    Spark reads a large file in splits, and reads each split sequentially. A line's number is therefore
    its position within its split plus the line counts of the preceding splits.
    """
    indexed_lines = materialize(
        lines.withColumn("place", F.monotonically_increasing_id())
    )
    preceding_splits = (
        Window.partitionBy("path")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_file, chunk_start = (
        F.regexp_extract("path", _PIECE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    file_number = F.regexp_extract("path", _NUMBERED_FILE_PATTERN, 1).try_cast("bigint")
    first_line = F.coalesce(chunk_start, F.lit(1)) + F.coalesce(
        F.sum("n_lines").over(preceding_splits), F.lit(0)
    )
    split_offsets = (
        indexed_lines.groupBy("path", "split_start")
        .agg(F.count("*").alias("n_lines"), F.min("place").alias("first_place"))
        .select(
            "path",
            "split_start",
            F.coalesce(chunk_file, file_number, F.xxhash64("path")).alias("file_id"),
            (first_line - F.col("first_place")).alias("shift"),
        )
    )
    return skew_aware_join(
        indexed_lines, materialize(split_offsets), ["path", "split_start"]
    ).select("file_id", (F.col("place") + F.col("shift")).alias("line_no"), "line_text")


def _with_file_metadata(lines: DataFrame, base_path: str) -> DataFrame:
    # Match the scheme, host and base directory. If the base path is a single file, its file name is preserved.
    prefix_pattern = rf"\A[^/]*(//[^/]*)?/([^/]+/){{0,{Folder(lines.sparkSession, base_path).depth()}}}"
    return lines.select(
        F.regexp_replace("_metadata.file_path", prefix_pattern, "").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace("line_text", r"\r\z", "").alias("line_text"),
    )
