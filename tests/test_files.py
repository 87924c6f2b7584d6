"""Tests for file formats and raw CSV parsing. The data is synthetic, and some is deliberately malformed."""

from __future__ import annotations

import csv
import io
import math
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.csv_text import split_fields
from fleetgauge.plans.feed.storage import run_export
from fleetgauge.session import configured
from fleetgauge.sources import schemas
from fleetgauge.sources.logger_files import read_logger_files
from tests.building import at, make_dataframe, make_reading
from tests.comparing import assert_same_rows

LINE_BREAKS = ("a\nb", "a\r\nb", "\r", "\n")
TEXTS = (
    None,
    "",
    " ",
    " padded ",
    '"',
    '""',
    'a,"b"',
    "\\",
    "\\N",
    "\\\\N",
    "#",
    "\0",
    "温室🌧",
    *LINE_BREAKS,
)
DOUBLES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.1 + 0.2,
    5e-324,
    1.7976931348623157e308,
)
TIMES = (
    None,
    datetime(2025, 3, 30, 2, 30, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1500, 1, 1),
)


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_export_is_lossless_and_overwrites_on_rerun(spark, tmp_path, file_format):
    rows = [
        make_reading(2**63 - 1, None, at(), status=text, props=text) for text in TEXTS
    ]
    rows += [
        make_reading(1, 1, event_ts, temperature=value, received_ts=at())
        for value in DOUBLES
        for event_ts in TIMES
    ]
    source_df = make_dataframe(spark, rows, schemas.READINGS)
    run_export(
        make_dataframe(spark, [make_reading(0, 0, at(10_000))], schemas.READINGS),
        str(tmp_path),
        file_format,
    )
    exported_df = run_export(source_df, str(tmp_path), file_format).drop(
        "received_date"
    )
    assert sorted(map(repr, exported_df.collect())) == sorted(
        map(repr, source_df.collect())
    )


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_text_export_uses_under_30_bytes_per_reading(spark, tmp_path, file_format):
    source_df = make_dataframe(
        spark, [make_reading(i, i % 7, at(i)) for i in range(2000)], schemas.READINGS
    )
    assert run_export(source_df, str(tmp_path), file_format).count() == 2000
    assert sum(path.stat().st_size for path in tmp_path.rglob("part-*")) < 30 * 2000


def test_split_fields_parses_csv_writer_output(spark):
    rng = Random(3)
    records = [
        ["".join(rng.choices('ab ,"\\é', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(record)
        return buffer.getvalue()

    lines_df = make_dataframe(
        spark, enumerate(map(to_csv_line, records)), "number int, line string"
    )
    expected = [
        (i, [field.strip(" ") for field in record]) for i, record in enumerate(records)
    ]
    assert_same_rows(lines_df.select("number", split_fields(F.col("line"))), expected)


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines_df = make_dataframe(
        spark, [('1,"open',), ('1,"closed" early,2',)], "line string"
    )
    assert_same_rows(lines_df.select(split_fields(F.col("line"))), [(None,), (None,)])


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [
        "" if line_no in (5, 700) else f"line {line_no}" for line_no in range(1, 1001)
    ]
    (tmp_path / "41.csv").write_text("\r\n".join(lines))
    (tmp_path / "42.csv").write_text("only line\n")
    (tmp_path / "piece=42_2").mkdir()
    (tmp_path / "piece=42_2" / "rest.txt").write_text("second\nthird\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_logger_files(spark, str(tmp_path))
    expected = [(41, line_no, text) for line_no, text in enumerate(lines, start=1)]
    assert_same_rows(
        lines_df, [*expected, (42, 1, "only line"), (42, 2, "second"), (42, 3, "third")]
    )


def test_same_named_files_get_distinct_ids_and_bare_cr_is_not_a_line_separator(
    spark, tmp_path
):
    for relative_path in ("7.csv", "a/7.csv", "b/7.csv"):
        for landing_dir in ("here", "moved here"):
            (tmp_path / landing_dir / relative_path).parent.mkdir(exist_ok=True)
            (tmp_path / landing_dir / relative_path).write_bytes(
                f'{relative_path},"one\rnote"\r\n'.encode()
            )
    lines_df = read_logger_files(spark, str(tmp_path / "here"))
    file_ids = {row.line_text: row.file_id for row in lines_df.collect()}
    assert (
        len(set(file_ids.values())) == len(file_ids) == 3
        and file_ids['7.csv,"one\rnote"'] == 7
    )
    assert_same_rows(read_logger_files(spark, str(tmp_path / "moved here")), lines_df)
    assert read_logger_files(spark, str(tmp_path / "here/a/7.csv")).first().file_id == 7
