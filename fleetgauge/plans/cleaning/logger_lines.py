"""Parse CSV lines from sensor loggers, strictly for ingestion and leniently for data recovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import csv_text
from fleetgauge.functions.evaluation import evaluate_once
from fleetgauge.functions.numbers import Bounds
from fleetgauge.functions.readings import VALID_HUMIDITY_RANGE, VALID_TEMPERATURE_RANGE
from fleetgauge.operators.cleaning import cast_columns, with_rejection_reason
from fleetgauge.plans.fleet import Fleet
from fleetgauge.sources.files import spread

FIELDS = ("sensor_id", "event_ts", "temperature", "humidity", "note")


def conform_logger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse five-field logger lines, accepting localized number and date formats. Invalid values become null."""
    lines = _with_text_fields(spread(Fleet(spark, data_dir).table("logger_lines")))
    parsers = {
        "sensor_id": csv_text.parse_integer,
        "event_ts": csv_text.parse_local_time,
        "temperature": csv_text.parse_local_number,
        "humidity": csv_text.parse_local_number,
    }
    return cast_columns(lines.filter(F.size("fields") == len(FIELDS)), parsers).select(
        "file_id", "line_no", *FIELDS
    )


def parse_logger_lines(lines: DataFrame, check_measures: bool) -> DataFrame:
    """Parse every non-header line into typed columns, adding a rejection ``reason`` for invalid lines.

    With ``check_measures``, a measurement must be empty or a number in range. Otherwise, unparseable ones become null.
    """
    parsers = {
        "sensor_id": csv_text.parse_integer,
        "event_ts": csv_text.parse_time,
        "temperature": csv_text.parse_number,
        "humidity": csv_text.parse_number,
    }
    rejection_rules = {
        "blank_line": F.trim("line_text") == "",
        "broken_quotes": F.col("fields").isNull(),
        "field_count": F.size("fields") != len(FIELDS),
        "bad_sensor_id": F.col("sensor_id").isNull(),
        "bad_time": F.col("event_ts").isNull(),
    }
    if check_measures:
        rejection_rules["bad_temperature"] = _is_implausible(
            "temperature", VALID_TEMPERATURE_RANGE
        )
        rejection_rules["bad_humidity"] = _is_implausible(
            "humidity", VALID_HUMIDITY_RANGE
        )
    return with_rejection_reason(
        cast_columns(_with_text_fields(lines), parsers), rejection_rules
    ).drop("fields")


def _with_text_fields(lines: DataFrame) -> DataFrame:
    data_lines = lines.filter(F.col("line_no") != 1)
    split_lines = data_lines.withColumn(
        "fields", evaluate_once(csv_text.split_fields(F.col("line_text")))
    )
    return split_lines.withColumns({name: _field_text(name) for name in FIELDS})


def _field_text(name: str) -> Column:
    return F.nullif(F.get("fields", FIELDS.index(name)), F.lit(""))


def _is_implausible(name: str, bounds: Bounds) -> Column:
    return _field_text(name).isNotNull() & bounds.keep(F.col(name)).isNull()
