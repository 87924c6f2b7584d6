"""Schemas for the fleet tables. All timestamps are ``timestamp_ntz`` values in UTC."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


READINGS = build_schema(
    reading_id=LongType(),
    sensor_id=LongType(),
    event_ts=TimestampNTZType(),
    received_ts=TimestampNTZType(),
    temperature=DoubleType(),
    humidity=DoubleType(),
    pressure=DoubleType(),
    rainfall=DoubleType(),
    battery=IntegerType(),
    rssi=IntegerType(),
    status=StringType(),
    props=StringType(),
)

HEADERS = ArrayType(build_schema(header_key=StringType(), header_value=BinaryType()))

MESSAGES = build_schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    msg_ts=TimestampNTZType(),
    msg_ts_type=IntegerType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    headers=HEADERS,
)

# The fields that consumers read from the JSON payload of a message.
PAYLOAD = select_fields(
    READINGS, "reading_id", "sensor_id", "event_ts", "temperature", "humidity"
)

LOGGER_LINES = build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

SENSORS = build_schema(
    sensor_id=LongType(),
    site_id=LongType(),
    model=StringType(),
    interval_s=IntegerType(),
    installed_on=DateType(),
)

SITES = build_schema(
    site_id=LongType(),
    site_name=StringType(),
    district=StringType(),
    time_zone=StringType(),
    elevation=DoubleType(),
)

SENSOR_MODELS = build_schema(
    model=StringType(),
    min_temperature=DoubleType(),
    max_temperature=DoubleType(),
    min_humidity=DoubleType(),
    max_humidity=DoubleType(),
)

CALIBRATIONS = build_schema(
    calibration_id=LongType(),
    sensor_id=LongType(),
    valid_from=TimestampNTZType(),
    gain=DoubleType(),
    bias=DoubleType(),
)

INSPECTIONS = build_schema(
    inspection_id=LongType(),
    sensor_id=LongType(),
    inspected_ts=TimestampNTZType(),
    faulty=IntegerType(),
)

COMMITS = build_schema(
    commit_id=LongType(),
    consumer=StringType(),
    increment_no=LongType(),
    msg_partition=IntegerType(),
    start_offset=LongType(),
    end_offset=LongType(),
    committed_ts=TimestampNTZType(),
)

TABLES = {
    "sensor_readings": READINGS,
    "sensor_messages": MESSAGES,
    "logger_lines": LOGGER_LINES,
    "sensors": SENSORS,
    "sites": SITES,
    "sensor_models": SENSOR_MODELS,
    "calibrations": CALIBRATIONS,
    "inspections": INSPECTIONS,
    "consumer_commits": COMMITS,
}
