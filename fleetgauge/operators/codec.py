"""JSON message serialization and deserialization for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from fleetgauge.functions.evaluation import all_of, any_of, evaluate_once, let
from fleetgauge.functions.json_text import json_type, parse_object, parse_tagged
from fleetgauge.functions.numbers import finite_or_null
from fleetgauge.functions.times import parse_iso_time
from fleetgauge.sources import schemas

REQUIRED_FIELDS = ("reading_id", "sensor_id", "event_ts")

_ISO_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def encode_rows(df: DataFrame, key: str, keep_nulls: bool = False) -> DataFrame:
    """Serialize each row to a message, with ``key`` as text in ``msg_key`` and all columns as JSON in ``msg_value``.

    JSON has no NaN or infinity, so these become nulls. Null fields are omitted unless ``keep_nulls`` is set.
    """
    fields = [
        (
            finite_or_null(F.col(name)).alias(name)
            if dtype in ("double", "float")
            else name
        )
        for name, dtype in df.dtypes
    ]
    options = {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": str(not keep_nulls)}
    return df.select(
        F.col(key).cast("string").cast("binary").alias("msg_key"),
        F.to_json(F.struct(*fields), options).cast("binary").alias("msg_value"),
    )


def payload_text() -> Column:
    """Return ``msg_value`` as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("msg_value").cast("string"))


def decode_messages(
    records: DataFrame,
    schema: StructType = schemas.PAYLOAD,
    required: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Add the payload fields in ``schema`` and a rejection ``reason``, which is null for valid records.

    The reason is the first match among ``empty``, ``not_object``, ``missing_field``,
    ``bad_type`` and ``bad_time``. Malformed payloads never fail the job.
    """
    reason = F.when(~_is_valid(schema, required), _rejection_reason(schema, required))
    return (
        _with_payload_fields(records, schema)
        .withColumn("reason", reason)
        .drop("_payload")
    )


def valid_messages(
    records: DataFrame,
    schema: StructType = schemas.PAYLOAD,
    required: Sequence[str] = REQUIRED_FIELDS,
) -> DataFrame:
    """Return the valid records with their decoded fields, without computing rejection reasons."""
    return (
        _with_payload_fields(records, schema)
        .filter(_is_valid(schema, required))
        .drop("_payload")
    )


def _get_timestamp_fields(schema: StructType) -> list[str]:
    return [
        field.name for field in schema if isinstance(field.dataType, TimestampNTZType)
    ]


def _with_payload_fields(records: DataFrame, schema: StructType) -> DataFrame:
    ts_fields = _get_timestamp_fields(schema)
    raw_schema = StructType(
        [
            StructField(field.name, StringType()) if field.name in ts_fields else field
            for field in schema
        ]
    )
    records = records.withColumn(
        "_payload", evaluate_once(parse_object(payload_text(), raw_schema))
    )
    records = records.withColumns(
        {name: F.col("_payload")[name] for name in schema.names}
    )
    for name in ts_fields:
        records = records.withColumn(name, evaluate_once(parse_iso_time(F.col(name))))
    return records


def _is_valid(schema: StructType, required: Sequence[str]) -> Column:
    payload = F.col("_payload")
    timestamps_valid = all_of(
        payload[name].isNull() | F.col(name).isNotNull()
        for name in _get_timestamp_fields(schema)
    )
    return (
        payload.isNotNull()
        & all_of(F.col(name).isNotNull() for name in required)
        & timestamps_valid
    )


def _rejection_reason(schema: StructType, required: Sequence[str]) -> Column:
    """Return the reason a record is invalid. This re-parses the payload, but only for invalid records."""

    def get_first_error(fields: Column) -> Column:
        has_non_string_ts = any_of(
            ~json_type(fields[name]).isin("string", "null")
            for name in _get_timestamp_fields(schema)
        )
        return (
            F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "empty")
            .when(fields.isNull(), "not_object")
            .when(any_of(fields[name].isNull() for name in required), "missing_field")
            .when(F.col("_payload").isNull() | has_non_string_ts, "bad_type")
            .otherwise("bad_time")
        )

    return let(parse_tagged(payload_text(), schema.names), get_first_error)
