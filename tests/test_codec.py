"""Test JSON encoding and strict decoding. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import math
from datetime import datetime

from fleetgauge.operators.codec import decode_messages, valid_messages
from fleetgauge.plans.cleaning.rows import extract_props
from fleetgauge.plans.feed.audits import payload_field_census
from fleetgauge.plans.feed.messages import recover_trial_messages
from fleetgauge.plans.feed.producer import publish_readings
from fleetgauge.sources import schemas
from tests.building import (
    START,
    make_dataframe,
    make_message,
    make_reading,
    stored_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows

VALID_PAYLOAD = '{"reading_id":1,"sensor_id":2,"event_ts":"2025-03-30T02:30:00Z"}'


def payload_with_field(name: str, value: str) -> str:
    """Return ``VALID_PAYLOAD`` with one field appended; a duplicate key overrides the earlier value."""
    return f'{VALID_PAYLOAD[:-1]},"{name}":{value}}}'


PAYLOADS_BY_REJECT_REASON = {
    None: [
        VALID_PAYLOAD,
        f" \n{VALID_PAYLOAD}\t",
        payload_with_field("event_ts", '"20250330T023000Z"'),
        payload_with_field("event_ts", '"20250330T0430+02"'),
        payload_with_field("event_ts", '"2025-03-30T02:30:00,0Z"'),
        payload_with_field("temperature", "null"),
        payload_with_field("temperature", "-1.5e1"),
        payload_with_field("humidity", "1" + "0" * 30),
        payload_with_field("reading_id", str(2**63 - 1)),
        payload_with_field("Temperature", '"ignored"'),
        payload_with_field("extra", '{"a":1,"a":[{}]}'),
        payload_with_field("note", json.dumps("x" * 60_000)),
        payload_with_field("_end_of_document", "[]"),
        '{"temperature":"first of two",' + payload_with_field("temperature", "1")[1:],
    ],
    "empty": [None, b""],
    "not_object": [
        " ",
        "null",
        "17",
        "plain text",
        VALID_PAYLOAD[:-1],
        f"[{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD} trailing",
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        VALID_PAYLOAD + "]}",
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD[:-1] + ",}",
        payload_with_field("temperature", "NaN"),
        payload_with_field("temperature", "01"),
        payload_with_field("status", '"raw\ttab"'),
        payload_with_field("status", '"?"').encode().replace(b"?", b"\xff"),
    ],
    "missing_field": [
        "{}",
        VALID_PAYLOAD.upper(),
        payload_with_field("sensor_id", "null"),
        '{"reading_id":"x","sensor_id":2}',
    ],
    "bad_type": [
        payload_with_field("reading_id", '"1"'),
        payload_with_field("reading_id", "1.0"),
        payload_with_field("reading_id", "1e2"),
        payload_with_field("sensor_id", str(2**63)),
        payload_with_field("event_ts", "1743301800"),
        payload_with_field("event_ts", '{"a":1,"a":2}'),
        payload_with_field("temperature", '"NaN"'),
        payload_with_field("temperature", '""'),
        payload_with_field("humidity", "true"),
        payload_with_field("humidity", "[1]"),
    ],
    "bad_time": [
        payload_with_field("event_ts", json.dumps(text))
        for text in (
            "",
            "now",
            "2025-03-30",
            "20250330T023000",
            "20250230T023000Z",
            "2025-03-30T02:30:00,Z",
            "2025-03-30T02:30:00",
            "2025-03-30 02:30:00Z",
            "2025-02-29T00:00:00Z",
            "2025-03-30T25:00:00Z",
            "2025-03-30T02:30:00+25:00",
            "2025-03-30T02:30:00Z\n",
        )
    ],
}


def make_messages_df(spark, payloads):
    return make_dataframe(
        spark,
        [make_message(offset, value) for offset, value in enumerate(payloads)],
        schemas.MESSAGES,
    )


def test_decode_assigns_first_matching_reject_reason(spark):
    cases = [
        (reason, value)
        for reason, values in PAYLOADS_BY_REJECT_REASON.items()
        for value in values
    ]
    messages_df = make_messages_df(spark, [value for _, value in cases])
    reason_by_offset = dict(
        decode_messages(messages_df).select("msg_offset", "reason").collect()
    )
    assert [
        (reason_by_offset[offset], value) for offset, (_, value) in enumerate(cases)
    ] == cases
    assert valid_messages(messages_df).count() == len(PAYLOADS_BY_REJECT_REASON[None])


def test_timestamps_are_converted_to_utc_with_microsecond_precision(spark):
    expected_by_text = {
        "2025-03-30T02:30:00.000001Z": datetime(2025, 3, 30, 2, 30, 0, 1),
        "2025-03-30T02:30:00.123456789Z": datetime(2025, 3, 30, 2, 30, 0, 123456),
        "2025-03-29T21:30:00.5-05:00": datetime(2025, 3, 30, 2, 30, 0, 500000),
        "2025-03-30T08:00:00+0530": datetime(2025, 3, 30, 2, 30),
        "2025-03-30T03:30+01": datetime(2025, 3, 30, 2, 30),
        "1969-12-31T23:59:59.999999Z": datetime(1969, 12, 31, 23, 59, 59, 999999),
    }
    decoded_df = valid_messages(
        make_messages_df(
            spark,
            [
                payload_with_field("event_ts", json.dumps(text))
                for text in expected_by_text
            ],
        )
    )
    assert_same_rows(
        decoded_df.select("msg_offset", "event_ts"),
        enumerate(expected_by_text.values()),
    )


def test_published_messages_include_all_rows_and_columns(spark, awkward_tables):
    def nullify_non_finite(value):
        return None if isinstance(value, float) and not math.isfinite(value) else value

    def parse_field(name, value):
        return (
            datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%fZ")
            if value and name.endswith("_ts")
            else value
        )

    published_df = publish_readings(spark, awkward_tables)
    received_rows = []
    for topic, key, value, *decoded in collect_rows(published_df):
        fields = {
            name: parse_field(name, json.loads(value).get(name))
            for name in schemas.READINGS.names
        }
        assert (topic, key) == (
            "sensor_data",
            None if fields["sensor_id"] is None else str(fields["sensor_id"]),
        )
        assert decoded == [fields[name] for name in published_df.columns[3:]]
        received_rows.append(fields.values())
    assert_same_rows(
        received_rows,
        [
            map(nullify_non_finite, row.values())
            for row in stored_rows(awkward_tables, "sensor_readings")
        ],
    )


def test_field_census_counts_duplicate_key_once_using_last_value(spark, tmp_path):
    payload = r'{"a":1,"a":"1","b" : "x\":","c":{"d":1,"d":2},"e":" [","":null,"f":[],"g":false,"h":-1e999,"i":"true"}'
    field_stats_df = payload_field_census(
        spark,
        write_tables(
            tmp_path, sensor_messages=[make_message(0, payload), make_message(1, "{}")]
        ),
    )
    assert dict(field_stats_df.select("field_name", "json_type").collect()) == {
        **dict.fromkeys("abei", "string"),
        **{"c": "object", "": "null", "f": "array", "g": "boolean", "h": "number"},
    }
    assert [row.n_messages for row in field_stats_df.collect()] == [1] * 9


def test_trial_messages_support_escaped_field_names(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        sensor_messages=[make_message(5, r'{"sensor":7,"\u0065poch":60,"temp_f":212}')],
    )
    assert_same_rows(
        recover_trial_messages(spark, tables),
        [(0, 5, 7, datetime(1970, 1, 1, 0, 1), 100.0)],
    )


def test_property_type_mismatch_nulls_only_affected_column(spark, tmp_path):
    props_documents = [
        '{"fw":"1","retries":99999999999999999999,"tags":["a",null],"note":"\\ud83c\\udf27"}',
        '{"fw":{"a":1,"a":2},"retries":3,"tags":[" a","b\\""],"note":""}',
        '{"fw":"1",}',
    ]
    rows = [
        make_reading(reading_id, 1, START, props=text)
        for reading_id, text in enumerate(props_documents)
    ]
    assert_same_rows(
        extract_props(spark, write_tables(tmp_path, sensor_readings=rows)),
        [
            (0, True, "1", None, None, 1),
            (1, True, None, 3, [" a", 'b"'], 0),
            (2, False, None, None, None, None),
        ],
    )
