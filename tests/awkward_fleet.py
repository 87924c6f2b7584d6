"""A small synthetic fleet dataset that covers the jobs' boundary conditions.

One hot sensor produces over a third of the rows, one reading has hundreds of duplicates, timestamps
tie or miss a boundary by a microsecond, and IDs span the full 64-bit range.
"""

from __future__ import annotations

import itertools
import json
import math
from datetime import date, datetime, timedelta
from random import Random

from tests.building import make_message, payload

FIRST_DAY = datetime(2025, 3, 29)
N_DAYS = 5
MICRO = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)

HOT_SENSOR = 2**63 - 1
STUCK_SENSOR = 4
STEADY_SENSORS = (-(2**63), 2, 3, STUCK_SENSOR, 5, 6, 7, 99, None)

EDGE_CASE_TEMPERATURES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    85.0,
    -50.0,
    80.0,
    5.0,
    35.0,
    32.0,
    0.0,
    -0.0,
)
EDGE_CASE_HUMIDITIES = (None, math.nan, math.inf, -1.0, 0.0, 100.0, 100.5)
STATUSES = (
    "ok",
    "ok",
    "OK ",
    "warn",
    " Error",
    "maintenance",
    "",
    "  ",
    "\tok",
    "révision",
    "\\N",
    None,
)
PROPS = (
    '{"fw":"1.9","retries":2,"tags":["a","a","温室"],"note":"line\\nbreak 🌧"}',
    '{\r\n "fw": 3, "retries": "2", "tags": ["a", 1], "note": null}',
    '{"retries":1.0,"tags":[],"FW":"x"}',
    '{"fw":"cut off',
    '["fw"]',
    "{} trailing",
    "",
    *[None] * 7,
)
DELAYS = (
    *[timedelta(0)] * 6,
    *[3 * MINUTE] * 6,
    10 * MINUTE,
    10 * MINUTE,
    10 * MINUTE + MICRO,
    -MICRO,
    1800 * MINUTE,
)


def generate_edge_case_rows() -> dict[str, list]:
    rng = Random(7)
    readings = _generate_readings(rng)
    return {
        "sensor_readings": readings,
        "sensor_messages": _generate_messages(rng, readings),
        "logger_lines": _generate_logger_lines(rng),
        "sensors": [
            (HOT_SENSOR, 1, "wide", 200, date(2020, 1, 1)),
            (-(2**63), 1, "narrow", 1800, None),
            (2, 1, "open", 3600, date(2025, 3, 31)),
            (3, 1, "Wide", 0, date(2020, 1, 1)),
            (STUCK_SENSOR, 2, None, None, date(2020, 1, 1)),
            (5, 3, "wide", 2**31 - 1, date(2020, 1, 1)),
            (6, 404, "narrow", -5, date(2020, 1, 1)),
            (7, None, "open", 1111, date(2020, 1, 1)),
            (8, 4, "wide", 60, date(2030, 1, 1)),
        ],
        "sites": [
            (1, "Peña", "North", "Europe/Madrid", 10.0),
            (2, None, "north ", "+02:00", None),
            (3, "Peña", None, "Asia/Kolkata", 0.0),
            (4, "", "South", None, math.nan),
        ],
        "sensor_models": [
            ("wide", -50.0, 80.0, 0.0, 100.0),
            ("narrow", 0.0, 35.0, 20.0, 90.0),
            ("open", -30.0, None, None, None),
        ],
        "calibrations": [
            (
                calibration_id,
                rng.choice([HOT_SENSOR, HOT_SENSOR, 2, 3, 404]),
                _random_hour_or_none(rng, odds=5),
                *coeffs,
            )
            for calibration_id, coeffs in enumerate(
                [(1.01, 0.5), (0.98, -0.25), (None, 1.0), (1.0, math.nan), (1.1, 0.0)]
                * 24
            )
        ],
        "consumer_commits": _generate_offset_commits(Random(8)),
        "inspections": [
            (
                inspection_id,
                rng.choice([HOT_SENSOR, 2, 3, 4, 8, 404]),
                _random_hour_or_none(rng, odds=9),
                outcome,
            )
            for inspection_id, outcome in enumerate([0, 0, 1, None] * 15)
        ],
    }


def _hour(rng: Random) -> datetime:
    return FIRST_DAY + 60 * MINUTE * rng.randrange(24 * N_DAYS)


def _random_hour_or_none(rng: Random, odds: int) -> datetime | None:
    return rng.choice([None, *[_hour(rng)] * odds])


def _generate_readings(rng: Random) -> list[dict]:
    def maybe_inject(edge_cases: tuple, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    sensor_minutes = [
        (HOT_SENSOR, 10 * rng.randrange(144 * N_DAYS)) for _ in range(900)
    ]
    half_hours = range(0, 1440 * N_DAYS, 30)
    sensor_minutes += [
        (sensor_id, minute)
        for sensor_id in STEADY_SENSORS
        for minute in half_hours
        if rng.random() < 0.55
    ]
    reading_ids = rng.sample(range(2**62, 2**62 + 10**5), len(sensor_minutes))
    rows = []
    for reading_id, (sensor_id, minute) in zip(reading_ids, sensor_minutes):
        event_ts = (
            FIRST_DAY + minute * MINUTE + maybe_inject((MICRO, -MICRO), timedelta(0))
        )
        ambient_temp = (
            20 + 18 * math.sin(minute * 2 * math.pi / 1440) + rng.gauss(0, 0.7)
        )
        temperature = 21.5 if sensor_id == STUCK_SENSOR else round(ambient_temp, 1)
        row = {
            "reading_id": reading_id,
            "sensor_id": sensor_id,
            "event_ts": maybe_inject(
                (None, datetime(2000, 1, 1), datetime(1969, 12, 31, 23, 30), event_ts),
                event_ts,
            ),
            "received_ts": event_ts + rng.choice(DELAYS),
            "temperature": (
                temperature
                if sensor_id in (2, 3)
                else maybe_inject(EDGE_CASE_TEMPERATURES, temperature)
            ),
            "humidity": (
                None
                if sensor_id == 7
                else maybe_inject(
                    EDGE_CASE_HUMIDITIES, round(rng.gauss(90 - 2 * ambient_temp, 2), 1)
                )
            ),
            "pressure": maybe_inject(
                (None, 0.0, math.nan), round(rng.gauss(900, 3), 1)
            ),
            "rainfall": maybe_inject(
                (None, -1.0, math.inf), rng.choice([0.0, 0.0, 0.1, 2.3])
            ),
            "battery": maybe_inject((None,), 50),
            "rssi": maybe_inject((None,), rng.randrange(-100, -80)),
            "status": rng.choice(STATUSES),
            "props": rng.choice(PROPS),
        }
        rows += [row] * maybe_inject((2, 3), 1)
    rows += [rows[0]] * 300
    rng.shuffle(rows)
    return rows


def _generate_offset_commits(rng: Random) -> list[tuple]:
    """Generate commits with gaps, rewinds, stalls, retries, offsets far past the log end and an unknown partition."""
    rows = []
    for consumer, partition in itertools.product(("etl", "ETL", "réseau"), (0, 11, 5)):
        end_offset = 2**40 - 20
        for batch_id in range(30):
            start_offset = end_offset + rng.choice([0, 0, 0, 0, 1, 2, 17, 300, -90])
            end_offset = start_offset + rng.choice([0, 1, 30, 60])
            batch_ts = datetime(2025, 4, 2) + (batch_id - 1) * 60 * MINUTE
            for _ in range(rng.choice([1, 1, 1, 2])):
                edge_case_ranges = [
                    (start_offset, end_offset + 5),
                    (None, end_offset),
                    (start_offset, None),
                ]
                offset_range = rng.choice(
                    [*[(start_offset, end_offset)] * 8, *edge_case_ranges]
                )
                commit_ts = rng.choice([*[batch_ts] * 8, batch_ts + MICRO, None])
                rows.append((consumer, batch_id, partition, *offset_range, commit_ts))
        rows.append(
            (consumer, 30, partition, 2**63 - 9, 2**63 - 1, datetime(2025, 4, 9))
        )
    return [
        (commit_id, *row)
        for commit_id, row in zip(rng.sample(range(-999, 999), len(rows)), rows)
    ]


def _generate_messages(rng: Random, readings: list[dict]) -> list[dict]:
    """Generate messages for the last day's readings, plus unarchived readings, corrections, retries and malformed payloads."""
    messages = []
    for row in readings:
        if (
            row["received_ts"] >= datetime(2025, 4, 2)
            and row["event_ts"]
            and rng.random() < 0.9
        ):
            measurements = {
                name: row[name]
                for name in ("temperature", "humidity")
                if math.isfinite(row[name] or 0)
            }
            original = payload(
                row["reading_id"], row["sensor_id"], row["event_ts"], **measurements
            )
            variants = (
                original,
                {**original, "temperature": 36},
                {**original, "reading_id": -row["reading_id"]},
                {
                    **original,
                    "event_ts": f"{(row['event_ts'] + 330 * MINUTE).isoformat()}+05:30",
                    "via": {"hops": [1]},
                },
                {**original, "humidity": "50"},
                {**original, "event_ts": "2025-02-30T00:00:00Z"},
                {
                    "sensor": row["sensor_id"],
                    "epoch": rng.choice([-1, 0, 1743552000, 4102444801]),
                    "temp_f": 97.3,
                },
                json.dumps(original)[:-5],
                json.dumps([original]),
                b'{"status":"\xff"}',
                b"",
                None,
            )
            extra_payloads = rng.sample(variants, rng.choice([0, 0, 1, 2]))
            for value in (original, *extra_payloads):
                messages.append(
                    (row["received_ts"] + rng.randrange(2) * 400 * MINUTE, value)
                )

    def make_header(key: str, value: bytes | None) -> dict:
        return {"header_key": key, "header_value": value}

    headers = (
        None,
        [],
        [make_header("producer", b"a"), make_header("producer", b"relay")],
        [make_header("Producer", b"b")],
    )
    offsets = itertools.accumulate(
        (rng.choice([1, 1, 1, 7]) for _ in messages), initial=2**40
    )
    return [
        make_message(
            offset,
            value,
            msg_ts=msg_ts,
            msg_partition=rng.choice([0, 0, 0, 11]),
            msg_key=rng.choice([None, b"1", b"1", b"\xff"]),
            headers=rng.choice(headers),
        )
        for offset, (msg_ts, value) in zip(offsets, messages)
    ]


def _generate_logger_lines(rng: Random) -> list[tuple]:
    """Generate the lines of overlapping CSV files, including malformed lines and one header-only file."""
    header = "sensor_id,event_ts,temperature,humidity,note"

    def generate_line() -> str:
        ts = _hour(rng)
        fields = [
            rng.choice(["1", "1", "1", " 2 ", '"3"', "", "S-1", "1.0", "9" * 20]),
            rng.choice(
                [
                    *[f"{ts}"] * 5,
                    f'"{ts}"',
                    f"{ts:%d/%m/%Y %H:%M:%S}",
                    "2025-02-30 00:00:00",
                ]
            ),
            rng.choice(
                ["21", "-3.5", "17.25", "80", "-50", "80.1", "", "NaN", '"21,5"', "1e1"]
            ),
            rng.choice(["0", "100", "55.5", "61", "", "", "NA", "-999"]),
            rng.choice(
                ["", "", " plain ", '"a, ""quoted"" nöte"', '"' + "long, " * 2000 + '"']
            ),
        ]
        return rng.choice(
            [
                *[",".join(fields)] * 12,
                ",".join(fields[:3]),
                ",".join([*fields, ""]),
                "",
                header,
            ]
        )

    line_counts = {10: 500, 11: 90, 12: 0, -13: 10}
    return [
        (file_id, line_number, text)
        for file_id, n_lines in line_counts.items()
        for line_number, text in enumerate(
            [header, *(generate_line() for _ in range(n_lines))], start=1
        )
    ]
