"""Date and time arithmetic on ``timestamp_ntz`` columns that store UTC.

Spark's ``date_trunc``, ``timestampdiff`` and casts to ``timestamp`` depend on the session time
zone. These expressions avoid them, so results are independent of the session configuration.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

ISO_TIME_WITH_ZONE_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
# Normalize other ISO 8601 variants (no separators, no seconds, decimal comma) to the format above.
_OTHER_ISO_FORMS = {
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)": "$1-$2-$3T$4:$5:$6",
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)([Z+-])": "$1-$2-$3T$4:$5:00$6",
    r"\A(.{10}T\d\d:\d\d)([Z+-])": "$1:00$2",
    r"\A(.{19}),": "$1.",
}

# IANA time zone IDs that Spark accepts but the JVM omits from its list of available zones.
UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be in UTC already."""
    return (
        moment if moment.tzinfo is None else moment.astimezone(UTC).replace(tzinfo=None)
    )


def time_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds with microsecond precision."""
    return _to_decimal_seconds(interval).cast("double")


def seconds_between(start: Column, end: Column) -> Column:
    return to_seconds(end - start)


def to_instant(time: Column) -> Column:
    """Convert ``time`` to the equivalent ``timestamp``, the only type that watermarks and Kafka accept."""
    return F.timestamp_seconds(_to_decimal_seconds(time - time_literal(EPOCH)))


def from_instant(instant: Column) -> Column:
    return from_epoch(F.unix_micros(instant), MICROSECOND)


def epoch_micros(time: Column) -> Column:
    return F.unix_micros(to_instant(time))


def from_epoch(count: Column, unit: timedelta) -> Column:
    """Return the timestamp ``count`` units after the Unix epoch."""
    return time_literal(EPOCH) + count * F.lit(unit)


def truncate_to_day(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    return truncate_to_day(time) + F.hour(time) * F.lit(HOUR)


def to_epoch_hours(time: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(time.cast("date")).cast("bigint") * 24 + F.hour(time)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset to UTC; return null if it is invalid or has no zone."""
    rewritten = text
    for pattern, normalized in _OTHER_ISO_FORMS.items():
        rewritten = F.regexp_replace(rewritten, pattern, normalized)
    normalized = F.when(text.rlike(ISO_TIME_WITH_ZONE_PATTERN), text).otherwise(
        F.regexp_extract(rewritten, ISO_TIME_WITH_ZONE_PATTERN, 0)
    )
    return from_instant(normalized.try_cast("timestamp_ltz"))


def valid_zone_or_null(spark: SparkSession, zone: Column) -> Column:
    """Return ``zone`` if it exactly matches an IANA ID, otherwise null. An unknown zone would fail the Spark job."""
    jvm_zone_ids = spark._jvm.java.lang.String.join(
        ",", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    valid_zone_ids = sorted(
        {name for name in jvm_zone_ids if not name.startswith("SystemV/")}.union(
            UNLISTED_ZONES
        )
    )
    return F.when(
        F.array_contains(F.split(F.lit(",".join(valid_zone_ids)), ","), zone), zone
    )


def to_local_time(time: Column, zone: Column) -> Column:
    """Convert UTC to local time in ``zone``, accounting for daylight saving; return null if ``zone`` is null."""
    return F.convert_timezone(F.lit("UTC"), zone, time)


def _to_decimal_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)")
