"""Split CSV lines and parse their fields, returning null instead of raising on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r' *+"(?:[^"]++|"")*+" *+'
_UNQUOTED_FIELD_PATTERN = r'(?! *+")[^,]*+'
_FIELD_AND_COMMA_PATTERN = f"({_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN}),"

_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def split_fields(line: Column) -> Column:
    """Split a line with RFC 4180 quoting into unquoted, trimmed fields; return null if the quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    plain_fields = F.transform(F.split(line, ",", -1), lambda field: F.trim(field))
    quoted_fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_AND_COMMA_PATTERN)), _unquote
    )
    return F.when(~line.contains('"'), plain_fields).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_AND_COMMA_PATTERN})++\z"), quoted_fields
    )


def parse_integer(field: Column) -> Column:
    return F.when(field.rlike(r"\A[+-]?\d+\z"), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Parse a number such as ``21`` or ``-3.5``; return null for exponents, ``NaN`` and non-numeric text."""
    return F.when(field.rlike(r"\A-?\d+(\.\d+)?\z"), field.try_cast("double"))


def parse_local_number(field: Column) -> Column:
    """Parse a number with either a period or a comma as the decimal separator."""
    return parse_number(F.replace(field, F.lit(","), F.lit(".")))


def parse_time(field: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp; return null if it is invalid."""
    return F.when(
        field.rlike(rf"\A\d{{4}}-\d\d-\d\d {_TIME_PATTERN}\z"),
        field.try_cast("timestamp_ntz"),
    )


def parse_local_time(field: Column) -> Column:
    """Parse a timestamp whose date is formatted as either ``yyyy-MM-dd`` or ``dd/MM/yyyy``."""
    return parse_time(F.regexp_replace(field, r"\A(\d\d)/(\d\d)/(\d{4}) ", "$3-$2-$1 "))


def _unquote(field: Column) -> Column:
    field = F.trim(field)
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), F.trim(unescaped)).otherwise(field)
