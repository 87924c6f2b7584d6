"""Strict JSON parsing built on ``from_json``, which is too permissive on its own.

Keys are case-sensitive, and duplicate keys resolve to the last value. When types are not known in
advance, values are read as *tagged text*: their raw JSON, except that strings are unquoted and
prefixed with a space. This distinguishes ``"1"`` from ``1``, both of which Spark would read as ``1``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from fleetgauge.functions.evaluation import all_of, let

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_END_SENTINEL = "_end_of_document"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+"'


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse the numeric and string fields in ``schema``; null unless ``text`` is one complete object with matching types."""

    def cast_to_schema(tagged: Column) -> Column:
        values = {
            field.name: cast_tagged(tagged[field.name], field.dataType)
            for field in schema
        }
        types_match = all_of(
            tagged[name].isNull() | value.isNotNull() for name, value in values.items()
        )
        fields = F.struct(
            *(value.alias(name) for name, value in values.items()),
            tagged[_END_SENTINEL].alias(_END_SENTINEL),
        )
        return F.when(tagged.isNotNull() & types_match, fields)

    # Typed parsing is much faster, but fails on a type mismatch even if a later duplicate key overrides the value.
    fast_path = _parse_strict(
        text, StructType([*schema]).add(_END_SENTINEL, StringType())
    )
    return F.coalesce(fast_path, let(parse_tagged(text, schema.names), cast_to_schema))


def parse_tagged(text: Column, field_names: Iterable[str]) -> Column:
    """Extract ``field_names`` as tagged text; return null unless ``text`` is one complete JSON object."""
    fields = [StructField(name, StringType()) for name in (*field_names, _END_SENTINEL)]
    return _parse_strict(_tag_strings(text), StructType(fields))


def parse_tagged_entries(text: Column) -> Column:
    """Like :func:`parse_tagged`, but return all top-level fields as ``array<struct<key, value>>``."""

    def deduplicate_keys(fields: Column) -> Column:
        keys = F.map_keys(fields)
        entries = F.map_entries(fields)

        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            )

        has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
            entries
        )

    return let(
        _parse_strict(_tag_strings(text), MapType(StringType(), StringType())),
        deduplicate_keys,
    )


def json_type(tagged: Column) -> Column:
    return (
        F.when(tagged.isNull(), "null")
        .when(tagged.startswith(" "), "string")
        .when(tagged.startswith("["), "array")
        .when(tagged.startswith("{"), "object")
        .when(tagged.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def cast_tagged(tagged: Column, data_type: DataType) -> Column:
    """Cast tagged text to a string, date, integer, number or an array of these.

    Return null if the JSON type does not match. ``1.0`` is not accepted as an integer.
    """
    if isinstance(data_type, StringType | DateType):
        return F.when(
            tagged.startswith(" "), F.substr(tagged, F.lit(2)).try_cast(data_type)
        )
    if isinstance(data_type, ArrayType):
        items = F.transform(
            F.from_json(tagged, "array<string>"),
            lambda item: cast_tagged(item, data_type.elementType),
        )
        return F.when(
            tagged.startswith("["),
            let(items, lambda values: F.when(F.forall(values, F.isnotnull), values)),
        )
    if isinstance(data_type, IntegralType):
        return F.when(tagged.rlike(r"\A-?\d+\z"), tagged.try_cast(data_type))
    return F.when(~tagged.startswith(" "), tagged.try_cast(data_type))


def _tag_strings(text: Column) -> Column:
    """Prefix every string value with a space. For keys, the space goes after the colon, where it is ignored."""
    return F.regexp_replace(
        text, rf'("{_STRING_BODY_PATTERN}\s*+:)|(")({_STRING_BODY_PATTERN})', "$1$2 $3"
    )


def _parse_strict(text: Column, document_type: DataType) -> Column:
    """Parse ``text`` as a single JSON value, rejecting input with trailing content.

    ``from_json`` stops reading after one value, so the text is wrapped in an array and followed by a
    sentinel. The sentinel is the second element only if the text contains exactly one value.
    """
    wrapper_schema = StructType(
        [
            StructField("items", ArrayType(document_type)),
            StructField("error", StringType()),
        ]
    )

    def parse(value: Column) -> Column:
        sentinel = F.xxhash64(value).cast("string")
        wrapped_json = F.concat(
            F.lit('{"items":['),
            value,
            F.lit(f',{{"{_END_SENTINEL}":"'),
            sentinel,
            F.lit('"}]}'),
        )

        def extract_document(parsed: Column) -> Column:
            items = parsed["items"]
            return F.when(
                parsed["error"].isNull() & (F.get(items, 1)[_END_SENTINEL] == sentinel),
                F.get(items, 0),
            )

        return let(
            F.from_json(wrapped_json, wrapper_schema, _JSON_OPTIONS), extract_document
        )

    return let(text, parse)
