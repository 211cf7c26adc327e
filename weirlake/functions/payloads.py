"""Parse, validate and serialize JSON message payloads."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Fields = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

# Randomize the field name so that a payload cannot spoof the end marker.
_END_MARKER_FIELD = f"__end_{uuid.uuid4().hex[-12:]}"
_CORRUPT_RECORD_FIELD = "__corrupt_record"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE_PATTERN = r"[ \t\r\n]*"
# The closing quote is optional to avoid rescanning a truncated string from each of its escaped quotes.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def to_ddl(fields: Fields) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def _append_end_marker(payload: Column) -> Column:
    """Append a sentinel field to the JSON object to detect trailing content.

    Spark's parser stops at the brace that closes the first value and ignores what follows. It
    reaches the sentinel only if that brace ends the payload.
    """
    suffix = f',"{_END_MARKER_FIELD}":true}}'
    # Fast path for typical payloads: dropping the last byte is much cheaper than a full regex scan.
    without_last_byte = F.substring(
        payload.cast("binary"), F.lit(1), F.octet_length(payload) - 1
    ).cast("string")
    return F.when(
        payload.endswith("}"), F.concat(without_last_byte, F.lit(suffix))
    ).otherwise(F.regexp_replace(payload, rf"\}}{_WHITESPACE_PATTERN}\z", suffix))


def _is_empty_object(payload: Column) -> Column:
    return payload.isNotNull() & payload.rlike(
        rf"\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z"
    )


def parse_json_object(payload: Column, fields: Fields) -> Column:
    """Parse a JSON object into a struct of the declared fields, with null for missing or mistyped values.

    Check `is_json_object` before using any field, and `is_well_typed` to distinguish type mismatches
    from missing fields. For duplicate keys, the last value of the correct type is used.
    """
    schema = to_ddl(
        {**fields, _END_MARKER_FIELD: "boolean", _CORRUPT_RECORD_FIELD: "string"}
    )
    return F.from_json(
        _append_end_marker(payload),
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD},
    )


def is_json_object(payload: Column, parsed: Column) -> Column:
    """Check whether a payload parsed by `parse_json_object` is exactly one valid JSON object; never null."""
    # Spark treats a malformed string as a type mismatch and keeps parsing, so recheck the syntax of corrupt records.
    has_valid_syntax = (
        parsed[_CORRUPT_RECORD_FIELD].isNull() | F.json_object_keys(payload).isNotNull()
    )
    return (
        parsed[_END_MARKER_FIELD].isNotNull() & has_valid_syntax
    ) | _is_empty_object(payload)


def is_well_typed(parsed: Column) -> Column:
    """Check whether every declared field present in a parsed object is null or matches its declared type."""
    return parsed[_END_MARKER_FIELD].isNull() | parsed[_CORRUPT_RECORD_FIELD].isNull()


def variant_string_or_null(variant: Column) -> Column:
    """Return the value of a VARIANT field if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def parse_tagged_fields(payload: Column) -> Column:
    """Parse the top-level fields of any JSON object into key-value entries for `field_types`.

    The string "12" and the number 12 are indistinguishable when parsed as strings, so every JSON
    string is first tagged with a leading apostrophe.
    """
    tagged_payload = F.regexp_replace(payload, _JSON_STRING_PATTERN, "\"'$1")
    return F.map_entries(
        F.from_json(
            _append_end_marker(tagged_payload),
            "map<string,string>",
            _STRICT_JSON_OPTIONS,
        )
    )


def field_types(payload: Column, tagged_fields: Column) -> Column:
    """Return an array of (name, json_type) in payload order; null unless the payload is exactly one JSON object."""

    def infer_field_type(field: Column) -> Column:
        value = field["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith("'"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
            .otherwise("number")
        )
        return F.struct(
            F.substr(field["key"], F.lit(2)).alias("name"), json_type.alias("json_type")
        )

    has_end_marker = (
        F.try_element_at(tagged_fields, F.lit(-1))["key"] == _END_MARKER_FIELD
    )
    inferred_types = F.transform(
        F.slice(tagged_fields, 1, F.size(tagged_fields) - 1), infer_field_type
    )
    return F.when(has_end_marker, inferred_types).when(
        _is_empty_object(payload), F.array()
    )


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize the fields as a JSON object, preserving key order and null values."""
    columns = [value.alias(name) for name, value in fields.items()]
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def join_json_keys(payload: Column) -> Column:
    """Return the keys of a JSON object as a comma-separated string, in payload order."""
    return F.array_join(F.json_object_keys(payload), ",")
