"""Conversion between broker envelopes and typed columns. All functions also support streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirlake.functions.payloads import (
    Fields,
    is_json_object,
    is_well_typed,
    to_json_object,
    parse_json_object,
)
from weirlake.functions.text import decode_utf8

NOT_JSON = "not_json"
WRONG_TYPE = "wrong_type"


def case_when(selector: Column, cases: Mapping[str, Column | str]) -> Column:
    """Build a CASE expression that maps `selector` to its value in `cases`, or null if none matches."""
    (name, first_value), *remaining_cases = cases.items()
    expr = F.when(selector == name, first_value)
    for name, value in remaining_cases:
        expr = expr.when(selector == name, value)
    return expr


def unpack_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once per row.

    Catalyst inlines projected expressions into filters during predicate pushdown, which would parse each
    message several times. Filters on a generator's output are not pushed down, so `inline` avoids this.
    """
    return df.select("*", F.inline(F.array(struct)))


def decode(envelopes: DataFrame) -> DataFrame:
    """Decode key and value as UTF-8, and rename `timestamp` to `broker_time` to avoid clashing with payload fields."""
    decoded = envelopes.withColumns(
        {name: decode_utf8(F.col(name)) for name in ("key", "value")}
    )
    return decoded.withColumnRenamed("timestamp", "broker_time")


def parse_lenient(
    messages: DataFrame, fields: Fields, json_col: str = "value"
) -> DataFrame:
    """Parse `fields` into columns. Mistyped fields are null; all are null if the payload is not a JSON object."""
    parsed = F.col("_parsed")
    values = F.when(
        is_json_object(F.col(json_col), parsed),
        F.struct(*(parsed[name].alias(name) for name in fields)),
    )
    return unpack_struct(
        messages.withColumn("_parsed", parse_json_object(F.col(json_col), fields)),
        values,
    ).drop("_parsed")


def parse_by_schema(
    messages: DataFrame,
    schema_name: Column,
    schemas: Mapping[str, Fields],
    strict: bool = True,
) -> DataFrame:
    """Parse each message with the schema selected by `schema_name`, in one pass over all topics.

    Adds the fields of all schemas, with nulls for those outside a message's own schema. If `strict`, a
    message that is not a JSON object or has a mistyped field fails the job; otherwise the error type is
    recorded in a `defect` column.
    """
    payload = F.col("value")
    temp_cols = {name: f"_parsed_{index}" for index, name in enumerate(schemas)}
    parsed = {name: F.col(column) for name, column in temp_cols.items()}
    parsed_messages = messages.withColumns(
        {
            temp_cols[name]: F.when(
                schema_name == name, parse_json_object(payload, fields)
            )
            for name, fields in schemas.items()
        }
    )
    errors_by_schema = {
        name: F.when(~is_json_object(payload, result), NOT_JSON).when(
            ~is_well_typed(result), WRONG_TYPE
        )
        for name, result in parsed.items()
    }
    error_type = case_when(schema_name, errors_by_schema)
    values = [
        F.coalesce(
            *(
                parsed[name][field]
                for name, fields in schemas.items()
                if field in fields
            )
        ).alias(field)
        for field in dict.fromkeys(
            field for fields in schemas.values() for field in fields
        )
    ]
    if strict:
        error_message = F.concat(
            F.format_string("malformed message (%s)", error_type),
            _message_position(messages),
        )
        result = F.when(error_type.isNull(), F.struct(*values)).otherwise(
            F.raise_error(error_message)
        )
    else:
        result = F.struct(*values, error_type.alias("defect"))
    return unpack_struct(parsed_messages, result).drop(*temp_cols.values())


def _message_position(messages: DataFrame) -> Column:
    """Format the topic, partition and offset for error messages. The payload is omitted as it may contain PII."""
    if "log_offset" not in messages.columns:
        return F.lit("")
    return F.format_string(
        " on %s, partition %d, offset %d", "topic", "partition_no", "log_offset"
    )


def encode(
    df: DataFrame,
    action: Column,
    topics: Mapping[str, str],
    payload_cols: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Encode each row whose action has a topic as a JSON message with a null key and that action's columns."""
    payloads = {
        name: to_json_object({column: F.col(column) for column in payload_cols[name]})
        for name in topics
    }
    return df.filter(action.isin(list(topics))).select(
        case_when(action, topics).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        case_when(action, payloads).cast("binary").alias("value"),
    )
