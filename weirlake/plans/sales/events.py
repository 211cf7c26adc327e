"""The three sales message schemas and how they are parsed into a unified, typed event schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirlake.functions.payloads import to_json_object
from weirlake.functions.times import date_partition_columns, event_time
from weirlake.operators.layouts import align_to_schema
from weirlake.operators.messages import case_when, decode, parse_by_schema
from weirlake.sources.logs import Log

TOPICS = {
    "create": "sales.create.v1",
    "update": "sales.update.v1",
    "delete": "sales.delete.v1",
}

# The message fields for each action, in order, excluding the time fields.
ACTION_FIELDS = {
    "create": {
        "event_id": "string",
        "sale_id": "int",
        "client_id": "int",
        "price": "double",
        "items": "int",
    },
    "update": {
        "event_id": "string",
        "sale_id": "int",
        "changed_field": "string",
        "new_value": "string",
    },
    "delete": {"event_id": "string", "sale_id": "int", "reason": "string"},
}

# Producers send epoch seconds under either name; the first non-null field takes precedence.
TIME_FIELDS = {"timestamp": "double", "raw_timestamp_sec": "double"}

EVENT_FIELDS = {
    "event_id": "string",
    "sale_id": "bigint",
    "client_id": "bigint",
    "price": "double",
    "items": "int",
    "changed_field": "string",
    "new_value": "string",
    "reason": "string",
    "event_type": "string",
    "timestamp": "timestamp_ntz",
}
DAY_FIELDS = {"year": "int", "month": "int", "day": "int"}
TRUSTED_FIELDS = {**EVENT_FIELDS, **DAY_FIELDS}
UNIFIED_FIELDS = {**TRUSTED_FIELDS, "raw_payload": "string"}
RAW_FIELDS = {
    "event_id": "string",
    "sale_id": "bigint",
    "event_type": "string",
    "payload": "string",
    "timestamp": "timestamp_ntz",
    **DAY_FIELDS,
}


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def with_event_day(events: DataFrame, timestamp_column: str = "timestamp") -> DataFrame:
    return events.withColumns(date_partition_columns(F.col(timestamp_column)))


def event_day() -> Column:
    """Build the event date from the year, month and day partition columns."""
    return F.make_date(*DAY_FIELDS).alias("event_day")


def parse_events(
    messages: DataFrame,
    action: Column,
    actions: Sequence[str] = tuple(TOPICS),
    strict: bool = True,
) -> DataFrame:
    """Parse decoded messages, adding the given actions' fields, `event_type`, `epoch_seconds` and event time."""
    schemas = {name: {**ACTION_FIELDS[name], **TIME_FIELDS} for name in actions}
    parsed = parse_by_schema(
        messages.withColumn("action", action), F.col("action"), schemas, strict
    )
    epoch_seconds = F.coalesce(*TIME_FIELDS)
    typed_events = parsed.withColumns(
        {
            **{
                name: F.col(name).cast("long")
                for name in ("sale_id", "client_id")
                if name in parsed.columns
            },
            "event_type": case_when(
                F.col("action"), {name: name.upper() for name in actions}
            ),
            "epoch_seconds": epoch_seconds,
            "timestamp": event_time(epoch_seconds),
        }
    )
    payload = case_when(F.col("action"), {name: _payload(name) for name in actions})
    return with_event_day(typed_events).withColumn("raw_payload", payload)


def _payload(action: str) -> Column:
    return to_json_object(
        {
            **{name: F.col(name) for name in ACTION_FIELDS[action]},
            "timestamp": F.col("epoch_seconds"),
        }
    )


def redact_client_id(payload: Column) -> Column:
    return F.regexp_replace(payload, ',"client_id":-?[0-9]+', ',"client_id":null')


def to_typed_events(
    envelopes: DataFrame, topics: Mapping[str, str] = TOPICS
) -> DataFrame:
    """One event per message of the topics, with its envelope. A malformed message fails the job.

    A message without a value is a tombstone and is skipped. `raw_payload` is rebuilt from the typed
    fields, and costs nothing where it is not selected.
    """
    messages = decode(
        envelopes.filter(
            F.col("topic").isin(*topics.values()) & F.col("value").isNotNull()
        )
    )
    action = case_when(F.col("topic"), {topic: name for name, topic in topics.items()})
    return parse_events(messages, action, tuple(topics))


def read_events(log: Log, topics: Mapping[str, str] = TOPICS) -> DataFrame:
    """Read the events currently in the log as a batch."""
    return to_typed_events(log.read(topics.values()), topics)


def stream_events(log: Log, topics: Mapping[str, str] = TOPICS) -> DataFrame:
    """Read the log's events as a stream."""
    return to_typed_events(log.stream(topics.values()), topics)


def topics_for_action(
    action: str, topics: Mapping[str, str] = TOPICS
) -> dict[str, str]:
    """Return the topic mapping for a single action."""
    return {action: topics[action]}


def to_unified_schema(events: DataFrame) -> DataFrame:
    """Align events of any type to the unified schema that feeds the raw and trusted tables."""
    return align_to_schema(events, UNIFIED_FIELDS)


def raw_rows(events: DataFrame) -> DataFrame:
    return events.withColumnRenamed("raw_payload", "payload").select(*RAW_FIELDS)


def trusted_rows(events: DataFrame) -> DataFrame:
    return events.select(*TRUSTED_FIELDS)


def bookings(events: DataFrame) -> DataFrame:
    """Return the CREATE events, deduplicated to remove redeliveries."""
    return events.filter(is_type("CREATE")).select(*EVENT_FIELDS).distinct()


def purchases(events: DataFrame) -> DataFrame:
    """Return the CREATE events with a non-null client ID and timestamp. Supports streaming."""
    return events.filter(
        is_type("CREATE")
        & F.col("client_id").isNotNull()
        & F.col("timestamp").isNotNull()
    )


def in_event_partitions(events: DataFrame) -> Column:
    """Build a filter matching the day partitions that `events` belong to, including the null partition.

    Dates are collected as epoch days because a timestamp sent in milliseconds exceeds Python's maximum year.
    """
    epoch_day = F.unix_date(event_day())
    event_days = {row[0] for row in events.select(epoch_day).distinct().collect()}
    return F.when(epoch_day.isNull(), None in event_days).otherwise(
        epoch_day.isin(event_days - {None})
    )
