"""Client message schemas and the transformations that produce raw, dead-letter and processed rows."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.payloads import Fields
from weirlake.functions.text import (
    is_email,
    is_non_empty,
    normalize_email,
    normalize_name,
)
from weirlake.functions.times import instant_literal, padded_date_partition_columns
from weirlake.operators.merges import latest_per_key
from weirlake.operators.messages import decode, parse_lenient
from weirlake.operators.rules import Rule, accepted, filter_rejected, validate
from weirlake.sources.exports import exported_log

TOPICS = {
    "create": "clients.create.v1",
    "update": "clients.update.v1",
    "delete": "clients.delete.v1",
}
TOPIC_PATTERN = re.compile(r"clients\.(create|update|delete)\.v1")

# Payload fields parsed from every client topic.
MESSAGE_FIELDS = {
    "event_id": "string",
    "client_id": "int",
    "name": "string",
    "email": "string",
    "timestamp": "double",
}

_IDENTITY_FIELDS = {
    "event_id": "string",
    "client_id": "bigint",
    "name": "string",
    "email": "string",
}
_DAY_FIELDS = {"year": "string", "month": "string", "day": "string"}
_LINEAGE_FIELDS = {"processed_at": "timestamp", "source_topic": "string"}
_ENVELOPE_FIELDS = {
    "source_topic": "string",
    "key": "string",
    "value": "string",
    "kafka_timestamp": "timestamp",
}

RAW_FIELDS = {
    **_ENVELOPE_FIELDS,
    **_IDENTITY_FIELDS,
    "event_timestamp": "double",
    "ingest_ts": "timestamp",
    **_DAY_FIELDS,
}
DEAD_LETTER_FIELDS = {
    **_IDENTITY_FIELDS,
    "value": "string",
    "invalid_reason": "string",
    **_LINEAGE_FIELDS,
    **_DAY_FIELDS,
}
PROCESSED_FIELDS = {
    **_IDENTITY_FIELDS,
    "event_timestamp": "double",
    **_LINEAGE_FIELDS,
    **_DAY_FIELDS,
}

# Columns whose values do not change when an event is reprocessed.
EVENT_COLUMNS = (
    "event_id",
    "client_id",
    "name",
    "email",
    "event_timestamp",
    "source_topic",
)

# Order by processing time, then event time. The remaining columns are tie-breakers.
RECENCY_ORDER = (
    "processed_at",
    "event_timestamp",
    "event_id",
    "name",
    "email",
    "source_topic",
)

# Runs on a data directory use this fixed timestamp instead of wall-clock time so they are reproducible.
EXPORT_RUN_TIME = datetime(2024, 2, 1, tzinfo=UTC)


def decode_messages(envelopes: DataFrame) -> DataFrame:
    return decode(envelopes).withColumnsRenamed(
        {"topic": "source_topic", "broker_time": "kafka_timestamp"}
    )


def parse_messages(envelopes: DataFrame, fields: Fields = MESSAGE_FIELDS) -> DataFrame:
    """Decode each message and extract the fields that can be parsed, without failing on malformed payloads."""
    return parse_values(decode_messages(envelopes), fields)


def parse_values(messages: DataFrame, fields: Fields = MESSAGE_FIELDS) -> DataFrame:
    parsed_df = parse_lenient(messages, fields).withColumnRenamed(
        "timestamp", "event_timestamp"
    )
    return parsed_df.withColumn("client_id", F.col("client_id").cast("long"))


def normalize(messages: DataFrame) -> DataFrame:
    """Add `clean_name` and `clean_email`, preserving the original columns for the dead-letter zone."""
    return messages.withColumns(
        {
            "clean_name": normalize_name(F.col("name")),
            "clean_email": normalize_email(F.col("email")),
        }
    )


def client_rules(require_email: bool = False) -> list[Rule]:
    """Return the ordered validation rules for normalized messages. Updates and deletes have no name, so they fail."""
    return [
        Rule("invalid_email", is_email(F.col("clean_email")), null_fails=require_email),
        Rule("invalid_client_id", F.col("client_id").isNotNull()),
        Rule("invalid_name", is_non_empty(F.col("clean_name"))),
    ]


def check(messages: DataFrame, require_email: bool = False) -> DataFrame:
    """Normalize and validate parsed messages, adding `invalid_reason`."""
    return validate(normalize(messages), client_rules(require_email))


def with_day_partition(
    df: DataFrame, timestamp_column: str = "processed_at"
) -> DataFrame:
    return df.withColumns(padded_date_partition_columns(F.col(timestamp_column)))


def stamp(
    df: DataFrame, run_time: datetime | Column, timestamp_column: str = "processed_at"
) -> DataFrame:
    """Add a constant or per-row run timestamp and its year, month and day partition columns."""
    timestamp = (
        instant_literal(run_time) if isinstance(run_time, datetime) else run_time
    )
    return with_day_partition(
        df.withColumn(timestamp_column, timestamp), timestamp_column
    )


def to_raw_rows(messages: DataFrame, run_time: datetime | Column) -> DataFrame:
    return stamp(messages, run_time, "ingest_ts").select(*RAW_FIELDS)


def to_dead_letter_rows(
    validated_df: DataFrame, run_time: datetime | Column
) -> DataFrame:
    return stamp(filter_rejected(validated_df), run_time).select(*DEAD_LETTER_FIELDS)


def to_processed_rows(
    validated_df: DataFrame, run_time: datetime | Column
) -> DataFrame:
    clean_df = accepted(validated_df).withColumns(
        {"name": F.col("clean_name"), "email": F.col("clean_email")}
    )
    return stamp(clean_df, run_time).select(*PROCESSED_FIELDS)


def get_latest_records(processed_df: DataFrame) -> DataFrame:
    return latest_per_key(processed_df, ["client_id"], RECENCY_ORDER)


def read_exported_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the client topic messages in a data directory."""
    return parse_messages(
        exported_log(spark, data_dir, "client_log").read(TOPIC_PATTERN)
    )


def exported_processed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid client messages in a data directory, with normalized names and emails."""
    return to_processed_rows(
        check(read_exported_messages(spark, data_dir)), EXPORT_RUN_TIME
    )
