"""Producer jobs that publish pending client events from the outbox."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.payloads import join_json_keys
from weirlake.functions.times import epoch_seconds
from weirlake.operators.messages import decode, encode, parse_lenient
from weirlake.plans.clients.ingest import ingest_onto_snapshot
from weirlake.plans.clients.records import EXPORT_RUN_TIME, TOPICS
from weirlake.sources.exports import exported_table
from weirlake.sources.logs import FileLog, Log
from weirlake.storage.scratch import new_scratch_path

# JSON payload keys for each action, in serialization order.
MESSAGE_KEYS = {
    "create": ("event_id", "client_id", "name", "email", "timestamp"),
    "update": ("event_id", "client_id", "changed_field", "new_value", "timestamp"),
    "delete": ("event_id", "client_id", "reason", "timestamp"),
}

_SENT_FIELDS = {
    "event_id": "string",
    "client_id": "bigint",
    "name": "string",
    "email": "string",
    "changed_field": "string",
    "new_value": "string",
    "reason": "string",
    "timestamp": "double",
}


def publish_clients(
    outbox: DataFrame, log: Log, topics: Mapping[str, str] = TOPICS
) -> None:
    """Publish each outbox row to its action's topic without normalizing values. Unknown actions are skipped."""
    events = outbox.withColumn("timestamp", epoch_seconds(F.col("occurred_at")))
    log.publish(encode(events, F.col("event_action"), topics, MESSAGE_KEYS))


def _publish_outbox(spark: SparkSession, data_dir: str) -> FileLog:
    log = FileLog(spark, new_scratch_path(spark))
    publish_clients(exported_table(spark, data_dir, "client_outbox"), log)
    return log


def publish_client_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the client outbox and read back each message with its JSON keys and parsed fields."""
    messages = parse_lenient(
        decode(_publish_outbox(spark, data_dir).read()), _SENT_FIELDS
    )
    result = messages.select(
        "topic",
        "key",
        "value",
        join_json_keys(F.col("value")).alias("json_keys"),
        *_SENT_FIELDS
    )
    return result.withColumnRenamed("timestamp", "event_timestamp")


def clients_outbox_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the client outbox, ingest the messages and return the updated snapshot."""
    snapshot = exported_table(spark, data_dir, "client_snapshot")
    return ingest_onto_snapshot(
        _publish_outbox(spark, data_dir), snapshot, EXPORT_RUN_TIME
    )
