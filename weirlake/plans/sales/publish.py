"""Producer that publishes pending sales events from the outbox as messages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.payloads import join_json_keys
from weirlake.functions.times import epoch_seconds
from weirlake.operators.messages import decode, encode, parse_lenient
from weirlake.plans.sales.events import ACTION_FIELDS, TOPICS
from weirlake.plans.sales.ingest import ingest_into_scratch_lake
from weirlake.sources.exports import exported_table
from weirlake.sources.logs import FileLog, Log
from weirlake.storage.scratch import new_scratch_path

MESSAGE_KEYS = {
    action: (*fields, "timestamp") for action, fields in ACTION_FIELDS.items()
}

_SENT_FIELDS = {
    "event_id": "string",
    "sale_id": "bigint",
    "client_id": "bigint",
    "price": "double",
    "items": "int",
    "changed_field": "string",
    "new_value": "double",
    "reason": "string",
    "timestamp": "double",
}


def publish_sales(
    outbox: DataFrame, log: Log, topics: Mapping[str, str] = TOPICS
) -> None:
    """Publish each outbox row to its action's topic without validation. Actions with no topic are skipped."""
    events = outbox.withColumn("timestamp", epoch_seconds(F.col("occurred_at")))
    log.publish(encode(events, F.col("event_action"), topics, MESSAGE_KEYS))


def _publish_outbox(spark: SparkSession, data_dir: str) -> FileLog:
    log = FileLog(spark, new_scratch_path(spark))
    publish_sales(exported_table(spark, data_dir, "sale_outbox"), log)
    return log


def publish_sales_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sale outbox and read back each message with its JSON keys and parsed fields."""
    messages = parse_lenient(
        decode(_publish_outbox(spark, data_dir).read()), _SENT_FIELDS
    )
    selected = messages.select(
        "topic",
        "key",
        "value",
        join_json_keys(F.col("value")).alias("json_keys"),
        *_SENT_FIELDS
    )
    return selected.withColumnRenamed("timestamp", "event_timestamp")


def sales_outbox_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sale outbox, ingest the messages with the sales job and return the trusted table."""
    return ingest_into_scratch_lake(_publish_outbox(spark, data_dir)).trusted.read()
