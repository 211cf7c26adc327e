"""Entry points that run each stage of the sales job in isolation, for debugging."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from weirlake.operators.layouts import union_all
from weirlake.plans.sales.events import (
    ACTION_FIELDS,
    EVENT_FIELDS,
    TOPICS,
    topics_for_action,
    read_events,
    stream_events,
    to_unified_schema,
)
from weirlake.plans.sales.ingest import VIEW_NAME, ingest_into_scratch_lake, start_sales
from weirlake.plans.sales.lake import SalesLake, scratch_database
from weirlake.sources.exports import exported_log
from weirlake.sources.logs import POSITION_FIELDS
from weirlake.storage.scratch import new_scratch_path
from weirlake.storage.zones import DAY_COLUMNS
from weirlake.streaming.batches import drain_to_parquet, stop_when_idle

_FIELDS = [name for name in EVENT_FIELDS if name not in ("event_type", "timestamp")]


def _read_exported_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(exported_log(spark, data_dir, "sale_log"))


def _streamed_topic(spark: SparkSession, data_dir: str, action: str) -> DataFrame:
    events = stream_events(
        exported_log(spark, data_dir, "sale_log"), topics_for_action(action)
    )
    return drain_to_parquet(events.select(*ACTION_FIELDS[action], "epoch_seconds"))


def streamed_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the create topic and return its typed events."""
    return _streamed_topic(spark, data_dir, "create")


def streamed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the update topic and return its typed events. A numeric `new_value` is read as a string."""
    return _streamed_topic(spark, data_dir, "update")


def streamed_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delete topic and return its typed events."""
    return _streamed_topic(spark, data_dir, "delete")


def strictly_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's log position and parsed fields. Missing fields are null; type mismatches raise."""
    return _read_exported_events(spark, data_dir).select(
        *POSITION_FIELDS, *_FIELDS, "epoch_seconds"
    )


def aligned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three event types in a unified schema, padded with nulls and tagged with `event_type`."""
    return to_unified_schema(_read_exported_events(spark, data_dir)).select(
        *_FIELDS, "event_type"
    )


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's epoch seconds and its timestamp truncated to milliseconds."""
    return _read_exported_events(spark, data_dir).select(
        *POSITION_FIELDS, "epoch_seconds", "timestamp"
    )


def event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's date partition values."""
    return _read_exported_events(spark, data_dir).select(
        *POSITION_FIELDS, "timestamp", *DAY_COLUMNS
    )


def rebuilt_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload that the raw table stores for each message."""
    return _read_exported_events(spark, data_dir).select(
        *POSITION_FIELDS, "raw_payload"
    )


def union_of_topic_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the `all_sales` view as a union of per-topic streams, as topics on separate brokers would need."""
    log = exported_log(spark, data_dir, "sale_log")
    union_all(
        to_unified_schema(stream_events(log, topics_for_action(action)))
        for action in TOPICS
    ).createOrReplaceTempView(VIEW_NAME)
    return drain_to_parquet(spark.table(VIEW_NAME))


def stored_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw and trusted tables from a single stream and return their daily row counts."""
    return ingest_into_scratch_lake(
        exported_log(spark, data_dir, "sale_log")
    ).rows_per_day()


def continuously_stored_events(
    spark: SparkSession,
    data_dir: str,
    trigger_interval: timedelta = timedelta(milliseconds=200),
) -> DataFrame:
    """Run the job with a processing-time trigger, stop and restart it, and return the trusted table."""
    lake = SalesLake.set_up(scratch_database(spark))
    checkpoint = new_scratch_path(spark)
    for _ in range(2):
        stop_when_idle(
            start_sales(
                exported_log(spark, data_dir, "sale_log"),
                lake,
                checkpoint,
                trigger_interval,
            )
        )
    return lake.trusted.read()
