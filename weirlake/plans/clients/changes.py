"""Jobs that require per-client event ordering, which the unkeyed topics don't guarantee."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.text import is_email, is_non_empty, decode_utf8
from weirlake.operators.messages import case_when, parse_lenient
from weirlake.operators.rules import REASON
from weirlake.operators.running import count_before, following, with_running_measures
from weirlake.operators.skew import find_hot_keys
from weirlake.plans.clients.records import (
    MESSAGE_FIELDS,
    TOPIC_PATTERN,
    TOPICS,
    check,
    parse_messages,
)
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_log, exported_table
from weirlake.sources.logs import FileLog, Log
from weirlake.storage.scratch import (
    materialize,
    new_scratch_path,
    create_scratch_snapshot,
)
from weirlake.storage.snapshots import Snapshot
from weirlake.streaming.tables import quarantine_envelopes

CHANGE_FIELDS = {**MESSAGE_FIELDS, "changed_field": "string", "new_value": "string"}
REKEY_HEADERS = ("sequence_no", "is_last", "source_partition", "source_offset")


def _parse_changes(envelopes: DataFrame) -> DataFrame:
    """Parse messages into change records that flag client creation or deletion and which fields are set."""
    is_create, is_update, is_delete = (
        F.col("source_topic") == topic for topic in TOPICS.values()
    )
    messages = parse_messages(envelopes, CHANGE_FIELDS).filter(
        F.col("client_id").isNotNull()
    )
    # Map an update's new value to its target column so that it is validated the same way as a create.
    new_values = {
        name: F.when(is_create, F.col(name)).when(
            is_update & (F.col("changed_field") == name), F.col("new_value")
        )
        for name in ("name", "email")
    }
    is_valid_create = is_create & F.col(REASON).isNull()
    topic_rank = case_when(
        F.col("source_topic"),
        {topic: F.lit(rank) for rank, topic in enumerate(TOPICS.values())},
    )
    return check(messages.withColumns(new_values)).select(
        "client_id",
        F.struct(
            "event_timestamp",
            topic_rank.alias("topic_rank"),
            "partition_no",
            "log_offset",
        ).alias("position"),
        F.when(is_valid_create, True).when(is_delete, False).alias("exists"),
        (is_valid_create | (is_update & is_non_empty(F.col("clean_name")))).alias(
            "sets_name"
        ),
        (is_valid_create | (is_update & is_email(F.col("clean_email")))).alias(
            "sets_email"
        ),
        F.col("clean_name").alias("name"),
        F.col("clean_email").alias("email"),
        F.col("event_id").alias("last_event_id"),
    )


def compute_current_clients(current: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Apply creates, updates and deletes in event order and return (client_id, name, email, last_event_id).

    A create overwrites both fields, so events before a client's last create have no effect. The result
    is therefore last-write-wins per column, which an aggregation computes without replaying events.
    """

    def latest_value(col_name: str, condition: Column) -> Column:
        return F.max(F.when(condition, F.struct("position", col_name)))[col_name].alias(
            col_name
        )

    # Treat each existing row as a create with a null position, which sorts before every message.
    existing = current.withColumns(
        {flag: F.lit(True) for flag in ("exists", "sets_name", "sets_email")}
    )
    latest_state = (
        _parse_changes(envelopes)
        .unionByName(existing, allowMissingColumns=True)
        .groupBy("client_id")
        .agg(
            latest_value("name", F.col("sets_name")),
            latest_value("email", F.col("sets_email")),
            latest_value("last_event_id", F.col("sets_name") | F.col("sets_email")),
            latest_value("exists", F.col("exists").isNotNull()),
        )
    )
    return latest_state.filter(F.col("exists")).drop("exists")


def apply_changes(log: Log, snapshot: Snapshot) -> None:
    """Apply the log's changes to a snapshot of current clients."""
    snapshot.replace(compute_current_clients(snapshot.read(), log.read(TOPIC_PATTERN)))


def rekey(log: Log, keyed_log: Log, quarantine_path: str) -> None:
    """Republish messages keyed by client id, with headers carrying sequence numbers in event order.

    Messages without a parsable client id are written to `quarantine_path`.
    """
    envelopes = log.read(TOPIC_PATTERN).withColumnRenamed("timestamp", "broker_time")
    with_text = envelopes.withColumn("text", decode_utf8(F.col("value")))
    messages = materialize(
        parse_lenient(
            with_text, {"client_id": "int", "timestamp": "double"}, "text"
        ).drop("text")
    )
    with_client_id = messages.filter(F.col("client_id").isNotNull()).drop("key")
    sequenced = with_running_measures(
        with_client_id,
        find_hot_keys(with_client_id, "client_id"),
        ["timestamp", "broker_time", "topic", "partition_no", "log_offset"],
        {"earlier": count_before(), "successor": following(F.lit(True))},
    )
    keyed = sequenced.select(
        "topic",
        F.col("client_id").cast("string").cast("binary").alias("key"),
        "value",
        (F.col("earlier") + 1).alias("sequence_no"),
        F.col("successor").isNull().alias("is_last"),
        F.col("partition_no").alias("source_partition"),
        F.col("log_offset").alias("source_offset"),
    )
    without_client_id = messages.filter(F.col("client_id").isNull()).withColumn(
        "timestamp", F.col("broker_time")
    )
    run_concurrently(
        log.spark,
        lambda: keyed_log.publish_in_order(keyed, REKEY_HEADERS),
        lambda: quarantine_envelopes(without_client_id, quarantine_path),
    )


def clients_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current clients after applying the log, including the updates and deletes the snapshot ignores."""
    snapshot = exported_table(spark, data_dir, "client_snapshot")
    current = create_scratch_snapshot(
        snapshot.select(
            "client_id", "name", "email", F.col("event_id").alias("last_event_id")
        )
    )
    apply_changes(exported_log(spark, data_dir, "client_log"), current)
    return current.read()


def client_log_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the client log and return each message's source partition and offset, key and sequence number."""
    root = new_scratch_path(spark)
    keyed_log = FileLog(spark, f"{root}/keyed")
    rekey(
        exported_log(spark, data_dir, "client_log"), keyed_log, f"{root}/without_client"
    )
    return spark.read.parquet(keyed_log.path).select(
        "topic",
        F.col("source_partition").alias("partition_no"),
        F.col("source_offset").alias("log_offset"),
        F.col("key").cast("string"),
        "sequence_no",
        "is_last",
    )
