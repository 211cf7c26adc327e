"""Individual stages of the clients job, runnable in isolation to debug message processing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.text import strip_accents
from weirlake.functions.times import utc_date
from weirlake.operators.layouts import union_all, union_with_schema_evolution
from weirlake.operators.rules import REASON
from weirlake.plans.clients.records import (
    EXPORT_RUN_TIME,
    PROCESSED_FIELDS,
    TOPIC_PATTERN,
    TOPICS,
    check,
    client_rules,
    to_dead_letter_rows,
    decode_messages,
    read_exported_messages,
    exported_processed_rows,
    get_latest_records,
    normalize,
    stamp,
)
from weirlake.plans.clients.snapshot import merge_into_scratch_copy
from weirlake.sources.exports import exported_log, exported_table
from weirlake.storage.scratch import new_scratch_path, create_scratch_snapshot
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import DAY_COLUMNS, Zone
from weirlake.streaming.batches import cached, drain_to_parquet

_POSITION = ("source_topic", "partition_no", "log_offset")


def replayed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the subscribed topics as a bounded batch."""
    return exported_log(spark, data_dir, "client_log").read(TOPIC_PATTERN)


def streamed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the subscribed topics to Parquet and return the records."""
    return drain_to_parquet(
        exported_log(spark, data_dir, "client_log").stream(TOPIC_PATTERN)
    )


def messages_after_two_drains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded messages written by two runs that share a checkpoint. The second run adds no rows."""
    scratch_path = new_scratch_path(spark)
    stream = decode_messages(
        exported_log(spark, data_dir, "client_log").stream(TOPIC_PATTERN)
    )
    drain_to_parquet(stream, scratch_path)
    return drain_to_parquet(stream, scratch_path)


def decoded_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's topic, key, value and broker timestamp, with bytes decoded to strings."""
    messages = decode_messages(replayed_envelopes(spark, data_dir))
    return messages.select("source_topic", "key", "value", "kafka_timestamp")


def normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw and normalized name."""
    return normalize(read_exported_messages(spark, data_dir)).select(
        *_POSITION, "name", "clean_name"
    )


def normalized_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw and normalized email."""
    return normalize(read_exported_messages(spark, data_dir)).select(
        *_POSITION, "email", "clean_email"
    )


def _evaluate_rule(
    spark: SparkSession, data_dir: str, reason: str, column: str
) -> DataFrame:
    (rule,) = (rule for rule in client_rules() if rule.reason == reason)
    return normalize(read_exported_messages(spark, data_dir)).select(
        *_POSITION, column, rule.passes.alias("passes")
    )


def email_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each message's email is well formed. A missing email yields null, which passes validation."""
    return _evaluate_rule(spark, data_dir, "invalid_email", "clean_email")


def client_id_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each message has a 32-bit integer client ID."""
    return _evaluate_rule(spark, data_dir, "invalid_client_id", "client_id")


def name_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each message has a non-empty name after normalization."""
    return _evaluate_rule(spark, data_dir, "invalid_name", "clean_name")


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's first validation failure, or null if it is valid."""
    return check(read_exported_messages(spark, data_dir)).select(
        *_POSITION, "event_id", REASON
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows routed to the dead-letter zone."""
    return to_dead_letter_rows(
        check(read_exported_messages(spark, data_dir)), EXPORT_RUN_TIME
    )


def processing_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's processing timestamp, ingestion date and partition columns."""
    timestamped_df = stamp(
        decode_messages(replayed_envelopes(spark, data_dir)), EXPORT_RUN_TIME
    )
    ingestion_date = utc_date(F.col("processed_at")).alias("ingestion_date")
    return timestamped_df.select(
        *_POSITION, "processed_at", ingestion_date, *DAY_COLUMNS
    )


def writes_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each topic's valid rows separately and summarize the output. Topics with no valid rows write no files."""
    reports = []
    with cached(exported_processed_rows(spark, data_dir)) as processed_df:
        for topic in TOPICS.values():
            zone = Zone(spark, new_scratch_path(spark), PROCESSED_FIELDS)
            zone.append(processed_df.filter(F.col("source_topic") == topic))
            written_df = zone.read()
            has_files = F.lit(bool(written_df.inputFiles())).alias("has_files")
            reports.append(
                written_df.agg(
                    F.lit(topic).alias("source_topic"),
                    F.count("*").alias("row_count"),
                    has_files,
                )
            )
    return union_all(reports)


def latest_accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each client in the log."""
    return get_latest_records(exported_processed_rows(spark, data_dir))


def replaced_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a scratch copy of the snapshot with the processed zone's latest records, if any, and return it."""
    snapshot = create_scratch_snapshot(
        exported_table(spark, data_dir, "client_snapshot")
    )
    latest_df = get_latest_records(exported_table(spark, data_dir, "client_history"))
    snapshot.replace(latest_df, unless_empty=True)
    return snapshot.read().select(*latest_df.columns)


def seeded_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot a run starts from, seeding it from the export if the lake has none yet."""
    snapshot = Snapshot(spark, new_scratch_path(spark))
    if snapshot.read_if_exists() is None:
        snapshot.replace(exported_table(spark, data_dir, "client_snapshot"))
    return snapshot.read()


def merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the legacy snapshot and the valid rows under a common schema, before deduplication by client."""
    legacy_df = exported_table(spark, data_dir, "client_snapshot_legacy")
    return union_with_schema_evolution(
        legacy_df, exported_processed_rows(spark, data_dir)
    )


def upserted_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid rows into a scratch copy of the snapshot and return the result."""
    return merge_into_scratch_copy(
        exported_table(spark, data_dir, "client_snapshot"),
        exported_processed_rows(spark, data_dir),
    )


def remove_accents(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip accents from the given text columns, leaving other columns unchanged."""
    return df.withColumns({name: strip_accents(F.col(name)) for name in columns})


def unaccented_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip accents from each message's name and email, preserving whitespace and case."""
    return remove_accents(
        read_exported_messages(spark, data_dir), ["name", "email"]
    ).select(*_POSITION, "name", "email")


def strip_accents_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("name", "email", "new_value", "reason"),
) -> DataFrame:
    """Strip accents from the given text columns of the client outbox."""
    outbox_df = exported_table(spark, data_dir, "client_outbox")
    return remove_accents(outbox_df, columns).select("event_id", "client_id", *columns)
