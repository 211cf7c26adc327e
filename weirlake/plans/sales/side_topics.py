"""Loading the whole sale log, including the retry, cancel and newer topics that hold malformed messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirlake.functions.payloads import (
    is_json_object,
    is_well_typed,
    variant_string_or_null,
    parse_json_object,
)
from weirlake.functions.text import decode_utf8
from weirlake.functions.times import date_partition_columns, utc_date
from weirlake.operators.messages import WRONG_TYPE, case_when, decode, unpack_struct
from weirlake.operators.rules import REASON, accepted, filter_rejected
from weirlake.operators.skew import (
    find_hot_keys,
    lookup_join,
    prefilter_by_batch_keys,
    sized_lookup,
)
from weirlake.plans.sales.events import (
    DAY_FIELDS,
    TIME_FIELDS,
    TOPICS,
    TRUSTED_FIELDS,
    parse_events,
)
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_log
from weirlake.sources.logs import ENVELOPE_FIELDS, POSITION_FIELDS, FileLog, Log
from weirlake.storage.paths import StoragePath
from weirlake.storage.scratch import materialize, new_scratch_path
from weirlake.storage.zones import Zone
from weirlake.streaming.batches import await_all
from weirlake.streaming.sinks import Sink, fan_out
from weirlake.streaming.tables import quarantine_envelopes

CANCEL_TOPIC = "sales.cancel.v1"

# Maps the second dot-separated segment of a topic name to its action.
ACTION_ALIASES = {
    "create": "create",
    "update": "update",
    "delete": "delete",
    "cancel": "delete",
}

# Numeric fields per action. Order matters: the first field with a type mismatch is reported.
NUMERIC_FIELDS = {
    "create": {
        "sale_id": "int",
        "client_id": "int",
        "items": "int",
        "price": "double",
        **TIME_FIELDS,
    },
    "update": {"sale_id": "int", **TIME_FIELDS},
    "delete": {"sale_id": "int", **TIME_FIELDS},
}

QUARANTINE_FIELDS = {
    **POSITION_FIELDS,
    "value": "string",
    REASON: "string",
    "bad_field": "string",
    **DAY_FIELDS,
}


def parse_and_validate(envelopes: DataFrame) -> DataFrame:
    """Parse messages into typed events, setting `invalid_reason` on invalid ones instead of raising."""
    action = case_when(F.split_part("topic", F.lit("."), F.lit(2)), ACTION_ALIASES)
    reason = (
        F.when(F.col("action").isNull(), "unknown_topic")
        .when(F.col("value").isNull(), "null_value")
        .otherwise(F.col("defect"))
    )
    return parse_events(decode(envelopes), action, strict=False).withColumn(
        REASON, reason
    )


def _first_mistyped_field() -> Column:
    """Return the first mistyped field's name. Re-parses once per field, but only for the few mistyped messages."""
    bad_field_by_action = {
        action: F.coalesce(
            *(
                F.when(
                    ~is_well_typed(parse_json_object(F.col("value"), {name: dtype})),
                    name,
                )
                for name, dtype in fields.items()
            )
        )
        for action, fields in NUMERIC_FIELDS.items()
    }
    return F.when(
        F.col(REASON) == WRONG_TYPE, case_when(F.col("action"), bad_field_by_action)
    )


def quarantine_rows(inspected: DataFrame) -> DataFrame:
    """Return the invalid messages, with date partition columns derived from the broker timestamp."""
    extra_columns = {
        "bad_field": _first_mistyped_field(),
        **date_partition_columns(utc_date(F.col("broker_time"))),
    }
    return (
        filter_rejected(inspected).withColumns(extra_columns).select(*QUARANTINE_FIELDS)
    )


def start_with_quarantine(
    log: Log,
    table: Zone,
    quarantine: Zone,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> list[StreamingQuery]:
    """Start a stream that writes valid messages to the table and quarantines invalid ones instead of failing."""
    rejected_value = F.when(F.col(REASON).isNotNull(), F.col("value")).alias("value")
    stream = parse_and_validate(log.stream()).select(
        *TRUSTED_FIELDS,
        *POSITION_FIELDS,
        "broker_time",
        "action",
        REASON,
        rejected_value,
    )
    sinks = {
        "events": Sink(table, accepted),
        "quarantine": Sink(quarantine, quarantine_rows),
    }
    return fan_out(stream, sinks, checkpoint, trigger_interval)


def load_valid_topics(log: Log, table: Zone) -> DataFrame:
    """Append each topic's events, all or nothing, and return (topic, messages, status).

    All topics are parsed in one pass and validated before anything is written, so a malformed message
    blocks only its own topic. Each load checkpoints its end offsets, so a rerun completes an
    interrupted load and appends only new messages.
    """
    validated = materialize(
        parse_and_validate(log.read()).select(*POSITION_FIELDS, REASON, *TRUSTED_FIELDS)
    )
    reason = F.col(REASON)
    status = (
        F.when(F.bool_or(reason == "unknown_topic"), "skipped")
        .when(F.bool_or(reason != "null_value"), "failed")
        .otherwise("loaded")
    )
    topic_statuses = materialize(
        validated.groupBy("topic").agg(
            F.count("*").alias("messages"), status.alias("status")
        )
    )
    valid_topics = topic_statuses.filter(F.col("status") == "loaded").select("topic")
    _append_new_offsets(
        sized_lookup(
            accepted(validated), valid_topics, "topic", valid_topics.count(), "semi"
        ),
        table,
    )
    return topic_statuses


def _append_new_offsets(events: DataFrame, table: Zone) -> None:
    """Append events past the last committed offsets as the next numbered batch.

    Each log partition's end offset is saved first, but takes effect only once the batch commits.
    """
    spark = table.spark
    offsets_dir = StoragePath(spark, table.path) / "_offsets"
    topic_partition = F.concat_ws("/", "topic", "partition_no").alias("_lane")
    events = events.select("*", topic_partition)
    offsets = events.select("_lane", F.col("log_offset").alias("_end"))
    batch_ids = sorted(map(int, offsets_dir.find("[0-9]*")), reverse=True)
    last_id = next(
        (batch_id for batch_id in batch_ids if table.has_taken(f"topics-{batch_id}")), 0
    )
    if last_id:
        table.finish(f"topics-{last_id}")
        committed = spark.read.parquet(str(offsets_dir / str(last_id)))
        events = sized_lookup(events, committed, "_lane", committed.count()).filter(
            "_end IS NULL OR log_offset > _end"
        )
        offsets = offsets.unionByName(committed)
    offsets.groupBy("_lane").agg(F.max("_end").alias("_end")).write.mode(
        "overwrite"
    ).parquet(str(offsets_dir / str(last_id + 1)))
    table.append(events, f"topics-{last_id + 1}")


def _with_ids(envelopes: DataFrame) -> DataFrame:
    """Add `event_id` if it is a string, and `sale_id` if it and the time fields have valid types."""
    fields = {"event_id": "variant", **NUMERIC_FIELDS["delete"]}
    text = decode_utf8(F.col("value"))
    parsed = F.col("parsed")
    id_struct = F.struct(
        variant_string_or_null(parsed["event_id"]).alias("event_id"),
        F.when(is_well_typed(parsed), parsed["sale_id"].cast("long")).alias("sale_id"),
    )
    parsed_envelopes = envelopes.withColumn("parsed", parse_json_object(text, fields))
    return unpack_struct(
        parsed_envelopes, F.when(is_json_object(text, parsed), id_struct)
    ).drop("parsed")


def plan_migration(
    source_envelopes: DataFrame, target_envelopes: DataFrame
) -> DataFrame:
    """Label each source envelope with its migration `outcome`: unusable, already_there, repeated or moved."""
    messages = materialize(_with_ids(source_envelopes))
    has_ids = F.col("event_id").isNotNull() & F.col("sale_id").isNotNull()
    valid = messages.filter(has_ids).withColumn(
        "position", F.struct("timestamp", "partition_no", "log_offset")
    )
    existing_ids = prefilter_by_batch_keys(
        _with_ids(target_envelopes).select("event_id"), valid, "event_id"
    )
    dedup_lookup = (
        valid.select("event_id", "position")
        .unionByName(
            existing_ids.withColumn("present", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("event_id")
        .agg(F.min("position").alias("first"), F.max("present").alias("present"))
    )
    outcome = F.when(F.col("present"), "already_there").when(
        F.col("position") > F.col("first"), "repeated"
    )
    joined = lookup_join(valid, dedup_lookup, find_hot_keys(valid, "event_id"), "inner")
    invalid_outcomes = messages.filter(~has_ids).select(
        *ENVELOPE_FIELDS, F.lit("unusable").alias("outcome")
    )
    valid_outcomes = joined.select(
        *ENVELOPE_FIELDS,
        "event_id",
        "sale_id",
        outcome.otherwise("moved").alias("outcome"),
    )
    return valid_outcomes.unionByName(invalid_outcomes, allowMissingColumns=True)


def migrate_topic(
    log: Log,
    output_log: Log,
    quarantine_dir: str,
    source_topic: str = CANCEL_TOPIC,
    target_topic: str = TOPICS["delete"],
) -> DataFrame:
    """Republish cancellations found only on the source topic to the target topic, with values unchanged."""
    plan = materialize(
        plan_migration(log.read([source_topic]), log.read([target_topic]))
    )
    outcome = F.col("outcome")
    run_concurrently(
        log.spark,
        lambda: output_log.publish(
            plan.filter(outcome == "moved").select(
                F.lit(target_topic).alias("topic"), "key", "value"
            )
        ),
        lambda: quarantine_envelopes(
            plan.filter(outcome == "unusable"), quarantine_dir
        ),
    )
    return plan.select("partition_no", "log_offset", "event_id", "sale_id", "outcome")


def sales_quarantine_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every topic of the sale log and return the quarantined messages with their rejection reasons."""
    root = new_scratch_path(spark)
    log = exported_log(spark, data_dir, "sale_log")
    table = Zone(spark, f"{root}/events", TRUSTED_FIELDS)
    quarantine = Zone(spark, f"{root}/quarantine", QUARANTINE_FIELDS)
    await_all(start_with_quarantine(log, table, quarantine, f"{root}/checkpoint"))
    return quarantine.read().drop(*DAY_FIELDS)


def sales_strict_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load of the sale log and return each topic's load status and stored row count."""
    table = Zone(spark, new_scratch_path(spark), {"topic": "string", **TRUSTED_FIELDS})
    topic_statuses = load_valid_topics(exported_log(spark, data_dir, "sale_log"), table)
    stored_counts = table.read().groupBy("topic").agg(F.count("*").alias("stored_rows"))
    return topic_statuses.join(stored_counts, "topic", "left").fillna(
        {"stored_rows": 0}
    )


def sales_topic_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the cancel topic, which no job consumes, to the delete topic and return each message's outcome."""
    root = new_scratch_path(spark)
    return migrate_topic(
        exported_log(spark, data_dir, "sale_log"),
        FileLog(spark, f"{root}/log"),
        f"{root}/unusable",
    )
