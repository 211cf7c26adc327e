"""Message delivery metrics: traffic, offset gaps, duplicates, arrival lag and ordering."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirlake.functions.payloads import variant_string_or_null
from weirlake.functions.times import (
    epoch_seconds,
    interval_literal,
    micros_between,
    utc_date,
)
from weirlake.operators.messages import decode, parse_lenient
from weirlake.operators.running import (
    max_before,
    previous,
    with_running_measures_by_slice,
)
from weirlake.plans.broker.logs import read_exported_envelopes
from weirlake.plans.sales.events import TIME_FIELDS, read_events
from weirlake.sources.exports import exported_log
from weirlake.storage.scratch import materialize

# Exclusive upper bound of each lag bucket, in seconds.
LAG_BUCKETS = {"early": 0, "under_minute": 60, "under_hour": 3600, "under_day": 86400}

# Partitions are scanned in slices of 2 ** 16 offsets. Offsets are unique, so this caps the records per slice.
_OFFSET_RUN_BITS = 16


def summarize_traffic(envelopes: DataFrame) -> DataFrame:
    """Aggregate message and byte counts per log, topic and day, and identify the busiest partition."""
    group_cols = ["log_name", "topic", "broker_day", "subscribed"]
    value_size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("long")
    partition_stats = (
        envelopes.withColumn("broker_day", utc_date(F.col("timestamp")))
        .groupBy(*group_cols, "partition_no")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count("key").alias("keyed"),
            F.sum(value_size).alias("value_bytes"),
            F.max(value_size).alias("max_value_bytes"),
        )
    )
    return partition_stats.groupBy(*group_cols).agg(
        *(
            F.sum(name).alias(name)
            for name in ("messages", "null_values", "keyed", "value_bytes")
        ),
        F.max("max_value_bytes").alias("max_value_bytes"),
        F.min_by("partition_no", F.struct(-F.col("messages"), "partition_no")).alias(
            "busiest_partition"
        ),
    )


def find_offset_gaps(envelopes: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive records in each partition."""
    partition_cols = ["log_name", "topic", "partition_no"]
    with_previous = with_running_measures_by_slice(
        envelopes.select(*partition_cols, "log_offset", "timestamp"),
        partition_cols,
        F.shiftright("log_offset", _OFFSET_RUN_BITS),
        ["log_offset"],
        {"before": previous(F.struct("log_offset", "timestamp"))},
    )
    gap_size = F.col("log_offset") - F.col("before.log_offset") - 1
    return with_previous.filter(gap_size > 0).select(
        *partition_cols,
        (F.col("before.log_offset") + 1).alias("first_missing"),
        (F.col("log_offset") - 1).alias("last_missing"),
        gap_size.alias("missing"),
        F.col("before.timestamp").alias("before_ts"),
        F.col("timestamp").alias("after_ts"),
    )


def find_duplicate_event_ids(envelopes: DataFrame) -> DataFrame:
    """Find duplicate event ids in each log and classify them as redelivered or conflicting."""
    messages = parse_lenient(
        decode(envelopes.withColumn("bytes", F.col("value"))), {"event_id": "variant"}
    )
    with_id = messages.withColumn(
        "event_id", variant_string_or_null(F.col("event_id"))
    ).dropna(subset="event_id")
    # Group by the value's SHA-256 digest to avoid shuffling payloads.
    variants = with_id.groupBy(
        "log_name", "event_id", "topic", F.unhex(F.sha2("bytes", 256))
    ).agg(
        F.count("*").alias("messages"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    event_stats = variants.groupBy("log_name", "event_id").agg(
        F.sum("messages").alias("messages"),
        F.count("*").alias("variants"),
        F.when(F.count("*") == 1, "redelivered").otherwise("conflicting").alias("kind"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return event_stats.filter(F.col("messages") > 1)


def summarize_arrival_lags(envelopes: DataFrame) -> DataFrame:
    """Count messages per topic, day and lag bucket, where lag is broker time minus event time."""
    lag = epoch_seconds(F.col("broker_time")) - F.coalesce(*TIME_FIELDS)
    bucket_cases = (
        F.when(lag < upper_bound, name) for name, upper_bound in LAG_BUCKETS.items()
    )
    bucket = F.coalesce(
        F.when(lag.isNull(), "unknown"), *bucket_cases, F.lit("day_or_more")
    )
    counts = (
        parse_lenient(decode(envelopes), TIME_FIELDS)
        .groupBy(
            "topic",
            utc_date(F.col("broker_time")).alias("broker_day"),
            bucket.alias("lag_band"),
        )
        .agg(F.count("*").alias("messages"))
    )
    daily_total = F.sum("messages").over(Window.partitionBy("topic", "broker_day"))
    return counts.withColumn("share", F.col("messages") / daily_total)


def find_out_of_order_events(
    events: DataFrame, max_delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find events more than `max_delay` behind the maximum event time seen earlier in their partition."""
    timed = events.select(
        "topic",
        "partition_no",
        "log_offset",
        "event_id",
        F.col("timestamp").alias("event_time"),
    )
    with_high_watermark = with_running_measures_by_slice(
        materialize(timed.dropna(subset="event_time")),
        ["topic", "partition_no"],
        F.shiftright("log_offset", _OFFSET_RUN_BITS),
        ["log_offset"],
        {"high_mark": max_before(F.col("event_time"))},
    )
    late_events = with_high_watermark.filter(
        F.col("event_time") < F.col("high_mark") - interval_literal(max_delay)
    )
    return late_events.withColumn(
        "behind_ms",
        F.floor(micros_between(F.col("event_time"), F.col("high_mark")) / 1000),
    )


def topic_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic per topic in both logs to reveal unconsumed topics and partition skew."""
    return summarize_traffic(
        read_exported_envelopes(spark, data_dir, subscribed_only=False)
    )


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in both logs, which indicate lost messages."""
    return find_offset_gaps(
        read_exported_envelopes(spark, data_dir, subscribed_only=False)
    )


def event_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event ids on subscribed topics, separating harmless redeliveries from conflicts."""
    return find_duplicate_event_ids(
        read_exported_envelopes(spark, data_dir, subscribed_only=True)
    )


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag on subscribed topics to show how long a daily window must accept late data."""
    return summarize_arrival_lags(
        read_exported_envelopes(spark, data_dir, subscribed_only=True)
    )


def sales_out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales messages that a one-hour per-partition watermark would drop."""
    return find_out_of_order_events(
        read_events(exported_log(spark, data_dir, "sale_log"))
    )
