"""Data completeness checks: idle topics, late events, and events missing from the lake."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirlake.functions.amounts import total
from weirlake.functions.times import (
    MICROS_PER_HOUR,
    hour_start,
    micros_between,
    to_utc_ntz,
)
from weirlake.operators.layouts import union_all
from weirlake.plans.clients.records import TOPICS as CLIENT_TOPICS
from weirlake.plans.sales.events import (
    EVENT_FIELDS,
    TOPICS,
    event_day,
    read_events,
    with_event_day,
)
from weirlake.sources.exports import exported_log, exported_table


def find_idle_periods(
    envelopes: DataFrame,
    topics: Sequence[str],
    threshold: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find periods longer than `threshold` in which a topic received no messages, e.g. during a producer outage.

    The whole log's time range is checked, so a topic may be idle at the start, at the end, or throughout. Ongoing
    idle periods have a null `resumed_at`. No idle period fits inside a `threshold`-sized time bucket, so only one
    row per bucket is sorted.
    """
    threshold_micros = threshold // timedelta(microseconds=1)
    timestamp_micros = F.unix_micros("timestamp")
    log_start, log_end = (
        F.lit(bound).cast("long")
        for bound in envelopes.agg(
            F.min(timestamp_micros), F.max(timestamp_micros)
        ).first()
    )
    start_markers = envelopes.sparkSession.range(1).select(
        F.explode(F.lit(list(topics))), F.timestamp_micros(log_start)
    )
    activity = (
        envelopes.filter(F.col("topic").isin(*topics))
        .select("topic", "timestamp")
        .union(start_markers)
    )
    buckets = activity.groupBy(
        "topic", timestamp_micros - F.pmod(timestamp_micros, threshold_micros)
    ).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_since"))
    resumed_at = (
        F.lead("first")
        .over(Window.partitionBy("topic").orderBy("first"))
        .alias("resumed_at")
    )
    idle_micros = F.coalesce(F.unix_micros("resumed_at"), log_end) - F.unix_micros(
        "silent_since"
    )
    gaps = buckets.select("topic", "silent_since", resumed_at)
    return gaps.filter(idle_micros > threshold_micros).withColumn(
        "hours", idle_micros / MICROS_PER_HOUR
    )


def compute_lateness_impact(
    events: DataFrame, lateness_hours: Sequence[int] = (0, 1, 6, 24, 72, 168, 336)
) -> DataFrame:
    """For each allowed lateness, compute the events and revenue that would arrive after their hourly window closes.

    Events without a timestamp are excluded.
    """
    arrival_offset = micros_between(
        hour_start(F.col("timestamp")), to_utc_ntz(F.col("broker_time"))
    )
    delays = (
        events.filter(F.col("timestamp").isNotNull())
        .groupBy((F.floor(arrival_offset / MICROS_PER_HOUR) - 1).alias("hours_over"))
        .agg(F.count("*").alias("events"), total("price").alias("revenue"))
    )
    is_late = F.col("hours_over") >= F.col("lateness_hours")
    late_events = total(F.when(is_late, F.col("events")))
    return (
        delays.withColumn("lateness_hours", F.explode(F.lit(list(lateness_hours))))
        .groupBy("lateness_hours")
        .agg(
            late_events.alias("late_events"),
            (late_events / F.sum("events")).alias("late_share"),
            total(F.when(is_late, F.col("revenue"))).alias("late_revenue"),
        )
    )


def reconcile(
    log_events: DataFrame,
    table_events: DataFrame,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Compare event counts in the log and the table per event day, optionally within an inclusive date range.

    `missing` counts excess occurrences in the log and `surplus` those in the table; a modified event counts as
    one of each. A day with neither is marked `agrees` and needs no backfill. A backfill would drop a day's surplus.
    """
    if date_range:
        log_events, table_events = (
            df.filter(event_day().between(*date_range))
            for df in (log_events, table_events)
        )
    tagged_events = log_events.select(
        *EVENT_FIELDS, F.lit(1).alias("logged"), F.lit(0).alias("stored")
    ).unionByName(
        table_events.select(
            *EVENT_FIELDS, F.lit(0).alias("logged"), F.lit(1).alias("stored")
        )
    )
    counts = [F.sum(name).alias(name) for name in ("logged", "stored")]
    count_diff = F.col("logged") - F.col("stored")
    return (
        tagged_events.groupBy(*EVENT_FIELDS)
        .agg(*counts)
        .groupBy(F.col("timestamp").cast("date").alias("event_day"))
        .agg(
            *counts,
            F.sum(F.greatest(count_diff, F.lit(0))).alias("missing"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
        )
        .withColumn("agrees", F.col("missing") + F.col("surplus") == 0)
    )


def topic_idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of more than 30 minutes in which a subscribed topic received no messages."""
    topics_by_log = {
        "client_log": list(CLIENT_TOPICS.values()),
        "sale_log": list(TOPICS.values()),
    }
    return union_all(
        find_idle_periods(exported_log(spark, data_dir, name).read(), topics).select(
            F.lit(name).alias("log_name"), "*"
        )
        for name, topics in topics_by_log.items()
    )


def sales_lateness_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sale events and revenue that each allowed lateness would drop, to help tune that setting."""
    return compute_lateness_impact(
        read_events(exported_log(spark, data_dir, "sale_log"))
    )


def sales_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which the sale log and the history table differ, and by how many events."""
    log_events = read_events(exported_log(spark, data_dir, "sale_log"))
    daily_counts = reconcile(
        log_events, with_event_day(exported_table(spark, data_dir, "sale_history"))
    )
    return daily_counts.filter(~F.col("agrees")).drop("agrees")
