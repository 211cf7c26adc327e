"""The sales job: stream three topics into the raw and trusted tables with exactly-once semantics."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirlake.functions.payloads import join_json_keys
from weirlake.plans.sales.events import (
    ACTION_FIELDS,
    TOPICS,
    event_day,
    topics_for_action,
    parse_events,
    raw_rows,
    read_events,
    stream_events,
    trusted_rows,
    to_typed_events,
    to_unified_schema,
)
from weirlake.plans.sales.lake import SalesLake, scratch_database
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_log, exported_table
from weirlake.sources.logs import Log
from weirlake.storage.catalog import Database
from weirlake.storage.scratch import materialize, new_scratch_path
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import Partition, get_day_partitions
from weirlake.streaming.batches import MicroBatch, await_all, for_each_batch
from weirlake.streaming.sinks import Sink, fan_out

COMMIT_INTERVAL = timedelta(seconds=30)
VIEW_NAME = "all_sales"


def run_sales_job(
    log: Log,
    database: Database,
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
    topics: Mapping[str, str] = TOPICS,
) -> SalesLake:
    """Create any missing tables, then stream until stopped or, if `every` is None, until the log is drained."""
    lake = SalesLake.set_up(database)
    await_all(start_sales(log, lake, checkpoint, every, topics))
    return lake


def start_sales(
    log: Log,
    lake: SalesLake,
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
    topics: Mapping[str, str] = TOPICS,
) -> list[StreamingQuery]:
    """Start the job and register its unified stream as the temporary view `all_sales`.

    Events are not validated, deduplicated or dropped as late: each is written to its event-date partition.
    The job can be stopped at any time and restarted from the same checkpoint.
    """
    events = lake.detach_erased(to_unified_schema(stream_events(log, topics)))
    events.createOrReplaceTempView(VIEW_NAME)
    sinks = {
        "raw": Sink(lake.raw, raw_rows),
        "trusted": Sink(lake.trusted, trusted_rows),
    }
    return fan_out(events, sinks, checkpoint, every)


def ingest_sales(
    log: Log, lake: SalesLake, checkpoint: str, topics: Mapping[str, str] = TOPICS
) -> None:
    """Ingest all events currently available in the log, then stop."""
    await_all(start_sales(log, lake, checkpoint, None, topics))


def backfill_days(
    log: Log,
    lake: SalesLake,
    first_day: date,
    last_day: date,
    topics: Mapping[str, str] = TOPICS,
) -> None:
    """Overwrite both tables' partitions in the inclusive date range from the log. Other partitions are untouched."""
    partitions = get_day_partitions(first_day, last_day)
    in_range = F.col("timestamp").cast("date").between(first_day, last_day)
    events = materialize(
        lake.detach_erased(to_unified_schema(read_events(log, topics)).filter(in_range))
    )
    run_concurrently(
        log.spark,
        lambda: lake.raw.replace(raw_rows(events), partitions),
        lambda: lake.trusted.replace(trusted_rows(events), partitions),
    )


def restore_trusted(lake: SalesLake, partitions: Sequence[Partition]) -> None:
    """Rebuild trusted table partitions from the raw payloads, for days the log no longer retains."""
    messages = lake.raw.read(partitions).select(
        F.col("payload").alias("value"), F.lower("event_type").alias("action")
    )
    lake.trusted.replace(
        trusted_rows(parse_events(messages, F.col("action"))), partitions
    )


def preview(
    log: Log,
    action: str = "create",
    rows_per_partition: int = 10,
    topics: Mapping[str, str] = TOPICS,
) -> DataFrame:
    """Return the first events in each partition of one topic, streamed with a scratch checkpoint.

    An offset filter is pushed down to the scan, and only the returned messages are parsed.
    """
    root = new_scratch_path(log.spark)
    snapshot = Snapshot(log.spark, f"{root}/shown")
    rank = F.row_number().over(Window.partitionBy("partition_no").orderBy("log_offset"))

    def update_preview(batch: MicroBatch) -> None:
        candidates = (
            batch.rows.unionByName(snapshot.read()) if snapshot.exists() else batch.rows
        )
        snapshot.replace(
            candidates.withColumn("place", rank)
            .filter(F.col("place") <= rows_per_partition)
            .drop("place")
        )

    offset_filter = partition_head_filter(
        log.read([topics[action]]), rows_per_partition
    )
    stream = log.stream([topics[action]]).filter(
        F.col("value").isNotNull() & offset_filter
    )
    for_each_batch(stream, update_preview, f"{root}/checkpoint").awaitTermination()
    envelopes = (
        snapshot.read() if snapshot.exists() else log.read([topics[action]]).limit(0)
    )
    events = to_typed_events(envelopes, topics_for_action(action, topics))
    return events.select(
        "partition_no", "log_offset", *ACTION_FIELDS[action], "epoch_seconds"
    )


def partition_head_filter(envelopes: DataFrame, min_count: int) -> Column:
    """Build an offset filter that keeps at least `min_count` non-null values per partition, or all if it has fewer.

    Offset ranges are computed from the partition and offset columns alone. Bounds are widened only for
    partitions with too few values.
    """
    offset_ranges = (
        envelopes.groupBy("partition_no")
        .agg(F.min("log_offset"), F.max("log_offset"))
        .collect()
    )
    bounds, scan_size = {}, 4 * min_count
    while offset_ranges:
        new_bounds = {
            partition: min_offset + scan_size
            for partition, min_offset, _ in offset_ranges
        }
        candidates = envelopes.filter(_below(list(new_bounds.items())))
        counts = dict(
            candidates.groupBy("partition_no").agg(F.count("value")).collect()
        )
        offset_ranges = [
            r
            for r in offset_ranges
            if counts.get(r[0], 0) < min_count and new_bounds[r[0]] <= r[2]
        ]
        bounds, scan_size = bounds | new_bounds, 32 * scan_size
    return _below(list(bounds.items()))


def _below(bounds: list[tuple[int, int]]) -> Column:
    """Build a filter matching offsets below their partition's bound.

    Conditions are combined as a balanced tree to limit expression depth for topics with many partitions.
    """
    if len(bounds) > 1:
        return _below(bounds[::2]) | _below(bounds[1::2])
    return (
        (F.col("partition_no") == bounds[0][0]) & (F.col("log_offset") < bounds[0][1])
        if bounds
        else F.lit(False)
    )


def ingest_into_scratch_lake(log: Log) -> SalesLake:
    """Ingest the entire log into new scratch tables."""
    return run_sales_job(
        log, scratch_database(log.spark), new_scratch_path(log.spark), every=None
    )


def sales_stream_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sale log and return the trusted table."""
    return ingest_into_scratch_lake(
        exported_log(spark, data_dir, "sale_log")
    ).trusted.read()


def sales_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale log into the raw table and return its rows with each payload's JSON keys and timestamp."""
    raw_table = SalesLake.set_up(scratch_database(spark)).raw
    events = stream_events(exported_log(spark, data_dir, "sale_log"))
    await_all(
        fan_out(raw_rows(events), {"raw": Sink(raw_table)}, new_scratch_path(spark))
    )
    payload = F.col("payload")
    return raw_table.read().withColumns(
        {
            "payload_keys": join_json_keys(payload),
            "payload_epoch": F.from_json(payload, "timestamp double")["timestamp"],
        }
    )


def sales_backfill_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 1, 31),
) -> DataFrame:
    """Load the sale history, run the same backfill twice and return daily aggregates of the trusted table."""
    lake = SalesLake.set_up(scratch_database(spark))
    lake.load_history(exported_table(spark, data_dir, "sale_history"))
    for _ in range(2):
        backfill_days(
            exported_log(spark, data_dir, "sale_log"), lake, first_day, last_day
        )
    grouped = lake.trusted.read().groupBy(event_day(), "event_type")
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("sale_id").alias("sale_count"),
        F.sum("price").alias("price_sum"),
    )


def sales_stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten events in each partition of the create topic."""
    return preview(exported_log(spark, data_dir, "sale_log"))
