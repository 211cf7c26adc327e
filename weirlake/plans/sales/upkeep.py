"""Sales table maintenance: merging by event ID, compacting files and refreshing daily totals."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.amounts import total
from weirlake.operators.merges import earliest_per_key
from weirlake.operators.skew import (
    prefilter_by_batch_keys,
    shuffle_partitions,
    sized_lookup,
)
from weirlake.plans.sales.events import (
    DAY_FIELDS,
    EVENT_FIELDS,
    TRUSTED_FIELDS,
    event_day,
    in_event_partitions,
    read_events,
    with_event_day,
)
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_log, exported_table
from weirlake.sources.logs import POSITION_FIELDS, Log
from weirlake.storage.scratch import materialize, new_scratch_path
from weirlake.storage.zones import Partition, Zone
from weirlake.streaming.tables import append_deduplicated

TARGET_FILE_BYTES = 256 << 20
UNIDENTIFIED_FIELDS = {**POSITION_FIELDS, **TRUSTED_FIELDS}
TOTALS_FIELDS = {
    "event_day": "date",
    "event_type": "string",
    "events": "bigint",
    "sale_count": "bigint",
    "price_sum": "double",
    "added": "bigint",
    **DAY_FIELDS,
}

_ARRIVAL_ORDER = ("broker_time", *POSITION_FIELDS)


def merge_new_events(log: Log, trusted: Zone, unidentified: Zone) -> DataFrame:
    """Insert the first delivery of each event ID not yet in the table, and return the inserted events.

    The merge is append-only. Events without an ID cannot be matched on replay, so they go to `unidentified`.
    """
    trusted.recover()
    events = materialize(read_events(log).select(*_ARRIVAL_ORDER, *TRUSTED_FIELDS))
    events_with_id = events.filter(F.col("event_id").isNotNull())
    existing_ids = prefilter_by_batch_keys(
        trusted.read().select("event_id"), events_with_id, "event_id"
    ).distinct()
    deduplicated = earliest_per_key(
        events_with_id, ["event_id"], _ARRIVAL_ORDER
    ).select(*TRUSTED_FIELDS)
    inserted = materialize(deduplicated.join(existing_ids, "event_id", "anti"))
    run_concurrently(
        log.spark,
        lambda: trusted.append(inserted),
        lambda: append_deduplicated(
            unidentified, events.filter(F.col("event_id").isNull())
        ),
    )
    return inserted


def compute_daily_stats(events: DataFrame) -> DataFrame:
    """Compute row count, price sum, file count and bytes per day. `events` must be read directly from files."""
    splits = events.select(
        event_day(),
        "price",
        F.input_file_name().alias("file"),
        (F.input_file_block_start() + F.input_file_block_length()).alias("end"),
    )
    file_stats = splits.groupBy("event_day", "file").agg(
        F.count("*").alias("rows"),
        F.sum("price").alias("price_sum"),
        F.max("end").alias("bytes"),
    )
    return file_stats.groupBy("event_day").agg(
        *(F.sum(name).alias(name) for name in ("rows", "price_sum", "bytes")),
        F.count("*").alias("files"),
    )


def _repartition_by_file_size(
    figures: DataFrame, file_bytes: int, rows: DataFrame
) -> DataFrame:
    """Hash each day's rows into one bucket per target-size file, using enough partitions that few buckets collide."""

    def day_key(day: Column) -> Column:
        return F.coalesce(day.cast("string"), F.lit("")).alias("day_key")

    target_file_count = F.least("files", F.ceil(F.col("bytes") / file_bytes))
    files_per_day = figures.select(
        day_key(F.col("event_day")), target_file_count.alias("files")
    )
    num_days, max_files = files_per_day.agg(F.count("*"), F.max("files")).first()
    joined = sized_lookup(
        rows.select("*", day_key(event_day())), files_per_day, "day_key", num_days
    )
    num_partitions = max(shuffle_partitions(rows.sparkSession), 4 * (max_files or 0))
    return joined.repartition(
        num_partitions, "day_key", F.pmod(F.xxhash64(*rows.columns), "files")
    ).select(*rows.columns)


def compact(
    table: Zone,
    partitions: Iterable[Partition] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Deduplicate the given day partitions (all by default) and rewrite them into files of about `file_bytes`.

    Returns each day's row and file counts before and after. A partition's file count never increases.
    """
    table.recover()
    partitions = table.partitions() if partitions is None else list(partitions)
    before = materialize(compute_daily_stats(table.read(partitions)))
    table.rewrite(
        lambda rows: rows.distinct(),
        partitions,
        partial(_repartition_by_file_size, before, file_bytes),
    )
    after = compute_daily_stats(table.read(partitions))
    return before.join(after, before.event_day.eqNullSafe(after.event_day)).select(
        before.event_day,
        before.rows.alias("rows_before"),
        after.rows.alias("rows_after"),
        after.price_sum,
        before.files.alias("files_before"),
        after.files.alias("files_after"),
    )


def compute_daily_totals(
    stored_events: DataFrame, new_events: DataFrame | None = None
) -> DataFrame:
    """Count distinct events and sales and sum prices per day and type. `added` counts events only in `new_events`."""
    events = stored_events.select(*EVENT_FIELDS, F.lit(False).alias("is_new"))
    if new_events is not None:
        events = events.unionByName(
            new_events.select(*EVENT_FIELDS, F.lit(True).alias("is_new"))
        )
    deduplicated = (
        events.filter(F.col("timestamp").isNotNull())
        .groupBy(*EVENT_FIELDS)
        .agg(F.min("is_new").alias("is_new"))
    )
    return deduplicated.groupBy(
        F.col("timestamp").cast("date").alias("event_day"), "event_type"
    ).agg(
        F.count("*").alias("events"),
        F.count_distinct("sale_id").alias("sale_count"),
        total("price").alias("price_sum"),
        F.count_if("is_new").alias("added"),
    )


def store_daily_totals(events: DataFrame, path: str) -> Zone:
    """Overwrite the table at `path` with the events' daily totals, partitioned by day."""
    totals = Zone(events.sparkSession, path, TOTALS_FIELDS)
    totals.replace(
        with_event_day(compute_daily_totals(events), "event_day"), totals.partitions()
    )
    return totals


def refresh_daily_totals(
    totals: Zone, stored_events: DataFrame, new_events: DataFrame
) -> None:
    """Recompute totals for the days that have new events, using both stored and new events.

    `stored_events` must have year, month and day columns. If it is partitioned by them, other days are pruned.
    """
    events = materialize(new_events.select(*TRUSTED_FIELDS))
    updated_totals = compute_daily_totals(
        stored_events.filter(in_event_partitions(events)), events
    )
    totals.replace(with_event_day(updated_totals, "event_day"), [])


def sales_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sale log into a stored copy of the sale history and return it with inserted rows flagged."""
    root = new_scratch_path(spark)
    trusted = Zone(spark, f"{root}/trusted", TRUSTED_FIELDS)
    trusted.append(with_event_day(exported_table(spark, data_dir, "sale_history")))
    unidentified = Zone(spark, f"{root}/without_event_id", UNIDENTIFIED_FIELDS)
    inserted = merge_new_events(
        exported_log(spark, data_dir, "sale_log"), trusted, unidentified
    )
    inserted_flags = inserted.select("event_id", F.lit(True).alias("inserted"))
    return sized_lookup(
        trusted.read(), inserted_flags, "event_id", inserted.count()
    ).fillna({"inserted": False})


def sales_daily_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sale history's daily totals, refresh them from the sale log and return the result."""
    history = with_event_day(exported_table(spark, data_dir, "sale_history"))
    totals = store_daily_totals(history, new_scratch_path(spark))
    refresh_daily_totals(
        totals, history, read_events(exported_log(spark, data_dir, "sale_log"))
    )
    return totals.read().drop(*DAY_FIELDS)
