"""Live tables of sales events: deduplication, enrichment, cancellation matching and current-state upserts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirlake.functions.times import interval_literal
from weirlake.operators.layouts import align_to_schema, union_all
from weirlake.operators.skew import (
    lookup_join_for_batch,
    prefilter_by_batch_keys,
    salted_join,
)
from weirlake.plans.sales.events import (
    DAY_FIELDS,
    EVENT_FIELDS,
    TRUSTED_FIELDS,
    is_type,
    topics_for_action,
    stream_events,
    trusted_rows,
    with_event_day,
)
from weirlake.plans.sales.lifecycle import (
    STATE_FIELDS,
    current_state,
    filter_state_events,
)
from weirlake.sources.exports import exported_log, exported_table
from weirlake.sources.logs import Log
from weirlake.storage.scratch import new_scratch_path, create_scratch_snapshot
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import Zone
from weirlake.streaming.batches import MicroBatch, cached, for_each_batch
from weirlake.streaming.tables import KeyedTable, append_deduplicated, id_range_bucket

QUICK_CANCELLATION_WINDOW = timedelta(hours=24)

ENRICHED_FIELDS = {
    "partition_no": "int",
    "log_offset": "bigint",
    "event_id": "string",
    "sale_id": "bigint",
    "client_id": "bigint",
    "price": "double",
    "timestamp": "timestamp_ntz",
    "client_known": "boolean",
    "client_name": "string",
    "client_email": "string",
    **DAY_FIELDS,
}
MATCH_FIELDS = {
    "sale_id": "bigint",
    "create_event_id": "string",
    "client_id": "bigint",
    "price": "double",
    "created_at": "timestamp_ntz",
    "delete_event_id": "string",
    "reason": "string",
    "cancelled_at": "timestamp_ntz",
    **DAY_FIELDS,
}


def start_deduplication(
    log: Log, table: Zone, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append each event exactly once, regardless of how late its duplicates arrive."""
    events = trusted_rows(stream_events(log))
    return for_each_batch(
        events,
        lambda batch: append_deduplicated(table, batch.rows, batch.name),
        checkpoint,
        every,
    )


def start_enrichment(
    log: Log,
    clients: Snapshot,
    table: Zone,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append new sales enriched with buyer details from the client snapshot, which is reread for each micro-batch."""

    def enrich_batch(batch: MicroBatch) -> None:
        buyers = clients.read().select(
            "client_id",
            F.lit(True).alias("client_known"),
            F.col("name").alias("client_name"),
            F.col("email").alias("client_email"),
        )
        with cached(batch.rows) as sales:
            table.append(
                lookup_join_for_batch(sales, buyers, "client_id").fillna(
                    {"client_known": False}
                ),
                batch.name,
            )

    create_events = stream_events(log, topics_for_action("create"))
    input_columns = [name for name in ENRICHED_FIELDS if name in create_events.columns]
    return for_each_batch(
        create_events.select(*input_columns), enrich_batch, checkpoint, every
    )


def _days_between(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(start.cast("date"), end.cast("date")))


def quick_cancellations(
    create_events: DataFrame,
    delete_events: DataFrame,
    within: timedelta = QUICK_CANCELLATION_WINDOW,
) -> DataFrame:
    """Join each create event to every delete event for the same sale that follows it by at most `within`.

    Including the day in the join key prevents a heavily reused sale ID from joining to all of its delete events.
    """
    event_time = F.col("timestamp")
    creates_df = create_events.filter(is_type("CREATE")).select(
        "sale_id",
        F.col("event_id").alias("create_event_id"),
        "client_id",
        "price",
        event_time.alias("created_at"),
        _days_between(event_time, event_time + interval_literal(within)).alias(
            "cancel_day"
        ),
    )
    deletes_df = delete_events.filter(is_type("DELETE")).select(
        "sale_id",
        F.col("event_id").alias("delete_event_id"),
        "reason",
        event_time.alias("cancelled_at"),
        event_time.cast("date").alias("cancel_day"),
    )
    is_in_window = F.col("cancelled_at").between(
        F.col("created_at"), F.col("created_at") + interval_literal(within)
    )
    return (
        salted_join(creates_df, deletes_df, ["sale_id", "cancel_day"])
        .filter(is_in_window)
        .drop("cancel_day")
    )


def start_quick_cancellations(
    log: Log,
    seen: Zone,
    matches: Zone,
    checkpoint: str,
    every: timedelta | None = None,
    within: timedelta = QUICK_CANCELLATION_WINDOW,
) -> StreamingQuery:
    """Append each quick cancellation once, as soon as its create and delete events have arrived, in either order.

    `seen` stores both streams partitioned by event date. Each batch is joined only to partitions in its time window.
    """

    def match_batch(batch: MicroBatch) -> None:
        with cached(batch.rows.distinct()) as new_events:
            event_time = F.col("timestamp")
            dates_df = new_events.select(
                _days_between(
                    event_time - interval_literal(within),
                    event_time + interval_literal(within),
                ).alias("timestamp")
            )
            candidate_partitions = set(
                seen.partitions_of(with_event_day(dates_df))
            ).intersection(seen.partitions())
            prior_events = prefilter_by_batch_keys(
                seen.read(candidate_partitions), new_events, "sale_id"
            )
            matched_df = quick_cancellations(
                new_events, new_events.unionByName(prior_events), within
            ).unionByName(quick_cancellations(prior_events, new_events, within))
            append_deduplicated(
                matches, with_event_day(matched_df, "cancelled_at"), batch.name
            )
            seen.append(new_events, batch.name)
            seen.merge_small_files(candidate_partitions)

    events = union_all(
        align_to_schema(stream_events(log, topics_for_action(action)), TRUSTED_FIELDS)
        for action in ("create", "delete")
    )
    return for_each_batch(
        events.dropna(subset=["sale_id", "timestamp"]), match_batch, checkpoint, every
    )


def sales_state_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the current-sales table. Its journal allows late-arriving events to be applied in the correct order."""
    return KeyedTable(
        spark,
        path,
        "sale_id",
        id_range_bucket("sale_id"),
        EVENT_FIELDS,
        STATE_FIELDS,
        current_state,
    )


def start_state_upserts(
    log: Log, table: KeyedTable, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Recompute and upsert the state of each batch's sales. Updates are buffered until their create event arrives."""
    events = filter_state_events(stream_events(log))
    return for_each_batch(
        events, lambda batch: table.apply(batch.rows, batch.name), checkpoint, every
    )


def stream_sales_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale log and return the deduplicated events."""
    root = new_scratch_path(spark)
    table = Zone(spark, f"{root}/trusted", TRUSTED_FIELDS)
    start_deduplication(
        exported_log(spark, data_dir, "sale_log"), table, f"{root}/checkpoint"
    ).awaitTermination()
    return table.read().drop(*DAY_FIELDS)


def stream_sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale log and return the shared table of new sales enriched with buyer details."""
    root = new_scratch_path(spark)
    table = Zone(spark, f"{root}/shared/enriched_sales", ENRICHED_FIELDS)
    clients = create_scratch_snapshot(
        exported_table(spark, data_dir, "client_snapshot")
    )
    start_enrichment(
        exported_log(spark, data_dir, "sale_log"), clients, table, f"{root}/checkpoint"
    ).awaitTermination()
    return table.read().drop(*DAY_FIELDS)


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale log and return the sales cancelled within 24 hours of creation."""
    root = new_scratch_path(spark)
    seen = Zone(spark, f"{root}/seen", TRUSTED_FIELDS)
    matches = Zone(spark, f"{root}/matches", MATCH_FIELDS)
    log = exported_log(spark, data_dir, "sale_log")
    start_quick_cancellations(
        log, seen, matches, f"{root}/checkpoint"
    ).awaitTermination()
    return matches.read().drop(*DAY_FIELDS)


def stream_sales_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the current-sales table from the sale history, stream upserts from the sale log and return the result."""
    root = new_scratch_path(spark)
    table = sales_state_table(spark, f"{root}/sales")
    table.load(filter_state_events(exported_table(spark, data_dir, "sale_history")))
    start_state_upserts(
        exported_log(spark, data_dir, "sale_log"), table, f"{root}/checkpoint"
    ).awaitTermination()
    return table.read()
