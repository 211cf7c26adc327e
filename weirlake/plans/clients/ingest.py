"""Client ingestion: archive the message stream, validate it and update the snapshot."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.times import instant_literal
from weirlake.operators.merges import upsert_latest
from weirlake.operators.rules import REASON
from weirlake.operators.skew import sized_lookup
from weirlake.plans.clients.lake import ClientLake, merge_into_snapshot
from weirlake.plans.clients.records import (
    EXPORT_RUN_TIME,
    PROCESSED_FIELDS,
    RECENCY_ORDER,
    TOPIC_PATTERN,
    check,
    to_dead_letter_rows,
    read_exported_messages,
    exported_processed_rows,
    get_latest_records,
    parse_messages,
    parse_values,
    to_processed_rows,
    to_raw_rows,
    with_day_partition,
)
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_log, exported_table
from weirlake.sources.logs import Log, Subscription
from weirlake.storage.paths import StoragePath
from weirlake.storage.scratch import (
    materialize,
    new_scratch_path,
    materialize_as_parquet,
)
from weirlake.storage.zones import Zone, unshuffled
from weirlake.streaming.batches import MicroBatch, PendingRuns, cached, for_each_batch


def ingest_clients(
    log: Log,
    lake: ClientLake,
    checkpoint: str,
    run_time: datetime | None = None,
    *,
    topics: Subscription = TOPIC_PATTERN,
    require_email: bool = False,
    keep_new_columns: bool = False,
) -> None:
    """Process the messages that have arrived since the last run, then stop.

    Each message is read and parsed once for all three zones, without a shuffle. The snapshot is merged once
    per run, regardless of the number of micro-batches. If a run is interrupted at any point, the next one
    completes it with the original timestamp and no duplicate rows. Messages from erased clients are dropped.
    """
    now = run_time or datetime.now(UTC)
    pending_runs = PendingRuns(StoragePath(log.spark, checkpoint))

    def write_batch(batch: MicroBatch) -> None:
        batch_time = batch.first_attempt_time(now)
        pending_runs.note(batch_time)
        with cached(
            check(lake.erased.leave_out(parse_messages(batch.rows)), require_email)
        ) as validated:
            run_concurrently(
                log.spark,
                lambda: lake.raw.append(
                    to_raw_rows(validated, batch_time), batch.name, unshuffled
                ),
                lambda: lake.dead_letters.append(
                    to_dead_letter_rows(validated, batch_time), batch.name, unshuffled
                ),
                lambda: lake.processed.append(
                    to_processed_rows(validated, batch_time), batch.name, unshuffled
                ),
            )

    for_each_batch(log.stream(topics), write_batch, checkpoint).awaitTermination()
    pending_times = pending_runs.times()
    days = [
        tuple(pending_time.astimezone(UTC).date().isoformat().split("-"))
        for pending_time in pending_times
    ]
    accepted = lake.processed.read(days).filter(
        F.col("processed_at").isin(*map(instant_literal, pending_times))
    )
    if accepted_count := accepted.count():
        merge_into_snapshot(lake.latest, accepted, keep_new_columns, accepted_count)
    else:
        lake.latest.publish()
    for pending_time in pending_times:
        pending_runs.finish(pending_time)


def archive_clients(
    log: Log,
    raw: Zone,
    checkpoint: str,
    run_time: datetime | None = None,
    *,
    topics: Subscription = TOPIC_PATTERN,
) -> None:
    """Archive new messages without validation, for deployments that must persist them before processing."""
    now = run_time or datetime.now(UTC)

    def write_batch(batch: MicroBatch) -> None:
        raw.append(
            to_raw_rows(batch.rows, batch.first_attempt_time(now)),
            batch.name,
            unshuffled,
        )

    for_each_batch(
        parse_messages(log.stream(topics)), write_batch, checkpoint
    ).awaitTermination()


def rebuild_clients(
    log: Log,
    lake: ClientLake,
    run_time: datetime | None = None,
    *,
    topics: Subscription = TOPIC_PATTERN,
    require_email: bool = False,
) -> None:
    """Rebuild the processed zone, dead-letter zone and snapshot from the full log.

    Use after a rule change, on a log that still retains the full history. No checkpoint is used.
    An empty log likely indicates a misconfigured source, so the lake is left unchanged. If no
    messages are accepted, the snapshot is left unchanged.
    """
    validated = _validate_and_materialize(
        parse_messages(log.read(topics)), lake, require_email
    )
    if validated.isEmpty():
        return
    processed_at = run_time or datetime.now(UTC)
    dead_letters = to_dead_letter_rows(validated, processed_at)
    processed = to_processed_rows(validated, processed_at)
    run_concurrently(
        log.spark,
        lambda: lake.dead_letters.replace(
            dead_letters, lake.dead_letters.partitions(), unshuffled
        ),
        lambda: lake.processed.replace(
            processed, lake.processed.partitions(), unshuffled
        ),
        lambda: lake.latest.replace(get_latest_records(processed), unless_empty=True),
    )


def reprocess_archive(lake: ClientLake, *, require_email: bool = False) -> None:
    """Revalidate the raw zone, which keeps messages beyond broker retention, and overwrite the derived data.

    Each message keeps its original ingestion time, so unchanged rules produce identical zones. Partitions
    and snapshot rows that predate the archive are preserved. A client whose record is now rejected falls
    back to their latest record in the processed zone.
    """
    archived = parse_values(
        lake.raw.read().select("source_topic", "value", "ingest_ts")
    )
    validated = _validate_and_materialize(archived, lake, require_email)
    ingest_ts = F.col("ingest_ts")
    runs = materialize_as_parquet(
        validated.select(ingest_ts.alias("processed_at")).distinct()
    )
    days = lake.raw.partitions_of(with_day_partition(runs))
    if not days:
        return
    run_concurrently(
        lake.raw.spark,
        lambda: lake.dead_letters.replace(
            to_dead_letter_rows(validated, ingest_ts), days
        ),
        lambda: lake.processed.replace(to_processed_rows(validated, ingest_ts), days),
    )
    join_snapshot_to_runs = partial(
        sized_lookup, lake.current_records(), runs, "processed_at", runs.count()
    )
    unaffected = join_snapshot_to_runs("anti").select(*lake.current_records().columns)
    unarchived = get_latest_records(
        lake.processed.read(set(lake.processed.partitions()) - set(days))
    )
    fallbacks = unarchived.join(join_snapshot_to_runs("semi"), "client_id", "semi")
    candidates = lake.processed.read(days).unionByName(fallbacks)
    lake.latest.replace(
        upsert_latest(unaffected, candidates, "client_id", RECENCY_ORDER),
        unless_empty=True,
    )


def _validate_and_materialize(
    messages: DataFrame, lake: ClientLake, require_email: bool
) -> DataFrame:
    # The full history is too large to cache on executors. Only rejected messages still need their payload.
    validated = check(lake.erased.leave_out(messages), require_email)
    return materialize(
        validated.withColumn("value", F.when(F.col(REASON).isNotNull(), F.col("value")))
    )


def ingest_onto_snapshot(
    log: Log, snapshot: DataFrame, run_time: datetime
) -> DataFrame:
    """Ingest the log into a scratch lake seeded with `snapshot` and return the updated snapshot."""
    root = new_scratch_path(log.spark)
    lake = ClientLake.at(log.spark, root)
    lake.latest.replace(snapshot)
    ingest_clients(log, lake, f"{root}/checkpoint", run_time)
    return lake.latest.read().select(*PROCESSED_FIELDS)


def clients_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot after one ingestion run over the client log."""
    log = exported_log(spark, data_dir, "client_log")
    return ingest_onto_snapshot(
        log, exported_table(spark, data_dir, "client_snapshot"), EXPORT_RUN_TIME
    )


def clients_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the client log, including malformed messages, and return the raw zone."""
    root = new_scratch_path(spark)
    raw = ClientLake.at(spark, root).raw
    archive_clients(
        exported_log(spark, data_dir, "client_log"),
        raw,
        f"{root}/checkpoint",
        EXPORT_RUN_TIME,
    )
    return raw.read()


def clients_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed zone after appending the client log's accepted messages."""
    zone = ClientLake.at(spark, new_scratch_path(spark)).processed
    zone.append(exported_processed_rows(spark, data_dir), layout=unshuffled)
    return zone.read()


def clients_dead_letter_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter zone after appending the client log's rejected messages with their raw payloads."""
    zone = ClientLake.at(spark, new_scratch_path(spark)).dead_letters
    zone.append(
        to_dead_letter_rows(
            check(read_exported_messages(spark, data_dir)), EXPORT_RUN_TIME
        ),
        layout=unshuffled,
    )
    return zone.read()


def count_outcomes(lake: ClientLake) -> DataFrame:
    """Return the row count, distinct client count and event time range per topic and outcome."""
    accepted_outcome = F.lit("accepted").alias("outcome")
    accepted = lake.processed.read().select(
        "source_topic", accepted_outcome, "client_id", "event_timestamp"
    )
    dead_letters = lake.dead_letters.read().select(
        "source_topic", F.col(REASON).alias("outcome"), "value"
    )
    return (
        accepted.unionByName(parse_values(dead_letters).select(*accepted.columns))
        .groupBy("source_topic", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("client_id").alias("client_count"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
    )


def clients_backfill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the zones from the log twice and return outcome counts. The second replay overwrites the first."""
    lake = ClientLake.at(spark, new_scratch_path(spark))
    for _ in range(2):
        rebuild_clients(
            exported_log(spark, data_dir, "client_log"), lake, EXPORT_RUN_TIME
        )
    return count_outcomes(lake)
