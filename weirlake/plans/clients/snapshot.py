"""Latest-record snapshot maintenance: schema evolution, point-in-time restores, change feeds and drift audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.times import instant_literal
from weirlake.plans.clients.lake import merge_into_snapshot
from weirlake.plans.clients.records import (
    PROCESSED_FIELDS,
    RECENCY_ORDER,
    exported_processed_rows,
    get_latest_records,
    with_day_partition,
)
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import replace_snapshot, create_scratch_snapshot


def restore_as_of(processed_df: DataFrame, as_of: datetime) -> DataFrame:
    """Rebuild the snapshot from rows processed at or before `as_of`."""
    history_df = processed_df.filter(
        F.col("processed_at") <= instant_literal(as_of)
    ).select("client_id", *RECENCY_ORDER)
    return with_day_partition(get_latest_records(history_df)).select(*PROCESSED_FIELDS)


def _get_latest_per_source(**sources: DataFrame) -> DataFrame:
    """Return one row per client with each source's latest record as a struct, or null if the source has none.

    A single aggregation avoids deduplicating the two sources separately and joining them.
    """
    left_df, right_df = (
        df.select("client_id", F.struct(*RECENCY_ORDER).alias(source))
        for source, df in sources.items()
    )
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return combined_df.groupBy("client_id").agg(
        *(F.max(source).alias(source) for source in sources)
    )


def build_change_feed(snapshot_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the client inserts and name or email updates that merging the processed rows would produce."""
    old, new = F.col("old"), F.col("new")
    has_changed = F.array(old["name"], old["email"]) != F.array(
        new["name"], new["email"]
    )
    return (
        _get_latest_per_source(old=snapshot_df, new=processed_df)
        .filter(old.isNull() | ((new > old) & has_changed))
        .select(
            "client_id",
            F.when(old.isNull(), "inserted").otherwise("changed").alias("change_type"),
            old["name"].alias("old_name"),
            old["email"].alias("old_email"),
            new["name"].alias("new_name"),
            new["email"].alias("new_email"),
            new["event_id"].alias("event_id"),
        )
    )


def detect_snapshot_drift(snapshot_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the clients whose snapshot row does not match their latest row in the processed zone."""
    stored = F.col("stored")
    expected = F.col("expected")
    compare_columns = ("event_id", "name", "email")
    has_mismatch = F.array(*(stored[name] for name in compare_columns)) != F.array(
        *(expected[name] for name in compare_columns)
    )
    finding = (
        F.when(stored.isNull(), "missing")
        .when(expected.isNull(), "no_history")
        .when(has_mismatch, "differs")
    )
    return (
        _get_latest_per_source(stored=snapshot_df, expected=processed_df)
        .select(
            "client_id",
            finding.alias("finding"),
            stored["event_id"].alias("snapshot_event_id"),
            stored["processed_at"].alias("snapshot_processed_at"),
            expected["event_id"].alias("expected_event_id"),
            expected["processed_at"].alias("expected_processed_at"),
        )
        .filter(F.col("finding").isNotNull())
    )


def merge_into_scratch_copy(
    snapshot_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Upsert the processed rows into a scratch copy of a snapshot with any schema and return the result."""
    scratch_snapshot = create_scratch_snapshot(snapshot_df)
    merge_into_snapshot(scratch_snapshot, processed_df)
    return scratch_snapshot.read()


def snapshot_merge_padded_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the client log into the legacy snapshot, widening the schema because new rows lack one legacy column."""
    legacy_df = exported_table(spark, data_dir, "client_snapshot_legacy")
    return merge_into_scratch_copy(legacy_df, exported_processed_rows(spark, data_dir))


def snapshot_restore_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2023, 11, 15),
    output: str | None = None,
) -> DataFrame:
    """Restore a point-in-time snapshot from the processed zone and write it to storage."""
    return replace_snapshot(
        restore_as_of(exported_table(spark, data_dir, "client_history"), as_of), output
    )


def snapshot_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the client log's change feed for downstream domains, excluding no-op updates."""
    snapshot_df = exported_table(spark, data_dir, "client_snapshot")
    return replace_snapshot(
        build_change_feed(snapshot_df, exported_processed_rows(spark, data_dir)), output
    )


def snapshot_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clients whose records differ between the snapshot and the processed zone."""
    return detect_snapshot_drift(
        exported_table(spark, data_dir, "client_snapshot"),
        exported_table(spark, data_dir, "client_history"),
    )
