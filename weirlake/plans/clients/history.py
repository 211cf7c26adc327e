"""Jobs over the processed zone: deduplicate replayed events and build client version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.operators.merges import latest_per_key
from weirlake.operators.running import (
    count_before,
    following,
    previous,
    with_running_measures,
)
from weirlake.operators.skew import find_hot_keys
from weirlake.plans.clients.records import (
    EVENT_COLUMNS,
    PROCESSED_FIELDS,
    with_day_partition,
)
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import replace_snapshot, new_scratch_path
from weirlake.storage.zones import Zone


def collapse_copies(processed: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the earliest `processed_at` and the original row count in `copies`."""
    deduplicated = processed.groupBy(*EVENT_COLUMNS).agg(
        F.min("processed_at").alias("processed_at"),
        F.sum(F.coalesce("copies", F.lit(1))).alias("copies"),
    )
    return with_day_partition(deduplicated)


def deduplicate(processed: Zone) -> Zone:
    """Deduplicate the zone in place and return a `Zone` whose schema includes the added `copies` column."""
    zone_with_copies = Zone(
        processed.spark, processed.path, {**processed.fields, "copies": "bigint"}
    )
    zone_with_copies.rewrite(collapse_copies)
    return zone_with_copies


def build_version_history(processed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per validity interval of a client's name and email."""
    hot_keys = find_hot_keys(processed, "client_id")
    ts_col = "event_timestamp"
    events = processed.filter(F.col(ts_col).isNotNull()).select(
        "client_id", ts_col, "event_id", "name", "email"
    )
    saves = latest_per_key(
        events, ["client_id", ts_col], ["event_id", "name", "email"]
    ).drop("event_id")

    tracked_fields = F.struct("name", "email")
    with_previous = with_running_measures(
        saves,
        hot_keys,
        [ts_col],
        {"before": previous(tracked_fields), "later_saves": count_before().reversed()},
    )
    changes = with_previous.filter(~tracked_fields.eqNullSafe(F.col("before"))).drop(
        "before"
    )
    versions = with_running_measures(
        changes,
        hot_keys,
        [ts_col],
        {"earlier": count_before(), "next": following(F.struct(ts_col, "later_saves"))},
    )
    return versions.select(
        "client_id",
        (F.col("earlier") + 1).alias("version_no"),
        "name",
        "email",
        F.col(ts_col).alias("valid_from"),
        F.col("next")[ts_col].alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        (F.col("later_saves") - F.coalesce("next.later_saves", F.lit(-1))).alias(
            "saves"
        ),
    )


def processed_zone_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scratch copy of the processed zone with duplicates from full log replays removed."""
    zone = Zone(spark, new_scratch_path(spark), PROCESSED_FIELDS)
    zone.append(with_day_partition(exported_table(spark, data_dir, "client_history")))
    return deduplicate(zone).read()


def client_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the curated table of client versions with their validity intervals."""
    return replace_snapshot(
        build_version_history(exported_table(spark, data_dir, "client_history")), output
    )
