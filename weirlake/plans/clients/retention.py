"""Expire old daily partitions from the client zones, which otherwise grow without bound.

The job operates on its own scratch copies. Deleting the original data is left to its owner.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.operators.layouts import union_all
from weirlake.plans.clients.lake import ClientLake
from weirlake.plans.clients.records import get_latest_records, with_day_partition
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import new_scratch_path
from weirlake.storage.zones import Partition, Zone


def _expire_before(lake: ClientLake, cutoff: date) -> None:
    """Delete rows stored before the cutoff date, except the processed rows needed to rebuild the snapshot.

    Unexpired partitions are not rewritten, and only their `client_id` is read. Rerunning completes an interrupted run.
    """

    def list_partitions(zone: Zone, expired: bool) -> list[Partition]:
        return [
            partition
            for partition in zone.partitions()
            if (date(*map(int, partition)) < cutoff) == expired
        ]

    def retain_latest_records(expired_df: DataFrame) -> DataFrame:
        superseded_ids = (
            lake.processed.read(list_partitions(lake.processed, expired=False))
            .select("client_id")
            .distinct()
        )
        return get_latest_records(expired_df).join(superseded_ids, "client_id", "anti")

    for zone in (lake.raw, lake.dead_letters, lake.processed):
        zone.settle()
    run_concurrently(
        lake.raw.spark,
        lambda: lake.raw.replace(
            lake.raw.read([]), list_partitions(lake.raw, expired=True)
        ),
        lambda: lake.dead_letters.replace(
            lake.dead_letters.read([]), list_partitions(lake.dead_letters, expired=True)
        ),
        lambda: lake.processed.rewrite(
            retain_latest_records, list_partitions(lake.processed, expired=True)
        ),
    )


def client_zones_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 12, 11)
) -> DataFrame:
    """Apply the retention cutoff to scratch copies of the three client zones and return the remaining rows."""
    lake = ClientLake.at(spark, new_scratch_path(spark))
    read_table = partial(exported_table, spark, data_dir)
    run_concurrently(
        spark,
        lambda: lake.raw.append(
            with_day_partition(read_table("client_archive"), "ingest_ts")
        ),
        lambda: lake.dead_letters.append(
            with_day_partition(read_table("client_rejects"))
        ),
        lambda: lake.processed.append(with_day_partition(read_table("client_history"))),
    )
    _expire_before(lake, cutoff)
    output_columns = (
        F.col("processed_at").alias("stored_at"),
        "event_id",
        "client_id",
        "name",
        "email",
        "source_topic",
    )
    return union_all(
        df.select(F.lit(name).alias("zone"), *output_columns)
        for name, df in lake.zone_rows().items()
    )
