"""Storage zones and snapshots for the clients domain."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.operators.layouts import union_all
from weirlake.operators.merges import upsert_latest
from weirlake.plans.clients.records import (
    DEAD_LETTER_FIELDS,
    PROCESSED_FIELDS,
    RAW_FIELDS,
    RECENCY_ORDER,
)
from weirlake.storage.erased import ErasedClients
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import Zone


@dataclass(frozen=True)
class ClientLake:
    """The raw, dead-letter and processed zones, the latest-record snapshot and the list of erased clients."""

    raw: Zone
    dead_letters: Zone
    processed: Zone
    latest: Snapshot
    erased: ErasedClients

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        table_name: str | None = None,
        kept_versions: int = 2,
    ) -> "ClientLake":
        """Return the lake under `root`. `table_name` exposes the snapshot to other domains in the catalog."""
        return cls(
            raw=Zone(spark, f"{root}/raw/clients", RAW_FIELDS),
            dead_letters=Zone(spark, f"{root}/dlq/clients", DEAD_LETTER_FIELDS),
            processed=Zone(spark, f"{root}/processed/clients", PROCESSED_FIELDS),
            latest=Snapshot(
                spark, f"{root}/curated/clients/latest", table_name, kept_versions
            ),
            erased=ErasedClients(Snapshot(spark, f"{root}/erased/clients")),
        )

    def current_records(self) -> DataFrame:
        """Return the snapshot, or an empty DataFrame if no client has been accepted yet."""
        return self.latest.read() if self.latest.exists() else self.processed.read([])

    def zone_rows(self) -> dict[str, DataFrame]:
        """Return a DataFrame per zone, each with its run timestamp in `processed_at`."""
        return {
            "raw": self.raw.read().withColumnRenamed("ingest_ts", "processed_at"),
            "dlq": self.dead_letters.read(),
            "processed": self.processed.read(),
        }

    def rows_per_run(self) -> DataFrame:
        """Count rows and clients per dataset and run. Each run's raw row count should equal dlq plus processed."""
        datasets = {**self.zone_rows(), "latest": self.current_records()}
        combined = union_all(
            df.select(
                F.lit(name).alias("zone"),
                F.col("processed_at").alias("run_time"),
                "client_id",
            )
            for name, df in datasets.items()
        )
        return combined.groupBy("zone", "run_time").agg(
            F.count("*").alias("row_count"),
            F.count_distinct("client_id").alias("client_count"),
        )


def merge_into_snapshot(
    snapshot: Snapshot,
    processed: DataFrame,
    keep_new_columns: bool = False,
    max_rows: int | None = None,
) -> None:
    """Upsert processed rows into the snapshot, keeping the latest record per client. No clients are deleted.

    `max_rows` is an optional upper bound on the incoming row count that lets small runs skip most of the shuffle.
    """
    existing = snapshot.read_if_exists()
    snapshot.replace(
        upsert_latest(
            existing, processed, "client_id", RECENCY_ORDER, keep_new_columns, max_rows
        )
    )
