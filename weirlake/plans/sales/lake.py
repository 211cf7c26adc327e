"""The tables of the sales domain."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.operators.layouts import union_all
from weirlake.plans.sales.events import (
    DAY_FIELDS,
    RAW_FIELDS,
    TRUSTED_FIELDS,
    with_event_day,
    redact_client_id,
)
from weirlake.sources.exports import exported_table
from weirlake.storage.catalog import Database, Table
from weirlake.storage.erased import IS_ERASED_COLUMN, ErasedClients
from weirlake.storage.scratch import new_scratch_path
from weirlake.storage.snapshots import Snapshot

# Per-topic source definitions that older deployments kept in the catalog. Topics are read directly now.
STALE_DEFINITIONS = ("sales_create", "sales_update", "sales_delete")


@dataclass(frozen=True)
class SalesLake:
    """Sales events partitioned by event date, stored as both JSON payloads (`raw`) and typed columns (`trusted`)."""

    raw: Table
    trusted: Table
    erased: ErasedClients

    @classmethod
    def set_up(cls, database: Database) -> "SalesLake":
        """Create the database and tables if they do not exist, and return the lake. Existing rows are preserved."""
        database.create()
        database.drop_definitions(STALE_DEFINITIONS)
        return cls(
            raw=database.create_table("sales_raw", RAW_FIELDS),
            trusted=database.create_table("sales_trusted", TRUSTED_FIELDS),
            erased=ErasedClients(
                Snapshot(database.spark, f"{database.location}/erased_clients")
            ),
        )

    def load_history(self, events: DataFrame, batch_name: str = "history") -> None:
        """Append typed historical events to the trusted table. Reuse `batch_name` to resume an interrupted load."""
        self.trusted.append(with_event_day(events), batch_name)

    def detach_erased(self, events: DataFrame) -> DataFrame:
        """Redact erased clients' IDs from unified events and their raw payloads. Supports streaming."""
        not_erased = ~F.col(IS_ERASED_COLUMN)
        payload = F.col("raw_payload")
        redacted_columns = {
            "client_id": F.when(not_erased, F.col("client_id")),
            "raw_payload": F.when(not_erased, payload).otherwise(
                redact_client_id(payload)
            ),
        }
        return (
            self.erased.mark(events)
            .withColumns(redacted_columns)
            .drop(IS_ERASED_COLUMN)
        )

    def rows_per_day(self) -> DataFrame:
        """Count rows and distinct event IDs per table, event type and day. The two tables' counts should match."""
        combined = union_all(
            table.read().select(
                F.lit(name).alias("table_name"), "event_type", *DAY_FIELDS, "event_id"
            )
            for name, table in {
                "sales_raw": self.raw,
                "sales_trusted": self.trusted,
            }.items()
        )
        return combined.groupBy("table_name", "event_type", *DAY_FIELDS).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_count"),
        )


def scratch_database(spark: SparkSession) -> Database:
    """Return a sales database with a unique name and location, to isolate trial runs from production."""
    return Database(spark, f"sales_{uuid.uuid4().hex[:12]}", new_scratch_path(spark))


def sales_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the tables, load the sale history, rerun the setup and return the catalog metadata."""
    database = scratch_database(spark)
    SalesLake.set_up(database).load_history(
        exported_table(spark, data_dir, "sale_history")
    )
    SalesLake.set_up(database)
    return database.describe()
