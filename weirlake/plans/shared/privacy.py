"""PII masking for shared client data, and processing of client erasure requests."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.times import utc_date
from weirlake.operators.layouts import union_all
from weirlake.operators.skew import fits_broadcast, sized_lookup
from weirlake.plans.clients.lake import ClientLake
from weirlake.plans.clients.records import TOPICS, parse_messages, with_day_partition
from weirlake.plans.sales.events import TRUSTED_FIELDS, with_event_day, redact_client_id
from weirlake.plans.sales.lake import SalesLake
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_log, exported_table
from weirlake.sources.logs import Log
from weirlake.storage.scratch import materialize, replace_snapshot, new_scratch_path
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import Zone, unshuffled


def mask_clients(snapshot: DataFrame, salt: str) -> DataFrame:
    """Pseudonymize IDs and emails with deterministic salted hashes. IDs are easy to guess, so keep the salt secret."""
    email = F.col("email")
    return snapshot.select(
        F.sha2(F.concat(F.lit(salt), F.col("client_id").cast("string")), 256).alias(
            "client_key"
        ),
        F.sha2(F.concat(F.lit(salt), email), 256).alias("email_key"),
        F.when(email.contains("@"), F.substring_index(email, "@", -1)).alias(
            "email_domain"
        ),
        utc_date(F.col("processed_at")).alias("processed_day"),
    )


class ErasureTarget(NamedTuple):
    """A store to erase clients from. Matching rows are deleted, or updated with the `detach` values if set."""

    store: Zone | Snapshot
    detach: Mapping[str, Column] | None = None
    client_id: Column | None = None
    """Expression that extracts a row's client ID. Defaults to the `client_id` column."""


def get_erasure_targets(
    clients: ClientLake, sales: SalesLake
) -> dict[str, ErasureTarget]:
    """Return a target for every store the ingest jobs write. Sales are kept for accounting, with client IDs redacted."""
    stores = {
        "raw": clients.raw,
        "dlq": clients.dead_letters,
        "processed": clients.processed,
    }
    if clients.latest.exists():
        stores["latest"] = clients.latest
    payload_client_id = F.get_json_object("payload", "$.client_id").cast("long")
    return {
        **{name: ErasureTarget(store) for name, store in stores.items()},
        "sales_raw": ErasureTarget(
            sales.raw,
            {"payload": redact_client_id(F.col("payload"))},
            payload_client_id,
        ),
        "sales_trusted": ErasureTarget(sales.trusted, {"client_id": F.lit(None)}),
    }


def read_erasure_requests(log: Log) -> DataFrame:
    """Return the non-null client IDs from all delete messages in the log."""
    return (
        parse_messages(log.read([TOPICS["delete"]]), {"client_id": "int"})
        .select("client_id")
        .dropna()
    )


def erase_from_lakes(
    client_ids: DataFrame, clients: ClientLake, sales: SalesLake
) -> DataFrame:
    """Erase the clients from both domains and suppress them in resumed streams, rebuilds and backfills."""
    for lake in (clients, sales):
        lake.erased.add(client_ids)
    return erase_clients(client_ids, get_erasure_targets(clients, sales))


def erase_clients(
    client_ids: DataFrame, targets: Mapping[str, ErasureTarget]
) -> DataFrame:
    """Erase the clients from every target and return before, affected and after row counts per target.

    Only partitions that contain an erased client are rewritten. Previous snapshot versions and files
    left in a zone by interrupted jobs are also overwritten. Rerunning completes an interrupted erasure.
    """
    erased_ids_df = materialize(
        client_ids.select(F.col("client_id").alias("_client")).distinct()
    )
    erase = partial(
        _erase_from_target,
        erased_ids_df.withColumn("_erased", F.lit(True)),
        erased_ids_df.count(),
    )
    steps = (partial(erase, name, target) for name, target in targets.items())
    return union_all(run_concurrently(client_ids.sparkSession, *steps))


def _erase_from_target(
    erased: DataFrame, erased_count: int, name: str, target: ErasureTarget
) -> DataFrame:
    store = target.store
    is_unaffected = F.col("_erased").isNull()
    client_id = F.col("client_id") if target.client_id is None else target.client_id

    def with_erased_flag(df: DataFrame) -> DataFrame:
        return sized_lookup(
            df.withColumn("_client", client_id), erased, "_client", erased_count
        )

    def apply_erasure(df: DataFrame) -> DataFrame:
        if target.detach is None:
            return with_erased_flag(df).filter(is_unaffected).select(*df.columns)
        updates = {
            column: F.when(is_unaffected, F.col(column)).otherwise(value)
            for column, value in target.detach.items()
        }
        return with_erased_flag(df).withColumns(updates).select(*df.columns)

    count_exprs = F.count("*").alias("rows"), F.count("_erased").alias("affected")
    if isinstance(store, Snapshot):
        partition_stats = with_erased_flag(store.read()).agg(*count_exprs).collect()
        store.replace(apply_erasure(store.read()))
        store.overwrite_previous()
    else:
        store.settle()
        partition = F.struct(
            *(F.col(column).cast("string") for column in store.partition_by)
        ).alias("partition")
        partition_stats = (
            with_erased_flag(store.read())
            .groupBy(partition)
            .agg(*count_exprs)
            .collect()
        )
        # A broadcast join preserves the input partitioning, so the rewrite needs no shuffle.
        layout = unshuffled if fits_broadcast(store.spark, erased_count) else None
        store.rewrite(
            apply_erasure,
            [tuple(stats.partition) for stats in partition_stats if stats.affected],
            layout,
        )
    return store.read().agg(
        F.lit(name).alias("table_name"),
        F.lit(sum(stats.rows for stats in partition_stats))
        .cast("long")
        .alias("rows_before"),
        F.lit(sum(stats.affected for stats in partition_stats))
        .cast("long")
        .alias("rows_affected"),
        F.count("*").alias("rows_after"),
        F.count_distinct(client_id).alias("clients_after"),
    )


def shared_clients_masked(
    spark: SparkSession, data_dir: str, salt: str = "shared:", output: str | None = None
) -> DataFrame:
    """Write and return a masked copy of the client snapshot, without IDs, names or email addresses."""
    return replace_snapshot(
        mask_clients(exported_table(spark, data_dir, "client_snapshot"), salt), output
    )


def client_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the client log's deletes to scratch copies of both domains' tables and return the erasure report."""
    root = new_scratch_path(spark)
    read_table = partial(exported_table, spark, data_dir)
    client_lake = ClientLake.at(spark, root)
    sales_zone = Zone(spark, f"{root}/sales_trusted", TRUSTED_FIELDS)
    run_concurrently(
        spark,
        lambda: client_lake.latest.replace(read_table("client_snapshot")),
        lambda: client_lake.processed.append(
            with_day_partition(read_table("client_history"))
        ),
        lambda: client_lake.dead_letters.append(
            with_day_partition(read_table("client_rejects"))
        ),
        lambda: sales_zone.append(with_event_day(read_table("sale_history"))),
    )
    targets = {
        "client_snapshot": ErasureTarget(client_lake.latest),
        "client_history": ErasureTarget(client_lake.processed),
        "client_rejects": ErasureTarget(client_lake.dead_letters),
        "sale_history": ErasureTarget(sales_zone, detach={"client_id": F.lit(None)}),
    }
    return erase_clients(
        read_erasure_requests(exported_log(spark, data_dir, "client_log")), targets
    )
