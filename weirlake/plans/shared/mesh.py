"""Run the client and sales pipelines together."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.plans.clients.ingest import ingest_clients
from weirlake.plans.clients.lake import ClientLake
from weirlake.plans.clients.records import EXPORT_RUN_TIME
from weirlake.plans.sales.ingest import ingest_sales
from weirlake.plans.sales.lake import SalesLake, scratch_database
from weirlake.plans.shared.client_sales import compute_buyer_totals
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_log, exported_table
from weirlake.sources.logs import Log
from weirlake.storage.scratch import new_scratch_path
from weirlake.storage.snapshots import Snapshot


@dataclass(frozen=True)
class Domain:
    """A domain's source log, lake and checkpoint location. Domains share no storage or checkpoints."""

    log: Log
    lake: ClientLake | SalesLake
    checkpoint: str


def client_overview(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per client in either domain, with client details and booking totals."""
    clients_df = snapshot.select(
        "client_id", F.lit(True).alias("in_snapshot"), "name", "email"
    )
    joined_df = clients_df.join(
        compute_buyer_totals(events).drop("first_sale_at"), "client_id", "full"
    )
    return joined_df.fillna({"in_snapshot": False, "bookings": 0, "revenue": 0.0})


def run_both_domains(
    clients: Domain, sales: Domain, overview: Snapshot, run_time: datetime | None = None
) -> None:
    """Ingest both logs concurrently, then replace the shared overview only if both ingests succeed."""
    run_concurrently(
        overview.spark,
        lambda: ingest_clients(clients.log, clients.lake, clients.checkpoint, run_time),
        lambda: ingest_sales(sales.log, sales.lake, sales.checkpoint),
    )
    overview.replace(
        client_overview(clients.lake.current_records(), sales.lake.trusted.read())
    )


def both_domains_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed both lakes from the exported tables, ingest both logs and return the shared overview."""
    root = new_scratch_path(spark)
    client_lake = ClientLake.at(spark, f"{root}/clients")
    sales_lake = SalesLake.set_up(scratch_database(spark))
    run_concurrently(
        spark,
        lambda: client_lake.latest.replace(
            exported_table(spark, data_dir, "client_snapshot")
        ),
        lambda: sales_lake.load_history(
            exported_table(spark, data_dir, "sale_history")
        ),
    )
    clients = Domain(
        exported_log(spark, data_dir, "client_log"),
        client_lake,
        f"{root}/checkpoints/clients",
    )
    sales = Domain(
        exported_log(spark, data_dir, "sale_log"),
        sales_lake,
        f"{root}/checkpoints/sales",
    )
    overview = Snapshot(spark, f"{root}/shared/client_overview")
    run_both_domains(clients, sales, overview, EXPORT_RUN_TIME)
    return overview.read()
