"""Reports that join client records with their sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirlake.functions.amounts import to_money, total
from weirlake.functions.times import MICROS_PER_SECOND, epoch_micros, month_start
from weirlake.operators.as_of import join_as_of
from weirlake.operators.skew import find_hot_keys, lookup_join_for_batch
from weirlake.plans.sales.events import bookings, is_type
from weirlake.plans.sales.revenue import bookings_with_status
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize, replace_snapshot


def compute_buyer_totals(events: DataFrame) -> DataFrame:
    """Aggregate bookings to one row per buyer, so high-volume clients do not skew later joins with client tables."""
    buyers = (
        bookings(events).filter(F.col("client_id").isNotNull()).groupBy("client_id")
    )
    return buyers.agg(
        F.count("*").alias("bookings"),
        total("price").alias("revenue"),
        F.min("timestamp").alias("first_sale_at"),
        F.max("timestamp").alias("last_sale_at"),
    )


def summarize_client_sales(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Return every client in the snapshot with their lifetime sales metrics."""
    sales_metrics = (
        bookings_with_status(events)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("bookings"),
            F.count_if("is_cancelled").alias("cancelled"),
            total(F.when(~F.col("is_cancelled"), F.col("price"))).alias("net_revenue"),
            F.count_distinct(F.col("timestamp").cast("date")).alias("active_days"),
            F.min("timestamp").alias("first_sale_at"),
            F.max("timestamp").alias("last_sale_at"),
        )
    )
    clients = snapshot.select("client_id", "name", "email").join(
        sales_metrics, "client_id", "left"
    )
    return clients.fillna(0, ["bookings", "cancelled", "net_revenue", "active_days"])


def find_unknown_buyers(
    events: DataFrame,
    snapshot: DataFrame,
    processed: DataFrame,
    dead_letters: DataFrame,
) -> DataFrame:
    """Find buyers missing from the snapshot and flag whether they appear in the processed or dead-letter zone."""
    unknown_buyers = compute_buyer_totals(events).join(snapshot, "client_id", "anti")
    for flag, zone_df in {"in_history": processed, "in_rejects": dead_letters}.items():
        client_flags = zone_df.select("client_id", F.lit(True).alias(flag)).distinct()
        unknown_buyers = unknown_buyers.join(client_flags, "client_id", "left").fillna(
            {flag: False}
        )
    return unknown_buyers


def rank_top_clients(
    events: DataFrame, snapshot: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's `top_n` clients by booked revenue, breaking ties by lowest client ID."""
    monthly_totals = (
        bookings(events)
        .dropna(subset=["client_id", "price", "timestamp"])
        .groupBy(month_start(F.col("timestamp")).alias("sale_month"), "client_id")
        .agg(
            F.count("*").alias("bookings"),
            F.sum(to_money(F.col("price"))).alias("revenue"),
        )
    )
    # Spark applies the rank limit in each task before the shuffle, so no single task receives all of a month's clients.
    rank = F.row_number().over(
        Window.partitionBy("sale_month").orderBy(F.desc("revenue"), "client_id")
    )
    top_clients = materialize(
        monthly_totals.withColumn("place", rank).filter(F.col("place") <= top_n)
    )
    enriched = lookup_join_for_batch(
        top_clients, snapshot.select("client_id", "name"), "client_id"
    )
    return enriched.select(
        "sale_month", "place", "client_id", "name", "bookings", "revenue"
    )


def with_client_as_of(events: DataFrame, processed: DataFrame) -> DataFrame:
    """Enrich each booking with the client's name and email as of the booking time."""
    client_ids = (
        events.filter(is_type("CREATE"))
        .select("client_id")
        .unionByName(processed.select("client_id"))
    )
    sales = bookings(events).select(
        "event_id", "sale_id", "client_id", "price", "timestamp"
    )
    enriched = join_as_of(
        sales,
        epoch_micros(F.col("timestamp")) / MICROS_PER_SECOND,
        processed,
        ["event_timestamp", "event_id", "name", "email"],
        find_hot_keys(client_ids.dropna(), "client_id"),
    )
    return enriched.select(
        *sales.columns,
        F.col("version.name").alias("client_name"),
        F.col("version.email").alias("client_email"),
        F.col("version.event_timestamp").alias("client_as_of"),
    )


def client_sales_summary(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Build the shared table with each client's current record and lifetime sales."""
    snapshot, events = (
        exported_table(spark, data_dir, name)
        for name in ("client_snapshot", "sale_history")
    )
    return replace_snapshot(summarize_client_sales(snapshot, events), output_path)


def sales_unknown_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers in the sale history but not in the client snapshot, flagging which upstream zones contain them."""
    table_names = (
        "sale_history",
        "client_snapshot",
        "client_history",
        "client_rejects",
    )
    return find_unknown_buyers(
        *(exported_table(spark, data_dir, name) for name in table_names)
    )


def top_clients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten clients by revenue in the sale history, with their current names."""
    events, snapshot = (
        exported_table(spark, data_dir, name)
        for name in ("sale_history", "client_snapshot")
    )
    return rank_top_clients(events, snapshot)


def sales_with_client_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical sales with the client's name and email as of the time of sale."""
    events, processed = (
        exported_table(spark, data_dir, name)
        for name in ("sale_history", "client_history")
    )
    return with_client_as_of(events, processed)
