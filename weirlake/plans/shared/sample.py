"""Build a small development lake that keeps all rows of each sampled client across both domains."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.operators.skew import find_hot_keys, lookup_join
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import new_scratch_path

TABLES = ("client_snapshot", "client_history", "sale_history")

_HASH_RANGE = 1 << 32


def is_sampled(rate: float, seed: int) -> Column:
    """Return the sampling predicate. It hashes only the client ID and seed, so tables agree without a join."""
    client_id = F.col("client_id")
    return client_id.isNotNull() & (
        F.pmod(F.xxhash64(F.lit(seed), client_id), _HASH_RANGE) < rate * _HASH_RANGE
    )


def copy_sample(
    spark: SparkSession, data_dir: str, sample_dir: str, rate: float, seed: int
) -> None:
    """Copy a fraction of the snapshot's clients, with their processed rows and all events for their sales."""
    snapshot, processed, events = (
        exported_table(spark, data_dir, name) for name in TABLES
    )
    sampled_clients = snapshot.filter(is_sampled(rate, seed))

    def filter_to_sampled_clients(df: DataFrame) -> DataFrame:
        sampled_df = df.filter(is_sampled(rate, seed))
        return lookup_join(
            sampled_df,
            sampled_clients.select("client_id"),
            find_hot_keys(sampled_df, "client_id"),
            "semi",
        )

    client_events = filter_to_sampled_clients(events)
    keyed_events = events.filter(F.col("sale_id").isNotNull())
    sale_events = lookup_join(
        keyed_events,
        client_events.select("sale_id").distinct(),
        find_hot_keys(keyed_events, "sale_id"),
        "semi",
    )
    samples = (
        sampled_clients,
        filter_to_sampled_clients(processed).select(*processed.columns),
        sale_events.unionByName(client_events.filter(F.col("sale_id").isNull())).select(
            *events.columns
        ),
    )
    writes = (
        partial(df.write.parquet, f"{sample_dir}/{name}.parquet")
        for name, df in zip(TABLES, samples)
    )
    run_concurrently(spark, *writes)


def count_rows_per_client(
    snapshot: DataFrame, processed: DataFrame, events: DataFrame
) -> DataFrame:
    """Count processed rows and sales events per client. A sale with two buyers counts for both."""
    keyed_events = events.filter(F.col("sale_id").isNotNull())
    purchases = keyed_events.select("sale_id", "client_id").dropna()
    counts_per_sale = keyed_events.groupBy("sale_id").agg(
        F.count("*").alias("sale_rows")
    )
    keyed_counts = lookup_join(
        purchases.distinct(),
        counts_per_sale,
        find_hot_keys(purchases, "sale_id"),
        "inner",
    ).drop("sale_id")
    null_key_counts = events.filter(F.col("sale_id").isNull()).select(
        "client_id", F.lit(1).alias("sale_rows")
    )
    counts_per_client = (
        keyed_counts.unionByName(null_key_counts)
        .groupBy("client_id")
        .agg(F.sum("sale_rows").alias("sale_rows"))
    )
    return (
        snapshot.select("client_id")
        .join(
            processed.groupBy("client_id").agg(F.count("*").alias("history_rows")),
            "client_id",
            "left",
        )
        .join(counts_per_client, "client_id", "left")
        .fillna(0, ["history_rows", "sale_rows"])
    )


def client_consistent_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a sample to scratch storage and return its row counts per client."""
    sample_dir = new_scratch_path(spark)
    copy_sample(spark, data_dir, sample_dir, rate, seed)
    return count_rows_per_client(
        *(exported_table(spark, sample_dir, name) for name in TABLES)
    )
