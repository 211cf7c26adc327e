"""Approximate price quantiles and key frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.times import month_start
from weirlake.operators.skew import shuffle_partitions
from weirlake.plans.sales.events import is_type
from weirlake.sources.exports import exported_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_price_quantiles(events: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate price quantiles per month and basket size, with a relative rank error of at most 1 / accuracy."""
    sales_df = events.filter(is_type("CREATE")).dropna(
        subset=["price", "items", "timestamp"]
    )
    quantiles = F.percentile_approx("price", list(QUANTILES.values()), accuracy)
    return sales_df.groupBy(
        month_start(F.col("timestamp")).alias("sale_month"), "items"
    ).agg(
        F.count("*").alias("row_count"),
        F.min("price").alias("min_price"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("price").alias("max_price"),
    )


def find_frequent_keys(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find all values whose frequency among a column's non-null rows is at least `support`, and none below half that.

    A frequent-items sketch tracking 16 / support values has a frequency error below support / 4, so
    a threshold of 0.75 * support satisfies both guarantees.
    """
    key_structs = F.array(
        *(
            F.struct(F.lit(name).alias("key_column"), F.col(name).alias("key_value"))
            for name in columns
        )
    )
    # Each task sends a sketch to a single final merge, so cap the task count regardless of the number of input files.
    unpivoted_df = (
        df.select(F.inline(key_structs))
        .dropna()
        .coalesce(4 * shuffle_partitions(df.sparkSession))
    )
    top_k = F.call_function(
        "approx_top_k",
        F.col("key_value"),
        F.lit(int(2 / support)),
        F.lit(int(16 / support)),
    )
    return (
        unpivoted_df.groupBy("key_column")
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(
            "key_column",
            F.inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= 0.75 * support * F.col("total_rows"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles of the sale history."""
    return estimate_price_quantiles(exported_table(spark, data_dir, "sale_history"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot client and sale IDs in the sale history that would skew a join or a keyed topic."""
    return find_frequent_keys(
        exported_table(spark, data_dir, "sale_history"), ["client_id", "sale_id"]
    )
