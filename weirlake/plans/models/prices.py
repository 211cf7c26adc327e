"""Detect price outliers by basket size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.operators.outliers import find_outliers
from weirlake.plans.sales.events import bookings
from weirlake.sources.exports import exported_table


def find_price_outliers(events: DataFrame, max_deviations: float = 4.0) -> DataFrame:
    """Return bookings whose price is an outlier among those with the same item count.

    Prices are compared on a log scale because errors are multiplicative.
    """
    priced = bookings(events.filter((F.col("price") > 0) & F.col("items").isNotNull()))
    outliers = find_outliers(
        priced.withColumn("log_price", F.log("price")),
        "items",
        "log_price",
        max_deviations,
    )
    return outliers.select(
        "event_id",
        "sale_id",
        "items",
        "price",
        F.col("pass_no").alias("round_no"),
        F.exp("inlier_mean").alias("typical_price"),
    )


def sales_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price outliers in the sale history, such as amounts sent in cents."""
    return find_price_outliers(exported_table(spark, data_dir, "sale_history"))
