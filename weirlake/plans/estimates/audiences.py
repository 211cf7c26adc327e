"""Approximate distinct counts of active clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.times import month_start, utc_date
from weirlake.plans.sales.events import purchases
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import replace_snapshot

# Base-2 logarithms of the sketch sizes. Both give a standard error of about 0.6%.
HLL_PRECISION = 15
THETA_PRECISION = 15


def build_daily_buyer_sketches(events: DataFrame) -> DataFrame:
    """Return each day's create event count and a HyperLogLog sketch of its client IDs (at most 32 KiB)."""
    purchases_by_day = purchases(events).groupBy(
        F.col("timestamp").cast("date").alias("event_day")
    )
    return purchases_by_day.agg(
        F.count("*").alias("create_rows"),
        F.hll_sketch_agg("client_id", HLL_PRECISION).alias("buyers"),
    )


def estimate_active_buyers(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over rolling windows ending on each day that has a sketch, using only the sketches."""
    day_offset = F.col("age")
    exploded_df = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    estimates = (
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("buyers")))
        ).alias(f"buyers_{days}d")
        for days in window_days
    )
    return (
        exploded_df.groupBy(F.date_add("event_day", day_offset).alias("event_day"))
        .agg(
            F.max(F.when(day_offset == 0, F.col("create_rows"))).alias("create_rows"),
            *estimates,
        )
        .dropna(subset="create_rows")
    )


def estimate_domain_overlap(processed_df: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate how many distinct clients saved their record, made a purchase, did either or did both each month.

    Theta sketches are used because, unlike HyperLogLog, they can be intersected.
    """
    saves_df = processed_df.select(
        month_start(utc_date(F.col("processed_at"))), "client_id"
    ).toDF("activity_month", "saved")
    purchases_df = (
        purchases(events)
        .select(month_start(F.col("timestamp")), "client_id")
        .toDF("activity_month", "buying")
    )
    monthly_sketches = (
        saves_df.unionByName(purchases_df, allowMissingColumns=True)
        .groupBy("activity_month")
        .agg(
            *(
                F.theta_sketch_agg(name, THETA_PRECISION).alias(name)
                for name in ("saved", "buying")
            )
        )
    )
    segment_sketches = {
        "saved_clients": F.col("saved"),
        "buying_clients": F.col("buying"),
        "either_clients": F.theta_union("saved", "buying", THETA_PRECISION),
        "both_clients": F.theta_intersection("saved", "buying"),
    }
    estimates = (
        F.theta_sketch_estimate(sketch).alias(name)
        for name, sketch in segment_sketches.items()
    )
    return monthly_sketches.select("activity_month", *estimates)


def approx_active_buyers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches of the sale history and use them to estimate daily, weekly and monthly active buyers."""
    sketches = build_daily_buyer_sketches(
        exported_table(spark, data_dir, "sale_history")
    )
    return estimate_active_buyers(replace_snapshot(sketches, output))


def approx_domain_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active clients in each domain and the overlap between them."""
    processed_df, events = (
        exported_table(spark, data_dir, name)
        for name in ("client_history", "sale_history")
    )
    return estimate_domain_overlap(processed_df, events)
