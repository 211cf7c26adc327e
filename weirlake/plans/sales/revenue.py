"""Revenue and client retention metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirlake.functions.amounts import total
from weirlake.operators.skew import find_hot_keys, lookup_join
from weirlake.plans.sales.events import EVENT_FIELDS, is_type, purchases
from weirlake.sources.exports import exported_table


def bookings_with_status(events: DataFrame) -> DataFrame:
    """Return each booking with an `is_cancelled` flag, true if its sale has a delete event at any time."""
    cancelled = (
        events.filter(is_type("DELETE"))
        .select("sale_id", F.lit(True).alias("is_cancelled"))
        .distinct()
    )
    creates = events.filter(is_type("CREATE")).select(*EVENT_FIELDS)
    return lookup_join(
        creates, cancelled, find_hot_keys(creates, "sale_id"), distinct=True
    ).fillna({"is_cancelled": False})


def compute_revenue_rollup(events: DataFrame) -> DataFrame:
    """Aggregate bookings, buyers and revenue by day, month and year, with a grand total."""
    day = F.col("timestamp").cast("date")
    period_starts = {
        "year": F.trunc(day, "year"),
        "month": F.trunc(day, "month"),
        "day": day,
    }
    additive_metrics = {
        "bookings": F.count("*"),
        "cancelled": F.count_if("is_cancelled"),
        "items": total("items"),
        "gross": total("price"),
        "net": total(F.when(~F.col("is_cancelled"), F.col("price"))),
    }
    # Pre-aggregate by day and client, because the rollup expands each input row into four.
    dated_bookings = (
        bookings_with_status(events)
        .filter(F.col("timestamp").isNotNull())
        .withColumns(period_starts)
    )
    daily = dated_bookings.groupBy(*period_starts, "client_id").agg(
        *(expr.alias(name) for name, expr in additive_metrics.items())
    )
    sum_exprs = [F.sum(name).alias(name) for name in additive_metrics]
    periods = daily.rollup(*period_starts).agg(
        *sum_exprs[:2], F.count_distinct("client_id").alias("buyers"), *sum_exprs[2:]
    )
    date_parts = {"day": 3, "month": 2, "year": 1}
    grains = (F.when(F.col(grain).isNotNull(), grain) for grain in date_parts)
    labels = (
        F.substring_index(F.col(grain).cast("string"), "-", num_parts)
        for grain, num_parts in date_parts.items()
    )
    return periods.select(
        F.coalesce(*grains, F.lit("total")).alias("grain"),
        F.coalesce(*labels, F.lit("all")).alias("period"),
        *(name for name in periods.columns if name not in period_starts),
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active clients and retention for cohorts defined by week of first purchase."""
    week = F.trunc(F.col("timestamp").cast("date"), "week")
    # The number of calendar weeks bounds both each client's collect_set and each cohort's window partition below.
    clients = (
        purchases(events).groupBy("client_id").agg(F.collect_set(week).alias("weeks"))
    )
    client_weeks = clients.select(
        F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    active_counts = client_weeks.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("active_clients")
    )
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("active_clients").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_clients") / F.col("cohort_size")
    )


def sales_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, buyers, and gross and net revenue from the sale history at each date grain."""
    return compute_revenue_rollup(exported_table(spark, data_dir, "sale_history"))


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention of buyers in the sale history, by week of first purchase."""
    return compute_cohort_retention(exported_table(spark, data_dir, "sale_history"))
