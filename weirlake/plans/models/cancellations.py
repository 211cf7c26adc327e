"""Predict which new sales will be cancelled within a week."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.times import interval_literal, timestamp_ntz_literal
from weirlake.operators.running import count_before, following, with_running_measures
from weirlake.operators.skew import find_hot_keys
from weirlake.plans.models.classifier import score, train
from weirlake.plans.sales.events import is_type
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import new_scratch_path, materialize_as_parquet

PREDICTION_HORIZON = timedelta(hours=168)

# Prices outside this range are treated as data entry errors and clipped to the nearest bound.
PLAUSIBLE_PRICES = (10.0, 5000.0)

# Pseudocounts that smooth a buyer's cancellation history, so the first few sales don't dominate it.
PRIOR_KEPT, PRIOR_CANCELLED = 18.0, 2.0

_HOURS_PER_SHIFT = 4


def label_sales(events: DataFrame) -> DataFrame:
    """Return each sale's first CREATE event, with `label` 1 if a DELETE follows within the prediction horizon.

    `settled_at` is the time at which the label became known.
    """
    sale_events = events.filter(is_type("CREATE", "DELETE")).dropna(
        subset=["sale_id", "timestamp"]
    )
    order_by = ["timestamp", "event_type", "event_id", "client_id", "price", "items"]
    is_create = is_type("CREATE")
    sequenced_events = with_running_measures(
        sale_events.select("sale_id", *order_by),
        find_hot_keys(sale_events, "sale_id"),
        order_by,
        {
            "earlier_creates": count_before(is_create),
            "deleted_at": following(F.when(~is_create, F.col("timestamp"))),
        },
        distinct=True,
    )
    horizon_end = F.col("timestamp") + interval_literal(PREDICTION_HORIZON)
    return sequenced_events.filter(is_create & (F.col("earlier_creates") == 0)).select(
        "sale_id",
        "client_id",
        F.col("timestamp").alias("created_at"),
        "price",
        "items",
        F.when(F.col("deleted_at") <= horizon_end, 1).otherwise(0).alias("label"),
        F.least("deleted_at", horizon_end).alias("settled_at"),
    )


def with_buyer_history(sales: DataFrame) -> DataFrame:
    """Add point-in-time counts of the buyer's `kept` and `cancelled` sales settled before each sale was created."""
    client_sales = sales.filter(F.col("client_id").isNotNull())
    outcomes = client_sales.select(
        "client_id",
        "sale_id",
        F.col("settled_at").alias("time"),
        F.col("label").alias("outcome"),
    )
    timeline = client_sales.withColumn("time", F.col("created_at")).unionByName(
        outcomes, allowMissingColumns=True
    )
    # Sale rows have a null `outcome`, so they sort before any outcome settled in the same millisecond.
    running_counts = with_running_measures(
        timeline,
        find_hot_keys(client_sales, "client_id"),
        ["time", "outcome", "sale_id"],
        {
            "kept": count_before(F.col("outcome") == 0),
            "cancelled": count_before(F.col("outcome") == 1),
        },
    )
    anonymous_sales = sales.filter(F.col("client_id").isNull()).withColumns(
        {"kept": F.lit(0), "cancelled": F.lit(0)}
    )
    return (
        running_counts.filter(F.col("outcome").isNull())
        .drop("time", "outcome")
        .unionByName(anonymous_sales)
    )


def _features() -> list[Column]:
    price, items = F.col("price"), F.col("items")
    low, high = PLAUSIBLE_PRICES
    hour_bucket = F.floor(F.hour("created_at") / _HOURS_PER_SHIFT)
    features = [
        F.when(
            price > 0,
            F.log(
                F.least(F.greatest(price, F.lit(low)), F.lit(high))
                / (low * high) ** 0.5
            ),
        ),
        F.when(items > 0, F.log(items)),
        F.log1p(F.col("cancelled") / PRIOR_CANCELLED)
        - F.log1p(F.col("kept") / PRIOR_KEPT),
        *(hour_bucket == bucket for bucket in range(24 // _HOURS_PER_SHIFT)),
    ]
    return [F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]


def train_cancellation_model(sales: DataFrame, model_path: str) -> None:
    """Train on labelled sales with buyer history. All sales should be older than the prediction horizon."""
    features = _features()
    train(
        sales.withColumn("features", F.array(*features)),
        len(features),
        model_path,
        penalty=1e-3,
    )


def score_sales(sales: DataFrame, model_path: str) -> DataFrame:
    """Add the cancellation `probability` to rows of (created_at, price, items, kept, cancelled)."""
    return score(sales.withColumn("features", F.array(*_features())), model_path).drop(
        "features"
    )


def sale_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 12, 1),
    end: datetime = datetime(2023, 12, 25),
) -> DataFrame:
    """Score historical sales created in [start, end) with a model trained only on outcomes known by `start`."""
    labelled_sales = materialize_as_parquet(
        label_sales(exported_table(spark, data_dir, "sale_history"))
    )
    sales = materialize_as_parquet(with_buyer_history(labelled_sales))
    model_path = new_scratch_path(spark)
    created_at = F.col("created_at")
    train_cancellation_model(
        sales.filter(created_at < timestamp_ntz_literal(start - PREDICTION_HORIZON)),
        model_path,
    )
    holdout = sales.filter(
        (created_at >= timestamp_ntz_literal(start))
        & (created_at < timestamp_ntz_literal(end))
    )
    return score_sales(holdout, model_path).select(
        "sale_id", "created_at", "label", "probability"
    )
