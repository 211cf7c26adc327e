"""Predict which past buyers will make a repeat purchase."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    timestamp_ntz_literal,
)
from weirlake.plans.models.classifier import score, train
from weirlake.plans.sales.events import bookings, purchases
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import new_scratch_path

PREDICTION_HORIZON = timedelta(days=30)

_FEATURE_COUNT = 4


def build_buyer_examples(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one example per past buyer, with `features` from before the cutoff and `label` from after it."""
    days_ago = micros_between(F.col("timestamp"), timestamp_ntz_literal(cutoff)) / (
        24 * MICROS_PER_HOUR
    )
    is_before_cutoff = days_ago > 0
    client_metrics = (
        bookings(
            purchases(events).filter(
                F.col("timestamp") < timestamp_ntz_literal(cutoff + PREDICTION_HORIZON)
            )
        )
        .groupBy("client_id")
        .agg(
            F.count_if(is_before_cutoff).alias("past_bookings"),
            F.count_if(is_before_cutoff & (days_ago <= PREDICTION_HORIZON.days)).alias(
                "recent_bookings"
            ),
            F.min(F.when(is_before_cutoff, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            F.max((~is_before_cutoff).cast("int")).alias("label"),
        )
    )
    features = F.array(
        *map(F.log1p, ("past_bookings", "recent_bookings", "idle_days", "known_days"))
    )
    buyers = client_metrics.filter(F.col("past_bookings") > 0)
    return buyers.select(
        "client_id", "past_bookings", "label", features.alias("features")
    )


def train_return_model(events: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Train on examples as of one horizon before the cutoff, the latest point whose labels are known by the cutoff."""
    train(
        build_buyer_examples(events, cutoff - PREDICTION_HORIZON),
        _FEATURE_COUNT,
        model_path,
        penalty=1e-2,
    )


def score_buyers(events: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Predict each past buyer's `probability` of buying within the horizon after the cutoff."""
    return score(build_buyer_examples(events, cutoff), model_path).drop("features")


def client_return_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2023, 12, 1)
) -> DataFrame:
    """Return historical buyers as of the cutoff, with their repeat-purchase probability and actual outcome."""
    events = exported_table(spark, data_dir, "sale_history")
    model_path = new_scratch_path(spark)
    train_return_model(events, cutoff, model_path)
    return score_buyers(events, cutoff, model_path)
