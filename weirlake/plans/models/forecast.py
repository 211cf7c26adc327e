"""Forecast hourly sales volume as the product of a trend, a weekday factor and an hour-of-day share."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weirlake.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    timestamp_ntz_literal,
)
from weirlake.plans.sales.events import bookings
from weirlake.sources.exports import exported_table
from weirlake.storage.scratch import materialize

# Days whose volume is more than this factor above the weekday median (e.g. a promotion) or below it (e.g. a day with
# only a few misdated sales) are outliers and are excluded from the trend fit.
SPIKE_FACTOR = 2.0
# Longer gaps between bookings are treated as periods when the shop was closed.
MAX_IDLE_DAYS = 28


def hourly_bookings(events: DataFrame, start: datetime, horizon_days: int) -> DataFrame:
    """Return (hour, actual) booking counts for every hour the shop was open and every hour of the forecast horizon.

    `hour` is an offset from `start`, so past hours are negative.
    """
    ts = F.col("timestamp")
    hour = F.floor(
        micros_between(timestamp_ntz_literal(start), ts) / MICROS_PER_HOUR
    ).alias("hour")
    booking_events = bookings(
        events.filter(ts < timestamp_ntz_literal(start + timedelta(horizon_days)))
    )
    counts = materialize(booking_events.groupBy(hour).agg(F.count("*").alias("actual")))
    active_days = (
        counts.filter(F.col("hour") < 0)
        .select(F.floor(F.col("hour") / 24).alias("day"))
        .distinct()
    )
    day = F.col("day")
    gap_days = F.lead("day", default=0).over(Window.orderBy("day")) - F.col("day")
    open_periods = active_days.withColumn(
        "length", F.when(gap_days <= MAX_IDLE_DAYS, gap_days).otherwise(1)
    )
    past_hours = open_periods.select(
        F.explode(F.sequence(24 * day, 24 * (day + F.col("length")) - 1))
    )
    calendar = past_hours.union(
        events.sparkSession.range(24 * horizon_days, numPartitions=1)
    ).withColumn("actual", F.lit(0))
    return counts.union(calendar).groupBy("hour").agg(F.sum("actual").alias("actual"))


def forecast_bookings(
    events: DataFrame,
    start: datetime,
    horizon_days: int = 14,
    half_life_days: float = 120,
) -> DataFrame:
    """Return (hour_start, actual, forecast) for `horizon_days` from `start`, fitted on all earlier bookings.

    Day weights decay exponentially with a half-life of `half_life_days`. Bookings are first aggregated to one row
    per hour, which keeps the model's window partitions small.
    """
    day = F.floor(F.col("hour") / 24)
    calendar = {"day": day, "weekday": F.pmod(day, 7), "clock": F.pmod("hour", 24)}
    hours = hourly_bookings(events, start, horizon_days).withColumns(
        {**calendar, "weight": F.pow(2.0, day / half_life_days)}
    )
    predictions = (
        hours.transform(_with_training_volume)
        .transform(_with_seasonality)
        .transform(_with_forecast)
    )
    hour_start = F.timestamp_add("HOUR", "hour", timestamp_ntz_literal(start)).alias(
        "hour_start"
    )
    return predictions.filter(F.col("hour") >= 0).select(
        hour_start, "actual", "forecast"
    )


def _mean(value: Column, *partition_by: str) -> Column:
    """Return the recency-weighted mean of the non-null values in each window partition."""
    weight = F.when(value.isNotNull(), F.col("weight"))
    window = Window.partitionBy(*partition_by)
    return F.try_divide(F.sum(weight * value).over(window), F.sum(weight).over(window))


def _with_training_volume(hours: DataFrame) -> DataFrame:
    """Add the daily booking count as `volume`, leaving it null for future and outlier days."""
    volume = F.col("volume")
    daily_volume = F.sum(F.when(F.col("hour") < 0, F.col("actual"))).over(
        Window.partitionBy("day")
    )
    weekday_median = F.percentile(volume, 0.5, F.ceil(1000 * F.col("weight"))).over(
        Window.partitionBy("weekday")
    )
    # The square root allows for Poisson noise in small counts.
    tolerance = 3 * F.sqrt(weekday_median + 1)
    is_inlier = volume.between(
        (weekday_median - tolerance) / SPIKE_FACTOR,
        SPIKE_FACTOR * weekday_median + tolerance,
    )
    return hours.withColumn("volume", daily_volume).withColumn(
        "volume", F.when(is_inlier, volume)
    )


def _with_seasonality(hours: DataFrame) -> DataFrame:
    """Add the weekday's seasonal `factor` and the hour's `share` of daily volume."""
    volume = F.col("volume")
    training_counts = F.when(volume.isNotNull(), F.col("actual"))
    factor = F.try_divide(_mean(volume, "weekday"), _mean(volume))
    return hours.withColumns(
        {
            "factor": factor,
            "share": F.try_divide(_mean(training_counts, "clock"), _mean(volume)),
        }
    )


def _with_forecast(hours: DataFrame) -> DataFrame:
    """Fit a linear trend to the deseasonalized daily volumes, extrapolate it and reapply seasonality."""
    level = F.try_divide("volume", "factor")
    offset = F.col("offset")
    centred = hours.withColumn(
        "offset",
        F.round(F.col("day") - _mean(F.when(level.isNotNull(), F.col("day"))), 9),
    )
    slope = F.try_divide(
        _mean(offset * level), _mean(F.when(level.isNotNull(), offset * offset))
    )
    trend = _mean(level) + F.coalesce(slope, F.lit(0.0)) * offset
    forecast = trend * F.coalesce("factor", F.lit(1.0)) * F.col("share")
    return centred.withColumn("forecast", F.greatest(forecast, F.lit(0.0)))


def hourly_sales_forecast(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2023, 12, 18)
) -> DataFrame:
    """Forecast two weeks of hourly bookings from the preceding history and return them with the actuals."""
    return forecast_bookings(exported_table(spark, data_dir, "sale_history"), start)
