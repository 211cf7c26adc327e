"""Track stream progress in broker time, regardless of how the backlog is split into micro-batches."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirlake.functions.times import MICROS_PER_HOUR
from weirlake.sources.logs import Log

EPOCH = datetime.fromtimestamp(0, UTC)
PROGRESS_COLUMNS = ("topic", "partition_no", "slot", "records", "latest")

_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class BrokerClock:
    """A broker-time watermark for hourly deadlines at `offset` past the hour.

    The watermark follows the slowest partition, but lags the fastest by at most `idle`. It never passes a
    deadline while the log has unread records from before that deadline. Its only state is the count and
    latest timestamp of consumed records per partition and slot (the window between two deadlines).
    """

    log: Log
    topics: Collection[str]
    offset: timedelta
    idle: timedelta

    def tallies(
        self, envelopes_df: DataFrame, previous_df: DataFrame | None = None
    ) -> DataFrame:
        micros = F.unix_micros("timestamp")
        records_df = envelopes_df.select(
            "topic", "partition_no", self._slot(micros), F.lit(1), micros
        ).toDF(*PROGRESS_COLUMNS)
        by_slot = (
            records_df if previous_df is None else records_df.union(previous_df)
        ).groupBy("topic", "partition_no", "slot")
        return by_slot.agg(
            F.sum("records").alias("records"), F.max("latest").alias("latest")
        )

    def advance(self, watermark: datetime, progress_df: DataFrame) -> datetime:
        """Return the watermark advanced by `progress_df`. Read the log only when a deadline would be crossed."""
        partitions_df = progress_df.groupBy("topic", "partition_no").agg(
            F.max("latest").alias("latest")
        )
        min_micros, max_micros = partitions_df.agg(
            F.min("latest"), F.max("latest")
        ).first()
        if min_micros is None:
            return watermark
        candidate = max(
            watermark,
            EPOCH + min_micros * _MICROSECOND,
            EPOCH + max_micros * _MICROSECOND - self.idle,
        )
        if self._last_deadline(candidate) <= watermark:
            return candidate
        log_counts_df = self.tallies(
            self.log.read(self.topics, since=max(self._last_deadline(watermark), EPOCH))
        )
        signed_counts_df = log_counts_df.union(
            progress_df.withColumn("records", -F.col("records"))
        )
        lag_df = signed_counts_df.groupBy("topic", "partition_no", "slot").agg(
            F.sum("records").alias("records")
        )
        (first_unread_slot,) = (
            lag_df.filter(F.col("records") > 0).agg(F.min("slot")).first()
        )
        return (
            candidate
            if first_unread_slot is None
            else max(
                watermark, min(candidate, EPOCH + first_unread_slot * _MICROSECOND)
            )
        )

    def still_needed(self, progress_df: DataFrame, watermark: datetime) -> DataFrame:
        return progress_df.filter(
            F.col("slot") >= (self._last_deadline(watermark) - EPOCH) // _MICROSECOND
        )

    def _slot(self, micros: Column) -> Column:
        return micros - F.pmod(micros - self.offset // _MICROSECOND, MICROS_PER_HOUR)

    def _last_deadline(self, timestamp: datetime) -> datetime:
        return timestamp - (timestamp - EPOCH - self.offset) % timedelta(hours=1)
