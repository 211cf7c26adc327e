"""Streaming hourly sales totals and client reject rates."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirlake.functions.amounts import total
from weirlake.functions.times import (
    date_partition_columns,
    hour_start,
    instant_literal,
    interval_literal,
    utc_date,
    to_utc_ntz,
)
from weirlake.operators.layouts import union_all
from weirlake.operators.rules import REASON
from weirlake.plans.clients.records import (
    TOPIC_PATTERN,
    check,
    client_rules,
    parse_messages,
)
from weirlake.plans.sales.events import (
    TOPICS,
    TRUSTED_FIELDS,
    stream_events,
    to_typed_events,
    with_event_day,
)
from weirlake.session import run_concurrently
from weirlake.sources.exports import exported_log
from weirlake.sources.logs import POSITION_FIELDS, Log
from weirlake.storage.scratch import new_scratch_path
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import Zone
from weirlake.streaming.batches import MicroBatch, cached, for_each_batch
from weirlake.streaming.progress import EPOCH, PROGRESS_COLUMNS, BrokerClock
from weirlake.streaming.tables import start_aggregate_upsert

HOURLY_FIELDS = {
    "hour_start": "timestamp_ntz",
    "event_type": "string",
    "events": "bigint",
    "revenue": "double",
    "items": "bigint",
    "max_price": "double",
}
LATE_FIELDS = {**POSITION_FIELDS, "broker_time": "timestamp", **TRUSTED_FIELDS}

_HOUR_KEY = ("hour_start", "event_type")


def hourly_totals(events: DataFrame) -> DataFrame:
    """Aggregate event count, revenue, items and maximum price by event-time hour and type. Supports streaming."""
    events_with_hour = events.withColumn("hour_start", hour_start(F.col("timestamp")))
    return events_with_hour.groupBy(*_HOUR_KEY).agg(
        F.count("*").alias("events"),
        total("price").alias("revenue"),
        total("items").alias("items"),
        F.max("price").alias("max_price"),
    )


def start_hourly_totals(
    log: Log, table: Snapshot, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that upserts hourly sales totals. Late events update their hour regardless of age."""
    timestamped_events = stream_events(log).filter(F.col("timestamp").isNotNull())
    return start_aggregate_upsert(
        hourly_totals(timestamped_events), _HOUR_KEY, table, checkpoint, every
    )


def reject_rates(
    messages: DataFrame,
    window_duration: str = "6 hours",
    slide_duration: str = "1 hour",
) -> DataFrame:
    """Count client messages and rejections per topic and sliding broker-time window. Supports streaming."""
    reasons = [rule.reason for rule in client_rules()]
    windows = check(messages).groupBy(
        F.window("kafka_timestamp", window_duration, slide_duration), "source_topic"
    )
    counts = windows.agg(
        F.count("*").alias("messages"),
        *(F.count_if(F.col(REASON) == reason).alias(reason) for reason in reasons),
        (F.count(REASON) / F.count("*")).alias("reject_rate"),
    )
    return counts.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def start_reject_rates(
    log: Log, table: Snapshot, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that upserts client reject rates, to detect producers that start sending invalid messages."""
    rates = reject_rates(parse_messages(log.stream(TOPIC_PATTERN)))
    return start_aggregate_upsert(
        rates, ["window_start", "source_topic"], table, checkpoint, every
    )


@dataclass(frozen=True)
class ClosingHours:
    """Append-only hourly totals for consumers that cannot handle updates.

    An event is late if it reached the broker `lateness` or more after the end of its hour. A watermark would
    silently drop it; here it is written to `late`, as are events whose timestamp is null or more than `max_lead`
    ahead of broker time. An hour closes when a `BrokerClock` passes the same lateness threshold, so neither
    producer clock skew nor batch size can close it early. The state holds one row per open hour and event type,
    plus the clock's progress rows.
    """

    closed: Zone
    late: Zone
    state: Snapshot
    lateness: timedelta
    idle: timedelta = timedelta(hours=1)
    max_lead: timedelta = timedelta(days=1)

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, lateness: timedelta = timedelta(hours=1)
    ) -> "ClosingHours":
        partition_fields = {"year": "int", "month": "int"}
        return cls(
            closed=Zone(
                spark,
                f"{root}/closed",
                {**HOURLY_FIELDS, **partition_fields},
                tuple(partition_fields),
            ),
            late=Zone(spark, f"{root}/late", LATE_FIELDS),
            state=Snapshot(spark, f"{root}/open"),
            lateness=lateness,
        )

    def start(
        self, log: Log, checkpoint: str, every: timedelta | None = None
    ) -> StreamingQuery:
        broker_clock = BrokerClock(
            log, tuple(TOPICS.values()), self.lateness, self.idle
        )
        return for_each_batch(
            log.stream(broker_clock.topics),
            partial(self._advance, broker_clock),
            checkpoint,
            every,
        )

    def open_hours(self) -> DataFrame:
        """Return the partial totals for hours that are still open."""
        if not self.state.exists():
            return self.closed.read([]).select(*HOURLY_FIELDS)
        return (
            self.state.read()
            .filter(F.col("hour_start").isNotNull())
            .select(*HOURLY_FIELDS)
        )

    def _is_over(self, hour: Column, broker_time: Column) -> Column:
        return hour + interval_literal(
            timedelta(hours=1) + self.lateness
        ) <= to_utc_ntz(broker_time)

    def _is_late(self, clock: datetime) -> Column:
        ts = F.col("timestamp")
        broker_ts = F.col("broker_time")
        is_future = ts > to_utc_ntz(broker_ts) + interval_literal(self.max_lead)
        return (
            ts.isNull()
            | is_future
            | self._is_over(
                hour_start(ts), F.greatest(broker_ts, instant_literal(clock))
            )
        )

    def _advance(self, broker_clock: BrokerClock, batch: MicroBatch) -> None:
        """Process a micro-batch. State is written last, so a retry starts from the same state or skips the batch."""
        if self.state.written_by(batch.name):
            return
        previous_clock, previous_progress = EPOCH, None
        if (state := self.state.read_if_exists()) is not None:
            previous_clock = datetime.fromisoformat(state.first().clock)
            previous_progress = state.filter(F.col("slot").isNotNull()).select(
                *PROGRESS_COLUMNS
            )
        is_late = self._is_late(previous_clock)
        # Partition late events by arrival date, since their event date can be arbitrary.
        parsed = to_typed_events(batch.rows).withColumns(
            date_partition_columns(utc_date(F.col("broker_time")))
        )
        with (
            cached(broker_clock.tallies(batch.rows, previous_progress)) as progress,
            cached(parsed.select(*LATE_FIELDS)) as events,
            cached(self._open_hours_with(events.filter(~is_late))) as totals,
        ):
            clock = batch.first_attempt_time(
                broker_clock.advance(previous_clock, progress)
            )
            is_closed = self._is_over(F.col("hour_start"), instant_literal(clock))
            run_concurrently(
                self.state.spark,
                lambda: self.late.append(events.filter(is_late), batch.name),
                lambda: self.closed.append(
                    with_event_day(totals.filter(is_closed), "hour_start"), batch.name
                ),
            )
            # A placeholder row persists the clock even when the state is otherwise empty.
            next_state = self.state.spark.range(1, numPartitions=1).drop("id")
            for df in (
                totals.filter(~is_closed),
                broker_clock.still_needed(progress, clock),
            ):
                next_state = next_state.unionByName(df, allowMissingColumns=True)
            self.state.replace(
                next_state.withColumn("clock", F.lit(clock.isoformat())), batch.name
            )

    def _open_hours_with(self, events: DataFrame) -> DataFrame:
        partial_totals = hourly_totals(events).unionByName(self.open_hours())
        sums = (F.sum(name).alias(name) for name in ("events", "revenue", "items"))
        return partial_totals.groupBy(*_HOUR_KEY).agg(
            *sums, F.max("max_price").alias("max_price")
        )


def stream_sales_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sale log and return the stored hourly totals."""
    root = new_scratch_path(spark)
    table = Snapshot(spark, f"{root}/totals")
    start_hourly_totals(
        exported_log(spark, data_dir, "sale_log"), table, f"{root}/checkpoint"
    ).awaitTermination()
    return table.read()


def stream_client_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the client log and return the stored reject rates per six-hour window."""
    root = new_scratch_path(spark)
    table = Snapshot(spark, f"{root}/rates")
    start_reject_rates(
        exported_log(spark, data_dir, "client_log"), table, f"{root}/checkpoint"
    ).awaitTermination()
    return table.read()


def stream_sales_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale log's hourly totals by `status`. Every event is counted as closed, open or late."""
    root = new_scratch_path(spark)
    hours = ClosingHours.at(spark, root)
    hours.start(
        exported_log(spark, data_dir, "sale_log"), f"{root}/checkpoint"
    ).awaitTermination()
    totals = {
        "closed": hours.closed.read(),
        "open": hours.open_hours(),
        "late": hourly_totals(hours.late.read()),
    }
    return union_all(
        df.select(F.lit(status).alias("status"), *HOURLY_FIELDS)
        for status, df in totals.items()
    )
