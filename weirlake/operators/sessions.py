"""Per-key sessionization, staged so that a late event only requires recomputing its own week."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirlake.functions.times import epoch_micros, interval_literal

START, END = "session_start", "session_end"


def week_number(timestamp: Column) -> Column:
    return F.floor(F.unix_date(timestamp.cast("date")) / 7)


@dataclass(frozen=True)
class Sessionizer:
    """Groups events into sessions that end when a key is inactive for longer than `gap`.

    Each stage produces (key, session_start, session_end, totals) rows at a coarser grain than the last.
    Time bucketing bounds the number of rows sorted per key, regardless of its event count.
    """

    key: str
    gap: timedelta
    totals: Sequence[str]

    def spans(
        self, events: DataFrame, time_col: str, measures: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate events by key and `gap`-sized time bucket. A key's events in one bucket always share a session."""
        event_spans = events.withColumns(
            {START: F.col(time_col), END: F.col(time_col), **measures}
        )
        return self._per_slot(event_spans)

    def within_weeks(self, spans: DataFrame) -> DataFrame:
        """Merge spans from any number of batches into sessions split at week boundaries."""
        return self._join_neighbours(self._per_slot(spans), week_number(F.col(START)))

    def across_weeks(self, sessions: DataFrame) -> DataFrame:
        """Merge partial sessions across week boundaries. Only those near a boundary are shuffled."""
        gap = interval_literal(self.gap)
        near_boundary = week_number(F.col(START) - gap) != week_number(F.col(END) + gap)
        return sessions.filter(~near_boundary).unionByName(
            self._join_neighbours(sessions.filter(near_boundary))
        )

    def _per_slot(self, spans: DataFrame) -> DataFrame:
        start_micros = epoch_micros(F.col(START))
        return self._combine(
            spans,
            start_micros - F.pmod(start_micros, self.gap // timedelta(microseconds=1)),
        )

    def _join_neighbours(self, spans: DataFrame, *partition_by: Column) -> DataFrame:
        window = Window.partitionBy(self.key, *partition_by).orderBy(START)
        flagged = spans.withColumn(
            "_opens",
            F.col(START) > F.lag(END).over(window) + interval_literal(self.gap),
        )
        numbered = flagged.withColumn("_number", F.count_if("_opens").over(window))
        return self._combine(numbered, *partition_by, F.col("_number"))

    def _combine(self, spans: DataFrame, *group_by: Column) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self.totals)
        combined = spans.groupBy(self.key, *group_by).agg(
            F.min(START).alias(START), F.max(END).alias(END), *sums
        )
        return combined.select(self.key, START, END, *self.totals)
