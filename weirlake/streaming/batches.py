"""Helpers for running streaming queries with micro-batch names that are stable across restarts."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirlake.session import FAST_CACHE_SETTINGS, with_settings
from weirlake.storage.paths import StoragePath
from weirlake.storage.scratch import new_scratch_path

_TIME_FORMAT = "%Y%m%dT%H%M%S%f%z"


def _get_or_set_marker(marker_dir: StoragePath, default: str) -> str:
    """Return the existing marker's name, or create an empty marker file named `default` and return that."""
    markers = marker_dir.find("[!.]*")
    if markers:
        return markers[0]
    (marker_dir / default).touch()
    return default


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a failure, Spark replays it with the same rows and `name`."""

    rows: DataFrame
    name: str
    notes: StoragePath

    def first_attempt_time(self, now: datetime) -> datetime:
        """Return the run time of this batch's first attempt, so that retries write the same timestamps."""
        timestamp = (now if now.tzinfo else now.replace(tzinfo=UTC)).strftime(
            _TIME_FORMAT
        )
        return datetime.strptime(
            _get_or_set_marker(self.notes / f"times/{self.name}", timestamp),
            _TIME_FORMAT,
        )


@dataclass(frozen=True)
class PendingRuns:
    """Checkpointed timestamps of runs that have written their batches but not completed their final step."""

    checkpoint: StoragePath

    def note(self, run_time: datetime) -> None:
        if not self._mark(run_time).exists():
            self._mark(run_time).touch()

    def times(self) -> list[datetime]:
        return [
            datetime.strptime(name, _TIME_FORMAT)
            for name in (self.checkpoint / "notes/runs").find("[0-9]*")
        ]

    def finish(self, run_time: datetime) -> None:
        self._mark(run_time).move_to(
            self.checkpoint / f"notes/runs/done-{uuid.uuid4().hex}"
        )

    def _mark(self, run_time: datetime) -> StoragePath:
        return self.checkpoint / f"notes/runs/{run_time:{_TIME_FORMAT}}"


def start_query(
    writer: DataStreamWriter,
    checkpoint: str,
    interval: timedelta | None = None,
    table_name: str | None = None,
) -> StreamingQuery:
    """Start a query that triggers every `interval` or, if it is None, processes all available data and stops."""
    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{interval.total_seconds():f} seconds"}
    )
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    return writer.toTable(table_name) if table_name else writer.start()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch; see `start_query` for `interval`.

    Batch names include a token stored in the checkpoint, so batches from a new checkpoint never
    collide with those committed under a previous one.
    """
    metadata_dir = StoragePath(stream_df.sparkSession, checkpoint) / "notes"
    token = _get_or_set_marker(metadata_dir / "token", uuid.uuid4().hex[:12])

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        handler(MicroBatch(rows, f"{token}-{batch_id}", metadata_dir))

    with with_settings(stream_df.sparkSession, FAST_CACHE_SETTINGS):
        return start_query(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            checkpoint,
            interval,
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, or the wait is interrupted, stop the rest."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def stop_when_idle(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the queries to commit all available data, then stop them. Checkpoints are preserved."""
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a batch for multiple writes. Lineage is preserved for recomputation after executor loss."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def drain_to_parquet(stream_df: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Append the stream's unprocessed rows to Parquet under `output_dir` and return all rows written so far."""
    spark = stream_df.sparkSession
    output_dir = output_dir or new_scratch_path(spark)
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/rows"
    )
    start_query(writer, f"{output_dir}/checkpoint").awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(f"{output_dir}/rows")
