"""Append a stream to multiple tables with exactly-once delivery to each."""

from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weirlake.session import run_concurrently
from weirlake.storage.catalog import TransactionalTable
from weirlake.storage.zones import DAY_COLUMNS, Zone
from weirlake.streaming.batches import MicroBatch, cached, for_each_batch, start_query


class Sink(NamedTuple):
    """A target table and the filter and projection applied to the stream before writing to it."""

    table: Zone | TransactionalTable
    share: Callable[[DataFrame], DataFrame] = lambda df: df


def fan_out(
    stream_df: DataFrame,
    sinks: Mapping[str, Sink],
    checkpoint: str,
    interval: timedelta | None = None,
) -> list[StreamingQuery]:
    """Start the queries that write to the sinks; see `start_query` for `interval`.

    Zones share one query, so the source is read and parsed once. Each zone has its own commit markers and
    skips committed batches on restart. Spark's file sink is not used because its metadata log would hide
    files written by backfills and compactions. Each transactional table gets a separate query.
    """
    zone_sinks = [sink for sink in sinks.values() if isinstance(sink.table, Zone)]

    def append_batch(batch: MicroBatch) -> None:
        if len(zone_sinks) == 1:
            zone_sinks[0].table.append(zone_sinks[0].share(batch.rows), batch.name)
            return
        with cached(batch.rows) as df:
            run_concurrently(
                stream_df.sparkSession,
                *(
                    partial(zone.append, transform(df), batch.name)
                    for zone, transform in zone_sinks
                ),
            )

    queries = (
        [for_each_batch(stream_df, append_batch, f"{checkpoint}/zones", interval)]
        if zone_sinks
        else []
    )
    for name, (table, transform) in sinks.items():
        if isinstance(table, TransactionalTable):
            writer = (
                transform(stream_df)
                .writeStream.format(table.table_format)
                .partitionBy(*DAY_COLUMNS)
            )
            queries.append(
                start_query(writer, f"{checkpoint}/tables/{name}", interval, table.name)
            )
    return queries
