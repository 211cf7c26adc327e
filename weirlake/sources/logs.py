"""Message logs backed by Kafka or by a directory of Parquet files with the same records."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.functions.payloads import to_ddl
from weirlake.functions.times import instant_literal
from weirlake.operators.running import count_before, with_running_measures
from weirlake.operators.skew import find_hot_keys, sized_lookup
from weirlake.sources.files import BATCH_BYTES, stream_files
from weirlake.storage.paths import StoragePath
from weirlake.storage.scratch import materialize_as_parquet

POSITION_FIELDS = {"topic": "string", "partition_no": "int", "log_offset": "bigint"}
ENVELOPE_FIELDS = {
    **POSITION_FIELDS,
    "key": "binary",
    "value": "binary",
    "timestamp": "timestamp",
}

Subscription = re.Pattern | Collection[str] | None
"""A regex that must match the full topic name, a collection of topic names, or None for all topics."""

RECORDS_PER_TASK = 1_000_000
RECORDS_PER_BATCH = 100_000_000

# Put `topic` last: Spark returns it last when it is a partition column, and a stream's schema cannot change.
_FILE_SCHEMA = to_ddl(
    {
        name: ENVELOPE_FIELDS[name]
        for name in sorted(ENVELOPE_FIELDS, key=lambda name: name == "topic")
    }
)
_ROW_INDEX_MASK = (1 << 33) - 1


def is_subscribed(topic: Column, topics: Subscription) -> Column:
    if topics is None:
        return F.lit(True)
    if isinstance(topics, re.Pattern):
        return topic.rlike(rf"\A(?:{topics.pattern})\z")
    return topic.isin(list(topics))


@dataclass(frozen=True)
class FileLog:
    """A log of message envelopes in a Parquet file or directory. Streams pick up new files as they arrive."""

    spark: SparkSession
    path: str
    batch_bytes: int = BATCH_BYTES
    keyed_partitions: int = 12

    def read(
        self, topics: Subscription = None, since: datetime | None = None
    ) -> DataFrame:
        """Read the log as a batch, from the earliest offsets or from the broker timestamp `since`."""
        envelopes = self._subscribed(
            self.spark.read.schema(_FILE_SCHEMA).parquet(self.path), topics
        )
        return (
            envelopes.filter(F.col("timestamp") >= instant_literal(since))
            if since
            else envelopes
        )

    def stream(self, topics: Subscription = None) -> DataFrame:
        """Read the log as a stream, starting at the earliest offsets or resuming from its checkpoint."""
        return self._subscribed(
            stream_files(self.spark, self.path, _FILE_SCHEMA, self.batch_bytes), topics
        )

    def publish(self, messages: DataFrame, headers: Sequence[str] = ()) -> None:
        """Append (topic, key, value) rows; `headers` lists additional columns to store with them.

        Each write task assigns offsets within its own new log partition, so offsets are unique
        and contiguous without a shuffle.
        """
        log_exists = StoragePath(self.spark, self.path).exists()
        max_partition = (
            self.read().agg(F.max("partition_no")).first()[0] if log_exists else None
        )
        first_partition = 0 if max_partition is None else max_partition + 1
        position_cols = {
            "partition_no": F.spark_partition_id() + first_partition,
            "log_offset": F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
        }
        self._append(
            messages.sortWithinPartitions("topic", "key", *headers).withColumns(
                position_cols
            ),
            headers,
        )

    def publish_in_order(self, messages: DataFrame, headers: Sequence[str]) -> None:
        """Append messages hash-partitioned by key, with each key's offsets ordered by the `headers` columns.

        The partition depends only on the key. Skewed partitions are split across tasks without changing the offsets.
        """
        partitioned_df = messages.withColumn(
            "partition_no", F.pmod(F.xxhash64("key"), self.keyed_partitions)
        )
        topic_partition = F.concat_ws("/", "topic", "partition_no").alias("_lane")
        partitioned_df = materialize_as_parquet(
            partitioned_df.select("*", topic_partition)
        )
        numbered_df = with_running_measures(
            partitioned_df,
            find_hot_keys(partitioned_df, "_lane"),
            ["key", *headers],
            {"log_offset": count_before()},
        )
        if StoragePath(self.spark, self.path).exists():
            end_offsets = materialize_as_parquet(
                self.read()
                .groupBy(topic_partition)
                .agg((F.max("log_offset") + 1).alias("_end"))
            )
            absolute_offset = F.col("log_offset") + F.coalesce("_end", F.lit(0))
            numbered_df = sized_lookup(
                numbered_df, end_offsets, "_lane", end_offsets.count()
            ).withColumn("log_offset", absolute_offset)
        self._append(numbered_df, headers)

    def _append(self, messages: DataFrame, headers: Sequence[str]) -> None:
        envelopes = messages.withColumn(
            "timestamp", F.timestamp_millis(F.unix_millis(F.current_timestamp()))
        )
        typed_cols = (
            F.col(name).cast(data_type) for name, data_type in ENVELOPE_FIELDS.items()
        )
        envelopes.select(*typed_cols, *headers).write.mode("append").parquet(self.path)

    @staticmethod
    def _subscribed(envelopes: DataFrame, topics: Subscription) -> DataFrame:
        return envelopes.filter(is_subscribed(F.col("topic"), topics)).select(
            *ENVELOPE_FIELDS
        )


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by Kafka topics. Requires the spark-sql-kafka connector."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    batch_records: int = RECORDS_PER_BATCH

    def reader_options(self, topics: Subscription) -> dict[str, str]:
        if topics is None or isinstance(topics, re.Pattern):
            subscription = {"subscribePattern": topics.pattern if topics else ".*"}
        else:
            subscription = {"subscribe": ",".join(topics)}
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            # Without this, a single task reads an entire topic partition, even a heavily skewed one.
            "maxRecordsPerPartition": str(RECORDS_PER_TASK),
            **subscription,
            **self.options,
        }

    def read(
        self, topics: Subscription = None, since: datetime | None = None
    ) -> DataFrame:
        reader = self.spark.read.format("kafka").options(**self.reader_options(topics))
        if since:
            since_ms = int(since.timestamp() * 1000)
            reader = reader.options(
                startingTimestamp=since_ms, startingOffsetsByTimestampStrategy="latest"
            )
        return self._envelopes(reader.load())

    def stream(self, topics: Subscription = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", self.batch_records
        )
        return self._envelopes(reader.options(**self.reader_options(topics)).load())

    def publish(self, messages: DataFrame, headers: Sequence[str] = ()) -> None:
        """Send (topic, key, value) rows with at-least-once delivery; `headers` lists columns to send as headers."""
        records = messages.select("topic", "key", "value", *self._headers(headers))
        records.write.format("kafka").options(
            **{"kafka.bootstrap.servers": self.servers, **self.options}
        ).save()

    def publish_in_order(self, messages: DataFrame, headers: Sequence[str]) -> None:
        """Send each key's messages from one task, sorted by `headers`. Kafka only guarantees order per producer."""
        self.publish(
            messages.repartition("topic", "key").sortWithinPartitions(
                "topic", "key", *headers
            ),
            headers,
        )

    @staticmethod
    def _headers(names: Sequence[str]) -> list[Column]:
        header_structs = [
            F.struct(
                F.lit(name).alias("key"),
                F.col(name).cast("string").cast("binary").alias("value"),
            )
            for name in names
        ]
        return [F.array(*header_structs).alias("headers")] if header_structs else []

    @staticmethod
    def _envelopes(records: DataFrame) -> DataFrame:
        return records.withColumnsRenamed(
            {"partition": "partition_no", "offset": "log_offset"}
        ).select(*ENVELOPE_FIELDS)


Log = FileLog | KafkaLog


def open_log(
    spark: SparkSession,
    address: str,
    options: Mapping[str, str] | None = None,
    batch_bytes: int = BATCH_BYTES,
    batch_records: int = RECORDS_PER_BATCH,
) -> Log:
    """Return a `KafkaLog` with connector `options` for `kafka://host:port[,host:port...]`, otherwise a `FileLog`.

    Each micro-batch reads at most `batch_records` from Kafka, or about `batch_bytes` from files.
    """
    if address.startswith("kafka://"):
        return KafkaLog(
            spark, address.removeprefix("kafka://"), dict(options or {}), batch_records
        )
    return FileLog(spark, address, batch_bytes)
