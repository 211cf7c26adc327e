"""Tests for reading from and publishing to message logs."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NEW_YEAR,
    FileLogProducer,
    read_table,
    rows,
    collect_sorted_tuples,
    write_table,
)
from weirlake.plans.broker.delivery import find_offset_gaps
from weirlake.plans.clients.publish import publish_client_events, publish_clients
from weirlake.plans.sales.publish import publish_sales_events
from weirlake.sources.exports import exported_table
from weirlake.sources.logs import ENVELOPE_FIELDS, FileLog, KafkaLog, open_log
from weirlake.streaming.batches import drain_to_parquet

CLIENT_KEYS = {
    "create": "client_id name email",
    "update": "client_id changed_field new_value",
    "delete": "client_id reason",
}
SALE_KEYS = {
    "create": "sale_id client_id price items",
    "update": "sale_id changed_field new_value",
    "delete": "sale_id reason",
}


@pytest.mark.parametrize(
    ("job", "outbox", "domain", "keys"),
    [
        (publish_client_events, "client_outbox", "clients", CLIENT_KEYS),
        (publish_sales_events, "sale_outbox", "sales", SALE_KEYS),
    ],
)
def test_published_messages_match_outbox_rows(
    spark, data_dir, job, outbox, domain, keys
):
    pending = {
        row["event_id"]: row
        for row in read_table(data_dir, outbox)
        if row["event_action"] in keys
    }
    messages = rows(job(spark, data_dir))
    assert sorted(message["event_id"] for message in messages) == sorted(pending)
    for message in messages:
        row = pending[message["event_id"]]
        fields = {
            key: row[key] for key in ("event_id", *keys[row["event_action"]].split())
        }
        epoch_seconds = row["occurred_at"] and row["occurred_at"].timestamp()
        assert list(json.loads(message.pop("value")).items()) == [
            *fields.items(),
            ("timestamp", epoch_seconds),
        ]
        envelope = {
            "topic": f"{domain}.{row['event_action']}.v1",
            "json_keys": ",".join([*fields, "timestamp"]),
        }
        assert message == dict.fromkeys(message) | fields | envelope | {
            "event_timestamp": epoch_seconds
        }


def test_published_offsets_are_unique_and_contiguous(spark, odd_dir, tmp_path):
    log = FileLog(spark, str(tmp_path / "log"))
    outbox_df = exported_table(spark, odd_dir, "client_outbox").repartition(3)
    for _ in range(2):
        publish_clients(outbox_df, log, {"create": "new", "delete": "gone"})
    offsets = collect_sorted_tuples(log.read(), "topic", "partition_no", "log_offset")
    assert (
        len(set(offsets))
        == 2 * outbox_df.filter(F.col("event_action").isin("create", "delete")).count()
    )
    assert find_offset_gaps(log.read().withColumn("log_name", F.lit("log"))).isEmpty()


def test_topic_pattern_requires_full_match(spark, tmp_path):
    producer = FileLogProducer(spark, tmp_path / "log")
    for topic in ("a.v1", "b.v1", "xa.v1", "b.v1.retry", "a-v1", "a.v1\n"):
        producer.send(topic, None)
    assert collect_sorted_tuples(
        producer.log.read(re.compile(r"a\.v1|b\.v1")), "topic"
    ) == [("a.v1",), ("b.v1",)]


def test_file_log_supports_partitioning_by_topic(spark, tmp_path):
    producer = FileLogProducer(spark, tmp_path / "flat")
    producer.send("a", b"1")
    producer.send("b", b"2")
    log = FileLog(spark, str(tmp_path / "by_topic"))
    producer.log.read().write.partitionBy("topic").parquet(log.path)
    assert (
        collect_sorted_tuples(drain_to_parquet(log.stream(["b"])))
        == collect_sorted_tuples(log.read(["b"]))
        == [("b", 0, 2, None, b"2", NEW_YEAR)]
    )


@pytest.mark.parametrize("neighbour", ["other.parquet", "day=1/log.parquet"])
def test_single_file_stream_ignores_other_files_in_directory(
    spark, tmp_path, neighbour
):
    for name in ("log.parquet", neighbour):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        write_table(tmp_path / name, ENVELOPE_FIELDS, [{"topic": name}])
    assert collect_sorted_tuples(
        drain_to_parquet(FileLog(spark, f"{tmp_path}/log.parquet").stream()), "topic"
    ) == [("log.parquet",)]


@pytest.mark.parametrize(
    ("topics", "subscription"),
    [
        (None, {"subscribePattern": ".*"}),
        (re.compile("a.+"), {"subscribePattern": "a.+"}),
        (["a", "b"], {"subscribe": "a,b"}),
    ],
)
def test_kafka_reader_options(spark, topics, subscription):
    options = open_log(
        spark, "kafka://one.example:9092,two.example:9092"
    ).reader_options(topics)
    connection = {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "startingOffsets": "earliest",
    }
    assert options == connection | subscription | {"maxRecordsPerPartition": "1000000"}


def test_kafka_records_map_to_envelope_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset long"
    schema += ", timestamp timestamp, timestampType int"
    records_df = spark.createDataFrame([(None, b"v", "t", 1, 2, NEW_YEAR, 0)], schema)
    assert KafkaLog._envelopes(records_df).dtypes == list(ENVELOPE_FIELDS.items())
    assert rows(records_df.select(*KafkaLog._headers(["offset"]))) == [
        {"headers": [{"key": "offset", "value": b"2"}]}
    ]
