"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from weirlake.operators.layouts import align_to_schema
from weirlake.operators.merges import upsert_latest
from weirlake.operators.running import count_before, with_running_measures
from weirlake.operators.skew import BROADCAST_SETTING, find_hot_keys, lookup_join
from weirlake.plans.broker.delivery import log_offset_gaps
from weirlake.plans.clients.identity import find_near_duplicates
from weirlake.plans.clients.records import RECENCY_ORDER, exported_processed_rows
from weirlake.plans.live.sales import quick_cancellations
from weirlake.plans.sales.events import EVENT_FIELDS, read_events, trusted_rows
from weirlake.plans.sales.ingest import partition_head_filter
from weirlake.plans.sales.lifecycle import current_state
from weirlake.sources.exports import exported_log, exported_table


@pytest.fixture
def plan(capsys, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange ", plan_text))


def max_partition_rows(df, *columns):
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count(*columns).alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )


def test_client_messages_are_parsed_once_in_jvm_without_shuffle(spark, odd_dir, plan):
    plan_text = plan(exported_processed_rows(spark, odd_dir))
    assert (
        plan_text.count("from_json("),
        plan_text.count("java_method("),
        count_shuffles(plan_text),
    ) == (1, 2, 0)
    assert "Python" not in plan_text


def test_sales_topics_share_one_filtered_scan(spark, odd_dir, plan):
    plan_text = plan(
        trusted_rows(read_events(exported_log(spark, odd_dir, "sale_log"))).filter(
            "price > 0 AND year = 2024"
        )
    )
    assert (
        plan_text.count("FileScan"),
        plan_text.count("from_json("),
        plan_text.count("to_json"),
        count_shuffles(plan_text),
    ) == (1, 3, 0, 0)
    assert "In(topic" in plan_text


def test_offset_gap_detection_prunes_payload_column(spark, odd_dir, plan):
    assert "value" not in plan(log_offset_gaps(spark, odd_dir))


def test_current_sales_state_requires_one_shuffle(spark, odd_dir, plan):
    assert (
        count_shuffles(
            plan(current_state(exported_table(spark, odd_dir, "sale_history")))
        )
        == 1
    )


def test_upsert_broadcasts_new_keys_only_within_threshold(
    spark, odd_dir, plan, settings
):
    snapshot_df, updates_df = (
        exported_table(spark, odd_dir, name)
        for name in ("client_snapshot", "client_history")
    )
    settings({BROADCAST_SETTING: 1000})
    assert "Broadcast" in plan(
        upsert_latest(
            snapshot_df, updates_df, "client_id", RECENCY_ORDER, new_rows=1000
        )
    )
    assert "Broadcast" not in plan(
        upsert_latest(
            snapshot_df, updates_df, "client_id", RECENCY_ORDER, new_rows=1001
        )
    )


def test_hot_key_rows_are_distributed_across_partitions(spark, settings):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 32}
    )
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    events_df = spark.range(150_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )
    lookup_df = spark.range(150_000).selectExpr("id AS k", "id AS detail")
    hot_keys = find_hot_keys(events_df, "k")
    assert (
        max_partition_rows(
            with_running_measures(
                events_df, hot_keys, ["id"], {"earlier": count_before()}
            ),
            "earlier",
        )
        < 15_000
    )
    assert (
        max_partition_rows(lookup_join(events_df, lookup_df, hot_keys), "detail")
        < 15_000
    )


def test_hot_key_pairs_are_distributed_across_partitions(spark, settings):
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 32}
    )
    skewed_df = spark.range(4800).withColumn(
        "k", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    clients_df = skewed_df.selectExpr(
        "id AS client_id", "string(k) AS name", "'same@mail.example' AS email"
    )
    event_type = F.when(F.col("id") % 2 == 0, "CREATE").otherwise("DELETE")
    columns = {
        "sale_id": F.col("k"),
        "event_id": F.col("id"),
        "event_type": event_type,
        "timestamp": F.lit("2024-01-01"),
    }
    events_df = align_to_schema(skewed_df.withColumns(columns), EVENT_FIELDS)
    for pairs_df, expected in (
        (find_near_duplicates(clients_df), 800 * 1599),
        (quick_cancellations(events_df, events_df), 800 * 800),
    ):
        assert pairs_df.count() == pairs_df.distinct().count() == expected
        assert max_partition_rows(pairs_df, "*") < expected / 4


def test_preview_pushes_down_offset_filter(spark, odd_dir, plan, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    envelopes_df = exported_log(spark, odd_dir, "sale_log").read(["sales.create.v1"])
    assert re.search(
        r"PushedFilters: .*LessThan\(log_offset",
        plan(envelopes_df.filter(partition_head_filter(envelopes_df, 10))),
    )
