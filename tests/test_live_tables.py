"""Test that streaming tables converge to the same state regardless of input order, batching and interruptions."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NEW_YEAR,
    FileLogProducer,
    assert_rows_equal,
    get_file_mtimes,
    read_table,
    collect_sorted_tuples,
    write_table,
)
from weirlake.functions.payloads import to_ddl
from weirlake.plans.live import clients, sales, totals
from weirlake.plans.sales.events import EVENT_FIELDS, TRUSTED_FIELDS
from weirlake.plans.sales.lifecycle import filter_state_events
from weirlake.sources.exports import exported_table
from weirlake.sources.files import stream_files
from weirlake.sources.logs import ENVELOPE_FIELDS, FileLog
from weirlake.storage.paths import StoragePath
from weirlake.storage.scratch import create_scratch_snapshot
from weirlake.storage.snapshots import Snapshot
from weirlake.storage.zones import COMPACTION_FILE_THRESHOLD, Zone
from weirlake.streaming.tables import (
    DIGEST_COLUMN,
    STATE_PARTITIONS,
    append_deduplicated,
)

INPUT_SCHEMAS = {
    "client_log": ENVELOPE_FIELDS,
    "sale_log": ENVELOPE_FIELDS,
    "sale_history": EVENT_FIELDS,
}


class ReplayHarness:
    """Replay the edge-case tables in three shuffled batches, injecting one failure during the second."""

    def __init__(self, spark, data_dir, folder, stop_at):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.stop_at = stop_at
        self.client_log, self.sale_log = FileLog(
            spark, self.path("client_log")
        ), FileLog(spark, self.path("sale_log"))

    def path(self, name):
        return str(self.folder / name)

    def check(self, start_query, failure_point, table, reference_job):
        for batch_index in range(3):
            for name, fields in INPUT_SCHEMAS.items():
                records = read_table(self.data_dir, name)
                random.Random(5).shuffle(records)
                (self.folder / name).mkdir(exist_ok=True)
                write_table(
                    self.path(f"{name}/{batch_index}.parquet"),
                    fields,
                    records[batch_index::3],
                )
            if batch_index == 1:
                with self.stop_at(*failure_point, after=True):
                    start_query(self.path("checkpoint")).awaitTermination()
            start_query(self.path("checkpoint")).awaitTermination()
        expected_df = reference_job(self.spark, self.data_dir)
        assert_rows_equal(table.read().select(*expected_df.columns), expected_df)


@pytest.fixture
def replay(spark, odd_dir, tmp_path, stop_at):
    return ReplayHarness(spark, odd_dir, tmp_path, stop_at)


def test_deduplication(spark, replay, any_scale):
    table = Zone(spark, replay.path("table"), TRUSTED_FIELDS)
    start_query = partial(sales.start_deduplication, replay.sale_log, table)
    replay.check(start_query, (StoragePath, "move_to"), table, sales.stream_sales_dedup)


def test_enrichment(spark, replay):
    table = Zone(spark, replay.path("table"), sales.ENRICHED_FIELDS)
    snapshot = create_scratch_snapshot(
        exported_table(spark, replay.data_dir, "client_snapshot")
    )
    start_query = partial(sales.start_enrichment, replay.sale_log, snapshot, table)
    replay.check(start_query, (Zone, "append"), table, sales.stream_sales_enriched)


@pytest.mark.parametrize("call", [1, 2])
def test_quick_cancellations(spark, replay, call):
    seen_events = Zone(spark, replay.path("seen"), TRUSTED_FIELDS)
    table = Zone(spark, replay.path("table"), sales.MATCH_FIELDS)
    start_query = partial(
        sales.start_quick_cancellations, replay.sale_log, seen_events, table
    )
    replay.check(
        start_query, (Zone, "append", call), table, sales.stream_quick_cancellations
    )


@pytest.mark.parametrize(
    ("step", "tolerated_patches"), [("append", 50), ("_overwrite", 1)]
)
def test_sales_state_upserts(spark, replay, step, tolerated_patches):
    table = replace(
        sales.sales_state_table(spark, replay.path("table")),
        tolerated_patches=tolerated_patches,
    )
    table.load(
        filter_state_events(exported_table(spark, replay.data_dir, "sale_history"))
    )
    start_query = partial(sales.start_state_upserts, replay.sale_log, table)
    replay.check(start_query, (Zone, step), table, sales.stream_sales_state_upsert)


def test_sessions(spark, replay, any_scale):
    table = clients.SessionTable(spark, replay.path("table"))

    def start_query(checkpoint):
        events_df = stream_files(
            spark, replay.path("sale_history"), to_ddl(EVENT_FIELDS)
        )
        return clients.start_sessions(events_df, table, checkpoint)

    replay.check(
        start_query, (Zone, "append", 2), table, clients.stream_purchase_sessions
    )


def test_conversions(spark, replay):
    table = clients.conversion_table(spark, replay.path("table"))
    known_clients_df = exported_table(spark, replay.data_dir, "client_snapshot")
    start_query = partial(
        clients.start_conversions,
        replay.client_log,
        replay.sale_log,
        known_clients_df,
        table,
    )
    replay.check(start_query, (Zone, "append"), table, clients.stream_signup_conversion)


def test_hourly_totals(spark, replay):
    table = Snapshot(spark, replay.path("table"))
    start_query = partial(totals.start_hourly_totals, replay.sale_log, table)
    replay.check(
        start_query, (Snapshot, "replace"), table, totals.stream_sales_hourly_totals
    )
    assert len(table.read().inputFiles()) <= STATE_PARTITIONS


def test_reject_rates(spark, replay):
    table = Snapshot(spark, replay.path("table"))
    start_query = partial(totals.start_reject_rates, replay.client_log, table)
    replay.check(
        start_query, (Snapshot, "replace"), table, totals.stream_client_reject_rate
    )


def test_upsert_writes_only_keys_in_batch(spark, tmp_path):
    producer = FileLogProducer(spark, tmp_path / "log")
    table = sales.sales_state_table(spark, str(tmp_path / "table"))
    producer.send(
        "sales.create.v1",
        *({"sale_id": sale_id, "price": 1.0} for sale_id in range(100)),
    )
    sales.start_state_upserts(
        producer.log, table, str(tmp_path / "checkpoint")
    ).awaitTermination()
    before = {
        path: mtime
        for path, mtime in get_file_mtimes(table.path).items()
        if path.suffix == ".parquet"
    }
    producer.send(
        "sales.update.v1", {"sale_id": 7, "changed_field": "price", "new_value": 2}
    )
    sales.start_state_upserts(
        producer.log, table, str(tmp_path / "checkpoint")
    ).awaitTermination()
    after = get_file_mtimes(table.path)
    new_parts = [
        pq.ParquetFile(path).read()
        for path in after.keys() - before.keys()
        if path.suffix == ".parquet"
    ]
    assert before.items() <= after.items() and [
        part["sale_id"].to_pylist() for part in new_parts
    ] == [[7], [7]]
    assert collect_sorted_tuples(table.read(), "sale_id", "price") == [
        (sale_id, 1.0 + (sale_id == 7)) for sale_id in range(100)
    ]


def test_retry_restores_bucket_emptied_by_failed_overwrite(spark, tmp_path, stop_at):
    producer = FileLogProducer(spark, tmp_path / "log")
    table = replace(
        sales.sales_state_table(spark, str(tmp_path / "table")), tolerated_patches=0
    )
    start_query = partial(
        sales.start_state_upserts, producer.log, table, str(tmp_path / "checkpoint")
    )
    producer.send("sales.create.v1", {"sale_id": 1})
    start_query().awaitTermination()
    producer.send("sales.create.v1", {"sale_id": 2})
    with stop_at(Zone, "_overwrite"):
        start_query().awaitTermination()
    StoragePath(
        spark, f"{table.path}/current/bucket=0/layer=base"
    ).overwrite_with_nothing()
    start_query().awaitTermination()
    assert collect_sorted_tuples(table.read(), "sale_id") == [(1,), (2,)]


def test_deduplication_uses_stored_digest_and_falls_back_to_hashing(spark, tmp_path):
    zone = Zone(spark, str(tmp_path), {"id": "bigint", "day": "int"}, ["day"])
    df = spark.range(4).selectExpr("id", "1 AS day")
    append_deduplicated(zone, df.filter("id = 0"))
    zone.append(df.filter("id = 1"))
    # Write a deliberately incorrect digest to verify that stored digests are not recomputed.
    replace(zone, fields={**zone.fields, DIGEST_COLUMN: "bigint"}).append(
        df.filter("id = 2").selectExpr("*", f"0 {DIGEST_COLUMN}")
    )
    append_deduplicated(zone, df)
    assert collect_sorted_tuples(zone.read(), "id") == [(0,), (1,), (2,), (2,), (3,)]


def test_deduplication_compacts_small_files(spark, tmp_path):
    zone = Zone(spark, str(tmp_path), {"id": "bigint", "day": "int"}, ["day"])
    df = spark.range(
        COMPACTION_FILE_THRESHOLD + 1, numPartitions=COMPACTION_FILE_THRESHOLD + 1
    ).selectExpr("id", "1 AS day")
    zone.append(df.filter("id > 0"), layout=lambda partitioned_df: partitioned_df)
    append_deduplicated(zone, df)
    assert len(zone.read().inputFiles()) == 1 and collect_sorted_tuples(
        zone.read()
    ) == collect_sorted_tuples(df)


def test_closed_windows_are_independent_of_batch_boundaries(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    producer = FileLogProducer(spark, tmp_path / "log")
    records = read_table(data_dir, "sale_log")
    for partition in {record["partition_no"] for record in records}:
        producer.add(
            [record for record in records if record["partition_no"] == partition]
        )
    windows = totals.ClosingHours.at(spark, str(tmp_path / "hours"))
    query = windows.start(
        replace(producer.log, batch_bytes=1), str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    expected_df = totals.stream_sales_closed_windows(spark, data_dir)
    assert query.lastProgress["batchId"] >= 2 and not windows.closed.read().isEmpty()
    for status, df in (
        ("closed", windows.closed.read()),
        ("late", totals.hourly_totals(windows.late.read())),
    ):
        assert_rows_equal(
            df.select(*totals.HOURLY_FIELDS),
            expected_df.filter(expected_df.status == status).drop("status"),
        )


def test_slowest_partition_holds_back_watermark_until_idle(spark, tmp_path):
    producer = FileLogProducer(spark, tmp_path / "log")
    windows = totals.ClosingHours.at(spark, str(tmp_path / "hours"))
    closed_per_run = []
    for arrivals in (
        [("delete", 0.5), ("create", 2.5)],
        [("delete", 1.9), ("create", 3.0)],
    ):
        for action, arrival_hour in arrivals:
            event = {"sale_id": 1, "timestamp": NEW_YEAR.timestamp()}
            producer.send(
                f"sales.{action}.v1", event, at=NEW_YEAR + timedelta(hours=arrival_hour)
            )
        windows.start(producer.log, str(tmp_path / "checkpoint")).awaitTermination()
        closed_per_run.append(
            collect_sorted_tuples(windows.closed.read(), "event_type", "events")
        )
    assert closed_per_run == [[], [("DELETE", 2)]]


@pytest.mark.parametrize("after", [False, True])
def test_window_is_emitted_once_and_late_events_go_to_side_output(
    spark, tmp_path, stop_at, after
):
    producer = FileLogProducer(spark, tmp_path / "log")
    windows = totals.ClosingHours.at(spark, str(tmp_path / "hours"))

    def send_sale(sale_id, event_hour, arrival_hour):
        event = {
            "sale_id": sale_id,
            "price": 1.0,
            "timestamp": NEW_YEAR.timestamp() + event_hour * 3600,
        }
        producer.send(
            "sales.create.v1", event, at=NEW_YEAR + timedelta(hours=arrival_hour)
        )

    def run_query():
        windows.start(producer.log, str(tmp_path / "checkpoint")).awaitTermination()

    send_sale(1, 0.5, 0.5)
    run_query()
    assert windows.closed.read().isEmpty()
    send_sale(2, 0.9, 1.9)
    send_sale(3, 0.9, 2.0)
    with stop_at(Snapshot, "replace", after=after):
        run_query()
    run_query()
    assert windows.open_hours().isEmpty()
    send_sale(4, 0.1, 0.2)
    send_sale(5, 500, 2.1)
    send_sale(6, 1.5, 2.2)
    run_query()
    assert collect_sorted_tuples(windows.closed.read(), "hour_start", "events") == [
        (datetime(2024, 1, 1), 2)
    ]
    assert collect_sorted_tuples(windows.late.read(), "sale_id") == [(3,), (4,), (5,)]
    assert (
        collect_sorted_tuples(windows.open_hours(), "events") == [(1,)]
        and len(windows.late.partitions()) == 1
    )
