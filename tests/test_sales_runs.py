"""Tests for the sales jobs across reruns, interruptions and restarts. Malformed messages are deliberate test data."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from tests.support import (
    NEW_YEAR,
    FileLogProducer,
    get_file_mtimes,
    rows,
    query_duckdb,
    collect_sorted_tuples,
)
from weirlake.plans.broker.completeness import reconcile
from weirlake.plans.sales import stages
from weirlake.plans.sales.events import TRUSTED_FIELDS, read_events, trusted_rows
from weirlake.plans.sales.ingest import (
    backfill_days,
    ingest_sales,
    preview,
    sales_raw_table,
    start_sales,
)
from weirlake.plans.sales.lake import SalesLake, scratch_database
from weirlake.plans.sales.side_topics import (
    QUARANTINE_FIELDS,
    load_valid_topics,
    migrate_topic,
    start_with_quarantine,
)
from weirlake.plans.sales.upkeep import (
    UNIDENTIFIED_FIELDS,
    compact,
    merge_new_events,
    refresh_daily_totals,
    store_daily_totals,
)
from weirlake.plans.statements import load_statement
from weirlake.sources.logs import FileLog
from weirlake.storage.catalog import TransactionalTable
from weirlake.storage.paths import StoragePath
from weirlake.storage.zones import Zone
from weirlake.streaming.batches import await_all, stop_when_idle

CREATE, UPDATE, DELETE, CANCEL = (
    f"sales.{action}.v1" for action in ("create", "update", "delete", "cancel")
)
PAYLOAD_KEYS = {
    "CREATE": ["event_id", "sale_id", "client_id", "price", "items", "timestamp"],
    "UPDATE": ["event_id", "sale_id", "changed_field", "new_value", "timestamp"],
    "DELETE": ["event_id", "sale_id", "reason", "timestamp"],
}


def sale(sale_id, day=1, **more):
    epoch_seconds = day and (NEW_YEAR + timedelta(days=day - 1)).timestamp()
    return {
        "event_id": f"e{sale_id}",
        "sale_id": sale_id,
        "timestamp": epoch_seconds,
        **more,
    }


@pytest.fixture
def inbox(spark, tmp_path):
    return FileLogProducer(spark, tmp_path / "log")


@pytest.fixture
def lake(spark):
    return SalesLake.set_up(scratch_database(spark))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (sales_raw_table, "payload"),
        (stages.rebuilt_payloads, "raw_payload"),
        (stages.union_of_topic_streams, "raw_payload"),
    ],
)
def test_payloads_contain_typed_fields_in_order(spark, data_dir, job, column):
    events = (
        row | {"timestamp": row["epoch_seconds"]}
        for row in query_duckdb(data_dir, load_statement("sale_log_events"))
    )
    expected = [
        json.dumps({key: event[key] for key in PAYLOAD_KEYS[event["event_type"]]})
        for event in events
    ]
    assert sorted(
        json.dumps(json.loads(row[column])) for row in rows(job(spark, data_dir))
    ) == sorted(expected)


@pytest.mark.parametrize(
    "value",
    [
        b"{bad",
        b"",
        b"[]",
        b'{"sale_id": 1} x',
        {"sale_id": "1"},
        {"sale_id": 2**31},
        {"items": 1.0},
        {"price": "NaN"},
    ],
)
def test_malformed_message_raises_even_when_filtered_out(inbox, value):
    inbox.send(CREATE, sale(1), value)
    with pytest.raises(
        SparkRuntimeException, match="sales.create.v1, partition 0, offset 2"
    ):
        read_events(inbox.log).dropna(subset="timestamp").count()


def test_malformed_message_fails_ingestion_without_writing_rows(
    inbox, lake, checkpoint
):
    inbox.send(CREATE, sale(1), b"{bad")
    with pytest.raises(StreamingQueryException, match="malformed message"):
        ingest_sales(inbox.log, lake, checkpoint)
    assert lake.rows_per_day().isEmpty()


def test_lagging_table_catches_up_after_restart(
    spark, inbox, lake, checkpoint, stop_at
):
    inbox.send(CREATE, sale(1), sale(1))
    with stop_at(Zone, "append", 2):
        ingest_sales(inbox.log, lake, checkpoint)
    assert sorted(table.read().count() for table in (lake.raw, lake.trusted)) == [0, 2]

    queries = start_sales(inbox.log, lake, checkpoint, timedelta(milliseconds=50))
    assert spark.table("all_sales").isStreaming
    inbox.send(DELETE, sale(2, day=None))
    stop_when_idle(queries)
    ingest_sales(inbox.log, lake, checkpoint)
    for table in (lake.raw, lake.trusted):
        assert collect_sorted_tuples(spark.table(table.name), "day", "sale_id") == [
            (None, 2),
            (1, 1),
            (1, 1),
        ]


def test_topics_table_format_and_properties_are_configurable(spark, inbox, checkpoint):
    database = replace(
        scratch_database(spark),
        table_format="orc",
        table_properties={"owner's note": "it's kept"},
    )
    lake = SalesLake.set_up(database)
    inbox.send(CANCEL, sale(1))
    inbox.send(DELETE, b"{bad")
    ingest_sales(inbox.log, lake, checkpoint, {"delete": CANCEL})
    assert collect_sorted_tuples(lake.trusted.read(), "event_type", "price") == [
        ("DELETE", None)
    ]
    assert all(path.endswith(".orc") for path in lake.trusted.read().inputFiles())
    assert ("owner's note", "it's kept") in collect_sorted_tuples(
        spark.sql(f"SHOW TBLPROPERTIES {lake.raw.name}")
    )


def test_ingestion_writes_each_transactional_table_exactly_once(
    spark, inbox, lake, checkpoint
):
    tables = (
        TransactionalTable(spark, table.name, "parquet")
        for table in (lake.raw, lake.trusted)
    )
    transactional_lake = SalesLake(*tables, lake.erased)
    inbox.send(CREATE, sale(1))
    for _ in range(2):
        ingest_sales(inbox.log, transactional_lake, checkpoint)
    assert collect_sorted_tuples(
        transactional_lake.rows_per_day(), "table_name", "row_count"
    ) == [("sales_raw", 1), ("sales_trusted", 1)]


def test_transactional_table_supports_history_load_and_partition_reads(
    spark, inbox, lake
):
    table = TransactionalTable(spark, lake.trusted.name, "parquet")
    inbox.send(CREATE, sale(1, 1), sale(2, 2), sale(3, None))
    replace(lake, trusted=table).load_history(read_events(inbox.log))
    assert collect_sorted_tuples(
        table.read([("2024", "1", "2"), (None, None, None)]), "sale_id"
    ) == [(2,), (3,)]


def test_setup_drops_stale_definitions_and_reuses_existing_tables(
    spark, inbox, checkpoint, tmp_path
):
    database = scratch_database(spark)
    SalesLake.set_up(database)
    database.create_table("sales_update", TRUSTED_FIELDS)
    lake = SalesLake.set_up(replace(database, location=str(tmp_path / "elsewhere")))
    inbox.send(CREATE, sale(1))
    ingest_sales(inbox.log, lake, checkpoint)
    assert set(
        collect_sorted_tuples(database.describe(), "table_name", "row_count")
    ) == {("sales_raw", 1), ("sales_trusted", 1)}


def test_setup_renames_non_empty_stale_table_without_data_loss(spark):
    database = scratch_database(spark)
    database.create()
    spark.range(1).write.saveAsTable(database.qualify("sales_create"))
    spark.range(0).write.saveAsTable(database.qualify("sales_delete"))
    SalesLake.set_up(database)
    retired_table, *current_tables = sorted(
        set(collect_sorted_tuples(database.describe(), "table_name", "row_count"))
    )
    assert retired_table[0].startswith("retired_sales_create") and retired_table[1] == 1
    assert current_tables == [("sales_raw", 0), ("sales_trusted", 0)]


def test_backfill_clears_days_missing_from_log_and_preserves_days_outside_range(
    spark, inbox, lake, checkpoint, tmp_path
):
    inbox.send(CREATE, sale(1, 1), sale(2, 2), sale(3, 3), sale(4, None))
    ingest_sales(inbox.log, lake, checkpoint)
    replay_producer = FileLogProducer(spark, tmp_path / "replay")
    replay_producer.send(CREATE, sale(10, 1), sale(20, 2), sale(40, 4), sale(50, None))
    backfill_days(replay_producer.log, lake, date(2024, 1, 2), date(2024, 1, 4))
    for table in (lake.raw, lake.trusted):
        assert collect_sorted_tuples(table.read(), "day", "sale_id") == [
            (None, 4),
            (1, 1),
            (2, 20),
            (4, 40),
        ]


def test_reconcile_compares_all_days_or_prunes_to_date_range(inbox, lake, checkpoint):
    inbox.send(CREATE, sale(1, 1), sale(2, 2), sale(3, None), sale(4, 3))
    ingest_sales(inbox.log, lake, checkpoint)
    inbox.send(CREATE, sale(2, 2), sale(5, 4))
    events_df = read_events(inbox.log).filter("log_offset > 1")
    days = [date(2024, 1, day) for day in range(1, 5)]
    expected = [
        (None, 1, 1, 0, 0, True),
        (days[0], 0, 1, 0, 1, False),
        (days[1], 2, 1, 1, 0, False),
        (days[2], 1, 1, 0, 0, True),
        (days[3], 1, 0, 1, 0, False),
    ]
    assert collect_sorted_tuples(reconcile(events_df, lake.trusted.read())) == expected
    (first_day_file,) = lake.trusted.read([("2024", "1", "1")]).inputFiles()
    Path(urlparse(first_day_file).path).write_bytes(b"corrupted for this test")
    assert (
        collect_sorted_tuples(
            reconcile(events_df, lake.trusted.read(), (days[1], days[2]))
        )
        == expected[2:4]
    )


@pytest.mark.parametrize(
    "stop", [(Zone, "_move_in"), (StoragePath, "move_to", 2), (Zone, "append", 1, True)]
)
def test_interrupted_strict_load_resumes_without_duplicates(
    spark, inbox, tmp_path, stop_at, stop
):
    table = Zone(spark, str(tmp_path / "table"), TRUSTED_FIELDS)
    inbox.send(CREATE, *(sale(day, day) for day in range(1, 5)))
    inbox.send(DELETE, sale(9), b"{bad")
    with stop_at(*stop):
        load_valid_topics(inbox.log, table)
    load_valid_topics(inbox.log, table)
    assert collect_sorted_tuples(table.read(), "sale_id") == [(1,), (2,), (3,), (4,)]


@pytest.mark.parametrize("stop", [(Zone, "append"), (StoragePath, "move_to", 2)])
def test_strict_load_appends_only_new_messages(spark, inbox, tmp_path, stop_at, stop):
    table = Zone(spark, str(tmp_path / "table"), TRUSTED_FIELDS)
    inbox.send(CREATE, sale(1, 1), sale(2, 2))
    with stop_at(*stop):
        load_valid_topics(inbox.log, table)
    inbox.send(CREATE, sale(3, 2))
    load_valid_topics(inbox.log, table)
    inbox.send(CREATE, sale(4, 2), b"{bad")
    inbox.send(DELETE, sale(5, 3))
    status_df = load_valid_topics(inbox.log, table)
    assert collect_sorted_tuples(status_df, "topic", "status") == [
        (CREATE, "failed"),
        (DELETE, "loaded"),
    ]
    assert collect_sorted_tuples(table.read(), "sale_id") == [(1,), (2,), (3,), (5,)]


def test_preview_skips_any_number_of_tombstones(inbox):
    inbox.send(CREATE, sale(1), *[None] * 500, sale(2), sale(3))
    assert collect_sorted_tuples(
        preview(inbox.log, rows_per_partition=2), "sale_id"
    ) == [(1,), (2,)]


def test_preview_parses_only_returned_rows(inbox):
    assert preview(inbox.log).isEmpty()
    for value in (None, sale(1), sale(2), b"{bad"):
        inbox.send(CREATE, value)
    small_batch_log = replace(inbox.log, batch_bytes=1)
    assert collect_sorted_tuples(
        preview(small_batch_log, rows_per_partition=2), "sale_id"
    ) == [(1,), (2,)]
    with pytest.raises(SparkRuntimeException, match="malformed message"):
        preview(inbox.log, rows_per_partition=3).collect()


def test_every_message_is_stored_or_quarantined_once(
    spark, inbox, lake, checkpoint, tmp_path, stop_at
):
    quarantine = Zone(spark, str(tmp_path / "quarantine"), QUARANTINE_FIELDS)
    inbox.send(CANCEL, sale(1), {"sale_id": 2, "timestamp": 1e300}, {"sale_id": "3"})
    with stop_at(Zone, "append", 2):
        await_all(
            start_with_quarantine(inbox.log, lake.trusted, quarantine, checkpoint)
        )
    await_all(start_with_quarantine(inbox.log, lake.trusted, quarantine, checkpoint))
    assert collect_sorted_tuples(lake.trusted.read(), "timestamp", "sale_id") == [
        (None, 2),
        (datetime(2024, 1, 1), 1),
    ]
    assert collect_sorted_tuples(quarantine.read(), "invalid_reason", "bad_field") == [
        ("wrong_type", "sale_id")
    ]


def test_topic_migration_within_same_log_moves_each_event_once(spark, inbox, tmp_path):
    payload = b'{ "sale_id": 1, "event_id": "a" }'
    inbox.send(CANCEL, payload, payload, b"{bad")
    for expected_outcomes in (
        ["moved", "repeated", "unusable"],
        ["already_there", "already_there", "unusable"],
    ):
        migration_df = migrate_topic(inbox.log, inbox.log, str(tmp_path / "unusable"))
        assert [
            outcome
            for _, outcome in collect_sorted_tuples(
                migration_df, "log_offset", "outcome"
            )
        ] == expected_outcomes
        assert collect_sorted_tuples(inbox.log.read([DELETE]), "value") == [(payload,)]
        assert collect_sorted_tuples(
            FileLog(spark, str(tmp_path / "unusable")).read(), "value"
        ) == [(b"{bad",)]


def test_merge_is_idempotent_and_does_not_rewrite_files(spark, inbox, tmp_path):
    trusted = Zone(spark, str(tmp_path / "trusted"), TRUSTED_FIELDS)
    unidentified = Zone(spark, str(tmp_path / "side"), UNIDENTIFIED_FIELDS)
    inbox.send(CREATE, sale(1, 5), sale(9, event_id=None))
    merge_new_events(inbox.log, trusted, unidentified)
    mtimes_before = get_file_mtimes(trusted.path)
    inbox.send(CREATE, sale(1, 6), sale(2, 3))
    assert [
        merge_new_events(inbox.log, trusted, unidentified).count() for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_tuples(trusted.read(), "sale_id", "day") == [(1, 5), (2, 3)]
    assert collect_sorted_tuples(unidentified.read(), "sale_id") == [(9,)]
    assert mtimes_before.items() <= get_file_mtimes(trusted.path).items()


def test_stream_resumes_after_compaction(inbox, lake, checkpoint):
    for sale_id in (1, 1, 2):
        inbox.send(CREATE, sale(sale_id, price=2.0), sale(7, None))
        ingest_sales(inbox.log, lake, checkpoint)
    assert collect_sorted_tuples(compact(lake.trusted)) == [
        (None, 3, 1, None, 3, 1),
        (date(2024, 1, 1), 3, 2, 4.0, 3, 1),
    ]
    inbox.send(CREATE, sale(3))
    ingest_sales(inbox.log, lake, checkpoint)
    assert collect_sorted_tuples(lake.trusted.read(), "sale_id") == [
        (1,),
        (2,),
        (3,),
        (7,),
    ]


def test_large_partition_is_compacted_into_multiple_files(spark, inbox, tmp_path):
    table = Zone(spark, str(tmp_path / "trusted"), TRUSTED_FIELDS)
    inbox.send(CREATE, *map(sale, range(200)))
    trusted_rows(read_events(inbox.log)).repartition(12).write.partitionBy(
        "year", "month", "day"
    ).parquet(table.path)
    stored_bytes = sum(
        path.stat().st_size
        for path in get_file_mtimes(table.path)
        if path.suffix == ".parquet"
    )
    (stats,) = rows(compact(table, file_bytes=stored_bytes // 4))
    assert (stats["rows_after"], stats["files_before"]) == (200, 12) and 2 <= stats[
        "files_after"
    ] <= 5


def test_maintenance_jobs_tolerate_epoch_millisecond_timestamps(
    inbox, lake, checkpoint, tmp_path
):
    inbox.send(
        CREATE, sale(1, timestamp=1704067200000), sale(1, timestamp=1704067200000)
    )
    ingest_sales(inbox.log, lake, checkpoint)
    assert collect_sorted_tuples(
        compact(lake.trusted), "rows_before", "rows_after"
    ) == [(2, 1)]
    totals = store_daily_totals(lake.trusted.read(), f"{tmp_path}/totals")
    refresh_daily_totals(totals, lake.trusted.read(), read_events(inbox.log))
    assert collect_sorted_tuples(
        totals.read().selectExpr("year(event_day)", "events")
    ) == [(55969, 1)]


def test_daily_totals_refresh_is_idempotent_and_preserves_other_partitions(
    inbox, tmp_path
):
    inbox.send(CREATE, sale(1, 1), sale(2, 2))
    trusted_df = trusted_rows(read_events(inbox.log))
    totals = store_daily_totals(trusted_df, f"{tmp_path}/totals")
    first_day_mtimes = get_file_mtimes(tmp_path / "totals/year=2024/month=1/day=1")
    inbox.send(CREATE, sale(2, 2), sale(3, 2))
    for _ in range(2):
        refresh_daily_totals(
            totals, trusted_df, read_events(inbox.log).filter("log_offset > 2")
        )
        daily_rows = collect_sorted_tuples(
            totals.read(), "event_day", "events", "added"
        )
        assert daily_rows == [(date(2024, 1, 1), 1, 0), (date(2024, 1, 2), 2, 1)]
    assert (
        first_day_mtimes
        and first_day_mtimes.items() <= get_file_mtimes(totals.path).items()
    )
